"""A hand-worked ledger: every row below is made up for the test, and the expected
figures were worked out by hand from the report's rules."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgertax.config import Consolidation, ReportConfig
from ledgertax.plans.detail import withholding_detail
from ledgertax.plans.payables import payables_withholding_detail
from ledgertax.plans.summary import company_withholding_summary
from ledgertax.schemas import ACCOUNTS, BALANCES, COMPANIES, MOVEMENTS, PARTIES, PAYABLES, RULES
from ledgertax.sources.tables import LedgerTables

CFG = ReportConfig(
    period_from=202501, period_to=202501, filer_tax_id="900000001", company_from=101, company_to=121,
    detail_excluded=(110,), summary_excluded=(105, 106, 107),
    consolidations=(Consolidation("GROUP_A", 108, "GROUP_A CONSOLIDATED"),),
    payables_company_id=110, payables_company_name="PAYABLES COMPANY", payables_period=202501, payables_chart_id=14,
)
T0 = dt.datetime(2025, 1, 15)
HON, EXC, SRV = "HONORARIOS 10%", "RETENCIONES PRACTICADAS EN EXCESO O INDEBIDAS", "SERVICIOS 4 %"


@pytest.fixture(scope="module")
def tables(spark):
    companies = [(101, "ALPHA", "900000001"), (102, "BETA", "900000001"), (103, "GAMMA", "900000001"),
                 (104, "OTHER FILER", "900000002"), (105, "GROUP_A ONE", "900000001"), (108, "HOLDING", "900000001"),
                 (110, "PAYABLES COMPANY", "900000001"), (122, "OUT OF RANGE", "900000001")]
    parties = [(1, "800000001", "ACME", "J"), (2, "800000002", "BLUE", "N"), (3, "800000003", "CEDAR", "F"),
               (4, "800000004", "DELTA", "P"), (5, "800000001", "ACME", "J")]
    accounts = [("251905050007", 14, HON), ("251905050018", 14, EXC), ("251905050022", 14, SRV),
                ("251905050024", 14, "SERVICIOS 4%"), ("251910", 14, HON), ("251910050001", 14, HON)]
    rules = [(HON, 0.1, 1, "RF HONORARIOS"), (EXC, 0.0, -1, EXC), (SRV, 0.04, 1, "RF SERVICIOS")]
    moves = [(202501, 101, "251905050007", 1, -500), (202501, 101, "251905050007", 5, -500),
             (202501, 101, "251905050022", 2, 300), (202501, 101, "251905050018", 3, 200),
             (202501, 101, "251905050022", 4, -80), (202501, 101, "251905050024", 1, -100),
             (202501, 102, "251910050001", 9, -50), (202501, 102, "251910", 1, -2500),
             (202501, 105, "251905050007", 2, -700), (202501, 108, "251905050007", 2, -500),
             (202501, 110, "251905050007", 1, -1500), (202501, 104, "251905050007", 1, -900),
             (202501, 122, "251905050007", 1, -3500), (202502, 101, "251905050007", 1, -999)]
    movements = [(i + 1, p, c, 14, a, party, D(amt), T0, T0, None, None) for i, (p, c, a, party, amt) in enumerate(moves)]
    movements.append(movements[0])  # a re-delivered copy
    bal = [(101, "251905050007", 1, -100, -600), (101, "251905050007", 5, -100, -600), (101, "251905050022", 2, -300, 0),
           (101, "251905050018", 3, 0, 200), (101, "251905050024", 1, 0, -100), (101, "251905050022", 1, -600, -600),
           (102, "251910050001", 9, 0, -50), (102, "251910", 1, 0, -2500), (103, "251905050007", 1, 400, 400),
           (103, "251905050007", 2, -400, -400), (104, "251905050007", 1, 0, -900), (105, "251905050007", 2, 0, -700),
           (108, "251905050007", 2, 0, -500), (110, "251905050007", 1, 0, -1500), (122, "251905050007", 1, 0, -3500)]
    balances = [(202501, c, 14, a, p, D(o), D(cl), T0) for c, a, p, o, cl in bal]
    # An older extraction of one key with other figures: the latest one stands.
    balances.append((202501, 101, 14, "251905050007", 1, D(5), D(5), T0 - dt.timedelta(days=3)))
    f = "loads/Movimiento AP 2025-01.xlsx"
    sheet = [(800000001.0, "ACME", -300.0, 251905050007.0), (800000001.0, "ACME", -200.0, 251905050007.0),
             (800000004.0, "DELTA", 80.0, 251905050022.0), (None, "NO ID", 40.0, 251905050022.0),
             (800000002.0, None, 70.0, 251905050007.0), (800000002.0, "BLUE", 10.0, 251905050007.0),
             (800000002.0, "BLUE", -10.0, 251905050007.0), (800000003.0, "CEDAR", -25.0, 251905050018.0),
             (800000003.0, "CEDAR", 99.0, None), (800000003.0, "CEDAR", 99.0, 240805050001.0)]
    payables = [(f, "AP", i + 3, t, v, a, acc, None) for i, (t, v, a, acc) in enumerate(sheet)]
    payables.append(("loads/other.xlsx", "AP", 3, 800000001.0, "ACME", 1e6, 251905050007.0, None))
    payables.append((f, "Notes", 3, 800000001.0, "ACME", 1e6, 251905050007.0, None))
    frames = dict(
        companies=spark.createDataFrame(companies, COMPANIES), parties=spark.createDataFrame(parties, PARTIES),
        accounts=spark.createDataFrame(accounts, ACCOUNTS), rules=spark.createDataFrame(rules, RULES),
        movements=spark.createDataFrame(movements, MOVEMENTS), balances=spark.createDataFrame(balances, BALANCES),
        payables=spark.createDataFrame(payables, PAYABLES),
    )
    return LedgerTables.from_frames(spark, **frames)


def test_detail(tables):
    got = sorted(
        (r.company_id, r.company_name, r.account, r.tax_id, r.party_type, r.opening, r.amount, r.closing,
         None if r.base is None else round(r.base, 6), r.withheld, r.concept_type)
        for r in withholding_detail(tables, CFG).collect()
    )
    expected = sorted([
        (101, "ALPHA", "251905050007", "800000001", "J", D(-100), D(1100), D(-1100), 11000.0, D(1100), "RF HONORARIOS JURIDICA"),
        (101, "ALPHA", "251905050018", "800000003", "F", D(0), D(200), D(200), 0.0, D(-200), EXC + " POR DETERMINAR"),
        (101, "ALPHA", "251905050022", "800000004", "P", None, None, None, None, None, None),
        (102, "BETA", "251910050001", None, None, D(0), D(50), D(-50), 500.0, D(50), None),
        (108, "GROUP_A CONSOLIDATED", "251905050007", "800000002", "N", D(0), D(700), D(-700), 7000.0, D(700), "RF HONORARIOS NATURAL"),
        (108, "GROUP_A CONSOLIDATED", "251905050007", "800000002", "N", D(0), D(500), D(-500), 5000.0, D(500), "RF HONORARIOS NATURAL"),
    ], key=str)
    assert sorted(got, key=str) == expected


def test_summary(tables):
    got = sorted(tuple(r) for r in company_withholding_summary(tables, CFG).collect())
    assert got == [
        (101, "ALPHA", "900000001", "2519", -2000),
        (102, "BETA", "900000001", "2519", -2000),
        (108, "HOLDING", "900000001", "2519", 0),
        (110, "PAYABLES COMPANY", "900000001", "2519", -2000),
        (122, "OUT OF RANGE", "900000001", "2519", -4000),
    ]


def test_payables(tables):
    rows = payables_withholding_detail(tables, CFG).collect()
    got = [(r.tax_id, r.party_name, r.account, r.party_type, r.amount, round(r.base, 6), r.withheld, r.concept) for r in rows]
    assert got == [
        ("0", "NO ID", "251905050022", None, D(40), 1000.0, D(40), "RF SERVICIOS"),
        ("800000001", "ACME", "251905050007", "J", D(-500), -5000.0, D(-500), "RF HONORARIOS"),
        ("800000003", "CEDAR", "251905050018", "F", D(-25), 0.0, D(25), EXC),
        ("800000004", "DELTA", "251905050022", "J", D(80), 2000.0, D(80), "RF SERVICIOS"),
    ]
    assert all(r.company_id == 110 and r.opening == 0 and r.closing == r.amount and r.period == 202501 for r in rows)
