"""Vendor matching against comparing every pair, and the workbook inbox with files of every kind."""

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from ledgertax import jobs
from ledgertax.plans.matching import vendor_party_match
from ledgertax.schemas import WORKBOOK_FILES
from ledgertax.sources.tables import LedgerTables

from .compare import rows_of


def edits(a, b, most=2):
    """Fewest edits between two texts, or more than ``most``."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def compared_one_by_one(vendors, parties):
    name = lambda s: " ".join((s or "").split()).upper()
    code = lambda s: (s or "").strip().lstrip("0")
    for vendor, tax_id, vendor_name in vendors:
        found = []
        for party, other, party_name in parties:
            if code(tax_id) and name(vendor_name) and code(other) and name(party_name):
                far = edits(code(tax_id), code(other))
                if far <= 2 and (apart := edits(name(vendor_name), name(party_name))) <= 2:
                    found.append((far + apart, far, party, apart))
        best = min(found, default=(None,) * 4)
        yield vendor, best[2], best[1], best[3], len(found)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vendor_matches_equal_comparing_every_pair(spark, request, data):
    folder = request.getfixturevalue(data)
    table = lambda name, columns: duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()
    want = list(compared_one_by_one(table("payee_register", "vendor_id, tax_id, vendor_name"), table("parties", "party_id, tax_id, party_name")))
    assert any(r[4] for r in want) and sorted(rows_of(jobs.vendor_party_match(spark, folder))) == sorted(want)


def test_short_and_changed_texts_match_within_two_edits(spark):
    # Made-up records: first characters changed, swapped, one-character texts, accents beyond the basic plane.
    vendors = [(1, "812345", "Ana 😀 Ñu"), (2, "1", "x"), (3, "21", "yx"), (4, " ", "x"), (5, None, None), (6, "0099", "  ab  cd ")]
    parties = [(1, "12345", "ANA Ñu"), (2, "34", "AB"), (3, "990", "AB CD"), (4, "99", "ABCD"), (5, "2", ""), (6, "912345", "ana 😀 ñu"), (7, "912345", "ana 😀 ñu")]
    tables = LedgerTables.from_frames(
        spark, payee_register=spark.createDataFrame(vendors, "vendor_id long, tax_id string, vendor_name string"), parties=spark.createDataFrame(parties, "party_id long, tax_id string, party_name string")
    )
    assert sorted(rows_of(vendor_party_match(tables))) == sorted(compared_one_by_one(vendors, parties))


def test_the_many_forms_of_texts_are_never_broadcast(spark):
    tables = LedgerTables.from_frames(
        spark, payee_register=spark.createDataFrame([(1, "900123456", "ana")], "vendor_id long, tax_id string, vendor_name string").limit(1),
        parties=spark.createDataFrame([(1, "900123457", "ana")], "party_id long, tax_id string, party_name string").limit(1),
    )
    matched = vendor_party_match(tables)
    joins = [line for line in matched._jdf.queryExecution().executedPlan().toString().splitlines() if "[form#" in line and "Join" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]
    assert rows_of(matched) == [(1, 1, 1, 0, 1)]


TITLES = ["VALOR_DIST", "OTRO", "NIT", "CUENTA", "VENDOR_NAME"]


def inbox(spark, files):
    rows = [(path, datetime(2025, 1, 1), content) for path, content in files]
    return LedgerTables.from_frames(spark, workbook_files=spark.createDataFrame(rows, WORKBOOK_FILES))
