"""Models: held-out accuracy of the type classifier, the rule matcher's guarantees, forecast and scores."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgertax import jobs
from ledgertax.functions.text import fold_text, fold_text_python
from ledgertax.plans import learned
from ledgertax.schemas import MOVEMENTS
from ledgertax.sources.tables import LedgerTables


def _held_out(spark, folder):
    tables = LedgerTables(spark, folder)
    pred = learned.party_type_classifier(tables)
    rows = pred.join(tables.parties.select("party_id", "party_type"), "party_id").collect()
    assert len(rows) == tables.parties.count()
    assert all(r.predicted_type in ("J", "N", "F") and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert not any(r.in_training for r in rows if r.party_type not in ("J", "N", "F"))
    labelled = [r for r in rows if r.party_type in ("J", "N", "F")]
    held = [r for r in labelled if not r.in_training]
    assert len(held) >= 0.4 * len(labelled)
    return held


def _accuracy(rows, types=("J", "N", "F")):
    rows = [r for r in rows if r.party_type in types]
    return sum(r.predicted_type == r.party_type for r in rows) / len(rows)


def test_party_type_classifier_held_out_quality(spark):
    held = _held_out(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    assert _accuracy(held) >= 0.85
    assert _accuracy(held, ("N",)) >= 0.95


def test_party_type_classifier_small_extract(spark, sf001):
    """The accuracy holds on a small extract too, although F carries no signal of its own."""
    held = _held_out(spark, sf001)
    assert _accuracy(held) >= 0.85
    assert _accuracy(held, ("J", "N")) >= 0.95
    assert _accuracy(held, ("N",)) >= 0.95


def test_rule_matcher_guarantees(spark, odd):
    tables = LedgerTables(spark, odd)
    got = jobs.description_rule_matcher(spark, odd).collect()
    near = jobs.description_near_misses(spark, odd).collect()
    by_key = {(r.account, r.chart_id, r.description): r for r in got}
    for m in near:
        if m.account.startswith("2519"):
            r = by_key[(m.account, m.chart_id, m.description)]
            assert r.predicted_rule == m.rule_description and r.confidence == 1.0
    for r in got:
        assert (r.confidence is None) or 0.0 <= r.confidence <= 1.0
        if r.description is None:
            assert r.predicted_rule is None
    # Same number of rows as accounts in the subtree without an exact rule.
    expected = tables.accounts.where(F.col("account").startswith("2519")).join(
        tables.rules.select("description"), "description", "left_anti"
    ).count()
    assert len(got) == expected


def test_rule_matcher_no_shared_word_is_not_confident(spark):
    from ledgertax.sources.tables import LedgerTables as T

    # Made-up master data for the test.
    accounts = spark.createDataFrame(
        [("251905050001", 14, "Servicios 4 %"), ("251905050002", 14, "CAJA MENOR"), ("251905050003", 14, None)],
        "account string, chart_id int, description string",
    )
    rules = spark.createDataFrame([("SERVICIOS 4%", 0.04, 1, "RTE SERVICIOS")], "description string, rate double, sign int, concept string")
    tables = T.from_frames(spark, accounts=accounts, rules=rules)
    got = {r.account: r for r in learned.description_rule_matcher(tables).collect()}
    assert got["251905050001"].predicted_rule == "SERVICIOS 4%" and got["251905050001"].confidence == 1.0
    assert got["251905050002"].predicted_rule is None or got["251905050002"].confidence < 0.5
    assert got["251905050003"].predicted_rule is None


def test_forecast_and_scores_shapes(spark, sf001):
    fc = jobs.withholding_forecast(spark, sf001).collect()
    summary = jobs.multi_filer_summary(spark, sf001)
    assert len(fc) == summary.select("filer_tax_id", "company_id", "account_group").distinct().count()
    for r in fc:
        assert (r.last_period, r.next_period) == (202512, 202601) and r.history_months >= 1
    scores = jobs.posting_anomaly_scores(spark, sf001)
    assert scores.count() == spark.read.parquet(f"{sf001}/movements.parquet").select("posting_id").distinct().count()
    assert scores.where("score < 0 OR party_rarity < 0 OR party_rarity > 1").count() == 0


def test_jvm_folding_matches_unicode_decomposition(spark, odd):
    tables = LedgerTables(spark, odd)
    texts = tables.accounts.select(F.col("description").alias("t")).unionByName(
        tables.parties.select(F.col("party_name").alias("t"))
    ).unionByName(tables.companies.select(F.col("company_name").alias("t")))
    # Made-up strings with combining marks, tabs and other Latin diacritics.
    extra = spark.createDataFrame([("Se\u0301rvicios\t4 %",), ("ÇÃÕ Ŝŷ ḃ",), (None,)], "t string")
    for r in texts.unionByName(extra).select("t", fold_text("t").alias("f")).collect():
        assert r.f == fold_text_python(r.t), r.t


def test_forecast_is_the_mean_moved_along_a_damped_trend(spark, sf001):
    import numpy as np

    summary = jobs.multi_filer_summary(spark, sf001).toPandas()
    summary["t"] = (summary["period"] // 100) * 12 + summary["period"] % 100 - 1
    last = summary["t"].max()
    fc = {(r.filer_tax_id, r.company_id, r.account_group): r for r in jobs.withholding_forecast(spark, sf001).collect()}
    for key, g in summary.groupby(["filer_tax_id", "company_id", "account_group"]):
        months = np.arange(g["t"].min(), last + 1)
        y = g.groupby("t")["balance"].sum().astype(float).reindex(months, fill_value=0.0).to_numpy()
        slope = np.polyfit(months - months.mean(), y, 1)[0] if len(y) > 1 else 0.0
        expected = y.mean() + (len(y) - 1) / (len(y) + 3) * slope * (last + 1 - months.mean())
        assert fc[key].history_months == len(y)
        assert abs(fc[key].forecast - expected) <= 1e-5 * max(1.0, abs(expected)), key


def test_anomaly_amount_z_matches_median_and_mad(spark, odd):
    import numpy as np

    # With a fine quantile summary the medians are exact, so the scores can be recomputed by hand.
    scores = learned.posting_anomaly_scores(LedgerTables(spark, odd), accuracy=1_000_000).toPandas()
    mv = spark.read.parquet(f"{odd}/movements.parquet").select("posting_id", "company_id", "account", "amount").distinct().toPandas()
    mv["amount"] = mv["amount"].astype(float)

    def lower_median(values):
        v = np.sort(values)
        return v[(len(v) + 1) // 2 - 1]

    merged = scores.merge(mv[["posting_id"]], on="posting_id")
    assert len(merged) == len(scores) == len(mv)
    groups = mv.dropna(subset=["company_id", "account"]).groupby(["company_id", "account"])
    checked = 0
    for (company, account), g in list(groups)[:40]:
        vals = g["amount"].dropna().to_numpy()
        if len(vals) < 3:
            continue
        med = lower_median(vals)
        mad, mean = lower_median(np.abs(vals - med)), np.abs(vals - med).mean()
        for _, row in g.dropna(subset=["amount"]).iterrows():
            got = scores.loc[scores.posting_id == row.posting_id, "amount_z"].item()
            want = abs(row.amount - med) / (1.4826 * mad if mad > 0 else 1.2533 * mean) if mean > 0 else 0.0
            assert abs(got - want) <= 1e-9 * max(1.0, want), (company, account)
            checked += 1
    assert checked > 0


def test_an_outlier_among_equal_amounts_has_a_score(spark):
    # Made-up postings: nine alike and one that is not.
    day = dt.datetime(2025, 1, 15)
    rows = [(i, 202501, 101, 14, "251905050007", 1, D(-100 if i else -9000), day, day, None, None) for i in range(10)]
    tables = LedgerTables.from_frames(spark, movements=spark.createDataFrame(rows, MOVEMENTS))
    got = {r.posting_id: r for r in learned.posting_anomaly_scores(tables).collect()}
    assert got[0].score > 3 and all(got[i].score == 0 for i in range(1, 10))
