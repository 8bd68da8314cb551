"""Models over the ledger: counterparty type, intended rule, liability
forecast and posting anomaly scores.

Everything is fitted and applied with Spark: the classifier is a Spark ML
pipeline, and the matcher, forecast and scores are aggregations and
equi-joins, so each scales with the tables and never funnels a group through
one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..functions.text import fold_text, strip_accents
from ..operators import filters as flt
from ..operators.joins import join_null_safe
from ..operators.ledger import distinct_postings
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables

LABELS = ["J", "N", "F"]

# Legal-form words that mark a company name (Colombian company suffixes).
LEGAL_FORM_WORDS = ["SAS", "S.A.S", "S.A.S.", "S.A.", "SA", "LTDA", "CIA", "E.U.", "BIC", "S.EN", "EU"]


def holdout_flag(key: str, seed: int = 17, share: int = 5) -> F.Column:
    """True for about one row in ``share``, chosen by a seeded hash of ``key`` (independent of the values)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(share)) == 0


def party_features(parties: DataFrame) -> DataFrame:
    """Tax ID shape (digit count without leading zeros, first digit) and whether the name carries a legal form."""
    value = X.digits_value("tax_id").cast("string")
    words = F.split(F.upper(F.coalesce(F.col("party_name"), F.lit(""))), r"\s+")
    legal_form = F.exists(words, lambda w: w.isin(LEGAL_FORM_WORDS))
    return parties.select(
        "party_id",
        "party_type",
        F.coalesce(F.length(value), F.lit(0)).cast("string").alias("id_length"),
        F.coalesce(F.substring(value, 1, 1), F.lit("-")).alias("id_lead"),
        legal_form.cast("double").alias("legal_form"),
    )


def party_type_classifier(tables: LedgerTables, seed: int = 17) -> DataFrame:
    """Learns J / N / F from the tax ID's shape and the name's legal form; predicts every party.

    Labels are the exact codes J, N and F; half of them, picked by a seeded
    hash of party_id, is held out of training, so that the accuracy measured
    on them is steady on small extracts too.
    """
    rows = party_features(tables.parties).withColumn("_held_out", holdout_flag("party_id", seed, share=2))
    labelled = rows.where(F.col("party_type").isin(LABELS))
    training = labelled.where(~F.col("_held_out"))
    stages = [
        StringIndexer(inputCols=["id_length", "id_lead"], outputCols=["_len_i", "_lead_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_len_i", "_lead_i"], outputCols=["_len_v", "_lead_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_len_v", "_lead_v", "legal_form"], outputCol="features"),
        StringIndexer(inputCol="party_type", outputCol="label"),
        LogisticRegression(maxIter=100, regParam=0.01, family="multinomial"),
    ]
    model = Pipeline(stages=stages).fit(training)
    indexer = model.stages[-2]
    # The label column is not used to predict; a placeholder keeps the fitted label indexer applicable to any row.
    unlabelled = rows.withColumnRenamed("party_type", "party_type_raw").withColumn("party_type", F.lit(LABELS[0]))
    scored = model.transform(unlabelled)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    out = to_label.transform(scored)
    in_training = F.col("party_type_raw").isin(LABELS) & ~F.col("_held_out")
    return out.select(
        "party_id",
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        F.coalesce(in_training, F.lit(False)).alias("in_training"),
    )


def _words(c: str) -> F.Column:
    """Folded words of a description: accents and case removed, a number and its % joined."""
    text = F.upper(strip_accents(F.col(c)))
    text = F.regexp_replace(text, r"(\d)\s+%", "$1%")
    return F.array_distinct(F.filter(F.split(text, r"[^A-Z0-9.%]+"), lambda w: w != ""))


def description_rule_matcher(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Proposes the intended rule for withholding accounts whose description matches none exactly.

    Exemplars are the rule descriptions and the account descriptions that
    match a rule exactly (the training labels).  A description equal to an
    exemplar once accents, case and white space are folded gets that rule
    with confidence 1; otherwise the exemplar sharing the most words
    (Jaccard similarity of word sets) wins, candidates being only exemplars
    that share a word - never all pairs.
    """
    rules = tables.rules.select("description")
    labelled = tables.accounts.join(bounded_broadcast(rules, small=tables.small("withholding_rules")), "description", "left_semi")
    exemplars = (
        rules.select(F.col("description").alias("rule"), F.col("description").alias("text"))
        .unionByName(labelled.select(F.col("description").alias("rule"), F.col("description").alias("text")))
        .distinct()
        .select("rule", fold_text("text").alias("_fold"), _words("text").alias("_ew"))
    )
    targets = flt.filter_account_prefix(tables.accounts, cfg.account_prefix).join(
        bounded_broadcast(rules, small=tables.small("withholding_rules")), "description", "left_anti"
    )
    key = ["account", "chart_id", "description"]
    keys = targets.select(*key).distinct().select(
        *key, fold_text("description").alias("_fold"), _words("description").alias("_tw")
    )
    exact = keys.join(exemplars.select("_fold", "rule"), "_fold", "inner").select(*key, "rule", F.lit(1.0).alias("confidence"))
    shared = keys.select(*key, "_tw", F.explode("_tw").alias("_w")).join(
        exemplars.select("rule", "_ew", F.explode("_ew").alias("_w")), "_w", "inner"
    ).select(*key, "rule", "_tw", "_ew").distinct()
    jaccard = F.size(F.array_intersect("_tw", "_ew")) / F.size(F.array_union("_tw", "_ew"))
    fuzzy = shared.select(*key, "rule", jaccard.cast("double").alias("confidence"))
    # Best candidate per description: highest confidence, then the smallest rule text.
    best = exact.unionByName(fuzzy).groupBy(*key).agg(
        F.min_by(F.struct("rule", "confidence"), F.struct((-F.col("confidence")).alias("c"), F.col("rule"))).alias("_b")
    )
    out = join_null_safe(targets.select(*key), best, key)
    return out.select(
        *key,
        F.when(F.col("description").isNotNull(), F.col("_b.rule")).alias("predicted_rule"),
        F.when(F.col("description").isNotNull(), F.coalesce(F.col("_b.confidence"), F.lit(0.0))).otherwise(0.0).alias("confidence"),
    )


def withholding_forecast(summary: DataFrame) -> DataFrame:
    """Liability per company and account group for the month after the ledger's last one, from a damped trend.

    All months count, from a group's first to the ledger's last; a month without a
    row is a balance of zero.  The least-squares slope is weighted by
    ``(n - 1) / (n + 3)``, so a short history leans on its mean and a long one on
    its trend.  The sums come from one map-side-combined aggregation.
    """
    key = ["filer_tax_id", "company_id", "account_group"]
    s = summary.withColumn("_t", X.month_index("period"))
    last = s.agg(F.max("_t").alias("_last"))
    t, y = F.col("_t").cast("double"), F.col("balance").cast("double")
    s = s.withColumn("_last", last.scalar())
    fit = s.groupBy(*key, "_last").agg(
        F.min("_t").alias("_first"), F.sum(y).alias("sy"), F.sum(t * y).alias("sty"),
        F.coalesce(F.max(F.when(F.col("_t") == F.col("_last"), F.col("balance"))), F.lit(0)).alias("last_balance"),
    )
    n = (F.col("_last") - F.col("_first") + 1).cast("double")
    middle = (F.col("_last") + F.col("_first")) / 2.0
    spread = n * (n * n - 1) / 12.0
    slope = F.when(n > 1, (F.col("sty") - middle * F.col("sy")) / spread).otherwise(0.0)
    forecast = F.col("sy") / n + (n - 1) / (n + 3) * slope * (F.col("_last") + 1 - middle)
    return fit.select(
        *key,
        X.period_of_month_index("_last").alias("last_period"),
        X.period_of_month_index(F.col("_last") + 1).alias("next_period"),
        n.cast("long").alias("history_months"),
        "last_balance",
        forecast.alias("forecast"),
        F.bround(forecast, -3).cast("long").alias("forecast_rounded"),
    )


def _robust_z(name: str) -> F.Column:
    """Distance from the median in standard deviations, as the median absolute deviation estimates them.

    That is zero where over half of the values are equal; the mean absolute deviation then takes its place.
    """
    away = F.abs(F.col(name) - F.col(f"{name}_med"))
    median, mean = F.col(f"{name}_mad"), F.col(f"{name}_mean_ad")
    return F.when(median > 0, away / (1.4826 * median)).when(mean > 0, away / (1.2533 * mean)).otherwise(F.lit(0.0))


def posting_anomaly_scores(tables: LedgerTables, accuracy: int = 1000) -> DataFrame:
    """Scores each posting by how unusual its amount, counterparty and load timing are for its company and account.

    ``amount_z`` and ``timing_z`` are robust z-scores (median and median
    absolute deviation per company and account, from mergeable quantile
    summaries); ``party_rarity`` is one minus the counterparty's share of
    the group's postings.  ``score`` combines the three.
    """
    key = ["company_id", "account"]
    mv = distinct_postings(tables.movements.select("posting_id", "company_id", "account", "party_id", "amount", "posted_at", "loaded_at"))
    mv = mv.withColumns(
        {
            "_amount": F.col("amount").cast("double"),
            "_lag": (F.unix_seconds("loaded_at") - F.unix_seconds("posted_at")) / 86400.0,
        }
    )
    centers = mv.groupBy(*key).agg(
        F.percentile_approx("_amount", 0.5, accuracy).alias("_amount_med"),
        F.percentile_approx("_lag", 0.5, accuracy).alias("_lag_med"),
        F.count(F.lit(1)).alias("_group_postings"),
    )
    mv = join_null_safe(mv, centers, key)
    away = {name: F.abs(F.col(name) - F.col(f"{name}_med")) for name in ("_amount", "_lag")}
    spreads = mv.groupBy(*key).agg(
        *(F.percentile_approx(distance, 0.5, accuracy).alias(f"{name}_mad") for name, distance in away.items()),
        *(F.avg(distance).alias(f"{name}_mean_ad") for name, distance in away.items()),
    )
    party_counts = mv.groupBy(*key, "party_id").agg(F.count(F.lit(1)).alias("_party_postings"))
    scored = join_null_safe(join_null_safe(mv, spreads, key), party_counts, [*key, "party_id"])
    rarity = 1 - F.col("_party_postings") / F.col("_group_postings")
    out = scored.select(
        "posting_id", "company_id", "account", "party_id", "amount",
        F.coalesce(_robust_z("_amount"), F.lit(0.0)).alias("amount_z"),
        F.coalesce(rarity, F.lit(0.0)).cast("double").alias("party_rarity"),
        F.coalesce(_robust_z("_lag"), F.lit(0.0)).alias("timing_z"),
    )
    return out.withColumn(
        "score", F.sqrt(F.col("amount_z") ** 2 + F.col("timing_z") ** 2) * (1 + F.col("party_rarity"))
    )
