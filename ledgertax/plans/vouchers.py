"""Vouchers that lack a line such vouchers usually have."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables


def usual_counter_postings(patterns: DataFrame, vouchers: int, support_one_in: int, confidence_percent: int) -> DataFrame:
    """Rules ``because -> missing_account``: of the vouchers with these accounts, almost all have that one too.

    ``patterns`` has a row per voucher with its distinct ``accounts``.  Both limits are
    compared as whole numbers, since a rule may lie exactly on them.
    """
    least = -(-vouchers // support_one_in)
    # Half a voucher below the limit, so that rounding can't move it past a whole one.
    model = FPGrowth(itemsCol="accounts", minSupport=max(least - 0.5, 0.5) / vouchers, minConfidence=1.0).fit(patterns)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("support"), F.explode("items").alias("missing_account"))
    rules = rules.withColumn("because", F.array_remove("items", F.col("missing_account")))
    rules = rules.join(sets.select(F.col("items").alias("because"), "freq"), "because")
    return rules.where(F.col("support") * 100 >= F.col("freq") * confidence_percent).select("because", "missing_account", (F.col("support") / F.col("freq")).alias("confidence"))


def missing_counter_postings(tables: LedgerTables, support_one_in: int = 1000, confidence_percent: int = 95) -> DataFrame:
    """Accounts that a voucher doesn't hold although at least ``confidence_percent`` of those like it do.

    Frequent sets of accounts give the rules.  Vouchers repeat the same few sets of
    accounts, so the rules are applied to each distinct set once, and only then to its
    vouchers.  A rule meets a set through one of its accounts.
    """
    by_voucher = tables.journal_lines.groupBy("voucher_id").agg(F.array_sort(F.collect_set("account")).alias("accounts")).checkpoint()
    vouchers = by_voucher.count()
    if not vouchers:
        return by_voucher.selectExpr("voucher_id", "'' AS missing_account", "0D AS confidence", "accounts AS because")
    rules = usual_counter_postings(by_voucher.select("accounts"), vouchers, support_one_in, confidence_percent)
    rules = bounded_broadcast(rules.withColumn("account", F.col("because")[0]))
    patterns = by_voucher.select("accounts").distinct().withColumn("account", F.explode("accounts"))
    apply = (F.size(F.array_except("because", "accounts")) == 0) & ~F.array_contains("accounts", F.col("missing_account"))
    best = F.min(F.struct((-F.col("confidence")).alias("down"), F.size("because").alias("size"), "because")).alias("best")
    found = patterns.join(rules, "account").where(apply).groupBy("accounts", "missing_account").agg(best)
    return by_voucher.join(found, "accounts").select("voucher_id", "missing_account", (-F.col("best.down")).alias("confidence"), "best.because")
