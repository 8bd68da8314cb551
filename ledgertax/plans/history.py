"""Every state the withholding detail has had, so that it can be read as of any monthly close.

Computing the report anew for every close would repeat almost all of the work, since a
close changes little.  Instead, each posting and each balance extraction counts from the
first close that saw it.  Sums then move by signed changes: a balance key that changes
leaves its group with the old figures and joins one with the new, and each state of a group
lasts until its next change.  The ledger is read once, however many closes there are, and no
window holds more than a row for each close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..schemas import BALANCE_KEY, DETAIL, DETAIL_GROUP_KEY
from ..sources.tables import LedgerTables
from .detail import scoped_balances, scoped_postings, with_master_data, withholding_from_groups

DAY = 86_400_000_000


def _first_close(seen_at: str, grace_days: int) -> Column:
    """Month index of the first close after ``seen_at``, but not before the close of the row's own period."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.unix_micros(seen_at) - grace_days * DAY) / DAY).cast("int"))
    return F.greatest(F.year(day) * 12 + F.month(day) - 1, X.month_index("period"))


def _states(changes: DataFrame, key: list[str], sums: list[str]) -> DataFrame:
    """Running ``sums`` of signed changes per ``key``, each from ``since`` to before ``until`` (NULL: to the end)."""
    by_close = changes.groupBy(*key, "since").agg(*[F.sum(c).alias(c) for c in sums])
    closes = Window.partitionBy(*key).orderBy("since")
    return by_close.withColumns({"until": F.lead("since").over(closes), **{c: F.sum(c).over(closes) for c in sums}})


def _changes(states: DataFrame, sums: list[str]) -> DataFrame:
    """Each state as an addition where it begins and a removal where it ends."""
    ends = F.filter(F.array(F.struct(F.col("since"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("since"), F.lit(-1).alias("sign"))), lambda e: e.since.isNotNull())
    rows = states.withColumn("_end", F.explode(ends)).drop("since", "until")
    return rows.withColumns({"since": F.col("_end.since"), **{c: F.col("_end.sign") * F.col(c) for c in sums}}).drop("_end")


def _key_states(tables: LedgerTables, cfg: ReportConfig, last: int, grace_days: int) -> DataFrame:
    """Movement, opening and stored closing of every balance key with postings, while they stood."""
    postings = scoped_postings(tables, cfg, also=("loaded_at",)).withColumn("since", _first_close("loaded_at", grace_days))
    moved = postings.groupBy(*BALANCE_KEY, "since").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("movement"), F.count("amount").alias("amounts"), F.count("*").alias("postings"))
    balances = scoped_balances(tables, cfg).withColumn("since", _first_close("extracted_at", grace_days))
    stood = balances.groupBy(*BALANCE_KEY, "since").agg(F.max_by(F.struct("opening", "closing"), "extracted_at").alias("balance"))
    both = moved.unionByName(stood, allowMissingColumns=True).where(F.col("since") <= last)
    sums = ["movement", "amounts", "postings"]
    both = both.groupBy(*BALANCE_KEY, "since").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.first("balance", ignorenulls=True).alias("balance"))
    closes = Window.partitionBy(*BALANCE_KEY).orderBy("since")
    states = both.withColumns({
        "until": F.lead("since").over(closes), "balance": F.last("balance", ignorenulls=True).over(closes), **{c: F.sum(c).over(closes) for c in sums},
    })
    return states.where("postings > 0").withColumns({"opening": F.col("balance.opening"), "stored_closing": F.col("balance.closing")}).drop("balance", "postings")


def detail_history(tables: LedgerTables, last_close: int = 202604, grace_days: int = 10, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The all-filer detail's rows with the closes at which they stood, ``copies`` times, from ``valid_from`` to before ``valid_to``.

    A month closes ``grace_days`` after its end and shows the periods closed by then, from
    postings loaded and balances extracted before that instant.
    """
    cfg = cfg.for_all_filers()
    last = last_close // 100 * 12 + last_close % 100 - 1
    keys = with_master_data(_key_states(tables, cfg, last, grace_days), tables, cfg).withColumn("keys", F.lit(1))
    sums = ["movement", "amounts", "keys"]
    group = ["filer_tax_id", *DETAIL_GROUP_KEY]
    groups = _states(_changes(keys.select(*group, "since", "until", *sums), sums), group, sums).where("keys > 0")
    groups = groups.withColumn("movement", F.when(F.col("amounts") > 0, F.col("movement")))

    rows = withholding_from_groups(groups, tables.rules, cfg, tables.small("withholding_rules"), leading=("filer_tax_id", "since", "until"))
    columns = ["filer_tax_id", *DETAIL.fieldNames()]
    changes = _changes(rows.withColumn("copies", F.lit(1)), ["copies"])
    # What ends and begins again at the same close has not changed.
    real = changes.groupBy(*columns, "since").agg(F.sum("copies").alias("copies")).where("copies != 0")
    states = _states(real, columns, ["copies"]).where("copies > 0")
    close = lambda month: X.period_close(X.period_of_month_index(month), grace_days)
    return states.select(*columns, F.col("copies").cast("long"), close("since").alias("valid_from"), close("until").alias("valid_to"))


def detail_as_of(history: DataFrame, close: Column) -> DataFrame:
    """The detail as it stood at a monthly close."""
    there = history.where((F.col("valid_from") <= close) & (F.col("valid_to").isNull() | (F.col("valid_to") > close)))
    return there.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("_copy", "copies", "valid_from", "valid_to")
