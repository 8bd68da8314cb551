"""Which payment settled which withholding credit, posting by posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators.running import with_running
from ..sources.tables import LedgerTables
from .corrections import withholding_postings

ACCOUNT = ["company_id", "chart_id", "account"]


def credit_settlements(tables: LedgerTables, last_period: int = 202512, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pairs of a credit and a debit with the part of the credit that the debit settled, the oldest first.

    Laid end to end, an account's credits cover a line, and so do its debits.  Where a
    credit and a debit lie above one another, the one settles the other.  Such a piece
    begins where one of them does, so going along both lines' beginnings, with the last
    credit and the last debit in hand, meets every piece once.  Both steps are running
    figures over sorted ranges, so an account of any size is shared by many tasks.
    """
    order = ["period", "posted_at", "posting_id"]
    mv = withholding_postings(tables, cfg, *ACCOUNT, *order[:2], "amount").where((F.col("period") <= last_period) & (F.col("amount") != 0))
    mv = mv.withColumns({"is_debit": F.col("amount") > 0, "size": F.abs("amount").cast(X.MONEY_SUM)})
    laid = with_running(mv, [*ACCOUNT, "is_debit"], order, sums={"begins": "size"})
    piece = F.struct("posting_id", "period", (F.col("begins") + F.col("size")).alias("ends"))
    laid = laid.select(*ACCOUNT, "begins", "posting_id", F.when(~F.col("is_debit"), piece).alias("own_credit"), F.when(F.col("is_debit"), piece).alias("own_debit"))
    met = with_running(laid, ACCOUNT, ["begins", "posting_id"], lasts={"credit": "own_credit", "debit": "own_debit"})
    settled = (F.least("credit.ends", "debit.ends") - F.col("begins")).cast(X.MONEY_SUM)
    return met.where(F.col("credit").isNotNull() & F.col("debit").isNotNull()).select(
        *ACCOUNT, F.col("credit.posting_id").alias("credit_posting_id"), F.col("credit.period").alias("credit_period"),
        F.col("debit.posting_id").alias("debit_posting_id"), F.col("debit.period").alias("debit_period"), settled.alias("settled"),
    ).where("settled > 0")
