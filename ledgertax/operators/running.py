"""Running sums and last known values over groups of any size.

A window puts each group into one task.  Here the sorted rows are cut into ranges, the
window runs within each range, and what the earlier ranges of the same group hand over is
added.  Sorted ranges share at most one group with the next, so no more is handed over
than there are ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running(df: DataFrame, group: list[str], order: list[str], sums: dict[str, str] | None = None, lasts: dict[str, str] | None = None) -> DataFrame:
    """Adds running columns per ``group`` in ascending ``order``, which must be total (NULLs first).

    ``sums`` maps new columns to those whose values before the row are added up (0 if
    none); ``lasts`` maps new columns to those whose last value that isn't NULL, up to and
    including the row, is taken.
    """
    sums, lasts = sums or {}, lasts or {}
    rows = df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    here = Window.partitionBy(*group, "_range").orderBy(*order)
    before, so_far = here.rowsBetween(Window.unboundedPreceding, -1), here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct(*order)
    ranges = rows.groupBy(*group, "_range").agg(
        *[F.sum(c).alias(f"_{new}") for new, c in sums.items()], *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{new}") for new, c in lasts.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ranges.select(
        *[F.col(c).alias(f"_of_{c}") for c in (*group, "_range")],
        F.count("*").over(earlier).alias("_earlier"),
        *[F.sum(f"_{new}").over(earlier).alias(f"_{new}") for new in sums],
        *[F.last(f"_{new}", ignorenulls=True).over(earlier).alias(f"_{new}") for new in lasts],
    ).where("_earlier > 0")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*group, "_range")]
    out = rows.withColumns({
        **{new: F.sum(c).over(before) for new, c in sums.items()},
        **{new: F.last(c, ignorenulls=True).over(so_far) for new, c in lasts.items()},
    }).join(F.broadcast(handed), same, "left")
    return out.select(
        *df.columns,
        *[(F.coalesce(new, F.lit(0)) + F.coalesce(f"_{new}", F.lit(0))).alias(new) for new in sums],
        *[F.coalesce(new, f"_{new}").alias(new) for new in lasts],
    )
