"""Size checks that decide when a join side may be broadcast.

A broadcast side is shipped whole to every executor, so it must have a
proven bound.  ``bounded_broadcast`` proves it by counting at most
``max_rows + 1`` rows (a bounded scan, not a full count); beyond the bound
the side is left to the planner, which shuffles it (sort-merge join, with
adaptive execution splitting skewed partitions).

Join sides derived from the large fact tables (per-key aggregates, stratum
sizes) are not checked this way, since counting them would compute them
twice; adaptive execution measures them after their shuffle and switches to
a broadcast join only below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may hold and still be broadcast.  Dimension rows here are
# narrow (a few short strings), so this keeps a broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# Narrow rows that one task handles in well under a second.
ROWS_PER_PARTITION = 25_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (bounded scan, remembered per DataFrame)."""
    memo = df.__dict__.setdefault("_row_bound_checks", {})
    if max_rows not in memo:
        memo[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return memo[max_rows]


_proven: dict[tuple, bool] = {}


def source_fits(key: tuple, df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """``fits`` remembered for one source version (for files: path, size and modification time).

    Anything derived from the source by filters, projections or semi-joins
    has no more rows, so the proof carries over to it.
    """
    k = (*key, max_rows)
    if k not in _proven:
        _proven[k] = fits(df, max_rows)
    return _proven[k]


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """``broadcast(df)`` when its row count is proven below ``max_rows``, else ``df``.

    ``small`` passes a proof made on a source ``df`` derives from without
    adding rows; otherwise ``df`` itself is checked.
    """
    ok = small if small is not None else fits(df, max_rows)
    return F.broadcast(df) if ok else df


def gathered(df: DataFrame, rows: float) -> DataFrame:
    """``df``, fresh from a shuffle, in no more partitions than about so many narrow rows need.

    Every partition costs files in the next shuffle and checkpoint, even when it is empty.
    For steps that are repeated over small tables those files outweigh the data.
    """
    return df.coalesce(max(1, math.ceil(rows / ROWS_PER_PARTITION)))
