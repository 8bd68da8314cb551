"""Months in which a company's withholding liability moved to a lastingly different level."""

from __future__ import annotations

from collections.abc import Iterator
from math import lcm

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..schemas import columns

SERIES = ["company_id", "account_group"]
SHORTEST = 3
#: What a further segment costs, in units of the variance between neighbouring months.
SEGMENT_COST = 7
LEVELS = columns("company_id BIGINT, account_group STRING, period INT, old_level DOUBLE, new_level DOUBLE, months INT")


def segments(series: list[int], shortest: int = SHORTEST, segment_cost: int = SEGMENT_COST) -> list[int]:
    """Where the segments of the cheapest cutting begin.

    A cutting costs the squared deviations from each segment's mean, and for each segment
    ``segment_cost`` times half the mean squared step between neighbours.  Ties go to
    fewer segments, then to earlier beginnings.  The best cutting of every beginning of
    the series extends to the best of the whole.  All costs are whole numbers, in parts
    that every segment length divides, so equal ones compare equal.
    """
    n = len(series)
    parts = lcm(*range(1, n + 1), 2 * max(n - 1, 1))
    steps = sum((b - a) ** 2 for a, b in zip(series, series[1:]))
    fixed = segment_cost * steps * (parts // (2 * max(n - 1, 1)))
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best: list[tuple | None] = [(0, 0, [])] + [None] * n
    for end in range(shortest, n + 1):
        options = []
        for start in range(end - shortest + 1):
            if best[start]:
                cost, count, starts = best[start]
                total = sums[end] - sums[start]
                spread = parts * (squares[end] - squares[start]) - total * total * (parts // (end - start))
                options.append((cost + spread + fixed, count + 1, [*starts, start]))
        best[end] = min(options)
    return best[n][2] if best[n] else [0]


def _changes(first_month: int):
    def change(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for company, group, balances in zip(batch["company_id"], batch["account_group"], batch["balances"]):
                series = [int(b) for b in balances]
                starts = segments(series)
                ends = [*starts[1:], len(series)]
                levels = [sum(series[a:b]) / (b - a) for a, b in zip(starts, ends)]
                for i in range(1, len(starts)):
                    month = first_month + starts[i]
                    found.append((company, group, month // 12 * 100 + month % 12 + 1, levels[i - 1], levels[i], ends[i] - starts[i]))
            yield pd.DataFrame(found, columns=LEVELS.fieldNames())

    return change


def liability_level_changes(summary: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each lasting change of level of each company's monthly liability per account group, from the all-filer summary.

    A month without a row counts as 0.  One array of all months per series is all that is
    gathered, and it has the same length at any volume.
    """
    first, last = (p // 100 * 12 + p % 100 - 1 for p in (cfg.all_periods_from, cfg.all_periods_to))
    months = summary.groupBy(*SERIES, X.month_index("period").alias("month")).agg(F.sum("balance").alias("balance"))
    series = months.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("month", "balance"))).alias("by_month"))
    balances = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda month: F.coalesce(F.col("by_month")[month], F.lit(0)))
    return series.select(*SERIES, balances.alias("balances")).mapInPandas(_changes(first), LEVELS)
