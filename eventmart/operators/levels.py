"""Months in which an industry's layoffs moved to a lastingly higher or lower level."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.sources.workspace import checkpointed

#: Months that a level lasts at least.
LEAST_MONTHS = 3

#: What a further period costs, in mean changes from one month to the next.
PERIOD_COST = 4


def level_starts(series: list[int], least: int = LEAST_MONTHS, cost: int = PERIOD_COST) -> list[int]:
    """Where the periods of a series start when it is cut at the least cost.

    Each value costs its distance from the median of its period, and each period ``cost`` times the
    mean absolute change between neighbours. Ties go to fewer periods, then to the earlier start where
    starts first differ. A series of fewer than ``least`` values is one period. All costs are
    multiplied by the number of changes, which makes them whole numbers and comparisons exact.
    """
    n = len(series)
    if n < 2 * least:
        return [0]
    period = cost * sum(abs(b - a) for a, b in zip(series, series[1:]))
    best: list[tuple[int, int, int] | None] = [None] * n + [(0, 0, n)]  # cost, periods and next start from here on
    for start in range(n - least, -1, -1):
        values: list[int] = []
        distance, options = 0, []
        for end in range(start + 1, n + 1):
            value = series[end - 1]
            if values:
                low, high = values[(len(values) - 1) // 2], values[len(values) // 2]
                distance += max(low - value, value - high, 0)
            insort(values, value)
            if end - start >= least and best[end]:
                options.append((best[end][0] + distance * (n - 1) + period, best[end][1] + 1, end))
        best[start] = min(options)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def turning_points(clean_b: DataFrame) -> DataFrame:
    """Periods of a steady level of people laid off for each industry, with their median month.

    Series cover every month that has events of any industry, with 0 where an industry has none. Spark
    adds up the months; each industry's series, no longer than the calendar, is then cut in one task.
    """
    monthly = checkpointed(clean_b.groupBy("industry", "year_month").agg(
        F.sum(F.col("total_laid_off").cast("decimal(20,0)")).alias("total")))
    months = sorted(r["year_month"] for r in monthly.select("year_month").distinct().collect())

    def periods(group: pd.DataFrame) -> pd.DataFrame:
        totals = dict(zip(group["year_month"], group["total"]))
        series = [int(totals.get(month, 0)) for month in months]
        starts = level_starts(series)
        rows = []
        for start, end in zip(starts, [*starts[1:], len(series)]):
            values = sorted(series[start:end])
            median = (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2
            rows.append((group["industry"].iloc[0], months[start], months[end - 1], median))
        return pd.DataFrame(rows, columns=["industry", "first_month", "last_month", "median_laid_off"])

    return monthly.groupBy("industry").applyInPandas(
        periods, "industry string, first_month string, last_month string, median_laid_off double")
