"""The few result shapes every report repeats, written once.

* grouped summaries (sum, count, mean, first and last date, distinct companies);
* top-k with a positional rank: sort and limit first (``TakeOrderedAndProject``,
  a distributed top-k), then number only the k survivors;
* shares of a total, rolling means and period-over-period change, each applied
  only *after* aggregating to a bounded grain (months, years, countries,
  industries), where an unpartitioned window touches a few hundred rows at most;
* joins with an aggregate by the same key, which stay balanced for frequent keys.

Ranking ties have no tie-break in the source reports, so group keys are appended
ascending with nulls first to make every ranking repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_then_keys(total: str, keys: Sequence[str]) -> list[Column]:
    """Order by ``total`` descending, then each key ascending with nulls first."""
    return [F.col(total).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; ``None`` or a negative ``k`` keeps every row."""
    if k is None or k < 0:
        return df.orderBy(*order)
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank",
                  dtype: str = "int") -> DataFrame:
    """Number rows 1..N in ``order``.

    Only call this on a result of bounded size (a top-k, or one row per country,
    industry, year or month): an unpartitioned window gathers its input in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int | None,
                 name: str = "rank", dtype: str = "int") -> DataFrame:
    """Top-k by ``order`` with its rank: limit first, then rank the k survivors."""
    return with_position(top_k(df, order, k), order, name, dtype)


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``df`` joined on ``keys`` with ``groups``, an aggregate by the same keys.

    Spark spreads the rows of a frequent key over several tasks only where both sides of a
    join are shuffled for it. An aggregate already lies by its keys and would be joined in
    place, with all rows of a key in one task; a further key, derived from them, has its few
    rows shuffled once more. Rows with a null key match nothing.
    """
    further = F.xxhash64(*keys).alias("__further")
    return df.select("*", further).join(groups.select("*", further), ["__further", *keys], how).drop("__further")


def share_of_total(value: str) -> Column:
    """Sum of ``value`` over every row of a bounded result, as a window expression."""
    return F.sum(value).over(Window.partitionBy())


def trailing_frame(order: str, periods: int = 3):
    """This row and up to ``periods - 1`` rows before it, by row, not by calendar."""
    return Window.orderBy(order).rowsBetween(-(periods - 1), Window.currentRow)


def previous_value(value: str, order: str) -> Column:
    """The value of the nearest earlier row present (missing periods are skipped)."""
    return F.lag(value).over(Window.orderBy(order))

