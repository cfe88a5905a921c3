"""The five headline questions, answered from profile-A clean rows (``clean_a``).

All five keep only rows with a head count. The first three also count undated
rows, unlike the fact view. Each is one partial/final hash aggregation followed by
a top-k or a window over a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import exact_total, rounded_mean, split_sum, split_total
from eventmart.operators.clean import CLEAN_A_CTE
from eventmart.operators.shapes import desc_then_keys, top_k, trailing_frame
from eventmart.sources.readers import SCANNED_REPORTS_CTE


def _counted(clean_a: DataFrame) -> DataFrame:
    return clean_a.where(F.col("total_laid_off").isNotNull())


def top_companies(clean_a: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` company-country pairs with the most people laid off.

    Groups on exact text (case kept, a null company is its own group), with event
    counts and the latest event date; ties go to company, then country, ascending.
    """
    grouped = _counted(clean_a).groupBy("company", "country").agg(
        exact_total("total_laid_off").alias("total_layoffs"),
        F.count(F.lit(1)).alias("total_events"),
        F.max("date").alias("most_recent_event"),
    )
    return top_k(grouped, desc_then_keys("total_layoffs", ["company", "country"]), k)


def _dimension_totals(clean_a: DataFrame, dim: str) -> DataFrame:
    return (
        _counted(clean_a)
        .where(F.col(dim) != F.lit("Unknown"))
        .groupBy(dim)
        .agg(
            exact_total("total_laid_off").alias("total_layoffs"),
            F.count(F.lit(1)).alias("total_events"),
            rounded_mean("total_laid_off", 0).alias("avg_layoffs_per_event"),
        )
    )


def top_countries(clean_a: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` countries with the most people laid off, excluding ``'Unknown'``."""
    return top_k(_dimension_totals(clean_a, "country"),
                 desc_then_keys("total_layoffs", ["country"]), k)


def industry_totals(clean_a: DataFrame) -> DataFrame:
    """Totals, events and rounded average per event for every industry but ``'Unknown'``."""
    return top_k(_dimension_totals(clean_a, "industry"),
                 desc_then_keys("total_layoffs", ["industry"]), None)


def yearly_totals(clean_a: DataFrame) -> DataFrame:
    """People laid off and events per calendar year (four-digit text), earliest first."""
    return (
        _counted(clean_a)
        .where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy").alias("year"))
        .agg(exact_total("total_laid_off").alias("total_layoffs"),
             F.count(F.lit(1)).alias("total_events"))
        .orderBy("year")
    )


def rolling_monthly_total(clean_a: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly people laid off with a rolling sum over this and the previous months present.

    Months without events are skipped rather than counted as zero, and the first
    rows use shorter frames.
    """
    monthly = (
        _counted(clean_a)
        .where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(*split_sum("total_laid_off", "monthly"))
    )
    return monthly.select(
        "month",
        split_total("monthly").alias("monthly_layoffs"),
        split_total("monthly", trailing_frame("month", periods)).alias("rolling_3_month_total"),
    ).orderBy("month")


# Equivalent SQL (DuckDB dialect) for each headline question over ``layoff_reports``.
_CLEAN_A = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE}"

TOP_COMPANIES_SQL = f"""{_CLEAN_A}
SELECT company, country, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_layoffs,
       count(*) AS total_events, max(date) AS most_recent_event
FROM clean_a WHERE total_laid_off IS NOT NULL
GROUP BY company, country
ORDER BY total_layoffs DESC, company ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 20"""

_DIMENSION_TOTALS_SQL = """
SELECT {dim}, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_layoffs, count(*) AS total_events,
       CAST(round(CAST(avg(CAST(total_laid_off AS DECIMAL(28, 8))) AS DECIMAL(38, 10)), 0) AS DOUBLE)
         AS avg_layoffs_per_event
FROM clean_a WHERE total_laid_off IS NOT NULL AND {dim} <> 'Unknown'
GROUP BY {dim}
ORDER BY total_layoffs DESC, {dim} ASC NULLS FIRST"""

TOP_COUNTRIES_SQL = _CLEAN_A + _DIMENSION_TOTALS_SQL.format(dim="country") + "\nLIMIT 20"
INDUSTRY_TOTALS_SQL = _CLEAN_A + _DIMENSION_TOTALS_SQL.format(dim="industry")

YEARLY_TOTALS_SQL = f"""{_CLEAN_A}
SELECT strftime(date, '%Y') AS year, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_layoffs,
       count(*) AS total_events
FROM clean_a WHERE total_laid_off IS NOT NULL AND date IS NOT NULL
GROUP BY 1 ORDER BY 1"""

ROLLING_MONTHLY_TOTAL_SQL = f"""{_CLEAN_A}, monthly AS (
  SELECT strftime(date, '%Y-%m') AS month, sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS monthly
  FROM clean_a WHERE total_laid_off IS NOT NULL AND date IS NOT NULL GROUP BY 1
)
SELECT month, CAST(monthly AS DOUBLE) AS monthly_layoffs,
       CAST(sum(monthly) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS rolling_3_month_total
FROM monthly ORDER BY month"""
