"""The fact view over profile-A clean rows and the four summary views stacked on it.

``fact_view`` keeps dated, counted events and adds calendar columns; the summaries
group it by company, industry, country or month. ``register_views`` publishes all
five as temporary views so analysts can query them with SQL (see ``run_sql``).
Catalyst inlines the views, so a filter on a summary still reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import exact_total, rounded_mean, split_mean, split_share, split_sum, split_total
from eventmart.operators.clean import CLEAN_A_CTE
from eventmart.operators.shapes import share_of_total, trailing_frame
from eventmart.sources.readers import SCANNED_REPORTS_CTE

FACT_COLUMNS = (
    "company", "industry", "country", "stage", "date", "year", "month", "year_month",
    "quarter", "total_laid_off", "percentage_laid_off", "funds_raised_millions",
)


def fact_view(clean_a: DataFrame) -> DataFrame:
    """Dated, counted clean events with ``year``, ``month`` (1-12), ``year_month`` and ``quarter``.

    Accepts ``funds_raised`` in place of ``funds_raised_millions``; emits the latter. A table
    stored by year brings its own ``year``, so that year filters skip the other years' files.
    """
    year = F.col("year").cast("int") if "year" in clean_a.columns else F.year("date")
    funds = "funds_raised_millions" if "funds_raised_millions" in clean_a.columns else "funds_raised"
    return clean_a.where(
        F.col("total_laid_off").isNotNull() & F.col("date").isNotNull()
    ).select(
        "company", "industry", "country", "stage", "date",
        year.alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter("date").cast("string")).alias("quarter"),
        "total_laid_off", "percentage_laid_off",
        F.col(funds).alias("funds_raised_millions"),
    )


def company_summary_view(fact: DataFrame) -> DataFrame:
    """Per company, country and industry: events, total, averages, first and last dates."""
    return fact.groupBy("company", "country", "industry").agg(
        F.count(F.lit(1)).alias("layoff_events"),
        exact_total("total_laid_off").alias("total_laid_off"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
        F.min("date").alias("first_layoff_date"),
        F.max("date").alias("last_layoff_date"),
        rounded_mean("percentage_laid_off", 4).alias("avg_pct_laid_off"),
    )


def industry_summary_view(fact: DataFrame) -> DataFrame:
    """Per industry: events, distinct companies, total, rounded averages, first and last dates."""
    return fact.groupBy("industry").agg(
        F.count(F.lit(1)).alias("layoff_events"),
        F.count_distinct("company").alias("companies_affected"),
        exact_total("total_laid_off").alias("total_laid_off"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
        rounded_mean("percentage_laid_off", 4).alias("avg_pct_laid_off"),
        F.min("date").alias("first_layoff_date"),
        F.max("date").alias("last_layoff_date"),
    )


def country_summary_view(fact: DataFrame) -> DataFrame:
    """Per country: events, distinct companies, total and percent of the global total.

    The global total is a window over the per-country rows (one per country, a
    bounded set), not a second scan of the fact rows.
    """
    per_country = fact.groupBy("country").agg(
        F.count(F.lit(1)).alias("layoff_events"),
        F.count_distinct("company").alias("companies_affected"),
        *split_sum("total_laid_off", "total"),
    )
    return per_country.select(
        "country", "layoff_events", "companies_affected",
        split_total("total").alias("total_laid_off"), split_share("total").alias("pct_of_global"),
    )


def monthly_trend_view(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly totals with a rounded rolling mean over this and the previous months present."""
    monthly = fact.groupBy("year_month", "year", "month").agg(
        *split_sum("total_laid_off", "monthly")
    )
    return monthly.select(
        "year_month", "year", "month",
        split_total("monthly").alias("monthly_total"),
        split_mean("monthly", trailing_frame("year_month", periods)).alias("rolling_3m_avg"),
    )


VIEW_NAMES = {
    "v_layoffs_clean": fact_view,
    "v_company_summary": company_summary_view,
    "v_industry_summary": industry_summary_view,
    "v_country_summary": country_summary_view,
    "v_monthly_trend": monthly_trend_view,
}


def register_views(spark: SparkSession, clean_a: DataFrame) -> DataFrame:
    """Define or redefine the five named views over ``clean_a``; safe to repeat.

    Returns one row per view with its current row count, computed in one job by
    unioning the five counts.
    """
    fact = fact_view(clean_a)
    fact.createOrReplaceTempView("v_layoffs_clean")
    counts = [spark.table("v_layoffs_clean").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("v_layoffs_clean").alias("view"), "rows")]
    for name, build in list(VIEW_NAMES.items())[1:]:
        build(spark.table("v_layoffs_clean")).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("view"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Equivalent SQL (DuckDB dialect) for the views over ``layoff_reports``.
FACT_CTE = """fact AS (
  SELECT company, industry, country, stage, date,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         strftime(date, '%Y-%m') AS year_month, 'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
         total_laid_off, percentage_laid_off, funds_raised_millions
  FROM clean_a WHERE total_laid_off IS NOT NULL AND date IS NOT NULL
)"""

WITH_FACT = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE}, {FACT_CTE}"


def sql_round_half_away(expr: str, places: int) -> str:
    """DuckDB text rounding a double half away from zero on its decimal digits."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), {places}) AS DOUBLE)"


def sql_exact(col: str) -> str:
    """DuckDB text: the value as an exact decimal."""
    return f"CAST({col} AS DECIMAL(28, 8))"


FACT_VIEW_SQL = f"{WITH_FACT}\nSELECT * FROM fact"

COMPANY_SUMMARY_VIEW_SQL = f"""{WITH_FACT}
SELECT company, country, industry, count(*) AS layoff_events,
       CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event,
       min(date) AS first_layoff_date, max(date) AS last_layoff_date,
       {sql_round_half_away('avg(' + sql_exact('percentage_laid_off') + ')', 4)} AS avg_pct_laid_off
FROM fact GROUP BY company, country, industry"""

INDUSTRY_SUMMARY_VIEW_SQL = f"""{WITH_FACT}
SELECT industry, count(*) AS layoff_events, count(DISTINCT company) AS companies_affected,
       CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event,
       {sql_round_half_away('avg(' + sql_exact('percentage_laid_off') + ')', 4)} AS avg_pct_laid_off,
       min(date) AS first_layoff_date, max(date) AS last_layoff_date
FROM fact GROUP BY industry"""

COUNTRY_SUMMARY_VIEW_SQL = f"""{WITH_FACT}
SELECT country, count(*) AS layoff_events, count(DISTINCT company) AS companies_affected,
       CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       {sql_round_half_away('100 * sum(' + sql_exact('total_laid_off') + ') / nullif(sum(sum(' + sql_exact('total_laid_off') + ')) OVER (), 0)', 2)}
         AS pct_of_global
FROM fact GROUP BY country"""

MONTHLY_TREND_VIEW_SQL = f"""{WITH_FACT}, monthly AS (
  SELECT year_month, year, month, sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS monthly_total
  FROM fact GROUP BY year_month, year, month
)
SELECT year_month, year, month, CAST(monthly_total AS DOUBLE) AS monthly_total,
       {sql_round_half_away('avg(monthly_total) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 0)}
         AS rolling_3m_avg
FROM monthly"""

REGISTER_VIEWS_SQL = f"""{WITH_FACT},
company_summary AS (SELECT DISTINCT company, country, industry FROM fact),
industry_summary AS (SELECT DISTINCT industry FROM fact),
country_summary AS (SELECT DISTINCT country FROM fact),
monthly_trend AS (SELECT DISTINCT year_month FROM fact)
SELECT 'v_layoffs_clean' AS view, count(*) AS rows FROM fact
UNION ALL SELECT 'v_company_summary', count(*) FROM company_summary
UNION ALL SELECT 'v_industry_summary', count(*) FROM industry_summary
UNION ALL SELECT 'v_country_summary', count(*) FROM country_summary
UNION ALL SELECT 'v_monthly_trend', count(*) FROM monthly_trend"""
