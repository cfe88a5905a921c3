"""Ranked reports over the fact view, as exported for analysts.

Halves round away from zero here (the SQL convention). Rankings by company keep a
top-k (distributed ``TakeOrderedAndProject``) and rank only the survivors; rankings
by country, industry, year or month number a bounded set of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import exact_total, rounded_mean, split_change, split_mean, split_share, split_sum, split_total
from eventmart.operators.shapes import (
    desc_then_keys,
    previous_value,
    ranked_top_k,
    share_of_total,
    trailing_frame,
    with_position,
)
from eventmart.operators.views import WITH_FACT, sql_exact, sql_round_half_away


def company_ranking_report(fact: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` company, country and industry groups with the most people laid off, ranked."""
    grouped = fact.groupBy("company", "country", "industry").agg(
        exact_total("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
        F.min("date").alias("first_layoff"),
        F.max("date").alias("last_layoff"),
    )
    order = desc_then_keys("total_laid_off", ["company", "country", "industry"])
    return ranked_top_k(grouped, order, k)


def country_ranking_report(fact: DataFrame) -> DataFrame:
    """Every country: total, events, distinct companies, share of the global total, rank."""
    grouped = fact.groupBy("country").agg(
        *split_sum("total_laid_off", "total"),
        F.count(F.lit(1)).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
    ).select(
        "country", split_total("total").alias("total_laid_off"),
        "layoff_events", "companies",
        split_share("total").alias("pct_of_global"),
    )
    return with_position(grouped, desc_then_keys("total_laid_off", ["country"]))


def industry_ranking_report(fact: DataFrame) -> DataFrame:
    """Every industry: total, events, distinct companies, rounded averages, rank."""
    grouped = fact.groupBy("industry").agg(
        exact_total("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
        rounded_mean("percentage_laid_off", 4).alias("avg_pct_laid_off"),
    )
    return with_position(grouped, desc_then_keys("total_laid_off", ["industry"]))


def yearly_change_report(fact: DataFrame) -> DataFrame:
    """Per year present: totals, events, companies and change from the previous year present."""
    yearly = fact.groupBy("year").agg(
        *split_sum("total_laid_off", "total"),
        F.count(F.lit(1)).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
    )
    change, pct_change = split_change("total", "year")
    return yearly.select(
        "year", split_total("total").alias("total_laid_off"),
        "layoff_events", "companies",
        change.alias("yoy_change"), pct_change.alias("yoy_pct_change"),
    )


def rolling_trend_report(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Per month present, with its year: total and rounded rolling mean of the last months present."""
    monthly = fact.groupBy("year_month", "year").agg(
        *split_sum("total_laid_off", "total")
    )
    return monthly.select(
        "year_month", "year", split_total("total").alias("total_laid_off"),
        split_mean("total", trailing_frame("year_month", periods)).alias("rolling_3m"),
    )


# Equivalent SQL (DuckDB dialect) for each report over ``layoff_reports``.
COMPANY_RANKING_REPORT_SQL = f"""{WITH_FACT}, grouped AS (
  SELECT company, country, industry, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
         count(*) AS layoff_events,
         {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event,
         min(date) AS first_layoff, max(date) AS last_layoff
  FROM fact GROUP BY company, country, industry
)
SELECT *, CAST(row_number() OVER (ORDER BY total_laid_off DESC, company ASC NULLS FIRST,
       country ASC NULLS FIRST, industry ASC NULLS FIRST) AS INTEGER) AS rank
FROM grouped
ORDER BY total_laid_off DESC, company ASC NULLS FIRST, country ASC NULLS FIRST,
         industry ASC NULLS FIRST
LIMIT 30"""

COUNTRY_RANKING_REPORT_SQL = f"""{WITH_FACT}
SELECT country, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
       count(DISTINCT company) AS companies,
       {sql_round_half_away('100 * sum(' + sql_exact('total_laid_off') + ') / nullif(sum(sum(' + sql_exact('total_laid_off') + ')) OVER (), 0)', 2)}
         AS pct_of_global,
       CAST(row_number() OVER (ORDER BY CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) DESC, country ASC NULLS FIRST)
         AS INTEGER) AS rank
FROM fact GROUP BY country"""

INDUSTRY_RANKING_REPORT_SQL = f"""{WITH_FACT}
SELECT industry, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
       count(DISTINCT company) AS companies,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event,
       {sql_round_half_away('avg(' + sql_exact('percentage_laid_off') + ')', 4)} AS avg_pct_laid_off,
       CAST(row_number() OVER (ORDER BY CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) DESC, industry ASC NULLS FIRST)
         AS INTEGER) AS rank
FROM fact GROUP BY industry"""

YEARLY_CHANGE_REPORT_SQL = f"""{WITH_FACT}, yearly AS (
  SELECT year, sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS total_laid_off,
         count(*) AS layoff_events, count(DISTINCT company) AS companies
  FROM fact GROUP BY year
), lagged AS (
  SELECT *, lag(total_laid_off) OVER (ORDER BY year) AS prev FROM yearly
)
SELECT year, CAST(total_laid_off AS DOUBLE) AS total_laid_off, layoff_events, companies,
       CAST(total_laid_off - prev AS DOUBLE) AS yoy_change,
       {sql_round_half_away('100 * (total_laid_off - prev) / nullif(prev, 0)', 2)} AS yoy_pct_change
FROM lagged"""

ROLLING_TREND_REPORT_SQL = f"""{WITH_FACT}, monthly AS (
  SELECT year_month, year, sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS total_laid_off
  FROM fact GROUP BY year_month, year
)
SELECT year_month, year, CAST(total_laid_off AS DOUBLE) AS total_laid_off,
       {sql_round_half_away('avg(total_laid_off) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 0)}
         AS rolling_3m
FROM monthly"""
