"""The tables behind the dashboard and analysis charts, and the sliced KPI cards.

Chart inputs are already small results (a top-20, one row per industry or country),
so these are projections, sorts and windows over bounded rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import exact_total, safe_div
from eventmart.operators.headline import INDUSTRY_TOTALS_SQL, TOP_COMPANIES_SQL
from eventmart.operators.marts import COUNTRY_MART_SQL, FACT_MART_SQL, INDUSTRY_MART_SQL
from eventmart.operators.measures import companies_expr, events_expr, total_expr
from eventmart.operators.shapes import desc_then_keys, top_k
from eventmart.operators.slicers import bounded_broadcast
from eventmart.sources.workspace import checkpointed


def company_bars(top_companies: DataFrame) -> DataFrame:
    """One bar per company of the top pairs; a company listed under several countries stacks."""
    return (
        top_companies.groupBy("company")
        .agg(exact_total("total_layoffs").alias("total_layoffs"))
        .orderBy(F.col("total_layoffs").asc(), F.col("company").asc_nulls_first())
    )


def top_industry_bars(industry_totals: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` industries with the most people laid off, with all their columns."""
    return top_k(industry_totals, desc_then_keys("total_layoffs", ["industry"]), k)


def top_country_bars(country_mart: DataFrame, k: int = 15) -> DataFrame:
    """Countries ranked 1 to ``k`` in the country mart."""
    return country_mart.where(F.col("rank") <= k).select(
        "country", "total_laid_off", "rank").orderBy("rank")


def top_country_shares(country_mart: DataFrame, k: int = 5) -> DataFrame:
    """Countries ranked 1 to ``k`` and each one's share of those ``k`` (a fraction)."""
    top = country_mart.where(F.col("rank") <= k)
    return top.select(
        "country", "total_laid_off",
        F.try_divide(F.col("total_laid_off").cast("double"),
                     F.sum("total_laid_off").over(Window.partitionBy())).alias("share"),
    )


def frequency_vs_severity(industry_mart: DataFrame) -> DataFrame:
    """Per industry: how often layoffs happen (events) against how large they are."""
    return industry_mart.select("industry", "layoff_events", "avg_per_event", "total_laid_off")


def sliced_kpi_cards(fact_mart: DataFrame, industries: Sequence[str] = ("AI", "Hardware"),
                     years: Sequence[int] = (2022, 2023)) -> DataFrame:
    """Distinct companies, events and average per event under industry and year slicers.

    An empty list clears that slicer. Over no rows the cards read 0, 0 and 0.
    """
    kept = fact_mart
    if industries:
        kept = kept.where(F.col("industry").isin(list(industries)))
    if years:
        kept = kept.where(F.col("year").isin(list(years)))
    return kept.agg(
        companies_expr().alias("total_companies"),
        events_expr().alias("total_events"),
        safe_div(total_expr(), events_expr()).alias("avg_layoffs_per_event"),
    )


def kpi_cards_batch(fact_mart: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved ``cards`` request: company, event and average cards under its slicers.

    A null industry clears the industry slicer and a null bound leaves that side of
    the year range open; a start after the end keeps nothing. No request is ever
    paired with company-level rows. The fact rows are reduced once (checkpointed) to
    (industry, company, year); from that come events and totals per (industry, year)
    and, for distinct companies, the set of years each company appears in, per
    industry and over all industries. Companies are then counted per distinct year
    set, a set far smaller than the companies themselves, and a request counts every
    year set holding a year in its range. Exact, and a missing company name counts
    as one company. Requests with nothing kept get a row of zeros.
    """
    reqs = bounded_broadcast(
        requests.where(F.col("kind") == "cards")
        .select("request_id", F.col("industry").alias("req_industry"), "year_start", "year_end"))
    base = checkpointed(fact_mart.groupBy("industry", "company", "year").agg(
        F.sum("total_laid_off").alias("total"), F.count(F.lit(1)).alias("events")))

    def year_wanted(year: Column) -> Column:
        return ((F.col("year_start").isNull() | (year >= F.col("year_start")))
                & (F.col("year_end").isNull() | (year <= F.col("year_end"))))

    def industry_wanted(industry: Column) -> Column:
        return F.col("req_industry").isNull() | (industry == F.col("req_industry"))

    per_year = base.groupBy("industry", "year").agg(
        F.sum("total").alias("total"), F.sum("events").alias("events"))
    sums = (per_year.join(reqs, industry_wanted(per_year["industry"]) & year_wanted(per_year["year"]))
            .groupBy("request_id")
            .agg(F.sum("events").alias("total_events"), F.sum("total").alias("total")))

    def companies_by_year_set(keys: list[str]) -> DataFrame:
        years = base.groupBy(*keys, "company").agg(F.array_sort(F.collect_set("year")).alias("years"))
        return years.groupBy(*keys, "years").agg(F.count(F.lit(1)).alias("companies"))

    in_one = companies_by_year_set(["industry"])
    named = reqs.where(F.col("req_industry").isNotNull())
    one_industry = in_one.join(
        named, (in_one["industry"] == named["req_industry"]) & F.exists("years", year_wanted))
    any_industry = companies_by_year_set([]).join(
        reqs.where(F.col("req_industry").isNull()), F.exists("years", year_wanted))
    companies = one_industry.select("request_id", "companies").unionByName(
        any_industry.select("request_id", "companies")).groupBy("request_id").agg(
        F.sum("companies").alias("total_companies"))

    return (reqs.select("request_id")
            .join(companies, on="request_id", how="left")
            .join(sums, on="request_id", how="left")
            .select(
                "request_id",
                F.coalesce("total_companies", F.lit(0)).cast("bigint").alias("total_companies"),
                F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
                safe_div(F.col("total"), F.col("total_events")).alias("avg_layoffs_per_event"),
            ))


# Equivalent SQL (DuckDB dialect) for the chart tables and cards over ``layoff_reports``
# (and ``slicer_requests`` for the card batch), built on the equivalent SQL of their inputs.
COMPANY_BARS_SQL = f"""WITH t AS ({TOP_COMPANIES_SQL})
SELECT company, CAST(sum(CAST(total_layoffs AS DECIMAL(28, 8))) AS DOUBLE) AS total_layoffs
FROM t GROUP BY company"""

TOP_INDUSTRY_BARS_SQL = f"""WITH t AS ({INDUSTRY_TOTALS_SQL})
SELECT * FROM t ORDER BY total_layoffs DESC, industry LIMIT 15"""

TOP_COUNTRY_BARS_SQL = f"""WITH t AS ({COUNTRY_MART_SQL})
SELECT country, total_laid_off, rank FROM t WHERE rank <= 15"""

TOP_COUNTRY_SHARES_SQL = f"""WITH t AS ({COUNTRY_MART_SQL})
SELECT country, total_laid_off,
       CAST(total_laid_off AS DOUBLE) / nullif(sum(total_laid_off) OVER (), 0) AS share
FROM t WHERE rank <= 5"""

FREQUENCY_VS_SEVERITY_SQL = f"""WITH t AS ({INDUSTRY_MART_SQL})
SELECT industry, layoff_events, avg_per_event, total_laid_off FROM t"""

_CARDS = """count(DISTINCT m.company)
         + coalesce(max(CASE WHEN m.year IS NOT NULL AND m.company IS NULL THEN 1 ELSE 0 END), 0)
           AS total_companies,
       count(m.year) AS total_events,
       CASE WHEN count(m.year) = 0 THEN 0.0
            ELSE CAST(sum(m.total_laid_off) AS DOUBLE) / count(m.year) END
         AS avg_layoffs_per_event"""

SLICED_KPI_CARDS_SQL = f"""WITH m AS ({FACT_MART_SQL})
SELECT {_CARDS}
FROM m WHERE industry IN ('AI', 'Hardware') AND year IN (2022, 2023)"""

KPI_CARDS_BATCH_SQL = f"""WITH m AS ({FACT_MART_SQL})
SELECT r.request_id, {_CARDS}
FROM slicer_requests r LEFT JOIN m
  ON (r.industry IS NULL OR m.industry = r.industry)
 AND (r.year_start IS NULL OR m.year >= r.year_start)
 AND (r.year_end IS NULL OR m.year <= r.year_end)
WHERE r.kind = 'cards'
GROUP BY r.request_id"""
