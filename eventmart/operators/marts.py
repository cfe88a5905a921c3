"""The six dashboard marts, built from profile-B clean rows (``clean_b``).

Halves round to even here (``round_half_even``), as the dashboard figures are
rounded; the ranked SQL reports round halves away from zero. Marts
are self-contained tables with no relationships between them. All but the fact mart can
also be built from partial totals, which are kept to bring stored marts up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import round_half_even, rounded_mean_even, split_again, split_mean_even, split_sum
from eventmart.operators.clean import CLEAN_B_CTE, CLEAN_UPLOADS_CTE
from eventmart.operators.shapes import (
    desc_then_keys,
    previous_value,
    ranked_top_k,
    share_of_total,
    trailing_frame,
    with_position,
)
from eventmart.sources.readers import SCANNED_REPORTS_CTE, SCANNED_UPLOADS_CTE
from eventmart.sources.workspace import checkpointed

FACT_MART_COLUMNS = (
    "company", "industry", "country", "stage", "date", "year", "month", "year_month",
    "total_laid_off", "percentage_laid_off", "funds_raised_millions",
)

# Output file name (without extension) of each mart, in export order.
MART_FILES = {
    "fact_mart": "pbi_fact_layoffs",
    "company_mart": "pbi_company_rankings",
    "country_mart": "pbi_country_summary",
    "industry_mart": "pbi_industry_summary",
    "yearly_mart": "pbi_yearly_trend",
    "rolling_mart": "pbi_rolling_trend",
}


#: The finest groups that any mart but the fact mart tells apart.
TOTAL_KEYS = ("company", "industry", "country", "year", "year_month")


def partial_totals(events: DataFrame) -> DataFrame:
    """Events reduced to one row for each group of ``TOTAL_KEYS``, from which all marts but the first follow.

    Totals of different events can be merged, see ``merged_totals``.
    """
    return events.groupBy(*TOTAL_KEYS).agg(
        F.sum("total_laid_off").alias("total_laid_off"), F.count(F.lit(1)).alias("layoff_events"),
        F.min("date").alias("first_layoff"), F.max("date").alias("last_layoff"),
        F.count("percentage_laid_off").alias("pct_events"), *split_sum("percentage_laid_off", "pct"))


def merged_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """The totals of two sets of events as those of all."""
    return totals.unionByName(more).groupBy(*TOTAL_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("total_laid_off", "layoff_events")],
        F.min("first_layoff").alias("first_layoff"), F.max("last_layoff").alias("last_layoff"),
        F.sum("pct_events").alias("pct_events"), *split_again("pct"))


def _events(df: DataFrame) -> Column:
    """Number of events of a group, from events or from partial totals."""
    return F.sum("layoff_events") if "layoff_events" in df.columns else F.count(F.lit(1))


def _mean_percentage(df: DataFrame) -> Column:
    """Mean percentage of a group to 4 places, halves to even, from events or from partial totals."""
    if "pct_events" not in df.columns:
        return rounded_mean_even("percentage_laid_off", 4)
    return split_mean_even("pct", F.sum("pct_events"), 4)


def fact_mart(clean_b: DataFrame) -> DataFrame:
    """Clean events with calendar columns, in dashboard column order (present columns only)."""
    return clean_b.select(*[c for c in FACT_MART_COLUMNS if c in clean_b.columns])


def _most_frequent(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``, the ``value`` with the most rows; ties go to the smallest in code-point order."""
    per_value = counts.groupBy(key, value).agg(F.sum("events").alias("n"))
    best = F.min_by(F.col(value), F.struct(-F.col("n"), F.col(value)))
    return per_value.groupBy(key).agg(best.alias(value))


def company_mart(clean_b: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` companies (exact text, null dropped) with totals, dates, usual industry and country.

    The clean rows are read once, into one row per (company, industry, country);
    that aggregate holds everything the mart needs and is checkpointed because two
    branches read it. Totals per company are ranked with a distributed top-k, and the
    usual industry and country are worked out only for the ``k`` survivors. Spark joins
    those by their size, so any ``k`` is safe.
    """
    named = clean_b.where(F.col("company").isNotNull())
    first, last = ("first_layoff", "last_layoff") if "first_layoff" in named.columns else ("date", "date")
    per_combo = checkpointed(named.groupBy("company", "industry", "country").agg(
        F.sum("total_laid_off").alias("total"),
        _events(named).alias("events"),
        F.min(first).alias("first"),
        F.max(last).alias("last"),
    ))
    totals = per_combo.groupBy("company").agg(
        F.sum("total").alias("total_laid_off"),
        F.sum("events").alias("layoff_events"),
        F.min("first").alias("first_layoff"),
        F.max("last").alias("last_layoff"),
    )
    top = ranked_top_k(totals, desc_then_keys("total_laid_off", ["company"]), k,
                       dtype="bigint")
    of_top = per_combo.join(top.select("company"), on="company", how="left_semi")
    usual = _most_frequent(of_top, "company", "industry").join(
        _most_frequent(of_top, "company", "country"), on="company")
    return top.join(usual, on="company", how="left").select(
        "company", "total_laid_off", "layoff_events", "first_layoff", "last_layoff",
        "industry", "country", "rank",
        round_half_even(F.col("total_laid_off") / F.col("layoff_events"), 0)
        .cast("bigint").alias("avg_per_event"),
    )


def sliced_company_rankings(clean_b: DataFrame, k: int = 30) -> DataFrame:
    """Top ``k`` companies of every industry, every year, every pair of both, and overall.

    A null ``industry`` or ``year`` stands for all of them. Rows are reduced to one per
    industry, year and company before the slices are formed, and with a small ``k`` Spark
    cuts each partition to its first ``k`` per slice before the ranking's shuffle.
    """
    summed = [F.sum("total_laid_off").alias("total_laid_off"), F.sum("layoff_events").alias("layoff_events")]
    totals = (clean_b.where(F.col("company").isNotNull())
              .withColumn("layoff_events", F.lit(1).cast("bigint"))
              .groupBy("industry", "year", "company").agg(*summed))
    company, industry, year = F.col("company"), F.col("industry"), F.col("year")
    slices = totals.groupingSets(
        [[company], [company, industry], [company, year], [company, industry, year]],
        company, industry, year).agg(*summed)
    order = Window.partitionBy("industry", "year").orderBy(F.desc("total_laid_off"), "company")
    return slices.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "industry", "year", F.col("rank").cast("bigint").alias("rank"), "company",
        "total_laid_off", "layoff_events",
        round_half_even(F.col("total_laid_off") / F.col("layoff_events"), 0)
        .cast("bigint").alias("avg_per_event"))


def country_mart(clean_b: DataFrame) -> DataFrame:
    """Every country: total, events, distinct companies, percent of global (2 places), rank."""
    grouped = clean_b.groupBy("country").agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        _events(clean_b).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
    ).withColumn(
        "pct_of_global",
        round_half_even(F.try_divide(F.col("total_laid_off"), share_of_total("total_laid_off"))
                        * 100, 2),
    )
    return with_position(grouped, desc_then_keys("total_laid_off", ["country"]), dtype="bigint")


def industry_mart(clean_b: DataFrame) -> DataFrame:
    """Every industry: total, events, distinct companies, average percent, average per event, rank."""
    grouped = clean_b.groupBy("industry").agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        _events(clean_b).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
        _mean_percentage(clean_b).alias("avg_pct_laid_off"),
    ).withColumn(
        "avg_per_event",
        round_half_even(F.col("total_laid_off") / F.col("layoff_events"), 0).cast("bigint"),
    )
    return with_position(grouped, desc_then_keys("total_laid_off", ["industry"]), dtype="bigint")


def yearly_mart(clean_b: DataFrame) -> DataFrame:
    """Per year present: totals, events, distinct companies and countries, change from prior year."""
    yearly = clean_b.groupBy("year").agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        _events(clean_b).alias("layoff_events"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("country").alias("countries"),
    )
    prev = previous_value("total_laid_off", "year")
    return yearly.withColumns({
        "yoy_change": (F.col("total_laid_off") - prev).cast("double"),
        "yoy_pct_change": round_half_even(
            (F.try_divide(F.col("total_laid_off").cast("double"), prev) - 1) * 100, 2),
    })


def rolling_mart(clean_b: DataFrame, periods: int = 3) -> DataFrame:
    """Per month present: total, rounded rolling mean, peak flag, first day of month, year.

    The flag compares rounded values, so several months can share the peak.
    """
    monthly = clean_b.groupBy("year_month").agg(F.sum("total_laid_off").alias("total_laid_off"))
    rolled = monthly.withColumn(
        "rolling_3m",
        round_half_even(F.avg("total_laid_off").over(trailing_frame("year_month", periods)), 0)
        .cast("bigint"),
    )
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    return rolled.select(
        "year_month", "total_laid_off", "rolling_3m",
        (F.col("rolling_3m") == F.max("rolling_3m").over(Window.partitionBy()))
        .alias("rolling_3m_peak"),
        month_start.alias("date"),
        F.year(month_start).alias("year"),
    )


def summary_marts(clean_b: DataFrame) -> dict[str, DataFrame]:
    """All marts but the fact mart, from clean rows or from their partial totals."""
    return {
        "company_mart": company_mart(clean_b),
        "country_mart": country_mart(clean_b),
        "industry_mart": industry_mart(clean_b),
        "yearly_mart": yearly_mart(clean_b),
        "rolling_mart": rolling_mart(clean_b),
    }


def build_marts(clean_b: DataFrame) -> dict[str, DataFrame]:
    """All six marts from one clean table, keyed by mart name in export order."""
    return {"fact_mart": fact_mart(clean_b), **summary_marts(clean_b)}


# Equivalent SQL (DuckDB dialect) for each mart over ``layoff_reports``.
WITH_CLEAN_B = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_B_CTE}"


def sql_round_half_even(expr: str, places: int) -> str:
    """DuckDB text: nearest integer to x * 10^d, ties to even, over 10^d."""
    if places == 0:
        return f"round_even({expr}, 0)"
    scale = 10 ** places
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


FACT_MART_SQL = f"{WITH_CLEAN_B}\nSELECT {', '.join(FACT_MART_COLUMNS)} FROM clean_b"

COMPANY_MART_SQL = f"""{WITH_CLEAN_B}, named AS (
  SELECT * FROM clean_b WHERE company IS NOT NULL
), totals AS (
  SELECT company, sum(total_laid_off) AS total_laid_off, count(*) AS layoff_events,
         min(date) AS first_layoff, max(date) AS last_layoff
  FROM named GROUP BY company
), industries AS (
  SELECT company, industry, count(*) AS n FROM named GROUP BY company, industry
), countries AS (
  SELECT company, country, count(*) AS n FROM named GROUP BY company, country
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_laid_off DESC, company) AS rank FROM totals
)
SELECT r.company, CAST(r.total_laid_off AS BIGINT) AS total_laid_off, r.layoff_events,
       r.first_layoff, r.last_layoff,
       (SELECT i.industry FROM industries i WHERE i.company = r.company
        ORDER BY i.n DESC, i.industry LIMIT 1) AS industry,
       (SELECT c.country FROM countries c WHERE c.company = r.company
        ORDER BY c.n DESC, c.country LIMIT 1) AS country,
       CAST(r.rank AS BIGINT) AS rank,
       CAST({sql_round_half_even('r.total_laid_off / r.layoff_events', 0)} AS BIGINT)
         AS avg_per_event
FROM ranked r WHERE r.rank <= 30"""

COUNTRY_MART_SQL = f"""{WITH_CLEAN_B}
SELECT country, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       count(*) AS layoff_events, count(DISTINCT company) AS companies,
       {sql_round_half_even('sum(total_laid_off) / nullif(sum(sum(total_laid_off)) OVER (), 0) * 100', 2)}
         AS pct_of_global,
       CAST(row_number() OVER (ORDER BY sum(total_laid_off) DESC, country) AS BIGINT) AS rank
FROM clean_b GROUP BY country"""

INDUSTRY_MART_SQL = f"""{WITH_CLEAN_B}
SELECT industry, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       count(*) AS layoff_events, count(DISTINCT company) AS companies,
       CAST(round_even(CAST(avg(CAST(percentage_laid_off AS DECIMAL(28, 8))) AS DECIMAL(38, 10)), 4) AS DOUBLE)
         AS avg_pct_laid_off,
       CAST({sql_round_half_even('sum(total_laid_off) / count(*)', 0)} AS BIGINT) AS avg_per_event,
       CAST(row_number() OVER (ORDER BY sum(total_laid_off) DESC, industry) AS BIGINT) AS rank
FROM clean_b GROUP BY industry"""

YEARLY_MART_SQL = f"""{WITH_CLEAN_B}, yearly AS (
  SELECT year, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off, count(*) AS layoff_events,
         count(DISTINCT company) AS companies, count(DISTINCT country) AS countries
  FROM clean_b GROUP BY year
), lagged AS (
  SELECT *, lag(total_laid_off) OVER (ORDER BY year) AS prev FROM yearly
)
SELECT year, total_laid_off, layoff_events, companies, countries,
       CAST(total_laid_off - prev AS DOUBLE) AS yoy_change,
       {sql_round_half_even('(CAST(total_laid_off AS DOUBLE) / nullif(prev, 0) - 1) * 100', 2)}
         AS yoy_pct_change
FROM lagged"""

ROLLING_MART_SQL = f"""{WITH_CLEAN_B}, monthly AS (
  SELECT year_month, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
  FROM clean_b GROUP BY year_month
), rolled AS (
  SELECT *, CAST({sql_round_half_even('avg(total_laid_off) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 0)} AS BIGINT)
           AS rolling_3m
  FROM monthly
)
SELECT year_month, total_laid_off, rolling_3m,
       rolling_3m = max(rolling_3m) OVER () AS rolling_3m_peak,
       CAST(strptime(year_month || '-01', '%Y-%m-%d') AS DATE) AS date,
       CAST(substr(year_month, 1, 4) AS INTEGER) AS year
FROM rolled"""


def _manifest_sql(source_ctes: str, with_columns: bool) -> str:
    """Rows per exported file (and, when reloading, columns per file) from clean rows."""
    widths = {"fact_mart": len(FACT_MART_COLUMNS), "company_mart": 9, "country_mart": 6,
              "industry_mart": 7, "yearly_mart": 7, "rolling_mart": 6}
    counts = {
        "fact_mart": "SELECT count(*) FROM clean_b",
        "company_mart": "SELECT least(30, count(DISTINCT company)) FROM clean_b",
        "country_mart": "SELECT count(DISTINCT country) FROM clean_b",
        "industry_mart": "SELECT count(DISTINCT industry) FROM clean_b",
        "yearly_mart": "SELECT count(DISTINCT year) FROM clean_b",
        "rolling_mart": "SELECT count(DISTINCT year_month) FROM clean_b",
    }
    parts = []
    for name, file_name in MART_FILES.items():
        extra = f", CAST({widths[name]} AS INTEGER) AS columns" if with_columns else ""
        parts.append(f"SELECT '{file_name}' AS table, ({counts[name]}) AS rows{extra}")
    return f"{source_ctes}\n" + "\nUNION ALL ".join(parts)


RUN_EXPORT_SQL = _manifest_sql(WITH_CLEAN_B, with_columns=False)
RELOAD_MARTS_SQL = _manifest_sql(WITH_CLEAN_B, with_columns=True)
EXPORT_ALL_SOURCES_SQL = _manifest_sql(
    f"WITH {SCANNED_REPORTS_CTE}, {SCANNED_UPLOADS_CTE}, "
    f"{CLEAN_B_CTE.replace('clean_b AS (', 'clean_reports AS (', 1)}, {CLEAN_UPLOADS_CTE}, "
    "clean_b AS (SELECT company, industry, country, year, year_month FROM clean_reports "
    "UNION ALL SELECT company, industry, country, year, year_month FROM clean_uploads)",
    with_columns=False)
STREAM_MONTHLY_TOTALS_SQL = f"""{WITH_CLEAN_B}
SELECT year_month, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off,
       count(*) AS layoff_events
FROM clean_b GROUP BY year_month"""
