"""Parameterized slices of the fact view, one request at a time or a saved batch at once.

The single-request functions take plain Python parameters and become literals in
the plan. The batch functions answer every saved request of one kind in a single
Spark job instead of one job per request:

1. aggregate the fact rows once to the grain the answer needs (a partial/final
   hash aggregate, so hot companies and countries collapse before the shuffle);
2. match requests against the *distinct dimension values* (a bounded vocabulary),
   so pattern matching costs vocabulary x requests, never rows x requests;
3. join the matches back on equality keys and finish per request.

The request table is small by nature; it is broadcast only after its row count is
checked, and otherwise joined with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import exact_total, rounded_mean, split_again, split_mean, split_sum, split_total, sql_like
from eventmart.operators.shapes import desc_then_keys, top_k, trailing_frame
from eventmart.operators.views import WITH_FACT, sql_exact, sql_round_half_away
from eventmart.sources.workspace import checkpointed

# Upper bound on rows for a side that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The count is an action over a small table; beyond the bound the frame is
    returned unchanged and Spark plans a shuffle join (or AQE picks at run time).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _param(value) -> Column:
    return F.lit(value)


def _company_country_summary(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        exact_total("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
        F.min("date").alias("first_event"),
        F.max("date").alias("last_event"),
    )


def slice_by_industry(fact: DataFrame, industry: str | None = "Hardware",
                      top_n: int | None = 10) -> DataFrame:
    """Top companies by people laid off within one industry (exact, case-sensitive match).

    A negative or null ``top_n`` keeps all groups; 0 keeps none.
    """
    kept = fact.where(F.col("industry") == _param(industry))
    grouped = _company_country_summary(kept, ["company", "country"])
    return top_k(grouped, desc_then_keys("total_laid_off", ["company", "country"]), top_n)


def _industry_year_summary(fact: DataFrame, keys: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(
        exact_total("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
        rounded_mean("total_laid_off", 0).alias("avg_per_event"),
    )


def slice_by_country(fact: DataFrame, country: str | None = "United States",
                     year_start: int | None = 2022, year_end: int | None = 2023) -> DataFrame:
    """One country's people laid off per industry and year within an inclusive year range."""
    kept = fact.where((F.col("country") == _param(country))
                      & F.col("year").between(_param(year_start), _param(year_end)))
    return _industry_year_summary(kept, ["industry", "year"]).orderBy(
        F.col("year").asc(), F.col("total_laid_off").desc(), F.col("industry").asc_nulls_first()
    )


def _timeline_summary(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year", "quarter", "industry").agg(
        exact_total("total_laid_off").alias("total_laid_off"),
        F.count_distinct("company").alias("companies_affected"),
        F.count(F.lit(1)).alias("layoff_events"),
    )


def slice_by_timeline(fact: DataFrame, year_start: int | None = 2022,
                      year_end: int | None = 2023) -> DataFrame:
    """People laid off, distinct companies and events per year, quarter and industry."""
    kept = fact.where(F.col("year").between(_param(year_start), _param(year_end)))
    return _timeline_summary(kept).orderBy(
        "year", "quarter", F.col("total_laid_off").desc(), F.col("industry").asc_nulls_first()
    )


COMBINED_KEYS = ["company", "industry", "country", "year", "quarter"]


def slice_combined(fact: DataFrame, industry: str | None = "%", country: str | None = "%",
                   year_start: int | None = 2022, year_end: int | None = 2023) -> DataFrame:
    """Self-serve slice by industry and country ``LIKE`` patterns and a year range.

    Patterns: ``%`` any run, ``_`` one character, backslash literal, A-Z either case.
    """
    kept = fact.where(
        sql_like(F.col("industry"), industry if industry is not None else F.lit(None))
        & sql_like(F.col("country"), country if country is not None else F.lit(None))
        & F.col("year").between(_param(year_start), _param(year_end))
    )
    return _industry_year_summary(kept, COMBINED_KEYS).orderBy(
        F.col("total_laid_off").desc(), *[F.col(k).asc_nulls_first() for k in COMBINED_KEYS]
    )


def _rolling(monthly: DataFrame, partition: list[str], periods: int = 3) -> DataFrame:
    frame = (Window.partitionBy(*partition).orderBy("year_month")
             .rowsBetween(-(periods - 1), Window.currentRow)) if partition \
        else trailing_frame("year_month", periods)
    return monthly.withColumns({"rolling_3m_avg": split_mean("monthly", frame), "monthly_total": split_total("monthly")})


def slice_rolling(fact: DataFrame, country: str | None = "United States",
                  industry: str | None = "%") -> DataFrame:
    """Monthly totals and rounded rolling mean for rows matching two ``LIKE`` patterns.

    Rows are filtered before the window, so the frame runs over the kept months only.
    """
    kept = fact.where(
        sql_like(F.col("country"), country if country is not None else F.lit(None))
        & sql_like(F.col("industry"), industry if industry is not None else F.lit(None))
    )
    monthly = kept.groupBy("year_month").agg(*split_sum("total_laid_off", "monthly"))
    return _rolling(monthly, []).select(
        "year_month", "monthly_total", "rolling_3m_avg").orderBy("year_month")


# ---------------------------------------------------------------------------
# Saved request batches


def requests_of_kind(requests: DataFrame, kind: str, *cols: str) -> DataFrame:
    """The saved requests of one kind, projected to the parameters that kind uses."""
    return bounded_broadcast(
        requests.where(F.col("kind") == kind).select("request_id", *cols)
    )


#: Parts in which the companies of one industry are ranked before the survivors meet.
RANKING_PARTS = 64


def sector_slices_batch(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved ``sector`` request answered as ``slice_by_industry``, tagged with its id.

    Requests whose ``top_n`` is null or negative take every company of their industry
    and need no ranking. For the others, the companies of an industry are dealt over
    ``RANKING_PARTS`` parts, each part keeps its first K, K being the largest ``top_n``
    asked for, and only those are ranked together. So a large industry never sorts all of
    its companies in one task, whatever K is. Each request then keeps the first ``top_n``
    of its industry (none when ``top_n`` is 0).
    """
    reqs = requests_of_kind(requests, "sector", "industry", "top_n")
    per_company = checkpointed(
        _company_country_summary(fact, ["industry", "company", "country"]))
    columns = ["request_id", "company", "country", "total_laid_off", "layoff_events",
               "avg_per_event", "first_event", "last_event"]
    wants_all = F.col("top_n").isNull() | (F.col("top_n") < 0)
    everything = per_company.join(reqs.where(wants_all), on="industry").select(*columns)
    limited = reqs.where(F.col("top_n") > 0)
    k = limited.agg(F.max("top_n")).first()[0]
    if not k:
        return everything
    order = desc_then_keys("total_laid_off", ["company", "country"])
    leaders = per_company.withColumn("part", F.pmod(F.xxhash64("company", "country"), F.lit(RANKING_PARTS)))
    for keys in (["industry", "part"], ["industry"]):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        leaders = leaders.withColumn("position", position).where(F.col("position") <= k)
    firsts = leaders.join(limited, on="industry").where(F.col("position") <= F.col("top_n"))
    return everything.unionByName(firsts.select(*columns))


def region_slices_batch(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved ``region`` request answered as ``slice_by_country``, tagged with its id."""
    reqs = requests_of_kind(requests, "region", "country", "year_start", "year_end")
    per_year = _industry_year_summary(fact, ["country", "industry", "year"])
    joined = per_year.join(reqs, on="country", how="inner")
    return joined.where(F.col("year").between(F.col("year_start"), F.col("year_end"))).select(
        "request_id", "industry", "year", "total_laid_off", "layoff_events", "avg_per_event"
    )


def timeline_slices_batch(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved ``timeline`` request answered as ``slice_by_timeline``, tagged with its id.

    Distinct companies are counted per (year, quarter, industry), a grain a year
    range selects whole, so the summary is computed once for all requests.
    """
    reqs = requests_of_kind(requests, "timeline", "year_start", "year_end")
    summary = _timeline_summary(fact)
    joined = summary.join(
        reqs, (summary["year"] >= reqs["year_start"]) & (summary["year"] <= reqs["year_end"])
    )
    return joined.select(
        "request_id", "year", "quarter", "industry", "total_laid_off",
        "companies_affected", "layoff_events",
    )


def _pattern_matches(dims: DataFrame, reqs: DataFrame) -> DataFrame:
    """Pairs of distinct (industry, country) values and the requests whose patterns match."""
    cond = sql_like(dims["industry"], reqs["industry_pattern"]) & \
        sql_like(dims["country"], reqs["country_pattern"])
    return dims.join(reqs, cond, "inner")


def combined_slices_batch(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """Every saved ``combined`` request answered as ``slice_combined``, tagged with its id."""
    reqs = requests_of_kind(requests, "combined", "industry", "country", "year_start",
                            "year_end").withColumnsRenamed(
        {"industry": "industry_pattern", "country": "country_pattern"})
    # The aggregated rows feed both the pattern match and the answer; they are
    # materialised once so the fact rows are scanned and deduplicated only once.
    per_group = checkpointed(_industry_year_summary(fact, COMBINED_KEYS))
    dims = per_group.select("industry", "country").distinct()
    matches = _pattern_matches(dims, reqs).select(
        "industry", "country", "request_id", "year_start", "year_end")
    joined = per_group.join(matches, on=["industry", "country"], how="inner")
    return joined.where(F.col("year").between(F.col("year_start"), F.col("year_end"))).select(
        "request_id", *COMBINED_KEYS, "total_laid_off", "layoff_events", "avg_per_event"
    )


def rolling_slices_batch(fact: DataFrame, requests: DataFrame, periods: int = 3) -> DataFrame:
    """Every saved ``rolling`` request answered as ``slice_rolling``; frames stay per request."""
    reqs = requests_of_kind(requests, "rolling", "industry", "country").withColumnsRenamed(
        {"industry": "industry_pattern", "country": "country_pattern"})
    per_month = checkpointed(fact.groupBy("industry", "country", "year_month").agg(
        *split_sum("total_laid_off", "monthly")))
    dims = per_month.select("industry", "country").distinct()
    matches = _pattern_matches(dims, reqs).select("industry", "country", "request_id")
    monthly = (
        per_month.join(matches, on=["industry", "country"], how="inner")
        .groupBy("request_id", "year_month")
        .agg(*split_again("monthly"))
    )
    return _rolling(monthly, ["request_id"], periods).select(
        "request_id", "year_month", "monthly_total", "rolling_3m_avg")


# Equivalent SQL (DuckDB dialect) over ``layoff_reports`` and ``slicer_requests``.
_LIKE_FOLD = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def sql_like_text(value: str, pattern: str) -> str:
    """DuckDB ``LIKE`` folding A-Z only; DuckDB has no default escape character."""
    return f"({_LIKE_FOLD.format(x=value)} LIKE {_LIKE_FOLD.format(x=pattern)})"


_AVG0 = sql_round_half_away("avg(" + sql_exact("f.total_laid_off") + ")", 0)

SLICE_BY_INDUSTRY_SQL = f"""{WITH_FACT}
SELECT company, country, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event,
       min(date) AS first_event, max(date) AS last_event
FROM fact WHERE industry = 'Hardware'
GROUP BY company, country
ORDER BY total_laid_off DESC, company ASC NULLS FIRST, country ASC NULLS FIRST
LIMIT 10"""

SLICE_BY_COUNTRY_SQL = f"""{WITH_FACT}
SELECT industry, year, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event
FROM fact WHERE country = 'United States' AND year BETWEEN 2022 AND 2023
GROUP BY industry, year"""

SLICE_BY_TIMELINE_SQL = f"""{WITH_FACT}
SELECT year, quarter, industry, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       count(DISTINCT company) AS companies_affected, count(*) AS layoff_events
FROM fact WHERE year BETWEEN 2022 AND 2023
GROUP BY year, quarter, industry"""

SLICE_COMBINED_SQL = f"""{WITH_FACT}
SELECT company, industry, country, year, quarter, CAST(sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       count(*) AS layoff_events,
       {sql_round_half_away('avg(' + sql_exact('total_laid_off') + ')', 0)} AS avg_per_event
FROM fact
WHERE {sql_like_text('industry', "'%'")} AND {sql_like_text('country', "'%'")}
  AND year BETWEEN 2022 AND 2023
GROUP BY company, industry, country, year, quarter"""

SLICE_ROLLING_SQL = f"""{WITH_FACT}, monthly AS (
  SELECT year_month, sum(CAST(total_laid_off AS DECIMAL(28, 8))) AS monthly_total FROM fact
  WHERE {sql_like_text('country', "'United States'")} AND {sql_like_text('industry', "'%'")}
  GROUP BY year_month
)
SELECT year_month, CAST(monthly_total AS DOUBLE) AS monthly_total,
       {sql_round_half_away('avg(monthly_total) OVER (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 0)}
         AS rolling_3m_avg
FROM monthly"""

SECTOR_SLICES_BATCH_SQL = f"""{WITH_FACT}, grouped AS (
  SELECT r.request_id, r.top_n, f.company, f.country,
         CAST(sum(CAST(f.total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
         {_AVG0} AS avg_per_event, min(f.date) AS first_event, max(f.date) AS last_event
  FROM slicer_requests r JOIN fact f ON f.industry = r.industry
  WHERE r.kind = 'sector'
  GROUP BY r.request_id, r.top_n, f.company, f.country
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total_laid_off DESC,
         company ASC NULLS FIRST, country ASC NULLS FIRST) AS position
  FROM grouped
)
SELECT request_id, company, country, total_laid_off, layoff_events, avg_per_event,
       first_event, last_event
FROM ranked WHERE top_n IS NULL OR top_n < 0 OR position <= top_n"""

REGION_SLICES_BATCH_SQL = f"""{WITH_FACT}
SELECT r.request_id, f.industry, f.year, CAST(sum(CAST(f.total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       count(*) AS layoff_events, {_AVG0} AS avg_per_event
FROM slicer_requests r JOIN fact f
  ON f.country = r.country AND f.year BETWEEN r.year_start AND r.year_end
WHERE r.kind = 'region'
GROUP BY r.request_id, f.industry, f.year"""

TIMELINE_SLICES_BATCH_SQL = f"""{WITH_FACT}
SELECT r.request_id, f.year, f.quarter, f.industry, CAST(sum(CAST(f.total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off,
       count(DISTINCT f.company) AS companies_affected, count(*) AS layoff_events
FROM slicer_requests r JOIN fact f ON f.year BETWEEN r.year_start AND r.year_end
WHERE r.kind = 'timeline'
GROUP BY r.request_id, f.year, f.quarter, f.industry"""

COMBINED_SLICES_BATCH_SQL = f"""{WITH_FACT}
SELECT r.request_id, f.company, f.industry, f.country, f.year, f.quarter,
       CAST(sum(CAST(f.total_laid_off AS DECIMAL(28, 8))) AS DOUBLE) AS total_laid_off, count(*) AS layoff_events,
       {_AVG0} AS avg_per_event
FROM slicer_requests r JOIN fact f
  ON {sql_like_text('f.industry', 'r.industry')} AND {sql_like_text('f.country', 'r.country')}
  AND f.year BETWEEN r.year_start AND r.year_end
WHERE r.kind = 'combined'
GROUP BY r.request_id, f.company, f.industry, f.country, f.year, f.quarter"""

ROLLING_SLICES_BATCH_SQL = f"""{WITH_FACT}, monthly AS (
  SELECT r.request_id, f.year_month, sum(CAST(f.total_laid_off AS DECIMAL(28, 8))) AS monthly_total
  FROM slicer_requests r JOIN fact f
    ON {sql_like_text('f.country', 'r.country')} AND {sql_like_text('f.industry', 'r.industry')}
  WHERE r.kind = 'rolling'
  GROUP BY r.request_id, f.year_month
)
SELECT request_id, year_month, CAST(monthly_total AS DOUBLE) AS monthly_total,
       {sql_round_half_away('avg(monthly_total) OVER (PARTITION BY request_id ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)', 0)}
         AS rolling_3m_avg
FROM monthly"""
