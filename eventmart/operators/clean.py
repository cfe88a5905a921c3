"""Cleaning steps and the two cleaning profiles.

Profile A (``clean_for_analysis``) feeds the headline questions, views, slicers
and ranked reports. Profile B (``clean_for_export``) feeds the dashboard marts.
They differ on purpose: A deduplicates and strips, B drops undated and uncounted
rows and truncates head counts. Order matters in A: deduplication runs before
stripping, so rows that differ only by padding both survive, and filling runs
before stripping, so a whitespace-only value ends as ``''``, not ``'Unknown'``.

Every step is a narrow transformation except ``drop_duplicate_rows``, the one
shuffle of profile A. It hashes whole rows, so a company holding a large share of
the rows still spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import WHITESPACE_CLASS, exact, exact_total, parse_event_date, \
    parse_number, strip_whitespace
from eventmart.functions.columns import ISO_DATE_PATTERN, US_DATE_PATTERN
from eventmart.sources.readers import SCANNED_REPORTS_CTE, SCANNED_UPLOADS_CTE

DIMENSIONS = ("industry", "country", "stage")
METRICS = ("total_laid_off", "percentage_laid_off")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column; nulls compare equal.

    Rows are first dealt out by their content. Few of them repeat, so looking for repeats in each
    part of the input before that would hold nearly all its rows in memory, or spill them, for nothing.
    """
    return df.repartition(*df.columns).dropDuplicates()


def drop_all_null(df: DataFrame, cols: Iterable[str] = METRICS) -> DataFrame:
    """Drop rows whose given columns are all null."""
    return df.dropna(how="all", subset=list(cols))


def fill_dimensions(df: DataFrame, cols: Iterable[str] = DIMENSIONS,
                    value: str = "Unknown") -> DataFrame:
    """Null dimension values become ``'Unknown'``; columns that are absent are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def fill_numeric(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Null numbers become ``value``; columns that are absent are skipped."""
    present = [c for c in cols if c in df.columns]
    return df.fillna(value, subset=present) if present else df


def parse_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Event date text to ``DateType``; unknown formats and impossible days become null."""
    return df.withColumn(col, parse_event_date(col))


def strip_text(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode whitespace from every text column."""
    return df.select(*[
        strip_whitespace(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case column names, each remaining space becoming ``_``."""
    return df.toDF(*[name.strip().lower().replace(" ", "_") for name in df.columns])


def drop_undated(df: DataFrame, col: str = "date") -> DataFrame:
    """Drop rows whose parsed date is null."""
    return df.where(F.col(col).isNotNull())


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse present text columns as numbers; failures become null. Others pass through."""
    out = df
    for c in cols:
        if c in df.columns and not isinstance(df.schema[c].dataType, T.DoubleType):
            out = out.withColumn(c, parse_number(F.col(c).cast("string")))
    return out


def drop_uncounted(df: DataFrame) -> DataFrame:
    """Drop rows without a head count."""
    return df.where(F.col("total_laid_off").isNotNull())


def truncate_counts(df: DataFrame) -> DataFrame:
    """Head count to a whole number, toward zero (12.9 gives 12); null beyond bigint."""
    return df.withColumn("total_laid_off", F.col("total_laid_off").try_cast("bigint"))


def add_calendar(df: DataFrame, col: str = "date") -> DataFrame:
    """Add integer ``year``, and ``month`` and ``year_month`` both as ``yyyy-MM`` text."""
    ym = F.date_format(col, "yyyy-MM")
    return df.withColumns({"year": F.year(col), "month": ym, "year_month": ym})


class StepCounts:
    """Rows that each step of a cleaning removed, known once its result was computed.

    The rows are counted while they pass, so the counts cost no scan of their own.
    """

    def __init__(self):
        self._seen: dict[str, Observation] = {}

    def after(self, df: DataFrame, step: str) -> DataFrame:
        """``df``, counted as what ``step`` left."""
        self._seen[step] = Observation(step)
        return df.observe(self._seen[step], F.count(F.lit(1)).alias("rows"))

    def rows(self, spark: SparkSession) -> DataFrame:
        """``step``, ``rows_before``, ``rows_after`` and ``removed`` of each step after the first count."""
        left = [(step, int(seen.get.get("rows", 0))) for step, seen in self._seen.items()]
        return spark.createDataFrame([(step, before, after, before - after) for (_, before), (step, after) in zip(left, left[1:])],
                                     "step string, rows_before bigint, rows_after bigint, removed bigint")


def clean_for_analysis(scanned: DataFrame, counts: StepCounts | None = None) -> DataFrame:
    """Cleaning profile A over scanned reports; gives ``clean_a``.

    Deduplicate, drop rows without both metrics, fill dimensions with ``'Unknown'``
    and funds with 0, parse dates (bad dates become null, the row stays), then strip
    every text column. ``counts`` takes the rows that each dropping step removes;
    ``cleaning_audit`` compares them for both profiles.
    """
    seen = counts.after if counts else lambda df, step: df
    return (
        scanned.transform(seen, "scan")
        .transform(drop_duplicate_rows).transform(seen, "drop repeated rows")
        .transform(drop_all_null, METRICS).transform(seen, "drop rows without metrics")
        .transform(fill_dimensions, DIMENSIONS)
        .transform(fill_numeric, ["funds_raised_millions", "funds_raised"])
        .transform(parse_dates)
        .transform(strip_text)
    )


def clean_for_export(scanned: DataFrame) -> DataFrame:
    """Cleaning profile B over scanned reports (or uploads); gives ``clean_b``.

    Keep rows with a valid date and a head count, truncate head counts, add the
    calendar columns and fill dimensions. No deduplication and no stripping: repeated
    and padded rows all survive. All steps are row-wise, so this plan has no shuffle
    and can run on a stream unchanged.
    """
    return (
        scanned.transform(normalize_headers)
        .transform(parse_dates)
        .transform(drop_undated)
        .transform(coerce_numeric, ["total_laid_off", "percentage_laid_off",
                                    "funds_raised_millions", "funds_raised"])
        .transform(truncate_counts)
        .transform(drop_uncounted)
        .transform(add_calendar)
        .transform(fill_dimensions, DIMENSIONS)
    )


def explain_total_gap(scanned: DataFrame) -> DataFrame:
    """Per country, what lies between the totals of people laid off that the two profiles give.

    ``analysis_total`` = ``export_total`` - ``repeated`` + ``not_exported`` + ``fractions``: profile
    A counts repeated reports once, keeps reports without a valid date, and keeps parts of a person.
    Countries are stripped; a missing one is ``'Unknown'``. Repeated reports meet in the one shuffle
    of whole rows that profile A needs too, and both profiles are read off its result.
    """
    once = scanned.groupBy(*scanned.columns).agg(F.count(F.lit(1)).alias("times")).transform(drop_all_null, METRICS)
    total, whole = F.col("total_laid_off"), F.col("total_laid_off").try_cast("bigint")
    exported = parse_event_date("date").isNotNull() & whole.isNotNull()
    parts = {
        "analysis_total": total,
        "export_total": F.when(exported, whole.cast("double") * F.col("times")),
        "repeated": F.when(exported, whole.cast("double") * (F.col("times") - 1)),
        "not_exported": F.when(~exported, total),
        "fractions": F.when(exported, exact(total) - whole),
    }
    country = strip_whitespace(F.coalesce("country", F.lit("Unknown")))
    return (once.select(country.alias("country"), *[part.alias(name) for name, part in parts.items()])
            .groupBy("country").agg(*[F.coalesce(exact_total(name), F.lit(0.0)).alias(name) for name in parts]))


UPLOAD_COLUMNS = (
    "company", "location_hq", "industry", "country", "stage", "date", "total_laid_off",
    "percentage_laid_off", "funds_raised", "notes", "uploaded_at", "year", "month",
    "year_month",
)


def clean_uploads_for_export(scanned_uploads: DataFrame) -> DataFrame:
    """Profile B over manual uploads, keeping the uploads' own column names.

    ``notes`` keep their quotes, commas and line breaks unchanged.
    """
    return clean_for_export(scanned_uploads).select(*UPLOAD_COLUMNS)


def uploads_as_reports(clean_uploads: DataFrame) -> DataFrame:
    """Rename cleaned uploads onto the report columns so both can be unioned by name.

    ``location_hq``, ``funds_raised`` and ``uploaded_at`` stand for ``location``,
    ``funds_raised_millions`` and ``date_added``; ``notes`` stands for ``source``.
    """
    return clean_uploads.withColumnsRenamed({
        "location_hq": "location",
        "funds_raised": "funds_raised_millions",
        "uploaded_at": "date_added",
        "notes": "source",
    })


# Equivalent SQL (DuckDB dialect) for both profiles, stated independently of the
# DataFrame code above; the tests compare each profile with it.
def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{ISO_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '{US_DATE_PATTERN}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END"
    )


CLEAN_A_CTE = f"""clean_a AS (
  SELECT
    {_sql_strip('company')} AS company,
    {_sql_strip('location')} AS location,
    {_sql_strip("coalesce(industry, 'Unknown')")} AS industry,
    total_laid_off,
    percentage_laid_off,
    {_sql_date('date')} AS date,
    {_sql_strip('source')} AS source,
    {_sql_strip("coalesce(stage, 'Unknown')")} AS stage,
    coalesce(funds_raised_millions, 0) AS funds_raised_millions,
    {_sql_strip("coalesce(country, 'Unknown')")} AS country,
    date_added
  FROM (SELECT DISTINCT * FROM scanned) AS deduplicated
  WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL
)"""


def _sql_clean_b(name: str, source: str, location: str, funds: str, note: str,
                 stamp: str) -> str:
    return f"""{name} AS (
  SELECT
    company, {location}, coalesce(industry, 'Unknown') AS industry,
    TRY_CAST(trunc(total_laid_off) AS BIGINT) AS total_laid_off, percentage_laid_off,
    date, {note}, coalesce(stage, 'Unknown') AS stage, {funds},
    coalesce(country, 'Unknown') AS country, {stamp},
    CAST(year(date) AS INTEGER) AS year, strftime(date, '%Y-%m') AS month,
    strftime(date, '%Y-%m') AS year_month
  FROM (SELECT * REPLACE ({_sql_date('date')} AS date) FROM {source}) AS dated
  WHERE date IS NOT NULL AND total_laid_off IS NOT NULL
)"""


CLEAN_B_CTE = _sql_clean_b("clean_b", "scanned", "location", "funds_raised_millions",
                           "source", "date_added")
CLEAN_UPLOADS_CTE = _sql_clean_b("clean_uploads", "scanned_uploads", "location_hq",
                                 "funds_raised", "notes", "uploaded_at")

CLEAN_FOR_ANALYSIS_SQL = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE}\nSELECT * FROM clean_a"
CLEAN_FOR_EXPORT_SQL = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_B_CTE}\nSELECT * FROM clean_b"
CLEAN_UPLOADS_FOR_EXPORT_SQL = (
    f"WITH {SCANNED_UPLOADS_CTE}, {CLEAN_UPLOADS_CTE}\nSELECT {', '.join(UPLOAD_COLUMNS)} "
    "FROM clean_uploads"
)

EXPLAIN_TOTAL_GAP_SQL = f"""WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE}, {CLEAN_B_CTE},
{_sql_clean_b("once", "(SELECT DISTINCT * FROM scanned)", "location", "funds_raised_millions", "source", "date_added")},
parts AS (
  SELECT country, total_laid_off AS analysis_total, 0 AS export_total, 0 AS repeated,
    CASE WHEN date IS NULL OR TRY_CAST(trunc(total_laid_off) AS BIGINT) IS NULL THEN total_laid_off END AS not_exported,
    CASE WHEN date IS NOT NULL AND TRY_CAST(trunc(total_laid_off) AS BIGINT) IS NOT NULL
      THEN total_laid_off - trunc(total_laid_off) END AS fractions
  FROM clean_a
  UNION ALL SELECT {_sql_strip("country")}, 0, total_laid_off, total_laid_off, 0, 0 FROM clean_b
  UNION ALL SELECT {_sql_strip("country")}, 0, 0, -total_laid_off, 0, 0 FROM once
)
SELECT country, {", ".join(f"CAST(coalesce(sum({c}), 0) AS DOUBLE) AS {c}" for c in (
    "analysis_total", "export_total", "repeated", "not_exported", "fractions"))}
FROM parts GROUP BY country"""
