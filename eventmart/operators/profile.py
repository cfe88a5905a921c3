"""Profiling and data-quality reports. All take any table, not only the event table.

Each report is one wide aggregation turned into rows with ``inline``, so a table is
scanned once per report however many columns it has. Exact quartiles are computed
from a per-value frequency table (its size is the number of *distinct* values, not
rows) and a cumulative count, never by gathering a column in one task;
``describe_numeric_approx`` uses Spark's quantile sketch for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import exact_total, round_half_even, strip_whitespace
from eventmart.operators.clean import (
    CLEAN_A_CTE,
    CLEAN_B_CTE,
    METRICS,
    _sql_date,
    _sql_strip,
    parse_event_date,
)
from eventmart.sources.readers import RAW_REPORT_SCHEMA, REPORT_NUMERIC, SCANNED_REPORTS_CTE
from eventmart.sources.workspace import checkpointed

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType,
                 T.DecimalType)
QUARTILES = (0.25, 0.5, 0.75)


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.lit(len(df.columns)).cast("int").alias("columns"))


def preview(df: DataFrame, k: int = 10, cols: Sequence[str] | None = None,
            order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``k`` rows in an explicit order, numbered by ``position``.

    Spark promises no file order, so the order is always stated; by default newest
    ``date_added`` first, then every other column ascending with nulls first.
    """
    if order_by is None:
        rest = [c for c in df.columns if c != "date_added"]
        order_by = ([F.col("date_added").desc_nulls_last()] if "date_added" in df.columns else []) \
            + [F.col(c).asc_nulls_first() for c in rest]
    top = df.orderBy(*order_by).limit(k)
    out = top.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    return out.select(*(list(cols) if cols else df.columns), "position")


def column_info(df: DataFrame) -> DataFrame:
    """Name, type name and non-null count of every column, in one scan."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select(_rows(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric columns stacked into (column, value) pairs, nulls dropped."""
    stacked = df.select(_rows(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols
    ]))
    return stacked.where(F.col("value").isNotNull())


def _value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, value, n): how often each non-null value occurs, in one map-side-combined pass.

    Its size is the number of distinct values per column, not the number of rows.
    """
    return _long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _exact_describe(freq: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Count, mean, sample deviation, min, max and interpolated quantiles from frequencies.

    For ``n`` values sorted as v[0..n-1], quantile p is v[lo] + (h - lo)(v[lo+1] - v[lo])
    with h = (n - 1)p and lo = floor(h). The values are dealt to tasks by range; the number of
    rows in earlier ranges places each range, so a task orders only its own, and no task gets
    a whole column. Each distinct value covers the positions [start, end) of the sorted order.

    Sums are taken over decimals, so that no digit depends on how the rows are partitioned.
    Deviations are taken around the mean, in parts of the column's range.
    """
    ranges = checkpointed(freq.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("column", "range").agg(F.sum("n").alias("here")).select(
        "column", "range", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    totals = ranges.groupBy("column").agg(
        F.sum("n").alias("total"), F.min("value").alias("min"), F.max("value").alias("max"),
        (exact_total(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    own = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row for each range, and one for each column, so both are small.
    ranked = (ranges.withColumn("end", F.sum("n").over(own)).join(F.broadcast(before), ["column", "range"])
              .join(F.broadcast(totals), "column")
              .withColumns({"start": F.col("before") + F.col("end") - F.col("n"), "end": F.col("before") + F.col("end")}))
    extent = F.col("max") - F.col("min")
    squares = F.col("n") * F.pow(F.try_divide(F.col("value") - F.col("mean"), extent), 2)
    aggs = [*[F.max(c).alias(c) for c in ("total", "mean", "min", "max")],
            F.coalesce(F.sum(squares.try_cast("decimal(38,18)")).cast("double"), F.lit(0.0)).alias("squares")]
    for i, p in enumerate(probabilities):
        h = (F.col("total") - 1) * F.lit(p)
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("total") - 1)
        aggs += [
            F.max(F.when((F.col("start") <= lo) & (lo < F.col("end")), F.col("value"))).alias(f"lo{i}"),
            F.max(F.when((F.col("start") <= hi) & (hi < F.col("end")), F.col("value"))).alias(f"hi{i}"),
            F.max(h - lo).alias(f"frac{i}"),
        ]
    q = ranked.groupBy("column").agg(*aggs)
    deviation = F.sqrt(F.try_divide(F.col("squares"), F.col("total") - 1)) * extent
    return q.select("column", F.col("total").alias("count"), "mean", deviation.alias("std"), "min", *[
        (F.col(f"lo{i}") + F.col(f"frac{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(name)
        for i, name in enumerate(["q25", "q50", "q75"][: len(probabilities)])
    ], "max")


def _column_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column name, so columns without values still appear."""
    return df.sparkSession.range(1).select(_rows(*[F.struct(F.lit(c).alias("column")) for c in cols]))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    One pass over the rows builds a value-frequency table; every statistic is then
    computed from it. Over no values the count is 0 and the rest null.
    """
    cols = list(cols) if cols else numeric_columns(df)
    stats = _exact_describe(_value_frequencies(df, cols), QUARTILES)
    out = _column_frame(df, cols).join(stats, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def describe_numeric_approx(df: DataFrame, cols: Sequence[str] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Exact counts and approximate quartiles from Spark's quantile sketch.

    Each quartile is an actual value whose rank is within ``count / accuracy`` of the
    exact rank; sketches merge map-side, so the cost is one pass with no sort.
    """
    cols = list(cols) if cols else numeric_columns(df)
    values = _long_values(df, cols)
    sketch = values.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("q"),
    )
    out = _column_frame(df, cols).join(sketch, "column", "left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def _null_counts(df: DataFrame) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    return counts.select("rows", _rows(*[
        F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ]))


def null_report(df: DataFrame) -> DataFrame:
    """Null count and percent (2 places, halves to even) of columns with nulls, highest first."""
    counts = _null_counts(df).where(F.col("nulls") > 0)
    return counts.select(
        "column", "nulls",
        round_half_even(100 * F.col("nulls") / F.col("rows"), 2).alias("pct"),
    ).orderBy(F.col("pct").desc(), "column")


def remaining_nulls(df: DataFrame) -> DataFrame:
    """Columns that still hold nulls, with their null counts; may be empty."""
    return _null_counts(df).where(F.col("nulls") > 0).select("column", "nulls")


def both_null(cols: Sequence[str] = METRICS) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def all_null_audit(df: DataFrame, cols: Sequence[str] = METRICS) -> DataFrame:
    """Rows missing every one of ``cols``, and their percent of all rows (null over no rows)."""
    agg = df.agg(F.count_if(both_null(cols)).alias("rows_both_null"),
                 F.count(F.lit(1)).alias("rows"))
    return agg.select(
        "rows_both_null",
        round_half_even(F.try_divide(100 * F.col("rows_both_null"), F.col("rows")), 2).alias("pct"),
    )


def all_null_sample(df: DataFrame, cols: Sequence[str] = METRICS, k: int = 10) -> DataFrame:
    """Up to ``k`` rows missing every one of ``cols``, in a stated order, for a quick look."""
    return preview(df.where(both_null(cols)), k)


def cleaning_audit(scanned: DataFrame) -> DataFrame:
    """Rows before, after and removed at each dropping step of both profiles, and overall.

    Profile A: ``drop_duplicates`` then ``drop_missing_metrics``; profile B:
    ``drop_undated`` then ``drop_uncounted``. One pass: rows are grouped on every
    column (the deduplication itself) with a count of copies and the row-wise flags
    of profile B, and all six steps are read off that one aggregate.
    """
    flags = scanned.withColumns({
        "_dated": parse_event_date("date").isNotNull(),
        "_counted": F.col("total_laid_off").isNotNull(),
    })
    distinct_rows = flags.groupBy(*scanned.columns, "_dated", "_counted").agg(
        F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    c = distinct_rows.agg(
        F.sum(copies).alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(~both_null()).alias("a_final"),
        F.coalesce(F.sum(F.when(F.col("_dated"), copies)), F.lit(0)).alias("dated"),
        F.coalesce(F.sum(F.when(F.col("_dated") & F.col("_counted"), copies)), F.lit(0))
        .alias("b_final"),
    ).select(F.coalesce("raw", F.lit(0)).alias("raw"), "distinct", "a_final", "dated", "b_final")

    def step(profile: str, name: str, before: str, after: str) -> Column:
        return F.struct(F.lit(profile).alias("profile"), F.lit(name).alias("step"),
                        F.col(before).cast("bigint").alias("rows_before"),
                        F.col(after).cast("bigint").alias("rows_after"),
                        (F.col(before) - F.col(after)).cast("bigint").alias("removed"))

    return c.select(_rows(
        step("A", "drop_duplicates", "raw", "distinct"),
        step("A", "drop_missing_metrics", "distinct", "a_final"),
        step("A", "overall", "raw", "a_final"),
        step("B", "drop_undated", "raw", "dated"),
        step("B", "drop_uncounted", "dated", "b_final"),
        step("B", "overall", "raw", "b_final"),
    ))


def date_range(df: DataFrame, col: str = "date") -> DataFrame:
    """Earliest and latest date (nulls ignored) and the days between them."""
    return df.agg(F.min(col).alias("earliest"), F.max(col).alias("latest")).withColumn(
        "span_days", F.datediff("latest", "earliest"))


def reconcile_load(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the cleaned row count with the row count read back from storage.

    Both counts come from one aggregation over a tagged union; a mismatch is
    reported in ``matches``, never raised.
    """
    tagged = source.select(F.lit(True).alias("is_source")).unionByName(
        stored.select(F.lit(False).alias("is_source")))
    counts = tagged.agg(F.count_if(F.col("is_source")).alias("source_rows"),
                        F.count_if(~F.col("is_source")).alias("stored_rows"))
    return counts.withColumn("matches", F.col("source_rows") == F.col("stored_rows"))


def reconcile_count(cleaned_rows: int, stored: DataFrame) -> DataFrame:
    """As ``reconcile_load``, with the number of cleaned rows counted while they were stored."""
    return stored.agg(F.count(F.lit(1)).alias("stored_rows")).select(
        F.lit(cleaned_rows).cast("bigint").alias("source_rows"), "stored_rows",
        (F.col("stored_rows") == F.lit(cleaned_rows)).alias("matches"))


def company_spelling_audit(scanned: DataFrame) -> DataFrame:
    """Company names reported under several spellings that differ only by outer whitespace.

    Profile A keeps such spellings apart (it deduplicates before stripping), so each
    row here is a company that profile A counts more than once. Case is kept.
    """
    named = scanned.where(F.col("company").isNotNull())
    grouped = named.groupBy(strip_whitespace("company").alias("company")).agg(
        F.count_distinct(F.col("company")).alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
    )
    return grouped.where(F.col("spellings") >= 2)


def approx_companies_by_country(clean_b: DataFrame, precision: int = 14) -> DataFrame:
    """Country totals with a sketched estimate of distinct companies.

    Totals and events are exact. A sketch has 2^``precision`` registers and counts
    exactly while few values are in it, so small countries are estimated well too;
    sketches merge map-side, and no shuffle carries company names.
    """
    return clean_b.groupBy("country").agg(
        F.sum("total_laid_off").alias("total_laid_off"),
        F.count(F.lit(1)).alias("layoff_events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("company", precision)), F.lit(0))
        .alias("companies_approx"),
    )


# Equivalent SQL (DuckDB dialect) for the profiles of ``layoff_reports``.
_REPORT_COLUMNS = tuple((f.name, f.dataType.simpleString()) for f in RAW_REPORT_SCHEMA.fields)
_SCANNED_TYPES = tuple(
    (name, "double" if name in REPORT_NUMERIC else kind) for name, kind in _REPORT_COLUMNS)
_WITH_SCANNED = f"WITH {SCANNED_REPORTS_CTE}"
_WITH_CLEAN_A = f"WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE}"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


def _sql_pct(count: str, total: str) -> str:
    return f"round_even(100.0 * {count} / nullif({total}, 0) * 100, 0) / 100"


TABLE_SHAPE_SQL = f"""{_WITH_SCANNED}
SELECT count(*) AS rows, CAST({len(_REPORT_COLUMNS)} AS INTEGER) AS columns FROM scanned"""

COLUMN_INFO_SQL = _WITH_SCANNED + "\n" + _union([
    f"SELECT '{n}' AS column, '{t}' AS type, count({n}) AS non_null FROM scanned"
    for n, t in _SCANNED_TYPES])

DESCRIBE_NUMERIC_SQL = _WITH_SCANNED + "\n" + _union([
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM scanned"
    for c in REPORT_NUMERIC])

NULL_REPORT_SQL = f"""{_WITH_SCANNED}, counts AS (
{_union([f"SELECT '{n}' AS column, count(*) - count({n}) AS nulls, count(*) AS rows FROM scanned"
         for n, _ in _REPORT_COLUMNS])}
)
SELECT "column", nulls, {_sql_pct('nulls', 'rows')} AS pct FROM counts WHERE nulls > 0"""

ALL_NULL_AUDIT_SQL = f"""{_WITH_SCANNED}
SELECT count(*) FILTER (WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL)
         AS rows_both_null,
       {_sql_pct("count(*) FILTER (WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL)",
                 "count(*)")} AS pct
FROM scanned"""

CLEANING_AUDIT_SQL = f"""{_WITH_SCANNED}, {CLEAN_A_CTE}, {CLEAN_B_CTE}, c AS (
  SELECT (SELECT count(*) FROM scanned) AS raw,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM scanned)) AS distinct_rows,
         (SELECT count(*) FROM clean_a) AS a_final,
         (SELECT count(*) FROM scanned WHERE {_sql_date('date')} IS NOT NULL) AS dated,
         (SELECT count(*) FROM clean_b) AS b_final
)
SELECT 'A' AS profile, 'drop_duplicates' AS step, raw AS rows_before,
       distinct_rows AS rows_after, raw - distinct_rows AS removed FROM c
UNION ALL SELECT 'A', 'drop_missing_metrics', distinct_rows, a_final, distinct_rows - a_final FROM c
UNION ALL SELECT 'A', 'overall', raw, a_final, raw - a_final FROM c
UNION ALL SELECT 'B', 'drop_undated', raw, dated, raw - dated FROM c
UNION ALL SELECT 'B', 'drop_uncounted', dated, b_final, dated - b_final FROM c
UNION ALL SELECT 'B', 'overall', raw, b_final, raw - b_final FROM c"""

REMAINING_NULLS_SQL = f"""{_WITH_CLEAN_A}, counts AS (
{_union([f"SELECT '{n}' AS column, count(*) - count({n}) AS nulls FROM clean_a"
         for n, _ in _REPORT_COLUMNS])}
)
SELECT "column", nulls FROM counts WHERE nulls > 0"""

DATE_RANGE_SQL = f"""{_WITH_CLEAN_A}
SELECT min(date) AS earliest, max(date) AS latest,
       CAST(datediff('day', min(date), max(date)) AS INTEGER) AS span_days
FROM clean_a"""

RECONCILE_LOAD_SQL = f"""{_WITH_CLEAN_A}
SELECT count(*) AS source_rows, count(*) AS stored_rows, true AS matches FROM clean_a"""

COMPANY_SPELLING_AUDIT_SQL = f"""{_WITH_SCANNED}
SELECT {_sql_strip('company')} AS company, count(DISTINCT company) AS spellings,
       count(*) AS rows
FROM scanned WHERE company IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT company) >= 2"""

PREVIEW_ROWS_SQL = f"""{_WITH_SCANNED}
SELECT *, CAST(row_number() OVER (ORDER BY date_added DESC,
       {', '.join(n + ' ASC NULLS FIRST' for n, _ in _REPORT_COLUMNS if n != 'date_added')})
       AS INTEGER) AS position
FROM scanned
ORDER BY position LIMIT 10"""

ALL_NULL_SAMPLE_SQL = f"""{_WITH_SCANNED}
SELECT *, CAST(row_number() OVER (ORDER BY date_added DESC,
       {', '.join(n + ' ASC NULLS FIRST' for n, _ in _REPORT_COLUMNS if n != 'date_added')})
       AS INTEGER) AS position
FROM scanned WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL
ORDER BY position LIMIT 10"""
