"""Declared-schema readers for the raw event tables and the saved dashboard requests.

Raw reports arrive with every event column as text, exactly as typed into a
spreadsheet. Readers never infer types: the schema is declared, so a new file can
not silently change a column's type, and Parquet scans can prune columns.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import NULL_TOKENS, WHITESPACE_CLASS, null_tokens_to_null, parse_number
from eventmart.functions.columns import NUMBER_PATTERN

REPORT_NUMERIC = ("total_laid_off", "percentage_laid_off", "funds_raised_millions")
UPLOAD_NUMERIC = ("total_laid_off", "percentage_laid_off", "funds_raised")

RAW_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "company", "location", "industry", "total_laid_off", "percentage_laid_off",
        "date", "source", "stage", "funds_raised_millions", "country",
    )]
    + [T.StructField("date_added", T.TimestampType())]
)

RAW_UPLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "company", "location_hq", "industry", "country", "stage", "date",
        "total_laid_off", "percentage_laid_off", "funds_raised", "notes",
    )]
    + [T.StructField("uploaded_at", T.TimestampType())]
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("year_start", T.IntegerType()),
    T.StructField("year_end", T.IntegerType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


def type_raw_text(raw: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    """Null the spreadsheet null spellings in every text column; parse numeric columns.

    Columns keep their names and order. One ``select`` of built-in expressions, so
    this fuses with the scan into a single code-generated stage.
    """
    cols = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        if field.name in numeric:
            # No null spelling is a plain number, so numbers parse from the raw text
            # directly; this keeps the expression small.
            c = parse_number(c)
        elif isinstance(field.dataType, T.StringType):
            c = null_tokens_to_null(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_raw_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw report table as stored: every event column text, ``date_added`` a timestamp."""
    return spark.read.schema(RAW_REPORT_SCHEMA).parquet(path)


def scan_reports(spark: SparkSession, path: str) -> DataFrame:
    """Raw reports with null spellings as null and the three numeric columns as doubles.

    One row per stored row, repeats kept; ``date`` stays text for the cleaning step.
    """
    return type_raw_text(read_raw_reports(spark, path), REPORT_NUMERIC)


def scan_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Manual spreadsheet uploads under their own column names, typed like reports."""
    raw = spark.read.schema(RAW_UPLOAD_SCHEMA).parquet(path)
    return type_raw_text(raw, UPLOAD_NUMERIC)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Saved dashboard and report requests (slicer parameters), with a declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             numeric: tuple[str, ...] = REPORT_NUMERIC, multi_line: bool = True) -> DataFrame:
    """Read headed CSV exports of raw reports as text, then type them like ``scan_reports``.

    Every column is read as text first, so null spellings are recognised before any
    cast. Doubled quotes escape quotes and quoted fields may span lines; set
    ``multi_line=False`` for large files without embedded newlines so Spark can split
    them across tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
    )
    if schema is None:
        header = reader.csv(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType()) for f in header.fields])
    return type_raw_text(reader.schema(schema).csv(path), numeric)


def normalized_header(name: str) -> str:
    """A column name stripped and in lower case, each remaining space an underscore."""
    return name.strip().lower().replace(" ", "_")


def scan_csv_folder(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Reports from a folder of headed CSV files whose headers differ in spelling and order.

    Columns are matched by normalized name, never by position; columns that a file lacks are
    null and unknown ones are left out. A first pass finds each file's header, the line with
    the most known names, and files of one layout are then read together. A file without any
    known name raises an error. Only headers and file names reach the driver.
    """
    names = RAW_REPORT_SCHEMA.names
    cells = F.transform(F.split(F.lower("value"), ","),
                        lambda c: F.replace(F.trim(c, F.lit(' "\t\ufeff')), F.lit(" "), F.lit("_")))
    known = F.size(F.array_intersect(cells, F.array(*map(F.lit, names))))
    layouts = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), known.alias("known"), "value")
               .groupBy("file").agg(F.max(F.struct("known", "value")).alias("header"))
               .groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect())
    parts = []
    for header, files in layouts:
        if not header["known"]:
            raise ValueError(f"no report header in {files}")
        found = [normalized_header(n) for n in next(csv.reader([header["value"].lstrip("\ufeff")]))]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in found])
        typed = scan_csv(spark, [unquote(f) for f in files], schema, multi_line=multi_line)
        parts.append(typed.select(*[n for n in names if n in found]))
    scanned = type_raw_text(spark.createDataFrame([], RAW_REPORT_SCHEMA), REPORT_NUMERIC)
    for part in parts:
        if "date_added" in part.columns:
            part = part.withColumn("date_added", F.col("date_added").try_cast("timestamp"))
        scanned = scanned.unionByName(part, allowMissingColumns=True)
    return scanned


# Equivalent SQL (DuckDB dialect) for the scan, used by the tests as an independent
# statement of what ``scan_reports`` returns over the ``layoff_reports`` table.
def _sql_null_tokens(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def _sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def _sql_number(col: str) -> str:
    s = _sql_strip(_sql_null_tokens(col))
    return f"CASE WHEN regexp_full_match({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END"


def _sql_typed(columns: tuple[str, ...], numeric: tuple[str, ...], stamp: str) -> str:
    parts = [
        f"{_sql_number(c) if c in numeric else _sql_null_tokens(c)} AS {c}" for c in columns
    ]
    return ",\n    ".join(parts + [stamp])


SCANNED_REPORTS_CTE = f"""scanned AS (
  SELECT
    {_sql_typed(tuple(f.name for f in RAW_REPORT_SCHEMA.fields[:-1]), REPORT_NUMERIC, 'date_added')}
  FROM layoff_reports
)"""

SCANNED_UPLOADS_CTE = f"""scanned_uploads AS (
  SELECT
    {_sql_typed(tuple(f.name for f in RAW_UPLOAD_SCHEMA.fields[:-1]), UPLOAD_NUMERIC, 'uploaded_at')}
  FROM layoff_uploads
)"""

SCAN_REPORTS_SQL = f"WITH {SCANNED_REPORTS_CTE}\nSELECT * FROM scanned"
