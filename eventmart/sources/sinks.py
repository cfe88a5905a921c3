"""Sinks: the stored clean table, headed CSV exports of the marts, and their typed reload.

Row counts for manifests are taken with ``DataFrame.observe`` while the data is
written, so a manifest never costs a second pass over the written rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.sources import versions

# Marts whose size is bounded by a vocabulary, a calendar or a top-k. They are
# written as a single part; the fact mart grows with the data and keeps its
# partitions, so no single task writes every event.
SMALL_MARTS = ("company_mart", "country_mart", "industry_mart", "yearly_mart", "rolling_mart")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
}

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_DATE, _B = T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Declared types of each exported mart, used when the files are read back.
MART_SCHEMAS = {
    "fact_mart": _schema(("company", _S), ("industry", _S), ("country", _S), ("stage", _S),
                         ("date", _DATE), ("year", _I), ("month", _S), ("year_month", _S),
                         ("total_laid_off", _L), ("percentage_laid_off", _D),
                         ("funds_raised_millions", _D)),
    "company_mart": _schema(("company", _S), ("total_laid_off", _L), ("layoff_events", _L),
                            ("first_layoff", _DATE), ("last_layoff", _DATE), ("industry", _S),
                            ("country", _S), ("rank", _L), ("avg_per_event", _L)),
    "country_mart": _schema(("country", _S), ("total_laid_off", _L), ("layoff_events", _L),
                            ("companies", _L), ("pct_of_global", _D), ("rank", _L)),
    "industry_mart": _schema(("industry", _S), ("total_laid_off", _L), ("layoff_events", _L),
                             ("companies", _L), ("avg_pct_laid_off", _D),
                             ("avg_per_event", _L), ("rank", _L)),
    "yearly_mart": _schema(("year", _I), ("total_laid_off", _L), ("layoff_events", _L),
                           ("companies", _L), ("countries", _L), ("yoy_change", _D),
                           ("yoy_pct_change", _D)),
    "rolling_mart": _schema(("year_month", _S), ("total_laid_off", _L), ("rolling_3m", _L),
                            ("rolling_3m_peak", _B), ("date", _DATE), ("year", _I)),
}


def write_table(df: DataFrame, path: str) -> int:
    """Replace the table stored at ``path`` with ``df``; returns the rows written.

    Readers see the old table until the new one is complete; a failed write changes nothing.
    """
    obs, draft = Observation("write_table"), versions.Draft(df.sparkSession, path)
    draft.write("table", df.observe(obs, F.count(F.lit(1)).alias("rows")))
    draft.publish()
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_table`` stored last at ``path``."""
    version = versions.latest(spark, path)
    if version is None:
        raise ValueError(f"no table is stored at {path}")
    return version.table("table")


def write_csv(df: DataFrame, path: str, single_part: bool = False) -> int:
    """Write ``df`` as headed CSV at ``path``, replacing it; returns the data rows written.

    Values keep outer whitespace, nulls are empty fields, and fields holding commas,
    quotes or line breaks are quoted with quotes doubled. ``single_part`` writes one
    part file, for results of bounded size.
    """
    obs = Observation(f"csv:{path}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_part:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def export_csv(spark: SparkSession, marts: Mapping[str, DataFrame], out_dir: str,
               file_names: Mapping[str, str]) -> DataFrame:
    """Write each mart as headed CSV under ``out_dir`` and return the manifest.

    Each mart goes to ``<out_dir>/<file name>.csv``. The manifest has one row per
    file: ``table`` (file name without extension) and ``rows`` (data rows written).
    """
    def write(name: str) -> tuple[str, int]:
        file_name = file_names[name]
        return file_name, write_csv(marts[name], f"{out_dir}/{file_name}.csv",
                                    single_part=name in SMALL_MARTS)

    # The writes are independent Spark jobs; submitting them together lets the
    # short jobs of the small marts use slots the large fact-mart write leaves free.
    with ThreadPoolExecutor(max_workers=max(1, len(marts))) as pool:
        manifest = list(pool.map(write, list(marts)))
    return spark.createDataFrame(manifest, "table string, rows bigint")


def load_marts(spark: SparkSession, out_dir: str,
               file_names: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the exported marts back with declared types; empty fields read as null."""
    reader = spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                                ignoreLeadingWhiteSpace="false",
                                ignoreTrailingWhiteSpace="false", nullValue="",
                                dateFormat="yyyy-MM-dd", mode="FAILFAST")
    return {name: reader.schema(MART_SCHEMAS[name]).csv(f"{out_dir}/{file_names[name]}.csv")
            for name in file_names}


def mart_file_summary(marts: Mapping[str, DataFrame], file_names: Mapping[str, str]) -> DataFrame:
    """One row per reloaded file: ``table``, data ``rows`` and ``columns``, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(file_names[name]).alias("table"), "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in marts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
