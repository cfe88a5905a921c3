"""End-to-end jobs: the analysis job (profile A) and the dashboard export (profile B).

``run_analysis`` scans raw reports, profiles them, cleans them with profile A,
replaces the stored clean table, reconciles the stored count with the cleaned
count, and answers the five headline questions *from the stored table* (so the
answers reflect what was persisted, and the lineage back to the raw scan is cut).

``run_export`` cleans with profile B once, persists that table for the six marts,
writes each mart as headed CSV and returns the manifest of rows per file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import headline, profile
from eventmart.operators.clean import StepCounts, clean_for_analysis, clean_for_export, \
    clean_uploads_for_export, uploads_as_reports
from eventmart.operators.marts import MART_FILES, build_marts, fact_mart
from eventmart.sources.readers import scan_csv, scan_reports, scan_uploads
from eventmart.sources import versions
from eventmart.sources.sinks import export_csv, read_table, write_table


@dataclass
class AnalysisResult:
    """The stored clean table as read back, and the job's named side outputs."""

    table: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)


def scan_source(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw reports from Parquet (declared schema) or from a headed CSV export."""
    if fmt == "csv":
        return scan_csv(spark, path)
    if fmt != "parquet":
        raise ValueError(f"unsupported report format: {fmt}")
    return scan_reports(spark, path)


def run_analysis(spark: SparkSession, reports_path: str, table_path: str,
                 fmt: str = "parquet") -> AnalysisResult:
    """Profile, clean (profile A), store, reconcile and answer the headline questions.

    The table stored at ``table_path`` is replaced on every run, never appended to. Each
    profile, check and answer is computed in the run and stored under ``<table_path>_results``,
    in concurrent jobs; ``outputs`` reads these tables.
    """
    scanned = scan_source(spark, reports_path, fmt)
    counts = StepCounts()
    cleaned_rows = write_table(clean_for_analysis(scanned, counts), table_path)
    stored = read_table(spark, table_path)
    results = versions.Draft(spark, f"{table_path}_results")
    results.write_all({
        "table_shape": profile.table_shape(scanned),
        "column_info": profile.column_info(scanned),
        "describe_numeric": profile.describe_numeric(scanned),
        "null_report": profile.null_report(scanned),
        "all_null_audit": profile.all_null_audit(scanned),
        "all_null_sample": profile.all_null_sample(scanned),
        "removed_rows": counts.rows(spark),
        "remaining_nulls": profile.remaining_nulls(stored),
        "date_range": profile.date_range(stored),
        "reconcile_load": profile.reconcile_count(cleaned_rows, stored),
        "top_companies": headline.top_companies(stored),
        "top_countries": headline.top_countries(stored),
        "industry_totals": headline.industry_totals(stored),
        "yearly_totals": headline.yearly_totals(stored),
        "rolling_monthly_total": headline.rolling_monthly_total(stored),
    })
    version = results.publish()
    return AnalysisResult(table=stored, outputs={name: version.table(name) for name in version.tables})


def store_events_by_year(spark: SparkSession, reports_path: str, table_path: str,
                         fmt: str = "parquet") -> DataFrame:
    """Replace the clean table stored at ``table_path``, one folder per event year; returns it.

    Filters on ``year`` then read the folders of those years only. Rows without a date are
    stored under a null year. A year with very many rows is written by several tasks. Where the
    reports are files of the same state as at the last run, the stored table is returned as it is.
    """
    reports = scan_source(spark, reports_path, fmt)
    mark, present = versions.source_mark(spark.read.format(fmt).load(reports_path)), versions.latest(spark, table_path)
    if present is None or present.mark != mark:
        events = clean_for_analysis(reports).withColumn("year", F.year("date"))
        draft = versions.Draft(spark, table_path)
        draft.write("events", events.hint("rebalance", F.col("year")), partition_by=["year"])
        present = draft.publish(mark)
    return present.table("events")


def _export(spark: SparkSession, clean_b: DataFrame, out_dir: str) -> DataFrame:
    events = fact_mart(clean_b).persist(StorageLevel.MEMORY_AND_DISK)  # the columns that marts read
    try:
        return export_csv(spark, build_marts(events), out_dir, MART_FILES)
    finally:
        events.unpersist()


def run_export(spark: SparkSession, reports_path: str, out_dir: str,
               fmt: str = "parquet") -> DataFrame:
    """Clean with profile B, build the six marts, write them as CSV; returns the manifest.

    Files of the same names under ``out_dir`` are replaced.
    """
    return _export(spark, clean_for_export(scan_source(spark, reports_path, fmt)), out_dir)


def combined_clean_rows(spark: SparkSession, reports_path: str, uploads_path: str) -> DataFrame:
    """Profile-B rows of reports plus those of uploads, matched by column name.

    Rows present in both sources are not merged; both count.
    """
    reports = clean_for_export(scan_reports(spark, reports_path))
    uploads = uploads_as_reports(clean_uploads_for_export(scan_uploads(spark, uploads_path)))
    return reports.unionByName(uploads.select(*reports.columns))


def export_all_sources(spark: SparkSession, reports_path: str, uploads_path: str,
                       out_dir: str) -> DataFrame:
    """The export over reports and uploads together as one event set; returns the manifest."""
    return _export(spark, combined_clean_rows(spark, reports_path, uploads_path), out_dir)
