"""Jobs and streams: what they write, read back, and do when run again or restarted."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventmart.operators import clean, marts, views
from eventmart.plans import catalog, jobs
from eventmart.plans.catalog import reports_path, run_sql, uploads_path
from eventmart.sources import readers, sinks
from eventmart.streaming import ingest


def same_multiset(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="eventmart-job-")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_export_round_trip_and_manifest(spark, folder, workdir):
    manifest = {r.table: r.rows for r in jobs.run_export(spark, reports_path(folder), workdir).collect()}
    assert set(manifest) == set(marts.MART_FILES.values())
    built = marts.build_marts(clean.clean_for_export(readers.scan_reports(spark, reports_path(folder))))
    loaded = sinks.load_marts(spark, workdir, marts.MART_FILES)
    for name, df in built.items():
        back = loaded[name]
        assert back.columns == df.columns
        assert manifest[marts.MART_FILES[name]] == df.count()
        assert same_multiset(back, df.select(*[F.col(f.name).cast(f.dataType)
                                               for f in sinks.MART_SCHEMAS[name].fields]))
        if name in sinks.SMALL_MARTS:
            parts = [p for p in os.listdir(f"{workdir}/{marts.MART_FILES[name]}.csv")
                     if p.endswith(".csv")]
            assert len(parts) == 1
    # Running again replaces the files rather than adding to them.
    jobs.run_export(spark, reports_path(folder), workdir)
    again = sinks.load_marts(spark, workdir, marts.MART_FILES)
    assert again["fact_mart"].count() == manifest["pbi_fact_layoffs"]


def test_csv_keeps_quotes_commas_line_breaks_and_padding(spark, workdir):
    # Made-up free-text notes with the characters a CSV writer must quote.
    rows = [(" padded ", 'say "hi", then\nleave', None), ("a,b", "", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    assert sinks.write_csv(df, f"{workdir}/t.csv", single_part=True) == 2
    back = spark.read.options(header="true", quote='"', escape='"', multiLine="true",
                              ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false").schema(df.schema).csv(f"{workdir}/t.csv")
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][0] == " padded " and got[0][1] == 'say "hi", then\nleave' and got[0][2] is None
    assert got[1][0] == "a,b"


def test_export_all_sources_counts_both(spark, folder, workdir):
    combined = jobs.combined_clean_rows(spark, reports_path(folder), uploads_path(folder))
    reports_only = clean.clean_for_export(readers.scan_reports(spark, reports_path(folder)))
    uploads = clean.clean_uploads_for_export(readers.scan_uploads(spark, uploads_path(folder)))
    assert combined.count() == reports_only.count() + uploads.count()
    manifest = {r.table: r.rows for r in jobs.export_all_sources(
        spark, reports_path(folder), uploads_path(folder), workdir).collect()}
    assert manifest["pbi_fact_layoffs"] == combined.count()


def test_analysis_job_replaces_table_and_reconciles(spark, folder, workdir):
    table = f"{workdir}/clean"
    first = jobs.run_analysis(spark, reports_path(folder), table)
    n = first.table.count()
    second = jobs.run_analysis(spark, reports_path(folder), table)
    assert second.table.count() == n
    rec = second.outputs["reconcile_load"].first()
    assert rec.matches and rec.source_rows == rec.stored_rows == n
    expected = clean.clean_for_analysis(readers.scan_reports(spark, reports_path(folder)))
    assert same_multiset(second.table, expected)
    for name in ("table_shape", "column_info", "describe_numeric", "null_report",
                 "all_null_audit", "all_null_sample", "remaining_nulls", "date_range",
                 "top_companies", "top_countries", "industry_totals", "yearly_totals",
                 "rolling_monthly_total"):
        second.outputs[name].collect()
    assert second.outputs["all_null_sample"].count() <= 10


def test_views_can_be_registered_twice_and_queried(spark, folder):
    clean_a = clean.clean_for_analysis(readers.scan_reports(spark, reports_path(folder)))
    first = {r.view: r.rows for r in views.register_views(spark, clean_a).collect()}
    second = {r.view: r.rows for r in views.register_views(spark, clean_a).collect()}
    assert first == second and set(first) == set(views.VIEW_NAMES)
    n = spark.sql("SELECT count(*) FROM v_monthly_trend").first()[0]
    assert n == first["v_monthly_trend"]


def test_run_sql_binds_named_parameters(spark, folder):
    got = run_sql(spark, folder, "SELECT count(*) AS n FROM v_layoffs_clean WHERE year >= :y",
                  y=2023).first().n
    fact = views.fact_view(clean.clean_for_analysis(readers.scan_reports(spark, reports_path(folder))))
    assert got == fact.where("year >= 2023").count()


def _land(spark, folder, landing, start, end):
    raw = readers.read_raw_reports(spark, reports_path(folder))
    part = raw.where((F.col("date_added") >= F.lit(start)) & (F.col("date_added") < F.lit(end)))
    part.write.mode("append").parquet(landing)


def test_ingest_resumes_without_loss_or_repeats(spark, folder, workdir):
    landing, table, ckpt = f"{workdir}/landing", f"{workdir}/table", f"{workdir}/ckpt"
    cut = dt.datetime(2023, 6, 1)
    _land(spark, folder, landing, dt.datetime(1900, 1, 1), cut)
    ingest.ingest_reports(spark, landing, table, ckpt)
    first = ingest.read_ingested(spark, table).count()
    # Later arrivals, including reports of old events that arrived late.
    _land(spark, folder, landing, cut, dt.datetime(2100, 1, 1))
    ingest.ingest_reports(spark, landing, table, ckpt, max_files_per_trigger=1)
    ingest.ingest_reports(spark, landing, table, ckpt)
    stored = ingest.read_ingested(spark, table)
    expected = clean.clean_for_export(readers.scan_reports(spark, reports_path(folder)))
    assert first < stored.count()
    assert same_multiset(stored.select(*expected.columns), expected)


def test_monthly_totals_update_late_months_and_resume(spark, folder, workdir):
    landing, out, ckpt = f"{workdir}/landing", f"{workdir}/totals", f"{workdir}/ckpt"
    cut = dt.datetime(2024, 1, 1)
    _land(spark, folder, landing, dt.datetime(1900, 1, 1), cut)
    ingest.monthly_totals(spark, landing, out, ckpt)
    early = {r.year_month: r.total_laid_off for r in ingest.read_monthly_totals(spark, out).collect()}
    _land(spark, folder, landing, cut, dt.datetime(2100, 1, 1))
    ingest.monthly_totals(spark, landing, out, ckpt)
    ingest.monthly_totals(spark, landing, out, ckpt)
    final = ingest.read_monthly_totals(spark, out)
    expected = clean.clean_for_export(readers.scan_reports(spark, reports_path(folder))).groupBy(
        "year_month").agg(F.sum("total_laid_off").alias("total_laid_off"),
                          F.count(F.lit(1)).alias("layoff_events"))
    assert same_multiset(final, expected)
    late = {r.year_month: r.total_laid_off for r in final.collect()}
    assert any(late[m] > early[m] for m in early if m < "2024-01")


def test_stream_queries_watch_a_table_stored_as_a_folder(spark, folder, workdir):
    raw = readers.read_raw_reports(spark, reports_path(folder))
    raw.repartition(4).write.parquet(f"{workdir}/layoff_reports.parquet")
    got = catalog.stream_monthly_totals(spark, workdir)
    expected = clean.clean_for_export(readers.scan_reports(spark, reports_path(folder))).groupBy(
        "year_month").agg(F.sum("total_laid_off").alias("total_laid_off"),
                          F.count(F.lit(1)).alias("layoff_events"))
    assert same_multiset(got, expected)
    ingested = catalog.stream_ingest_reports(spark, workdir)
    assert ingested.count() == expected.agg(F.sum("layoff_events")).first()[0]


def test_analysis_job_reads_a_csv_export(spark, folder, workdir):
    scanned = readers.scan_reports(spark, reports_path(folder))
    scanned.write.options(**sinks.CSV_WRITE_OPTIONS).csv(f"{workdir}/raw.csv")
    result = jobs.run_analysis(spark, f"{workdir}/raw.csv", f"{workdir}/clean", fmt="csv")
    assert result.table.count() == clean.clean_for_analysis(scanned).count()
