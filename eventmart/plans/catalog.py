"""Every query as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as Parquet: ``layoff_reports``,
``layoff_uploads`` and ``slicer_requests``. Each function reads what it needs,
runs the operators and returns a ``DataFrame``. Jobs that write (the stored table,
CSV exports, streams) write under the shared folder named by the session's
``spark.checkpoint.dir`` (see ``workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import charts, clean, events, headline, levels, marts, matching, measures, \
    profile, quality, reports, slicers, views
from eventmart.plans import jobs, refresh, star
from eventmart.sources.workspace import scratch_path, stored_path
from eventmart.sources import readers, sinks
from eventmart.streaming import ingest


def reports_path(data_dir: str) -> str:
    """The raw reports table under ``data_dir``."""
    return f"{data_dir}/layoff_reports.parquet"


def uploads_path(data_dir: str) -> str:
    """The manual uploads table under ``data_dir``."""
    return f"{data_dir}/layoff_uploads.parquet"


def requests_path(data_dir: str) -> str:
    """The saved dashboard requests table under ``data_dir``."""
    return f"{data_dir}/slicer_requests.parquet"


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_reports(spark, reports_path(data_dir))


def _clean_a(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_for_analysis(_scanned(spark, data_dir))


def _clean_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_for_export(_scanned(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.fact_view(_clean_a(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_requests(spark, requests_path(data_dir))


# Scans, cleaning and jobs ---------------------------------------------------

def scan_reports(spark, data_dir):
    """Raw reports with null spellings as null and the three numeric columns as numbers."""
    return _scanned(spark, data_dir)


def clean_for_analysis(spark, data_dir):
    """Cleaning profile A: deduplicated, metric-bearing, filled, dated and stripped rows."""
    return _clean_a(spark, data_dir)


def clean_for_export(spark, data_dir):
    """Cleaning profile B: dated, counted rows with truncated counts and calendar columns."""
    return _clean_b(spark, data_dir)


def clean_uploads_for_export(spark, data_dir):
    """Profile-B cleaning of manual uploads under their own column names."""
    return clean.clean_uploads_for_export(readers.scan_uploads(spark, uploads_path(data_dir)))


def run_analysis(spark, data_dir):
    """Analysis job: profile, clean with profile A, store, reconcile; returns the stored table."""
    return jobs.run_analysis(spark, reports_path(data_dir),
                             stored_path(spark, "analysis", reports_path(data_dir))).table


def run_export(spark, data_dir):
    """Export job: six marts written as headed CSV; returns rows per file."""
    return jobs.run_export(spark, reports_path(data_dir),
                           stored_path(spark, "export", reports_path(data_dir)))


def export_all_sources(spark, data_dir):
    """Export over reports and uploads together; returns rows per file."""
    return jobs.export_all_sources(spark, reports_path(data_dir), uploads_path(data_dir),
                                   stored_path(spark, "export-all", reports_path(data_dir)))


def reload_marts(spark, data_dir):
    """Export, then read the six files back with declared types; rows and columns per file."""
    out_dir = stored_path(spark, "reloaded", reports_path(data_dir))
    jobs.run_export(spark, reports_path(data_dir), out_dir)
    loaded = sinks.load_marts(spark, out_dir, marts.MART_FILES)
    return sinks.mart_file_summary(loaded, marts.MART_FILES)


def refresh_marts(spark, data_dir):
    """Marts of all earlier years brought up to date with the reports of the latest; changed figures."""
    return refresh.refresh_latest_year(spark, _scanned(spark, data_dir), scratch_path(spark, "marts"))


def register_views(spark, data_dir):
    """Store the clean table and (re)define the five named views; rows per view."""
    path = stored_path(spark, "views", reports_path(data_dir))
    sinks.write_table(_clean_a(spark, data_dir), path)
    return views.register_views(spark, sinks.read_table(spark, path))


def reconcile_load(spark, data_dir):
    """Store the clean table and compare the stored row count with the cleaned count."""
    path = stored_path(spark, "reconciled", reports_path(data_dir))
    cleaned = sinks.write_table(_clean_a(spark, data_dir), path)
    return profile.reconcile_count(cleaned, sinks.read_table(spark, path))


def run_sql(spark, data_dir, sql: str | None = None, **params):
    """Analyst SQL with named parameters over the stored clean table and its views.

    The table, ``layoffs``, is the one that ``store_events_by_year`` keeps. The first question
    stores it where it is missing or older than the reports; all later ones, in other sessions too,
    read it. A filter on ``year`` reads only the files of those years.
    """
    path = stored_path(spark, "events-by-year", reports_path(data_dir))
    table = jobs.store_events_by_year(spark, reports_path(data_dir), path)
    views.register_views(spark, table)
    table.createOrReplaceTempView("layoffs")
    if sql is None:
        sql = ("SELECT company, country, industry, total_laid_off, layoff_events "
               "FROM v_company_summary WHERE industry = :industry "
               "ORDER BY total_laid_off DESC, company, country LIMIT :top_n")
        params = params or {"industry": "Hardware", "top_n": 10}
    return spark.sql(sql, args=params)


def _landing(spark: SparkSession, table_path: str) -> tuple[str, str]:
    """Folder and file pattern a stream watches for the table at ``table_path``.

    A table stored as one file is watched in its folder under its own name; a table
    stored as a folder of part files is watched as that folder.
    """
    files = spark.read.parquet(table_path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(table_path.rstrip("/").split("/")[-1]):
        folder, name = table_path.rstrip("/").rsplit("/", 1)
        return folder, name
    return table_path, "*.parquet"


def stream_ingest_reports(spark, data_dir):
    """Stream the reports through profile B into a stored table; returns that table."""
    table_dir = stored_path(spark, "ingested", reports_path(data_dir))
    landing, pattern = _landing(spark, reports_path(data_dir))
    ingest.ingest_reports(spark, landing, table_dir, f"{table_dir}_checkpoint", file_glob=pattern)
    return ingest.read_ingested(spark, table_dir)


def stream_monthly_totals(spark, data_dir):
    """Stream the reports into running monthly totals; returns the latest totals."""
    snapshot_dir = stored_path(spark, "monthly-totals", reports_path(data_dir))
    landing, pattern = _landing(spark, reports_path(data_dir))
    ingest.monthly_totals(spark, landing, snapshot_dir, f"{snapshot_dir}_checkpoint",
                          file_glob=pattern)
    return ingest.read_monthly_totals(spark, snapshot_dir)


# Profiling ------------------------------------------------------------------

def table_shape(spark, data_dir):
    """Row and column counts of the scanned reports."""
    return profile.table_shape(_scanned(spark, data_dir))


def preview_rows(spark, data_dir):
    """The ten newest scanned reports in a stated order, numbered."""
    return profile.preview(_scanned(spark, data_dir), 10)


def column_info(spark, data_dir):
    """Name, type and non-null count of every scanned column."""
    return profile.column_info(_scanned(spark, data_dir))


def describe_numeric(spark, data_dir):
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return profile.describe_numeric(_scanned(spark, data_dir))


def describe_numeric_approx(spark, data_dir):
    """Exact counts and sketch-based quartiles of the numeric columns, for very large inputs."""
    return profile.describe_numeric_approx(_scanned(spark, data_dir))


def null_report(spark, data_dir):
    """Null counts and shares of the scanned columns that have nulls, highest share first."""
    return profile.null_report(_scanned(spark, data_dir))


def all_null_audit(spark, data_dir):
    """Count and share of reports missing both head count and percentage."""
    return profile.all_null_audit(_scanned(spark, data_dir))


def all_null_sample(spark, data_dir):
    """Up to ten reports missing both metrics, in a stated order, shown beside the audit."""
    return profile.all_null_sample(_scanned(spark, data_dir))


def cleaning_audit(spark, data_dir):
    """Rows before, after and removed at each dropping step of both profiles."""
    return profile.cleaning_audit(_scanned(spark, data_dir))


def remaining_nulls(spark, data_dir):
    """Columns still holding nulls after profile A, with their counts."""
    return profile.remaining_nulls(_clean_a(spark, data_dir))


def date_range(spark, data_dir):
    """Earliest and latest event dates after profile A, and the days between."""
    return profile.date_range(_clean_a(spark, data_dir))


def company_spelling_audit(spark, data_dir):
    """Company names reported under several paddings, which profile A counts apart."""
    return profile.company_spelling_audit(_scanned(spark, data_dir))


def approx_companies_by_country(spark, data_dir):
    """Country totals with an approximate distinct company count."""
    return profile.approx_companies_by_country(_clean_b(spark, data_dir))


# Headline questions -----------------------------------------------------------

def top_companies(spark, data_dir):
    """The 20 company-country pairs with the most people laid off."""
    return headline.top_companies(_clean_a(spark, data_dir))


def top_countries(spark, data_dir):
    """The 20 countries with the most people laid off, Unknown excluded."""
    return headline.top_countries(_clean_a(spark, data_dir))


def industry_totals(spark, data_dir):
    """Totals, events and average per event for every industry but Unknown."""
    return headline.industry_totals(_clean_a(spark, data_dir))


def yearly_totals(spark, data_dir):
    """People laid off and events per calendar year."""
    return headline.yearly_totals(_clean_a(spark, data_dir))


def rolling_monthly_total(spark, data_dir):
    """Monthly totals with a rolling three-month sum over months present."""
    return headline.rolling_monthly_total(_clean_a(spark, data_dir))


# Views ------------------------------------------------------------------------

def fact_view(spark, data_dir):
    """Dated, counted clean events with calendar columns."""
    return _fact(spark, data_dir)


def company_summary_view(spark, data_dir):
    """Per company, country and industry: events, totals, averages and dates."""
    return views.company_summary_view(_fact(spark, data_dir))


def industry_summary_view(spark, data_dir):
    """Per industry: events, companies, totals, averages and dates."""
    return views.industry_summary_view(_fact(spark, data_dir))


def country_summary_view(spark, data_dir):
    """Per country: events, companies, total and share of the global total."""
    return views.country_summary_view(_fact(spark, data_dir))


def monthly_trend_view(spark, data_dir):
    """Monthly totals with a rounded rolling three-month mean."""
    return views.monthly_trend_view(_fact(spark, data_dir))


# Slicers ----------------------------------------------------------------------

def slice_by_industry(spark, data_dir):
    """Top ten companies within Hardware."""
    return slicers.slice_by_industry(_fact(spark, data_dir), "Hardware", 10)


def slice_by_country(spark, data_dir):
    """United States totals per industry and year, 2022 to 2023."""
    return slicers.slice_by_country(_fact(spark, data_dir), "United States", 2022, 2023)


def slice_by_timeline(spark, data_dir):
    """Totals per year, quarter and industry, 2022 to 2023."""
    return slicers.slice_by_timeline(_fact(spark, data_dir), 2022, 2023)


def slice_combined(spark, data_dir):
    """Pattern slice over all industries and countries, 2022 to 2023."""
    return slicers.slice_combined(_fact(spark, data_dir), "%", "%", 2022, 2023)


def slice_rolling(spark, data_dir):
    """Monthly totals and rolling mean for the United States."""
    return slicers.slice_rolling(_fact(spark, data_dir), "United States", "%")


def sector_slices_batch(spark, data_dir):
    """Every saved sector request answered, tagged with its id."""
    return slicers.sector_slices_batch(_fact(spark, data_dir), _requests(spark, data_dir))


def region_slices_batch(spark, data_dir):
    """Every saved region request answered, tagged with its id."""
    return slicers.region_slices_batch(_fact(spark, data_dir), _requests(spark, data_dir))


def timeline_slices_batch(spark, data_dir):
    """Every saved timeline request answered, tagged with its id."""
    return slicers.timeline_slices_batch(_fact(spark, data_dir), _requests(spark, data_dir))


def combined_slices_batch(spark, data_dir):
    """Every saved combined request answered, tagged with its id."""
    return slicers.combined_slices_batch(_fact(spark, data_dir), _requests(spark, data_dir))


def rolling_slices_batch(spark, data_dir):
    """Every saved rolling request answered, tagged with its id."""
    return slicers.rolling_slices_batch(_fact(spark, data_dir), _requests(spark, data_dir))


# Ranked reports ----------------------------------------------------------------

def company_ranking_report(spark, data_dir):
    """The 30 largest company, country and industry groups, ranked."""
    return reports.company_ranking_report(_fact(spark, data_dir))


def country_ranking_report(spark, data_dir):
    """Every country ranked, with its share of the global total."""
    return reports.country_ranking_report(_fact(spark, data_dir))


def industry_ranking_report(spark, data_dir):
    """Every industry ranked, with rounded averages."""
    return reports.industry_ranking_report(_fact(spark, data_dir))


def yearly_change_report(spark, data_dir):
    """Yearly totals with change from the previous year present."""
    return reports.yearly_change_report(_fact(spark, data_dir))


def rolling_trend_report(spark, data_dir):
    """Monthly totals with a rounded rolling three-month mean, for export."""
    return reports.rolling_trend_report(_fact(spark, data_dir))


# Marts -------------------------------------------------------------------------

def fact_mart(spark, data_dir):
    """Profile-B events in dashboard column order."""
    return marts.fact_mart(_clean_b(spark, data_dir))


def company_mart(spark, data_dir):
    """Top 30 companies with dates, usual industry and country, rank and average."""
    return marts.company_mart(_clean_b(spark, data_dir))


def country_mart(spark, data_dir):
    """Every country with companies, share of the global total and rank."""
    return marts.country_mart(_clean_b(spark, data_dir))


def industry_mart(spark, data_dir):
    """Every industry with companies, averages and rank."""
    return marts.industry_mart(_clean_b(spark, data_dir))


def yearly_mart(spark, data_dir):
    """Yearly totals, companies, countries and change from the previous year present."""
    return marts.yearly_mart(_clean_b(spark, data_dir))


def rolling_mart(spark, data_dir):
    """Monthly totals, rounded rolling mean, peak flag, month start and year."""
    return marts.rolling_mart(_clean_b(spark, data_dir))


# Measures ------------------------------------------------------------------------

def kpi_total(spark, data_dir):
    """Measure: total people laid off."""
    return measures.kpi_total(fact_mart(spark, data_dir))


def kpi_events(spark, data_dir):
    """Measure: number of events."""
    return measures.kpi_events(fact_mart(spark, data_dir))


def kpi_companies(spark, data_dir):
    """Measure: distinct companies, a missing name counting once."""
    return measures.kpi_companies(fact_mart(spark, data_dir))


def kpi_countries(spark, data_dir):
    """Measure: distinct countries."""
    return measures.kpi_countries(fact_mart(spark, data_dir))


def kpi_avg_per_event(spark, data_dir):
    """Measure: people laid off per event, unrounded."""
    return measures.kpi_avg_per_event(fact_mart(spark, data_dir))


def kpi_avg_pct(spark, data_dir):
    """Measure: mean percentage laid off."""
    return measures.kpi_avg_pct(fact_mart(spark, data_dir))


def kpi_year_total(spark, data_dir):
    """Measure: people laid off in 2023, whatever year slicer is set."""
    return measures.kpi_year_total(fact_mart(spark, data_dir), 2023)


def kpi_industry_total(spark, data_dir):
    """Measure: people laid off in AI, whatever industry slicer is set."""
    return measures.kpi_industry_total(fact_mart(spark, data_dir), "AI")


def kpi_country_total(spark, data_dir):
    """Measure: people laid off in the United States."""
    return measures.kpi_country_total(fact_mart(spark, data_dir), "United States")


def kpi_country_share(spark, data_dir):
    """Measure: the United States share of all people laid off."""
    return measures.kpi_country_share(fact_mart(spark, data_dir), "United States")


def kpi_country_share_label(spark, data_dir):
    """Label: the United States share as a percent text."""
    return measures.kpi_country_share_label(fact_mart(spark, data_dir), "United States")


def kpi_top_company_total(spark, data_dir):
    """Measure: total of the top-ranked company."""
    return measures.kpi_top_company_total(company_mart(spark, data_dir))


def kpi_top_company_name(spark, data_dir):
    """Measure: name of the top-ranked company."""
    return measures.kpi_top_company_name(company_mart(spark, data_dir))


def kpi_peak_year_total(spark, data_dir):
    """Measure: yearly mart total for 2023."""
    return measures.kpi_peak_year_total(yearly_mart(spark, data_dir), 2023)


def kpi_yoy_label(spark, data_dir):
    """Label: latest year's percent change against the previous year present."""
    return measures.kpi_yoy_label(yearly_mart(spark, data_dir))


def kpi_rolling_peak(spark, data_dir):
    """Measure: the peak rounded rolling three-month mean."""
    return measures.kpi_rolling_peak(rolling_mart(spark, data_dir))


def kpi_rolling_peak_label(spark, data_dir):
    """Label: the rolling peak with separators and its month."""
    return measures.kpi_rolling_peak_label(rolling_mart(spark, data_dir))


def kpi_industry_avg(spark, data_dir):
    """Measure: Hardware's average per event."""
    return measures.kpi_industry_avg(industry_mart(spark, data_dir), "Hardware")


def kpi_industry_mart_total(spark, data_dir):
    """Measure: AI's total from the industry mart."""
    return measures.kpi_industry_mart_total(industry_mart(spark, data_dir), "AI")


def kpi_industry_ratio(spark, data_dir):
    """Measure: Hardware's average per event over AI's total, as defined for the dashboard."""
    return measures.kpi_industry_ratio(industry_mart(spark, data_dir), "Hardware", "AI")


def kpi_total_thousands(spark, data_dir):
    """Label: total in thousands with one decimal and a K."""
    return measures.kpi_total_thousands(fact_mart(spark, data_dir))


def kpi_total_formatted(spark, data_dir):
    """Label: total with thousands separators."""
    return measures.kpi_total_formatted(fact_mart(spark, data_dir))


# Chart data and cards ------------------------------------------------------------

def company_bars(spark, data_dir):
    """Chart data: one stacked bar per company of the top pairs."""
    return charts.company_bars(top_companies(spark, data_dir))


def top_industry_bars(spark, data_dir):
    """Chart data: the 15 industries with the most people laid off."""
    return charts.top_industry_bars(industry_totals(spark, data_dir), 15)


def top_country_bars(spark, data_dir):
    """Chart data: the 15 top-ranked countries."""
    return charts.top_country_bars(country_mart(spark, data_dir), 15)


def top_country_shares(spark, data_dir):
    """Chart data: the five top countries and their shares of those five."""
    return charts.top_country_shares(country_mart(spark, data_dir), 5)


def frequency_vs_severity(spark, data_dir):
    """Chart data: events against average size per industry."""
    return charts.frequency_vs_severity(industry_mart(spark, data_dir))


def sliced_kpi_cards(spark, data_dir):
    """Cards: companies, events and average under AI/Hardware and 2022/2023 slicers."""
    return charts.sliced_kpi_cards(fact_mart(spark, data_dir), ["AI", "Hardware"], [2022, 2023])


def kpi_cards_batch(spark, data_dir):
    """Every saved cards request answered."""
    return charts.kpi_cards_batch(fact_mart(spark, data_dir), _requests(spark, data_dir))


# Data quality ---------------------------------------------------------------

def late_arrival_report(spark, data_dir):
    """Per event month, reports that arrived more than 90 days after the event."""
    return quality.late_arrival_report(_clean_b(spark, data_dir))


def company_alias_audit(spark, data_dir):
    """Company names whose spellings differ only by case or outer whitespace."""
    return quality.company_alias_audit(_scanned(spark, data_dir))


def country_alias_audit(spark, data_dir):
    """Countries reported under several spellings or known aliases."""
    return quality.country_alias_audit(_scanned(spark, data_dir))


def company_rounds(spark, data_dir):
    """Each company's layoff rounds in date order with gaps and running totals."""
    return quality.company_rounds(_fact(spark, data_dir))


def infer_unknown_dimensions(spark, data_dir):
    """Events with unknown industries and countries taken from their company's other events."""
    return quality.infer_unknown_dimensions(_clean_b(spark, data_dir))


def estimate_missing_counts(spark, data_dir):
    """Dated events with missing head counts estimated from the percentage and the company's size."""
    return quality.estimate_missing_counts(_clean_a(spark, data_dir))


def explain_total_gap(spark, data_dir):
    """Per country, why the analysis and the export give different totals."""
    return clean.explain_total_gap(_scanned(spark, data_dir))


def turning_points(spark, data_dir):
    """Periods in which an industry's monthly layoffs kept one level."""
    return levels.turning_points(_clean_b(spark, data_dir))


# Event lists ----------------------------------------------------------------

def _replaced(spark, data_dir, name, df):
    """``df`` stored in place of an earlier run's table of that name, and read back."""
    path = stored_path(spark, name, reports_path(data_dir))
    sinks.write_table(df, path)
    return sinks.read_table(spark, path)


def quarantine_rejects(spark, data_dir):
    """Reports that the export drops, stored as typed with their faults, for repair."""
    raw = readers.read_raw_reports(spark, reports_path(data_dir))
    return _replaced(spark, data_dir, "rejects", events.rejected_reports(raw))


def consolidate_events(spark, data_dir):
    """Reports and uploads merged into one stored list in which each event counts once."""
    uploads = clean_uploads_for_export(spark, data_dir)
    return _replaced(spark, data_dir, "events", events.consolidated_events(_clean_b(spark, data_dir), uploads))


def store_events_by_year(spark, data_dir):
    """Store the clean table by event year; rows, total and dates of each stored year."""
    path = stored_path(spark, "events-by-year", reports_path(data_dir))
    return events.events_by_year(jobs.store_events_by_year(spark, reports_path(data_dir), path))


def sliced_company_rankings(spark, data_dir):
    """Top 30 companies overall, per industry, per year and per pair of both."""
    return marts.sliced_company_rankings(_clean_b(spark, data_dir))


def match_uploads(spark, data_dir):
    """Each uploaded event with the nearest report of its company within a week."""
    return matching.matched_uploads(clean_uploads_for_export(spark, data_dir), _clean_b(spark, data_dir))


def build_star_schema(spark, data_dir):
    """Events stored with linked tables of their names, and read back with one spelling of each."""
    path = stored_path(spark, "star", reports_path(data_dir))
    return star.named_events(star.build_star_schema(spark, _clean_b(spark, data_dir), path))
