"""Every query with a equivalent SQL statement gives the same rows as that statement in DuckDB.

The statements live beside the code they describe and are written independently of
the DataFrame plans. They run over the same Parquet tables, both on a regular
small table folder and on the folder of awkward rows (nulls, repeats, repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck
from eventmart.operators import charts, clean, headline, marts, measures, profile, quality, \
    reports, slicers, views
from eventmart.plans import catalog
from eventmart.sources import readers

CASES = {
    "scan_reports": readers.SCAN_REPORTS_SQL,
    "clean_for_analysis": clean.CLEAN_FOR_ANALYSIS_SQL,
    "clean_for_export": clean.CLEAN_FOR_EXPORT_SQL,
    "explain_total_gap": clean.EXPLAIN_TOTAL_GAP_SQL,
    "estimate_missing_counts": quality.ESTIMATE_MISSING_COUNTS_SQL,
    "clean_uploads_for_export": clean.CLEAN_UPLOADS_FOR_EXPORT_SQL,
    "run_analysis": clean.CLEAN_FOR_ANALYSIS_SQL,
    "run_export": marts.RUN_EXPORT_SQL,
    "reload_marts": marts.RELOAD_MARTS_SQL,
    "export_all_sources": marts.EXPORT_ALL_SOURCES_SQL,
    "stream_ingest_reports": clean.CLEAN_FOR_EXPORT_SQL,
    "stream_monthly_totals": marts.STREAM_MONTHLY_TOTALS_SQL,
    "register_views": views.REGISTER_VIEWS_SQL,
    "table_shape": profile.TABLE_SHAPE_SQL,
    "preview_rows": profile.PREVIEW_ROWS_SQL,
    "column_info": profile.COLUMN_INFO_SQL,
    "describe_numeric": profile.DESCRIBE_NUMERIC_SQL,
    "null_report": profile.NULL_REPORT_SQL,
    "all_null_audit": profile.ALL_NULL_AUDIT_SQL,
    "all_null_sample": profile.ALL_NULL_SAMPLE_SQL,
    "cleaning_audit": profile.CLEANING_AUDIT_SQL,
    "remaining_nulls": profile.REMAINING_NULLS_SQL,
    "date_range": profile.DATE_RANGE_SQL,
    "reconcile_load": profile.RECONCILE_LOAD_SQL,
    "company_spelling_audit": profile.COMPANY_SPELLING_AUDIT_SQL,
    "top_companies": headline.TOP_COMPANIES_SQL,
    "top_countries": headline.TOP_COUNTRIES_SQL,
    "industry_totals": headline.INDUSTRY_TOTALS_SQL,
    "yearly_totals": headline.YEARLY_TOTALS_SQL,
    "rolling_monthly_total": headline.ROLLING_MONTHLY_TOTAL_SQL,
    "fact_view": views.FACT_VIEW_SQL,
    "company_summary_view": views.COMPANY_SUMMARY_VIEW_SQL,
    "industry_summary_view": views.INDUSTRY_SUMMARY_VIEW_SQL,
    "country_summary_view": views.COUNTRY_SUMMARY_VIEW_SQL,
    "monthly_trend_view": views.MONTHLY_TREND_VIEW_SQL,
    "slice_by_industry": slicers.SLICE_BY_INDUSTRY_SQL,
    "slice_by_country": slicers.SLICE_BY_COUNTRY_SQL,
    "slice_by_timeline": slicers.SLICE_BY_TIMELINE_SQL,
    "slice_combined": slicers.SLICE_COMBINED_SQL,
    "slice_rolling": slicers.SLICE_ROLLING_SQL,
    "sector_slices_batch": slicers.SECTOR_SLICES_BATCH_SQL,
    "region_slices_batch": slicers.REGION_SLICES_BATCH_SQL,
    "timeline_slices_batch": slicers.TIMELINE_SLICES_BATCH_SQL,
    "combined_slices_batch": slicers.COMBINED_SLICES_BATCH_SQL,
    "rolling_slices_batch": slicers.ROLLING_SLICES_BATCH_SQL,
    "company_ranking_report": reports.COMPANY_RANKING_REPORT_SQL,
    "country_ranking_report": reports.COUNTRY_RANKING_REPORT_SQL,
    "industry_ranking_report": reports.INDUSTRY_RANKING_REPORT_SQL,
    "yearly_change_report": reports.YEARLY_CHANGE_REPORT_SQL,
    "rolling_trend_report": reports.ROLLING_TREND_REPORT_SQL,
    "fact_mart": marts.FACT_MART_SQL,
    "company_mart": marts.COMPANY_MART_SQL,
    "country_mart": marts.COUNTRY_MART_SQL,
    "industry_mart": marts.INDUSTRY_MART_SQL,
    "yearly_mart": marts.YEARLY_MART_SQL,
    "rolling_mart": marts.ROLLING_MART_SQL,
    "kpi_total": measures.KPI_TOTAL_SQL,
    "kpi_events": measures.KPI_EVENTS_SQL,
    "kpi_companies": measures.KPI_COMPANIES_SQL,
    "kpi_countries": measures.KPI_COUNTRIES_SQL,
    "kpi_avg_per_event": measures.KPI_AVG_PER_EVENT_SQL,
    "kpi_avg_pct": measures.KPI_AVG_PCT_SQL,
    "kpi_year_total": measures.KPI_YEAR_TOTAL_SQL,
    "kpi_industry_total": measures.KPI_INDUSTRY_TOTAL_SQL,
    "kpi_country_total": measures.KPI_COUNTRY_TOTAL_SQL,
    "kpi_country_share": measures.KPI_COUNTRY_SHARE_SQL,
    "kpi_country_share_label": measures.KPI_COUNTRY_SHARE_LABEL_SQL,
    "kpi_top_company_total": measures.KPI_TOP_COMPANY_TOTAL_SQL,
    "kpi_top_company_name": measures.KPI_TOP_COMPANY_NAME_SQL,
    "kpi_peak_year_total": measures.KPI_PEAK_YEAR_TOTAL_SQL,
    "kpi_yoy_label": measures.KPI_YOY_LABEL_SQL,
    "kpi_rolling_peak": measures.KPI_ROLLING_PEAK_SQL,
    "kpi_rolling_peak_label": measures.KPI_ROLLING_PEAK_LABEL_SQL,
    "kpi_industry_avg": measures.KPI_INDUSTRY_AVG_SQL,
    "kpi_industry_mart_total": measures.KPI_INDUSTRY_MART_TOTAL_SQL,
    "kpi_industry_ratio": measures.KPI_INDUSTRY_RATIO_SQL,
    "kpi_total_thousands": measures.KPI_TOTAL_THOUSANDS_SQL,
    "kpi_total_formatted": measures.KPI_TOTAL_FORMATTED_SQL,
    "company_bars": charts.COMPANY_BARS_SQL,
    "top_industry_bars": charts.TOP_INDUSTRY_BARS_SQL,
    "top_country_bars": charts.TOP_COUNTRY_BARS_SQL,
    "top_country_shares": charts.TOP_COUNTRY_SHARES_SQL,
    "frequency_vs_severity": charts.FREQUENCY_VS_SEVERITY_SQL,
    "sliced_kpi_cards": charts.SLICED_KPI_CARDS_SQL,
    "kpi_cards_batch": charts.KPI_CARDS_BATCH_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    connection = duck(folder)
    yield connection
    connection.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, folder, con, name):
    result = getattr(catalog, name)(spark, folder)
    assert_same_rows(result, con, CASES[name])
