"""Plan shape: built-in functions only, distributed top-k, pruned scans, stable results."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_dir
from eventmart.plans import catalog

PLANNED = [
    "top_companies", "top_countries", "rolling_monthly_total", "company_summary_view",
    "country_summary_view", "slice_combined", "combined_slices_batch", "rolling_slices_batch",
    "sector_slices_batch", "kpi_cards_batch", "company_ranking_report", "company_mart",
    "country_mart", "yearly_mart", "rolling_mart", "kpi_rolling_peak_label",
    "describe_numeric", "cleaning_audit", "company_spelling_audit",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, folder, name):
    text = plan_text(getattr(catalog, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas", "PythonUDF"):
        assert marker not in text


def test_top_k_is_distributed(spark, folder):
    assert "TakeOrderedAndProject" in plan_text(catalog.top_companies(spark, folder))
    assert "TakeOrderedAndProject" in plan_text(catalog.company_mart(spark, folder))


def test_scan_reads_only_needed_columns(spark, folder):
    text = plan_text(catalog.country_mart(spark, folder))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines
    for line in schema_lines:
        assert "source" not in line and "location" not in line and "stage" not in line


def test_request_table_is_broadcast(spark, folder):
    text = plan_text(catalog.combined_slices_batch(spark, folder))
    assert "BroadcastNestedLoopJoin" in text or "BroadcastHashJoin" in text


@pytest.mark.parametrize("name", ["company_mart", "sector_slices_batch", "rolling_trend_report",
                                  "describe_numeric", "kpi_cards_batch"])
def test_results_do_not_depend_on_shuffle_partitions(spark, folder, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted((tuple(r) for r in getattr(catalog, name)(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted((tuple(r) for r in getattr(catalog, name)(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
