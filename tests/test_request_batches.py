"""Saved requests answered in batches, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from eventmart.operators import clean, slicers, views
from eventmart.sources import readers


@pytest.fixture(scope="module")
def fact(spark):
    # Made-up reports.
    rows = [(c, None, i, n, None, d, None, None, None, k, dt.datetime(2023, 5, 1)) for c, i, k, n, d in (
        ("A", "x", "P", "10", "2022-01-31"), ("B", "x", "P", "5", "2022-04-30"),
        ("A", "x", "P", "4", "2023-01-31"), ("C", "z", "Q", "7", "2022-01-15"))]
    raw = spark.createDataFrame(rows, readers.RAW_REPORT_SCHEMA)
    return views.fact_view(clean.clean_for_analysis(readers.type_raw_text(raw, readers.REPORT_NUMERIC)))


def answered(spark, fact, batch, *requests):
    schema = "request_id long, kind string, industry string, country string, year_start int, year_end int, top_n int"
    kind = batch.__name__.split("_")[0]
    asked = spark.createDataFrame([(i, kind, *r) for i, r in enumerate(requests)], schema)
    return sorted(tuple(r) for r in batch(fact, asked).collect())


def test_region_requests(spark, fact):
    got = answered(spark, fact, slicers.region_slices_batch, (None, "P", 2022, 2022, None), (None, "P", 2022, 2022, None),
                   (None, None, 2022, 2022, None), (None, "P", None, 2022, None), (None, "Q", 2021, 2023, None))
    assert got == [(0, "x", 2022, 15, 2, 8), (1, "x", 2022, 15, 2, 8), (4, "z", 2022, 7, 1, 7)]


def test_timeline_requests(spark, fact):
    got = answered(spark, fact, slicers.timeline_slices_batch, (None, None, 2022, 2022, None),
                   (None, None, 2023, None, None), (None, None, 2024, 2023, None))
    assert got == [(0, 2022, "Q1", "x", 10, 1, 1), (0, 2022, "Q1", "z", 7, 1, 1), (0, 2022, "Q2", "x", 5, 1, 1)]


def test_combined_requests(spark, fact):
    got = answered(spark, fact, slicers.combined_slices_batch, ("X", "%", 2022, 2023, None),
                   (None, "%", 2022, 2023, None), ("_", "q", 2022, 2022, None))
    assert got == [(0, "A", "x", "P", 2022, "Q1", 10, 1, 10), (0, "A", "x", "P", 2023, "Q1", 4, 1, 4),
                   (0, "B", "x", "P", 2022, "Q2", 5, 1, 5), (2, "C", "z", "Q", 2022, "Q1", 7, 1, 7)]


def test_rolling_requests(spark, fact):
    got = answered(spark, fact, slicers.rolling_slices_batch, ("%", "P", None, None, None), ("%", None, None, None, None))
    assert got == [(0, "2022-01", 10, 10), (0, "2022-04", 5, 8), (0, "2023-01", 4, 6)]


def test_sector_requests(spark, fact):
    day = dt.date(2022, 1, 31)
    got = answered(spark, fact, slicers.sector_slices_batch, ("x", None, None, None, 1), ("x", None, None, None, 0),
                   ("z", None, None, None, -1), (None, None, None, None, 5), ("z", None, None, None, None))
    last = (7, 1, 7, dt.date(2022, 1, 15), dt.date(2022, 1, 15))
    assert got == [(0, "A", "P", 14, 2, 7, day, dt.date(2023, 1, 31)), (2, "C", "Q", *last), (4, "C", "Q", *last)]
