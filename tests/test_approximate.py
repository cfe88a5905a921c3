"""Approximate queries against exact brute-force answers computed by Spark."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventmart.plans import catalog
from eventmart.sources.readers import REPORT_NUMERIC


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_company_estimates_within_five_percent(spark, folder):
    approx = {r.country: r for r in catalog.approx_companies_by_country(spark, folder).collect()}
    exact = {r.country: r for r in catalog.country_mart(spark, folder).collect()}
    assert set(approx) == set(exact)
    for country, row in approx.items():
        truth = exact[country]
        assert row.total_laid_off == truth.total_laid_off
        assert row.layoff_events == truth.layoff_events
        assert abs(row.companies_approx - truth.companies) <= 0.05 * truth.companies


def test_approximate_quartiles_are_values_near_their_exact_rank(spark, folder):
    scanned = catalog.scan_reports(spark, folder)
    approx = {r.column: r for r in catalog.describe_numeric_approx(spark, folder).collect()}
    assert set(approx) == set(REPORT_NUMERIC)
    for column in REPORT_NUMERIC:
        values = scanned.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
        n = values.count()
        row = approx[column]
        assert row["count"] == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            below, at_most, present = values.agg(
                F.count_if(F.col("v") < q), F.count_if(F.col("v") <= q),
                F.count_if(F.col("v") == q)).first()
            assert present > 0
            target = p * (n - 1)
            # The value occupies sorted positions below .. at_most - 1.
            assert below - 0.01 * n <= target <= at_most - 1 + 0.01 * n
