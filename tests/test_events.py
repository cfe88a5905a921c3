"""Rejected reports, merged events, the table by year, sliced rankings and mixed CSV folders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.operators import clean, marts, slicers, views
from eventmart.plans import catalog
from eventmart.sources import readers

from conftest import data_dir

DAY = dt.date(2023, 1, 31)


def reports(spark, *rows):
    """Made-up raw reports from (company, industry, country, count, date)."""
    return spark.createDataFrame(
        [(c, None, i, n, None, d, None, None, None, k, dt.datetime(2023, 5, 1, 12, 0, 0, 123456))
         for c, i, k, n, d in rows], readers.RAW_REPORT_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_and_export_add_up(spark, folder):
    raw = readers.read_raw_reports(spark, catalog.reports_path(data_dir(folder)))
    rejected = catalog.quarantine_rejects(spark, data_dir(folder)).count()
    assert 0 < rejected == raw.count() - catalog.clean_for_export(spark, data_dir(folder)).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_events_account_for_every_row(spark, folder):
    got = catalog.consolidate_events(spark, data_dir(folder)).agg(F.sum("reports"), F.sum("uploads")).first()
    assert tuple(got) == (catalog.clean_for_export(spark, data_dir(folder)).count(),
                          catalog.clean_uploads_for_export(spark, data_dir(folder)).count())


def test_rankings_of_every_slice(spark):
    cleaned = clean.clean_for_export(readers.type_raw_text(reports(
        spark, ("A", "x", "y", "5", "2022-01-31"), ("A", "x", "y", "2", "2023-01-31"),
        ("B", "x", "y", "6", "2023-01-31"), ("C", "z", "y", "6", "2023-01-31"),
        (None, "z", "y", "9", "2023-01-31")), readers.REPORT_NUMERIC))
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in marts.sliced_company_rankings(cleaned, 2).collect()}
    assert got == {
        (None, None, 1): ("A", 7, 2, 4), (None, None, 2): ("B", 6, 1, 6),
        ("x", None, 1): ("A", 7, 2, 4), ("x", None, 2): ("B", 6, 1, 6), ("z", None, 1): ("C", 6, 1, 6),
        (None, 2022, 1): ("A", 5, 1, 5), (None, 2023, 1): ("B", 6, 1, 6), (None, 2023, 2): ("C", 6, 1, 6),
        ("x", 2022, 1): ("A", 5, 1, 5), ("x", 2023, 1): ("B", 6, 1, 6), ("x", 2023, 2): ("A", 2, 1, 2),
        ("z", 2023, 1): ("C", 6, 1, 6)}


def test_csv_files_with_other_headers_are_read_by_name(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "a.csv").write_text(' Company,"Total Laid Off",DATE,extra\n"A, ""B""\nC",5,2023-01-31,x\n')
    (folder / "b.csv").write_text("date,Date_Added,total laid off ,COMPANY\n1/31/2023,2023-05-01 12:00:00.123456,NA, D \n")
    got = readers.scan_csv_folder(spark, str(folder))
    assert got.columns == readers.RAW_REPORT_SCHEMA.names
    rows = sorted(map(tuple, got.select("company", "total_laid_off", "date", "date_added").collect()), key=str)
    assert rows == [(" D ", None, "1/31/2023", dt.datetime(2023, 5, 1, 12, 0, 0, 123456)),
                    ('A, "B"\nC', 5.0, "2023-01-31", None)]
    (folder / "c.csv").write_text("1,2\n")
    with pytest.raises(ValueError):
        readers.scan_csv_folder(spark, str(folder))


def test_sector_requests_for_very_many_companies_rank_in_parts(spark):
    # Made-up companies, one in ten of equal size, and two requests.
    rows = [(f"c{i:03}", "x", "y", str(i // 10), "2022-01-31") for i in range(10, 300)]
    fact = views.fact_view(clean.clean_for_analysis(
        readers.type_raw_text(reports(spark, *rows), readers.REPORT_NUMERIC)))
    requests = spark.createDataFrame([(1, "sector", "x", 5_000), (2, "sector", "x", 15)],
                                     "request_id long, kind string, industry string, top_n int")
    got = slicers.sector_slices_batch(fact, requests)
    expected = [f"c{i:03}" for i in [*range(290, 300), *range(280, 285)]]
    assert got.where("request_id = 1").count() == 290
    assert sorted(r.company for r in got.where("request_id = 2").collect()) == sorted(expected)
    assert "industry#" in (plan := got._jdf.queryExecution().toString()) and "part#" in plan
