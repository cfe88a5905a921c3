"""Versioned tables, and marts refreshed from new reports against a full export."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from eventmart.functions import utc_date
from eventmart.operators import clean, marts
from eventmart.plans import catalog, refresh
from eventmart.sources import readers, sinks, versions


def same(a, b):
    assert a.schema.simpleString() == b.schema.simpleString()
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_marts_refreshed_in_any_steps_equal_a_full_export(spark, folder, tmp_path):
    scanned = readers.scan_reports(spark, catalog.reports_path(data_dir(folder)))
    store, day = str(tmp_path / "marts"), F.col("date_added")
    for until in ("2021-03-01", "2021-03-01", "2023-01-15", "2099-01-01"):
        before = versions.latest(spark, store)
        changed = refresh.refresh_marts(spark, scanned.where(day < until), store)
        after = versions.latest(spark, store)
        if before and before.mark == after.mark:
            assert changed.count() == 0 and before == after
    full = marts.build_marts(clean.clean_for_export(scanned))
    for name, mart in full.items():
        assert same(after.table(name), mart), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_figures_are_those_of_the_latest_year(spark, folder):
    rows = clean.clean_for_export(readers.scan_reports(spark, catalog.reports_path(data_dir(folder))))
    years = rows.select("*", F.year(utc_date("date_added")).alias("arrival")).toPandas()
    years = years.assign(new=years.arrival == years.arrival.max())
    expected = set()
    for mart in ("country", "industry", "year", "year_month"):
        for item, part in years.groupby(mart):
            if part.new.any():
                old = part[~part.new]
                expected.add((mart, str(item), int(old.total_laid_off.sum()), int(part.total_laid_off.sum()), len(old), len(part)))
    got = catalog.refresh_marts(spark, data_dir(folder))
    assert got.columns == ["mart", "item", "total_before", "total_after", "events_before", "events_after"]
    assert {tuple(r) for r in got.collect()} == expected


def test_a_failed_refresh_leaves_the_marts_readable(spark, tmp_path, monkeypatch):
    scanned = readers.scan_reports(spark, catalog.reports_path(data_dir("sf0.001")))
    store = str(tmp_path / "marts")
    refresh.refresh_marts(spark, scanned.where("date_added < '2023-01-01'"), store)
    before = versions.latest(spark, store)
    rows = {name: before.table(name).count() for name in marts.MART_FILES}

    def broken(totals):
        return {"company_mart": totals.select(F.raise_error(F.lit("lost")).alias("company"))}

    with monkeypatch.context() as patch:
        patch.setattr(marts, "summary_marts", broken)
        with pytest.raises(Exception, match="lost"):
            refresh.refresh_marts(spark, scanned, store)
    assert {name: versions.latest(spark, store).table(name).count() for name in rows} == rows
    refresh.refresh_marts(spark, scanned, store)
    assert same(versions.latest(spark, store).table("fact_mart"), marts.fact_mart(clean.clean_for_export(scanned)))


def test_tables_are_replaced_only_when_complete(spark, tmp_path):
    path = str(tmp_path / "t")
    with pytest.raises(ValueError):
        sinks.read_table(spark, path)
    assert sinks.write_table(spark.range(5), path) == 5
    with pytest.raises(Exception, match="lost"):
        sinks.write_table(spark.range(9).select(F.raise_error(F.lit("lost")).alias("id")), path)
    assert sinks.read_table(spark, path).count() == 5
    assert sinks.write_table(sinks.read_table(spark, path).where("id > 2"), path) == 2  # reads what it replaces
    assert versions.latest(spark, path, 1).table("table").count() == 5
    assert sinks.write_table(spark.range(0), path) == 0 and sinks.read_table(spark, path).columns == ["id"]


def test_the_mark_of_a_source_changes_with_its_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    mark = versions.source_mark(spark.read.parquet(path))
    assert mark == versions.source_mark(spark.read.parquet(path))
    spark.range(1).write.mode("append").parquet(path)
    assert mark != versions.source_mark(spark.read.parquet(path))
