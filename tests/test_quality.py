"""Late reports, spellings, rounds and inferred dimensions against expected rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions import exact_total, rounded_mean, utc_date
from eventmart.operators import clean, measures, profile, quality
from eventmart.sources.readers import REPORT_NUMERIC, RAW_REPORT_SCHEMA, type_raw_text

NOW = dt.datetime(2023, 5, 1, 12)


@pytest.fixture(scope="module")
def scanned(spark):
    def row(company, industry, country, count, date, added=NOW):
        return (company, None, industry, count, None, date, None, None, None, country, added)

    # Made-up reports.
    rows = [
        row("Acme", "Retail", "USA", "10", "2023-01-31", dt.datetime(2023, 5, 1, 23)),
        row("Acme", "Retail", "United States", "5", "2023-01-30", dt.datetime(2023, 5, 1, 1)),
        row(" acme", "unknown ", "U.S.", "7", "2023-02-01"),
        row("Acme", " ", "Unknown", "1", "2023-02-10"),
        row("Acme", "Food", "USA", "2", "2023-02-10"),
        row("Solo", None, "Chile", "3", "2023-02-11"),
        row("Solo", None, "Chile", "1e999", "2023-02-11"),
        row(None, None, None, "1e20", "2023-02-11"),
        row("Solo", None, "Chile", "5d", "2023-02-11"),
    ]
    return type_raw_text(spark.createDataFrame(rows, RAW_REPORT_SCHEMA), REPORT_NUMERIC)


def test_counts_that_no_bigint_holds_leave_the_export(scanned):
    cleaned = clean.clean_for_export(scanned)
    assert cleaned.count() == 6
    assert cleaned.where("total_laid_off is null").count() == 0


def test_large_values_stay_in_totals_and_means(spark):
    df = spark.createDataFrame([(1e21,), (5.0,), (None,)], "x double")
    total, mean = df.agg(exact_total("x"), rounded_mean("x")).first()
    assert total == 1e21 + 5 and mean == pytest.approx(5e20)


def test_text_numbers_of_free_form_tables_are_checked(spark):
    df = spark.createDataFrame([("5d",), ("NaN",), ("1e999",), (" 12.5 ",), (None,)], "x string")
    assert [r.x for r in clean.coerce_numeric(df, ["x"]).collect()] == [None, None, None, 12.5, None]


def test_late_reports_by_event_month(scanned):
    got = {r.year_month: tuple(r)[1:] for r in quality.late_arrival_report(clean.clean_for_export(scanned)).collect()}
    # 31 January to 1 May is exactly 90 days, 30 January is one more.
    assert got == {"2023-01": (1, 5, 15), "2023-02": (0, 0, 13)}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_arrival_days_are_those_of_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stamps = spark.sql("SELECT timestamp_seconds(t) AS t FROM VALUES (0), (86399), (86400), (-1) AS v(t)")
        assert [r[0].isoformat() for r in stamps.select(utc_date("t")).collect()] == [
            "1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_spellings(scanned):
    assert {tuple(r) for r in quality.company_alias_audit(scanned).collect()} == {
        ("acme", "Acme", 4), ("acme", " acme", 1)}
    assert {tuple(r) for r in quality.country_alias_audit(scanned).collect()} == {
        ("united states", "USA", 2, 12.0), ("united states", "United States", 1, 5.0),
        ("united states", "U.S.", 1, 7.0)}


def test_rounds(scanned):
    fact = clean.clean_for_export(scanned).withColumn("total_laid_off", F.col("total_laid_off").cast("double"))
    got = [tuple(r)[2:] for r in quality.company_rounds(fact).where("company = 'Acme'").orderBy("round").collect()]
    assert got == [(1, 5.0, None, 5.0), (2, 10.0, 1, 15.0), (3, 3.0, 10, 18.0)]


def test_unknown_dimensions_take_the_usual_value_of_the_company(scanned):
    rows = quality.infer_unknown_dimensions(clean.clean_for_export(scanned)).collect()
    got = {(r.company, r.total_laid_off): (r.industry, r.country, r.industry_inferred, r.country_inferred)
           for r in rows}
    assert len(rows) == 6
    assert got["Acme", 1] == ("Retail", "USA", True, True)
    assert got["Acme", 2] == ("Food", "USA", False, False)
    assert got[" acme", 7] == ("Unknown", "U.S.", False, False)
    assert got["Solo", 3] == ("Unknown", "Chile", False, False)


def test_a_small_rise_keeps_its_sign(spark):
    mart = spark.createDataFrame([(2022, None), (2023, 0.04)], "year int, yoy_pct_change double")
    assert measures.kpi_yoy_label(mart).first().label == "+0.0% vs prior year"


def test_distinct_estimates_of_small_countries(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("company"), F.lit(1).alias("total_laid_off"),
                                    (F.col("id") % 2000).cast("string").alias("country"))
    assert profile.approx_companies_by_country(df).where("companies_approx != 10").count() == 0
