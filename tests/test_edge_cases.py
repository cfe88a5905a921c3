"""Edge cases on small rows built here: padding, null spellings, ties, gaps and patterns.

Company, place and industry names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventmart.functions import parse_event_date, parse_number, sql_like, strip_whitespace
from eventmart.operators import charts, clean, headline, marts, measures, profile, reports, \
    slicers, views
from eventmart.sources.readers import RAW_REPORT_SCHEMA, REPORT_NUMERIC, scan_csv, type_raw_text

STAMP = dt.datetime(2024, 1, 1, 12, 0, 0)

# company, industry, country, stage, date, total_laid_off, percentage_laid_off, funds
EDGE_ROWS = [
    ("Acme", "Hardware", "United States", "Post-IPO", "2022-11-10", "100", "0.1", "500"),
    ("Acme", "Hardware", "United States", "Post-IPO", "2022-11-10", "100", "0.1", "500"),
    ("Acme ", "Hardware", "United States", "Post-IPO", "2022-11-10", "100", "0.1", "500"),
    ("Acme", "AI", "India", "Post-IPO", "2023-01-05", "50", "", "500"),
    ("Bolt", "Retail", "United States", "Series B", "2023-01-20", "2", "0.5", ""),
    ("Bolt", "AI", "United States", "Series B", "2023-04-02", "3", "", ""),
    ("Core", "", "", "", "2023-04-15", "40", "1.0", "12"),
    ("Dune", "Retail", "Germany", "Seed", "2023-05-01", "", "0.25", "3"),
    ("Echo", "Retail", "Germany", "Seed", "2023-05-02", "", "", "3"),
    ("Fern", "Retail", "India", "Seed", "not-a-date", "30", "0.2", "NA"),
    ("", "Hardware", "India", "Seed", "2025-02-01", "7", "", "1"),
    ("Gale", " ", "Germany", "Seed", "2025-02-11", "12.9", "0.05", "8"),
    ("Halo, Inc.", "AI", "Germany", "Seed", "2025-03-03", "0", "0.0", "2"),
]


def raw_frame(spark, rows):
    """Raw report rows in file column order, location and source fixed, one arrival time."""
    full = [(c, "Springfield", ind, n, pct, d, None, st, f, ctry, STAMP)
            for c, ind, ctry, st, d, n, pct, f in rows]
    return spark.createDataFrame(full, RAW_REPORT_SCHEMA)


@pytest.fixture(scope="module")
def scanned(spark):
    return type_raw_text(raw_frame(spark, EDGE_ROWS), REPORT_NUMERIC)


@pytest.fixture(scope="module")
def clean_a(scanned):
    return clean.clean_for_analysis(scanned).cache()


@pytest.fixture(scope="module")
def clean_b(scanned):
    return clean.clean_for_export(scanned).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_row_counts_of_both_profiles(scanned, clean_a, clean_b):
    assert scanned.count() == 13
    assert clean.drop_duplicate_rows(scanned).count() == 12
    assert clean_a.count() == 11
    assert views.fact_view(clean_a).count() == 9
    assert clean_b.count() == 10


def test_null_report_counts_spellings_not_blanks(scanned):
    nulls = as_dict(profile.null_report(scanned), "column", "nulls")
    assert nulls == {"percentage_laid_off": 4, "funds_raised_millions": 3, "total_laid_off": 2,
                     "company": 1, "industry": 1, "country": 1, "stage": 1, "source": 13}


def test_top_companies_keep_padded_copy_undated_and_null_company(clean_a):
    got = {(r.company, r.country): r.total_layoffs for r in headline.top_companies(clean_a).collect()}
    assert got == {("Acme", "United States"): 200.0, ("Acme", "India"): 50.0,
                   ("Core", "Unknown"): 40.0, ("Fern", "India"): 30.0,
                   ("Gale", "Germany"): 12.9, (None, "India"): 7.0,
                   ("Bolt", "United States"): 5.0, ("Halo, Inc.", "Germany"): 0.0}


def test_rolling_sum_spans_missing_months(clean_a):
    rows = headline.rolling_monthly_total(clean_a).collect()
    assert [r.month for r in rows] == ["2022-11", "2023-01", "2023-04", "2025-02", "2025-03"]
    assert [round(r.rolling_3_month_total, 6) for r in rows] == [200.0, 252.0, 295.0, 114.9, 62.9]


def test_rolling_mean_uses_short_frames_first(clean_a):
    rows = views.monthly_trend_view(views.fact_view(clean_a)).orderBy("year_month").collect()
    assert [r.rolling_3m_avg for r in rows] == [200.0, 126.0, 98.0, 38.0, 21.0]


def test_whitespace_only_dimension_ends_empty_not_unknown(clean_a):
    gale = clean_a.where(F.col("company") == "Gale").first()
    assert gale.industry == ""
    core = clean_a.where(F.col("company") == "Core").first()
    assert (core.industry, core.country, core.stage) == ("Unknown", "Unknown", "Unknown")


def test_company_mart_truncates_rounds_to_even_and_picks_smallest_mode(clean_b):
    rows = {r.company: r for r in marts.company_mart(clean_b).collect()}
    assert {k: v.total_laid_off for k, v in rows.items()} == {
        "Acme": 250, "Acme ": 100, "Core": 40, "Gale": 12, "Bolt": 5, "Halo, Inc.": 0}
    assert rows["Bolt"].avg_per_event == 2
    assert rows["Bolt"].industry == "AI"
    assert sorted(r.rank for r in rows.values()) == [1, 2, 3, 4, 5, 6]


def test_country_mart_shares(clean_b):
    rows = {r.country: (r.total_laid_off, r.pct_of_global) for r in marts.country_mart(clean_b).collect()}
    assert rows == {"United States": (305, 73.67), "India": (57, 13.77),
                    "Unknown": (40, 9.66), "Germany": (12, 2.9)}


def test_yearly_mart_lag_skips_missing_year(clean_b):
    rows = [(r.year, r.total_laid_off, r.yoy_change, r.yoy_pct_change)
            for r in marts.yearly_mart(clean_b).orderBy("year").collect()]
    assert rows == [(2022, 300, None, None), (2023, 95, -205.0, -68.33), (2025, 19, -76.0, -80.0)]


def test_rolling_mart_peak_can_be_a_one_row_frame(clean_b):
    rows = marts.rolling_mart(clean_b).orderBy("year_month").collect()
    assert [r.rolling_3m for r in rows] == [300, 176, 132, 38, 21]
    assert [r.year_month for r in rows if r.rolling_3m_peak] == ["2022-11"]
    assert rows[0].date == dt.date(2022, 11, 1) and rows[0].year == 2022


def test_measures(clean_b):
    fm = marts.fact_mart(clean_b)
    assert measures.kpi_total(fm).first()[0] == 414
    assert measures.kpi_events(fm).first()[0] == 10
    assert measures.kpi_companies(fm).first()[0] == 7
    assert measures.kpi_avg_per_event(fm).first()[0] == pytest.approx(41.4)
    assert measures.kpi_year_total(fm, 2023).first()[0] == 95
    assert measures.kpi_industry_total(fm, "AI").first()[0] == 53
    assert measures.kpi_country_share_label(fm, "United States").first()[0] == \
        "73.7% of global layoffs"
    assert measures.kpi_total_thousands(fm).first()[0] == "0.4K"
    assert measures.kpi_total_formatted(fm).first()[0] == "414"
    rm = marts.rolling_mart(clean_b)
    assert measures.kpi_rolling_peak_label(rm).first()[0] == "300 layoffs — Nov 2022 peak"
    ym = marts.yearly_mart(clean_b)
    assert measures.kpi_yoy_label(ym).first()[0] == "-80.0% vs prior year"


def test_measure_overrides_its_own_slicer_only(clean_b):
    fm = marts.fact_mart(clean_b)
    # The year measure ignores a year slicer but honours an industry slicer.
    assert measures.kpi_year_total(fm, 2023, {"year": [2025]}).first()[0] == 95
    assert measures.kpi_year_total(fm, 2023, {"industry": ["AI"]}).first()[0] == 53
    assert measures.kpi_total(fm, {"year": [2025]}).first()[0] == 19


def test_measures_over_no_rows(spark, clean_b):
    empty = marts.fact_mart(clean_b).limit(0)
    assert measures.kpi_total(empty).first()[0] is None
    assert measures.kpi_events(empty).first()[0] == 0
    assert measures.kpi_companies(empty).first()[0] == 0
    assert measures.kpi_avg_per_event(empty).first()[0] == 0.0
    assert measures.kpi_country_share(empty).first()[0] is None
    assert measures.kpi_total_formatted(empty).first()[0] is None
    cards = charts.sliced_kpi_cards(empty, ["AI"], [2023]).first()
    assert tuple(cards) == (0, 0, 0.0)


def test_sliced_cards_with_cleared_slicer(clean_b):
    fm = marts.fact_mart(clean_b)
    cards = charts.sliced_kpi_cards(fm, [], [2023]).first()
    assert cards.total_events == 4 and cards.total_companies == 3


def test_negative_top_n_keeps_all_and_zero_keeps_none(clean_a):
    fact = views.fact_view(clean_a)
    assert slicers.slice_by_industry(fact, "Hardware", -1).count() == 2
    assert slicers.slice_by_industry(fact, "Hardware", 0).count() == 0
    assert slicers.slice_by_industry(fact, "hardware", 10).count() == 0


def test_top_k_boundary_tie_goes_to_smaller_key(spark):
    rows = [(name, "Tech", "Utopia", "Seed", "2023-01-01", "10", "", "") for name in "DCBA"]
    ca = clean.clean_for_analysis(type_raw_text(raw_frame(spark, rows), REPORT_NUMERIC))
    got = [r.company for r in headline.top_companies(ca, k=2).collect()]
    assert got == ["A", "B"]


def test_start_after_end_keeps_nothing(clean_a):
    fact = views.fact_view(clean_a)
    assert slicers.slice_by_country(fact, "United States", 2023, 2022).count() == 0
    assert slicers.slice_by_timeline(fact, 2025, 2020).count() == 0


@pytest.mark.parametrize("value,pattern,expected", [
    ("Hardware", "%WARE", True),
    ("Hardware", "h_rdware", True),
    ("Hardware", "h_dware", False),
    ("Café", "CAF_", True),
    ("CAFÉ", "café", False),
    ("a\\b", "%a\\b%", True),
    ("ab", "a\\b", False),
    ("x\ny", "x%", True),
    (None, "%", None),
    ("x", None, None),
])
def test_like_folds_ascii_only_and_backslash_is_literal(spark, value, pattern, expected):
    df = spark.createDataFrame([(value, pattern)], "v string, p string")
    assert df.select(sql_like(F.col("v"), F.col("p"))).first()[0] == expected


def test_combined_slice_with_patterns(clean_a):
    fact = views.fact_view(clean_a)
    got = slicers.slice_combined(fact, "%AR%", "u%", 2022, 2023)
    assert {r.company for r in got.collect()} == {"Acme"}


def test_text_parsers(spark):
    df = spark.createDataFrame([
        (" 1,250 ", "2023-02-30", "\t Acme　\n"),
        (" 12.5\t", "1/5/2023", "\x1cBolt\x1f"),
        ("1e3", "01/05/2023", " "),
        ("5d", "2023-1-05", "NA"),
        ("$120", " 2023-01-05", None),
    ], "n string, d string, c string")
    rows = df.select(parse_number("n").alias("n"), parse_event_date("d").alias("d"),
                     strip_whitespace("c").alias("c")).collect()
    assert [r.n for r in rows] == [None, 12.5, 1000.0, None, None]
    assert [r.d for r in rows] == [None, dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None]
    assert [r.c for r in rows] == ["Acme", "Bolt", "", "NA", None]


def test_headers_are_normalized(spark):
    df = spark.createDataFrame([(1, 2)], "` Total Laid Off ` int, `Stage` int")
    assert clean.normalize_headers(df).columns == ["total_laid_off", "stage"]


def test_exact_means_do_not_depend_on_partitioning(spark):
    # Eight fractions whose mean is exactly 0.15875, a tie at four places.
    values = ["0.1", "0.06", "0.5", "0.07", "0.2", "0.12", "0.09", "0.13"]
    rows = [("Tie", "Tech", "Utopia", "Seed", "2023-01-01", "1", v, "") for v in values]
    fact = views.fact_view(clean.clean_for_analysis(
        type_raw_text(raw_frame(spark, rows), REPORT_NUMERIC)))
    for parts in (1, 3, 8):
        got = views.company_summary_view(fact.repartition(parts)).first().avg_pct_laid_off
        assert got == 0.1588
        even = reports.industry_ranking_report(fact.repartition(parts)).first().avg_pct_laid_off
        assert even == 0.1588


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    row = profile.describe_numeric(df, ["x"]).first()
    assert (row["count"], row.q25, row.q50, row.q75) == (4, 1.75, 3.0, 5.5)
    empty = profile.describe_numeric(df.where("x > 100"), ["x"]).first()
    assert empty["count"] == 0 and empty.q50 is None and empty.mean is None


def test_date_range_all_null(spark):
    df = spark.createDataFrame([(None,)], "date date")
    assert tuple(profile.date_range(df).first()) == (None, None, None)


def test_cleaning_audit_steps_chain(scanned):
    rows = {(r.profile, r.step): (r.rows_before, r.rows_after, r.removed)
            for r in profile.cleaning_audit(scanned).collect()}
    assert rows[("A", "drop_duplicates")] == (13, 12, 1)
    assert rows[("A", "drop_missing_metrics")] == (12, 11, 1)
    assert rows[("A", "overall")] == (13, 11, 2)
    assert rows[("B", "drop_undated")] == (13, 12, 1)
    assert rows[("B", "drop_uncounted")] == (12, 10, 2)


def test_spelling_audit_finds_padded_names(scanned):
    rows = profile.company_spelling_audit(scanned).collect()
    assert [(r.company, r.spellings, r.rows) for r in rows] == [("Acme", 2, 4)]


def test_views_sum_to_fact_total(clean_a):
    fact = views.fact_view(clean_a)
    total = fact.agg(F.sum("total_laid_off")).first()[0]
    for view in (views.company_summary_view, views.industry_summary_view,
                 views.country_summary_view):
        assert view(fact).agg(F.sum("total_laid_off")).first()[0] == pytest.approx(total)
    assert slicers.slice_combined(fact, "%", "%", 1900, 2100).agg(
        F.sum("total_laid_off")).first()[0] == pytest.approx(total)


def test_country_share_under_a_country_slicer_can_exceed_one(clean_b):
    fm = marts.fact_mart(clean_b)
    share = measures.kpi_country_share(fm, "United States", {"country": ["India"]}).first()[0]
    assert share == pytest.approx(305 / 57)


def test_mart_rounds_an_exact_tie_to_even(spark):
    # Two percentages whose mean is exactly 0.09625: half to even gives 0.0962,
    # half away from zero would give 0.0963.
    rows = [("Tie", "Tech", "Utopia", "Seed", "2023-01-01", "1", v, "") for v in ("0.0925", "0.1")]
    cb = clean.clean_for_export(type_raw_text(raw_frame(spark, rows), REPORT_NUMERIC))
    assert marts.industry_mart(cb).first().avg_pct_laid_off == 0.0962
    ca = clean.clean_for_analysis(type_raw_text(raw_frame(spark, rows), REPORT_NUMERIC))
    assert reports.industry_ranking_report(views.fact_view(ca)).first().avg_pct_laid_off == 0.0963


def test_scan_csv_reads_text_then_types(spark, tmp_path):
    # A made-up spreadsheet export: quoted commas and line breaks, null spellings,
    # padded numbers and a header with spaces and capitals.
    path = tmp_path / "reports.csv"
    path.write_text(
        'Company,Location,Industry, Total Laid Off ,Percentage_Laid_Off,Date,Source,Stage,'
        'Funds_Raised_Millions,Country\n'
        '"Acme, Inc.",Springfield,Retail, 1250 ,0.1,2023-01-05,"line one\nline two",Seed,NA,USA\n'
        'Bolt,,N/A,"1,250",,1/5/2023,,Series A, 7.5 ,Germany\n',
        encoding="utf-8")
    numeric = (" Total Laid Off ", "Percentage_Laid_Off", "Funds_Raised_Millions")
    scanned = clean.normalize_headers(scan_csv(spark, str(path), numeric=numeric))
    rows = sorted(scanned.collect(), key=lambda r: r.company)
    assert rows[0].company == "Acme, Inc." and rows[0].total_laid_off == 1250.0
    assert rows[0].source == "line one\nline two" and rows[0].funds_raised_millions is None
    assert rows[1].industry is None and rows[1].location is None
    assert rows[1].total_laid_off is None and rows[1].funds_raised_millions == 7.5
    cleaned = clean.clean_for_export(scanned)
    assert [r.company for r in cleaned.collect()] == ["Acme, Inc."]



def test_very_large_head_counts_stay_in_every_total(spark):
    rows = [("A", "x", "y", "s", "2023-01-05", "1e21", "", ""), ("B", "x", "y", "s", "2023-01-06", "5", "", ""),
            ("C", "x", "y", "s", "2023-02-01", "2e21", "", ""), ("D", "x", "z", "s", "2024-03-01", "7", "", ""),
            ("E", "x", "United States", "s", "2024-03-01", "3e21", "", "")]
    cleaned = clean.clean_for_analysis(type_raw_text(raw_frame(spark, rows), REPORT_NUMERIC))
    fact = views.fact_view(cleaned)
    assert [tuple(r) for r in headline.rolling_monthly_total(cleaned).collect()] == [
        ("2023-01", 1e21, 1e21), ("2023-02", 2e21, 3e21), ("2024-03", 3e21, 6e21)]
    for df, column in ((views.monthly_trend_view(fact), "rolling_3m_avg"), (reports.rolling_trend_report(fact), "rolling_3m")):
        assert as_dict(df, "year_month", column) == {"2023-01": 1e21, "2023-02": 1.5e21, "2024-03": 2e21}
    for df in (views.country_summary_view(fact), reports.country_ranking_report(fact)):
        assert as_dict(df, "country", "pct_of_global") == {"y": 50.0, "z": 0.0, "United States": 50.0}
        assert as_dict(df, "country", "total_laid_off") == {"y": 3e21, "z": 7.0, "United States": 3e21}
    assert [tuple(r)[4:] for r in reports.yearly_change_report(fact).orderBy("year").collect()] == [(None, None), (0.0, 0.0)]
    assert [tuple(r) for r in slicers.slice_rolling(fact).collect()] == [("2024-03", 3e21, 3e21)]


def test_cleaning_counts_the_rows_that_each_step_removes(spark, scanned):
    counts = clean.StepCounts()
    kept = len(clean.clean_for_analysis(scanned, counts).collect())
    rows = [tuple(r) for r in counts.rows(spark).collect()]
    assert rows == [("drop repeated rows", len(EDGE_ROWS), len(EDGE_ROWS) - 1, 1),
                    ("drop rows without metrics", len(EDGE_ROWS) - 1, kept, len(EDGE_ROWS) - 1 - kept)]


def test_repeated_rows_are_sought_only_where_they_meet(spark):
    rows = [(0.0, None), (-0.0, None), (float("nan"), "a"), (float("nan"), "a"), (None, "a"), (None, "a"), (None, None)]
    once = clean.drop_duplicate_rows(spark.createDataFrame(rows, "number double, word string").repartition(7))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert once.count() == 4 and "Aggregate" in plan and "Aggregate" not in plan.partition("Exchange")[2]
