"""Dashboard measures as one-row aggregates over a mart.

Each measure takes a mart and optional slicer ``filters`` (column -> allowed
values). A measure tied to a column (a fixed year, industry or country) *replaces*
any slicer on that column and keeps the others: its own condition sits inside the
aggregate (``sum(when(...))``) rather than in a pre-filter. Measures on one mart can
be combined into a single ``agg``; each is a plain aggregate expression.

Conventions: text matches case-sensitively; counts over no rows are 0; a label on
a null value is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import safe_div
from eventmart.operators import marts as _marts

Filters = Mapping[str, Sequence] | None


def apply_filters(mart: DataFrame, filters: Filters, overridden: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose columns hold one of the allowed values; skip overridden columns.

    An empty list of values means the slicer is cleared.
    """
    out = mart
    for col, values in (filters or {}).items():
        if col in overridden or not values:
            continue
        out = out.where(F.col(col).isin(list(values)))
    return out


def _one(mart: DataFrame, filters: Filters, expr: Column, overridden: Sequence[str] = ()) -> DataFrame:
    return apply_filters(mart, filters, overridden).agg(expr)


# Expressions, shared by the one-row measures and the sliced cards.
def total_expr() -> Column:
    return F.sum("total_laid_off")


def events_expr() -> Column:
    return F.count(F.lit(1))


def companies_expr() -> Column:
    """Distinct company values, a null company counting as one more value when present."""
    has_null = F.coalesce(F.max(F.col("company").isNull().cast("long")), F.lit(0))
    return F.count_distinct("company") + has_null


def kpi_total(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Total people laid off; null over no rows."""
    return _one(fact_mart, filters, total_expr().alias("total_layoffs"))


def kpi_events(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Number of events (rows, repeats counted)."""
    return _one(fact_mart, filters, events_expr().alias("total_events"))


def kpi_companies(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Distinct companies; a missing name counts as one value."""
    return _one(fact_mart, filters, companies_expr().alias("total_companies"))


def kpi_countries(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Distinct country values, ``'Unknown'`` and aliases each counting once."""
    return _one(fact_mart, filters, F.count_distinct("country").alias("total_countries"))


def kpi_avg_per_event(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Total over events, unrounded; 0 without rows."""
    return _one(fact_mart, filters,
                safe_div(total_expr(), events_expr()).alias("avg_layoffs_per_event"))


def kpi_avg_pct(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Mean of the non-null percentage laid off, as stored (a fraction)."""
    return _one(fact_mart, filters, F.avg("percentage_laid_off").alias("avg_pct_laid_off"))


def _sum_where(col: str, value) -> Column:
    return F.sum(F.when(F.col(col) == F.lit(value), F.col("total_laid_off")))


def kpi_year_total(fact_mart: DataFrame, year: int = 2023, filters: Filters = None) -> DataFrame:
    """People laid off in one year, whatever year slicer is set."""
    return _one(fact_mart, filters, _sum_where("year", year).alias("year_layoffs"), ["year"])


def kpi_industry_total(fact_mart: DataFrame, industry: str = "AI",
                       filters: Filters = None) -> DataFrame:
    """People laid off in one industry (exact text), whatever industry slicer is set."""
    return _one(fact_mart, filters, _sum_where("industry", industry).alias("industry_layoffs"),
                ["industry"])


def kpi_country_total(fact_mart: DataFrame, country: str = "United States",
                      filters: Filters = None) -> DataFrame:
    """People laid off in one country (exact text; aliases do not count)."""
    return _one(fact_mart, filters, _sum_where("country", country).alias("country_layoffs"),
                ["country"])


def _country_share_expr(country: str) -> Column:
    # The country term ignores a country slicer; the global total does not.
    part = _sum_where("country", country)
    return F.when(part.isNotNull(), safe_div(part, total_expr()))


def kpi_country_share(fact_mart: DataFrame, country: str = "United States",
                      filters: Filters = None) -> DataFrame:
    """One country's share of all people laid off, as a fraction; 0 over a zero total.

    The country term overrides a country slicer while the total honours it, so the
    share can exceed 1 under a country filter, as the dashboard defines it.
    """
    cf = apply_filters(fact_mart, {k: v for k, v in (filters or {}).items() if k != "country"})
    if filters and filters.get("country"):
        in_slicer = F.col("country").isin(list(filters["country"]))
        total = F.sum(F.when(in_slicer, F.col("total_laid_off")))
        part = _sum_where("country", country)
        return cf.agg(F.when(part.isNotNull(), safe_div(part, total)).alias("country_share"))
    return cf.agg(_country_share_expr(country).alias("country_share"))


def _percent_label(value: Column, suffix: str, signed: bool = False) -> Column:
    rounded = F.round(value, 1)
    text = F.format_string("%.1f", rounded)
    if signed:
        text = F.when(value > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return F.when(value.isNotNull(), F.concat(text, F.lit(suffix)))


def kpi_country_share_label(fact_mart: DataFrame, country: str = "United States",
                            filters: Filters = None) -> DataFrame:
    """The country share as a percent with one decimal, then ``% of global layoffs``."""
    share = kpi_country_share(fact_mart, country, filters)
    return share.select(
        _percent_label(F.col("country_share") * 100, "% of global layoffs").alias("label"))


def kpi_top_company_total(company_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Total of the rank-1 company, whatever rank slicer is set; null over an empty mart."""
    return _one(company_mart, filters,
                F.max(F.when(F.col("rank") == 1, F.col("total_laid_off")))
                .alias("top_company_layoffs"), ["rank"])


def kpi_top_company_name(company_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Name of the rank-1 company exactly as stored."""
    return _one(company_mart, filters,
                F.max(F.when(F.col("rank") == 1, F.col("company"))).alias("top_company"),
                ["rank"])


def kpi_peak_year_total(yearly_mart: DataFrame, year: int = 2023,
                        filters: Filters = None) -> DataFrame:
    """Yearly mart total for one year, whatever year slicer is set."""
    return _one(yearly_mart, filters,
                F.max(F.when(F.col("year") == year, F.col("total_laid_off")))
                .alias("year_total"), ["year"])


def kpi_yoy_label(yearly_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Latest visible year's percent change, one decimal, ``+`` only when above 0."""
    latest = F.max_by("yoy_pct_change", "year")
    return apply_filters(yearly_mart, filters).agg(latest.alias("v")).select(
        _percent_label(F.col("v"), "% vs prior year", signed=True).alias("label"))


def kpi_rolling_peak(rolling_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """The peak rounded rolling three-month mean; null if slicers hide the peak rows."""
    return _one(rolling_mart, filters,
                F.max(F.when(F.col("rolling_3m_peak"), F.col("rolling_3m")))
                .alias("rolling_peak"))


def kpi_rolling_peak_label(rolling_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """The peak with thousands separators, an em dash and its earliest month, then ``peak``."""
    kept = apply_filters(rolling_mart, filters)
    agg = kept.agg(
        F.max(F.when(F.col("rolling_3m_peak"), F.col("rolling_3m"))).alias("peak"),
        F.min(F.when(F.col("rolling_3m_peak"), F.col("date"))).alias("month"),
    )
    return agg.select(F.when(
        F.col("peak").isNotNull(),
        F.concat(F.format_number("peak", 0), F.lit(" layoffs — "),
                 F.date_format("month", "MMM yyyy"), F.lit(" peak")),
    ).alias("label"))


def _industry_value(industry_mart: DataFrame, industry: str, col: str) -> Column:
    return F.max(F.when(F.col("industry") == F.lit(industry), F.col(col)))


def kpi_industry_avg(industry_mart: DataFrame, industry: str = "Hardware",
                     filters: Filters = None) -> DataFrame:
    """Average per event of one industry, whatever industry slicer is set."""
    return _one(industry_mart, filters,
                _industry_value(industry_mart, industry, "avg_per_event")
                .alias("industry_avg_per_event"), ["industry"])


def kpi_industry_mart_total(industry_mart: DataFrame, industry: str = "AI",
                            filters: Filters = None) -> DataFrame:
    """Total of one industry from the industry mart, whatever industry slicer is set."""
    return _one(industry_mart, filters,
                _industry_value(industry_mart, industry, "total_laid_off")
                .alias("industry_total"), ["industry"])


def kpi_industry_ratio(industry_mart: DataFrame, a: str = "Hardware", b: str = "AI",
                       filters: Filters = None) -> DataFrame:
    """Industry ``a``'s average per event divided by industry ``b``'s *total*.

    An average over a total, kept exactly as the dashboard defines it. 0 when the
    total is 0 or missing; null when the average is missing.
    """
    avg = _industry_value(industry_mart, a, "avg_per_event")
    total = _industry_value(industry_mart, b, "total_laid_off")
    return _one(industry_mart, filters,
                F.when(avg.isNotNull(), safe_div(avg, total)).alias("ratio"), ["industry"])


def kpi_total_thousands(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Total in thousands with one decimal (half away from zero) and a ``K``."""
    t = total_expr()
    return _one(fact_mart, filters, F.when(
        t.isNotNull(), F.format_string("%.1fK", F.round(t / 1000, 1))).alias("label"))


def kpi_total_formatted(fact_mart: DataFrame, filters: Filters = None) -> DataFrame:
    """Total with ``,`` between groups of three digits."""
    t = total_expr()
    return _one(fact_mart, filters, F.when(t.isNotNull(), F.format_number(t, 0)).alias("label"))


# Equivalent SQL (DuckDB dialect) for each measure, over marts built from
# ``layoff_reports``; the mart CTEs are the equivalent SQL of the marts.
def _with_mart(mart_sql: str, name: str) -> str:
    return f"WITH {name} AS ({mart_sql})"


def _r1(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), 1) AS DOUBLE)"


def measure_sql(mart_sql: str) -> dict[str, str]:
    """Equivalent SQL for every measure over the given mart SQL texts (name -> SQL)."""
    fm = _with_mart(mart_sql["fact_mart"], "m")
    cm = _with_mart(mart_sql["company_mart"], "m")
    ym = _with_mart(mart_sql["yearly_mart"], "m")
    rm = _with_mart(mart_sql["rolling_mart"], "m")
    im = _with_mart(mart_sql["industry_mart"], "m")
    us = "sum(CASE WHEN country = 'United States' THEN total_laid_off END)"
    share = (f"CASE WHEN {us} IS NULL THEN NULL WHEN coalesce(sum(total_laid_off), 0) = 0 "
             f"THEN 0.0 ELSE CAST({us} AS DOUBLE) / sum(total_laid_off) END")
    hw_avg = "max(CASE WHEN industry = 'Hardware' THEN avg_per_event END)"
    ai_total = "max(CASE WHEN industry = 'AI' THEN total_laid_off END)"
    return {
        "kpi_total": f"{fm} SELECT CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs FROM m",
        "kpi_events": f"{fm} SELECT count(*) AS total_events FROM m",
        "kpi_companies": f"{fm} SELECT count(DISTINCT company) + "
                         "coalesce(max(CASE WHEN company IS NULL THEN 1 ELSE 0 END), 0) "
                         "AS total_companies FROM m",
        "kpi_countries": f"{fm} SELECT count(DISTINCT country) AS total_countries FROM m",
        "kpi_avg_per_event": f"{fm} SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE "
                             "CAST(sum(total_laid_off) AS DOUBLE) / count(*) END "
                             "AS avg_layoffs_per_event FROM m",
        "kpi_avg_pct": f"{fm} SELECT avg(percentage_laid_off) AS avg_pct_laid_off FROM m",
        "kpi_year_total": f"{fm} SELECT CAST(sum(CASE WHEN year = 2023 THEN total_laid_off END) "
                          "AS BIGINT) AS year_layoffs FROM m",
        "kpi_industry_total": f"{fm} SELECT CAST(sum(CASE WHEN industry = 'AI' THEN "
                              "total_laid_off END) AS BIGINT) AS industry_layoffs FROM m",
        "kpi_country_total": f"{fm} SELECT CAST({us} AS BIGINT) AS country_layoffs FROM m",
        "kpi_country_share": f"{fm} SELECT {share} AS country_share FROM m",
        "kpi_country_share_label": f"{fm} SELECT printf('%.1f', {_r1(share + ' * 100')}) "
                                   "|| '% of global layoffs' AS label FROM m",
        "kpi_top_company_total": f"{cm} SELECT max(CASE WHEN rank = 1 THEN total_laid_off END) "
                                 "AS top_company_layoffs FROM m",
        "kpi_top_company_name": f"{cm} SELECT max(CASE WHEN rank = 1 THEN company END) "
                                "AS top_company FROM m",
        "kpi_peak_year_total": f"{ym} SELECT max(CASE WHEN year = 2023 THEN total_laid_off END) "
                               "AS year_total FROM m",
        "kpi_yoy_label": f"{ym}, latest AS (SELECT yoy_pct_change AS v FROM m "
                         "ORDER BY year DESC LIMIT 1), one AS (SELECT 1 AS k) "
                         f"SELECT CASE WHEN v IS NULL THEN NULL WHEN v > 0 THEN "
                         f"'+' || printf('%.1f', {_r1('v')}) || '% vs prior year' ELSE "
                         f"printf('%.1f', {_r1('v')}) || '% vs prior year' END AS label "
                         "FROM one LEFT JOIN latest ON true",
        "kpi_rolling_peak": f"{rm} SELECT max(CASE WHEN rolling_3m_peak THEN rolling_3m END) "
                            "AS rolling_peak FROM m",
        "kpi_rolling_peak_label": f"{rm} SELECT CASE WHEN max(CASE WHEN rolling_3m_peak THEN "
                                  "rolling_3m END) IS NULL THEN NULL ELSE "
                                  "format('{:,}', max(CASE WHEN rolling_3m_peak THEN rolling_3m "
                                  "END)) || ' layoffs — ' || strftime(min(CASE WHEN "
                                  "rolling_3m_peak THEN date END), '%b %Y') || ' peak' END "
                                  "AS label FROM m",
        "kpi_industry_avg": f"{im} SELECT {hw_avg} AS industry_avg_per_event FROM m",
        "kpi_industry_mart_total": f"{im} SELECT {ai_total} AS industry_total FROM m",
        "kpi_industry_ratio": f"{im} SELECT CASE WHEN {hw_avg} IS NULL THEN NULL WHEN "
                              f"coalesce({ai_total}, 0) = 0 THEN 0.0 ELSE "
                              f"CAST({hw_avg} AS DOUBLE) / {ai_total} END AS ratio FROM m",
        "kpi_total_thousands": f"{fm} SELECT printf('%.1f', "
                               f"{_r1('sum(total_laid_off) / 1000.0')}) || 'K' AS label FROM m",
        "kpi_total_formatted": f"{fm} SELECT format('{{:,}}', CAST(sum(total_laid_off) AS BIGINT)) "
                               "AS label FROM m",
    }


_MEASURE_SQL = measure_sql({
    "fact_mart": _marts.FACT_MART_SQL,
    "company_mart": _marts.COMPANY_MART_SQL,
    "yearly_mart": _marts.YEARLY_MART_SQL,
    "rolling_mart": _marts.ROLLING_MART_SQL,
    "industry_mart": _marts.INDUSTRY_MART_SQL,
})
KPI_TOTAL_SQL = _MEASURE_SQL["kpi_total"]
KPI_EVENTS_SQL = _MEASURE_SQL["kpi_events"]
KPI_COMPANIES_SQL = _MEASURE_SQL["kpi_companies"]
KPI_COUNTRIES_SQL = _MEASURE_SQL["kpi_countries"]
KPI_AVG_PER_EVENT_SQL = _MEASURE_SQL["kpi_avg_per_event"]
KPI_AVG_PCT_SQL = _MEASURE_SQL["kpi_avg_pct"]
KPI_YEAR_TOTAL_SQL = _MEASURE_SQL["kpi_year_total"]
KPI_INDUSTRY_TOTAL_SQL = _MEASURE_SQL["kpi_industry_total"]
KPI_COUNTRY_TOTAL_SQL = _MEASURE_SQL["kpi_country_total"]
KPI_COUNTRY_SHARE_SQL = _MEASURE_SQL["kpi_country_share"]
KPI_COUNTRY_SHARE_LABEL_SQL = _MEASURE_SQL["kpi_country_share_label"]
KPI_TOP_COMPANY_TOTAL_SQL = _MEASURE_SQL["kpi_top_company_total"]
KPI_TOP_COMPANY_NAME_SQL = _MEASURE_SQL["kpi_top_company_name"]
KPI_PEAK_YEAR_TOTAL_SQL = _MEASURE_SQL["kpi_peak_year_total"]
KPI_YOY_LABEL_SQL = _MEASURE_SQL["kpi_yoy_label"]
KPI_ROLLING_PEAK_SQL = _MEASURE_SQL["kpi_rolling_peak"]
KPI_ROLLING_PEAK_LABEL_SQL = _MEASURE_SQL["kpi_rolling_peak_label"]
KPI_INDUSTRY_AVG_SQL = _MEASURE_SQL["kpi_industry_avg"]
KPI_INDUSTRY_MART_TOTAL_SQL = _MEASURE_SQL["kpi_industry_mart_total"]
KPI_INDUSTRY_RATIO_SQL = _MEASURE_SQL["kpi_industry_ratio"]
KPI_TOTAL_THOUSANDS_SQL = _MEASURE_SQL["kpi_total_thousands"]
KPI_TOTAL_FORMATTED_SQL = _MEASURE_SQL["kpi_total_formatted"]
