"""Questions about the reports themselves: late rows, spellings, rounds, missing values.

All of them group by company, country or month with partial aggregation, so a company that
holds a tenth of all rows, or a country that holds half, is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import exact_total, strip_whitespace, utc_date
from eventmart.operators.clean import CLEAN_A_CTE
from eventmart.operators.shapes import join_groups
from eventmart.sources.readers import SCANNED_REPORTS_CTE
from eventmart.sources.workspace import checkpointed

#: Other names of countries, after stripping and lower-casing.
COUNTRY_ALIASES = {"usa": "united states", "u.s.": "united states", "uk": "united kingdom"}


def late_arrival_report(clean_b: DataFrame, days: int = 90) -> DataFrame:
    """Per event month, reports that arrived more than ``days`` after the event, and all.

    Days are those of UTC. Months without late reports are listed with zeros.
    """
    late = F.datediff(utc_date("date_added"), "date") > days
    return clean_b.groupBy("year_month").agg(
        F.count_if(late).alias("late_events"),
        F.coalesce(F.sum(F.when(late, F.col("total_laid_off"))), F.lit(0)).alias("late_laid_off"),
        F.sum("total_laid_off").alias("total_laid_off"))


def _spellings(spellings: DataFrame, name: str) -> DataFrame:
    """The spellings of names that have at least two, from one row per spelling."""
    several = spellings.groupBy(name).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return spellings.join(several, name)


def company_alias_audit(scanned: DataFrame) -> DataFrame:
    """Company names written in several ways that differ only by case or outer whitespace."""
    spellings = (scanned.where("company is not null").groupBy(F.col("company").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows")))
    named = spellings.select(F.lower(strip_whitespace("spelling")).alias("company"), "spelling", "rows")
    return _spellings(named, "company")


def country_alias_audit(scanned: DataFrame) -> DataFrame:
    """Countries written in several ways, by case, padding or a known alias, with head counts."""
    spellings = (scanned.where("country is not null").groupBy(F.col("country").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("rows"), exact_total("total_laid_off").alias("total_laid_off")))
    folded = F.lower(strip_whitespace("spelling"))
    aliases = F.create_map(*[F.lit(x) for pair in COUNTRY_ALIASES.items() for x in pair])
    named = spellings.select(F.coalesce(F.try_element_at(aliases, folded), folded).alias("country"),
                             "spelling", "rows", "total_laid_off")
    return _spellings(named, "country")


def company_rounds(fact: DataFrame) -> DataFrame:
    """Each company's rounds by date: days since the one before, and the running total.

    A round is everything a company reported for one day, so that a company's window holds
    at most one row for each calendar day.
    """
    rounds = fact.where("company is not null").groupBy("company", "date").agg(
        exact_total("total_laid_off").alias("total_laid_off"))
    order = Window.partitionBy("company").orderBy("date")
    return rounds.select(
        "company", "date", F.row_number().over(order).cast("long").alias("round"), "total_laid_off",
        F.datediff("date", F.lag("date").over(order)).alias("days_since_previous"),
        F.sum("total_laid_off").over(order).alias("running_total"))


def _unknown(column: Column) -> Column:
    return F.lower(strip_whitespace(column)).isin("", "unknown")


def infer_unknown_dimensions(clean_b: DataFrame) -> DataFrame:
    """Events with an unknown industry or country replaced by the usual one of their company.

    The usual value is the most frequent known one, of equals the first in code-point order.
    """
    events = clean_b
    for name in ("industry", "country"):
        counted = (clean_b.where(F.col("company").isNotNull() & ~_unknown(F.col(name)))
                   .groupBy("company", name).agg(F.count(F.lit(1)).alias("n")))
        usual = counted.groupBy("company").agg(
            F.min(F.struct((-F.col("n")).alias("n"), F.col(name).alias("value")))["value"].alias(f"usual_{name}"))
        events = join_groups(events, usual, ["company"], "left")
    columns = {}
    for name in ("industry", "country"):
        unknown, usual = F.coalesce(_unknown(F.col(name)), F.lit(True)), F.col(f"usual_{name}")
        columns[name] = F.when(unknown, F.coalesce(usual, F.lit("Unknown"))).otherwise(F.col(name))
        columns[f"{name}_inferred"] = unknown & usual.isNotNull()
    return events.select(
        "company", columns["industry"].alias("industry"), columns["country"].alias("country"), "date",
        "total_laid_off", columns["industry_inferred"].alias("industry_inferred"),
        columns["country_inferred"].alias("country_inferred"))


def estimate_missing_counts(clean_a: DataFrame) -> DataFrame:
    """Dated events; a missing head count is estimated from the percentage and the company's size.

    An event with a head count above 0 and a usable percentage (above 0, at most 1) shows the size
    of its company on that date. An event with a usable percentage only takes the size shown nearest
    in days; ties go to the earlier date, then to the smallest size. ``estimated`` marks these rows.
    A company that never shows its size, or has no name, keeps its missing counts.

    Sizes are looked up among the dates of a company, one row for each calendar day at most, so
    a company with very many events is no larger a group than its calendar.
    """
    share, total = F.col("percentage_laid_off"), F.col("total_laid_off")
    usable = F.coalesce((share > 0) & (share <= 1), F.lit(False))
    events = checkpointed(clean_a.where("date is not null").select(
        "company", "industry", "country", "date", "total_laid_off", "percentage_laid_off"))
    days = events.where(usable & F.col("company").isNotNull()).groupBy("company", "date").agg(
        F.min(F.when(total > 0, total / share)).alias("size"), F.count_if(total.isNull()).alias("asking"))

    shown = F.when(F.col("size").isNotNull(), F.struct("date", "size"))
    company = Window.partitionBy("company")
    sized = days.withColumns({"before": F.last(shown, True).over(company.orderBy("date")),
                              "after": F.last(shown, True).over(company.orderBy(F.desc("date")))})
    later = F.datediff("after.date", "date") < F.datediff("date", "before.date")
    nearest = (sized.where("asking > 0")
               .select("company", "date", F.when(later | F.col("before").isNull(), F.col("after.size"))
                       .otherwise(F.col("before.size")).alias("size")).where("size is not null"))
    estimated = usable & total.isNull() & F.col("size").isNotNull()
    return join_groups(events, nearest, ["company", "date"], "left").select(
        "company", "industry", "country", "date",
        F.when(estimated, F.col("size") * share).otherwise(total).alias("total_laid_off"),
        "percentage_laid_off", estimated.alias("estimated"))


# Equivalent SQL (DuckDB dialect): every event without a count meets every size of its company.
ESTIMATE_MISSING_COUNTS_SQL = f"""WITH {SCANNED_REPORTS_CTE}, {CLEAN_A_CTE},
dated AS MATERIALIZED (
  SELECT row_number() OVER () AS id, company, industry, country, date, total_laid_off, percentage_laid_off,
    coalesce(percentage_laid_off > 0 AND percentage_laid_off <= 1, false) AS usable
  FROM clean_a WHERE date IS NOT NULL
),
nearest AS (
  SELECT a.id, s.total_laid_off / s.percentage_laid_off AS size
  FROM dated AS a JOIN dated AS s ON a.company = s.company
  WHERE a.usable AND a.total_laid_off IS NULL AND s.usable AND s.total_laid_off > 0
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY abs(a.date - s.date), s.date, size) = 1
)
SELECT company, industry, country, date, coalesce(total_laid_off, size * percentage_laid_off) AS total_laid_off,
  percentage_laid_off, size IS NOT NULL AS estimated
FROM dated LEFT JOIN nearest USING (id)"""
