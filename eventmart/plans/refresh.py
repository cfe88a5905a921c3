"""Stored marts that are brought up to date from newly arrived reports alone.

The store holds the six marts and the partial totals behind them. A refresh cleans only reports
that arrived since the last one, appends their events to the fact mart, merges their totals into
the stored ones, and builds the other marts from the merged totals. So its cost follows
the new reports and the number of groups, not the length of the history. All tables change
together, and a refresh that fails leaves the marts as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import utc_date
from eventmart.operators import marts
from eventmart.operators.clean import clean_for_export
from eventmart.sources import versions


def refresh_marts(spark: SparkSession, scanned: DataFrame, store: str) -> DataFrame:
    """Bring the marts in ``store`` up to date with ``scanned`` reports; the first call builds them.

    Reports count as new if their ``date_added`` is after that of all reports refreshed before, so
    arrival times must not run backwards; reports without one are left out. Returns
    ``changed_figures``. Where nothing is new, that is empty and the store stays as it is.
    """
    draft = versions.Draft(spark, store)
    if draft.base:
        scanned = scanned.where(F.col("date_added") > F.timestamp_micros(F.lit(int(draft.base.mark))))
    newest = scanned.agg(F.max(F.unix_micros("date_added"))).first()[0]
    if newest is None:
        nothing = marts.partial_totals(clean_for_export(scanned.limit(0)))
        return changed_figures(nothing, nothing)
    arrived = clean_for_export(scanned.where("date_added is not null"))
    events = draft.write("fact_mart", marts.fact_mart(arrived), append=True)
    new = draft.write("new_totals", marts.partial_totals(events))
    before = draft.base.table("totals") if draft.base else new.limit(0)
    totals = draft.write("totals", marts.merged_totals(before, new))
    draft.write_all(marts.summary_marts(totals))
    draft.publish(mark=str(newest))
    return changed_figures(before, new)


def changed_figures(before: DataFrame, new: DataFrame) -> DataFrame:
    """Per country, industry, year and month with new events: totals and events before and after.

    Both inputs are partial totals. ``mart`` says what ``item`` is.
    """
    both = before.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    items = F.array(*[F.struct(F.lit(c).alias("mart"), F.col(c).cast("string").alias("item"))
                      for c in ("country", "industry", "year", "year_month")])
    old = {c: F.coalesce(F.sum(F.when(~F.col("new"), F.col(c))), F.lit(0)) for c in ("total_laid_off", "layoff_events")}
    return (both.select("new", "total_laid_off", "layoff_events", F.inline(items)).groupBy("mart", "item")
            .agg(F.max("new").alias("new"), old["total_laid_off"].alias("total_before"), F.sum("total_laid_off").alias("total_after"),
                 old["layoff_events"].alias("events_before"), F.sum("layoff_events").alias("events_after"))
            .where("new").drop("new"))


def refresh_latest_year(spark: SparkSession, scanned: DataFrame, store: str) -> DataFrame:
    """Build the marts of a new ``store`` from reports of earlier years, then refresh them with the latest.

    Years are those in which reports arrived, in UTC. Returns the figures that the refresh changed.
    """
    year = F.year(utc_date("date_added"))
    latest = scanned.agg(F.max(year)).first()[0]
    refresh_marts(spark, scanned.where(year < latest), store)
    return refresh_marts(spark, scanned, store)
