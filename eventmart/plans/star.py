"""Events stored with linked tables of companies, industries, countries and stages.

Each name then has one spelling, and a slicer on a linked table filters every figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import strip_whitespace
from eventmart.operators.matching import folded
from eventmart.operators.quality import COUNTRY_ALIASES
from eventmart.sources import versions
from eventmart.sources.workspace import checkpointed

#: Each linked table and the column of events that it names.
LINKED = {"companies": "company", "industries": "industry", "countries": "country", "stages": "stage"}


def _spelling(column: str) -> Column:
    """A stripped name; an empty industry, country or stage is ``'Unknown'``."""
    name = strip_whitespace(column)
    return name if column == "company" else F.when(name == "", "Unknown").otherwise(name)


def _key(column: str) -> Column:
    """The same for all spellings of a name: a digest of it in lower case, without known aliases."""
    name = folded(_spelling(column))
    if column == "country":
        aliases = F.create_map(*[F.lit(x) for pair in COUNTRY_ALIASES.items() for x in pair])
        name = F.coalesce(F.try_element_at(aliases, name), name)
    return F.md5(name.cast("binary"))


def _check(events: DataFrame, linked: dict[str, DataFrame]) -> None:
    """Raise an error if a linked table repeats a key or lacks one that events refer to."""
    for table, column in LINKED.items():
        key, names = f"{column}_key", linked[table]
        if not names.groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{table} repeat a key")
        if not events.where(F.col(key).isNotNull()).select(key).distinct().join(names, key, "left_anti").isEmpty():
            raise ValueError(f"events refer to {table} that are not stored")


def build_star_schema(spark: SparkSession, clean_b: DataFrame, path: str) -> versions.Version:
    """Store ``events`` and the four linked tables at ``path`` in place of earlier ones.

    A name is written as most events write it, of equals the first in code-point order. The new tables
    are checked before readers get them; if a check fails, the earlier ones stay.
    """
    entries = F.array(*[F.struct(F.lit(t).alias("table"), _key(c).alias("key"), _spelling(c).alias("name"))
                        for t, c in LINKED.items()])
    counted = checkpointed(clean_b.select(F.inline(entries)).where("key is not null")
                           .groupBy("table", "key", "name").agg(F.count(F.lit(1)).alias("n")))
    usual = F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"]
    draft = versions.Draft(spark, path)
    linked = {t: draft.write(t, counted.where(F.col("table") == t).groupBy(F.col("key").alias(f"{c}_key"))
                             .agg(usual.alias(c))) for t, c in LINKED.items()}
    facts = clean_b.select(*[_key(c).alias(f"{c}_key") for c in LINKED.values()], "date", "total_laid_off",
                           "percentage_laid_off", "funds_raised_millions")
    _check(draft.write("events", facts), linked)
    return draft.publish()


def named_events(star: versions.Version) -> DataFrame:
    """The stored events with the names from the linked tables in place of keys."""
    events = star.table("events")
    for table, column in LINKED.items():
        events = events.join(star.table(table), f"{column}_key", "left")
    return events.select(*LINKED.values(), "date", "total_laid_off", "percentage_laid_off", "funds_raised_millions")
