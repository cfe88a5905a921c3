"""Connected components of a link table, by repeatedly pointing nodes at smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.shapes import join_groups
from eventmart.llm.storage import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: neighbours move to the smallest node near them (larger, then smaller side)."""
    both = links.union(links.select("to", "from"))
    low = both.groupBy("from").agg(F.min("to").alias("low"))
    low = low.select("from", F.least("from", "low").alias("low"))
    links = (join_groups(both.where(F.col("to") > F.col("from")), low, ["from"])
             .select(F.col("to").alias("from"), F.col("low").alias("to")).distinct())
    low = links.groupBy("from").agg(F.min("to").alias("low"))
    moved = (join_groups(links, low, ["from"]).where(F.col("to") > F.col("low"))
             .select(F.col("to").alias("from"), F.col("low").alias("to")))
    return moved.union(low).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with over any number of links.

    ``links`` holds two columns of comparable node ids, in any direction, with repeats or
    self-links. Nodes that are their own component have no row. Each round is written to
    the shared folder; the driver sees one count and one checksum a round. A node with very
    many links is reduced by partial aggregation, and its joins are split by Spark.
    """
    links = links.toDF("from", "to").where(F.col("from") != F.col("to"))
    links = links.select(F.greatest("from", "to").alias("from"), F.least("from", "to").alias("to"))
    links = stored(links.distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("from", "to").cast("decimal(20,0)"))).first()
        if new == state:
            return links.toDF("node", "component")
        state, links = new, stored(_towards_smallest(links), "links")
