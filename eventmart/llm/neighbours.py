"""Near-duplicate embeddings from a refined neighbour graph.

Neighbour descent: a first graph comes from random hyperplanes, which put similar vectors into
the same small block with known chance. It is cheap and misses many links. Then neighbours of
neighbours are compared, round after round, because a neighbour's neighbour is likely to be one
too; better ones replace the worst of a list. Only vectors within twice the angle of a link can
lead to one, so the others are not followed. Lists that end up saturated, full of links, are
enlarged to the whole group that their links connect, and there every link is counted exactly.
Their vectors then look for neighbours outside their own group, until no group has a link to
another. An audit compares a sample of vectors with all others; while it finds that links are
missing, another search starts from a new first graph.

A group of very many similar vectors is never paired off: members so close to a common vector
that any two of them must be linked are counted without a comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import components
from eventmart.operators.shapes import join_groups
from eventmart.llm import tiles
from eventmart.llm.storage import stored

#: Vectors compared with each other at once.
BLOCK = 512
#: Chance that the first graph of a search leaves a linked pair apart; the descent finds most of these.
FIRST_MISS = 0.4
#: Searches after which a result that still lacks links counts as failed.
MOST_SEARCHES = 20
_FOUND = "a bigint, b bigint, cosine double"
_COUNTS = "id bigint, n bigint"


def _compare(df: DataFrame, key: str, least: float, size: int) -> DataFrame:
    """The best ``size`` pairs of cosine ``least`` or more of each vector within each group.

    Where ``df`` has a column ``component``, vectors of the same component do not pair.
    """
    apart = "component" if "component" in df.columns else "id"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tiles.groups(batches):
            ids = group["id"].to_numpy()
            _, first = np.unique(ids, return_index=True)
            ids, vectors = ids[first], tiles.matrix(group["vector"].combine_chunks())[first]
            own = group["own"].to_numpy()[first]
            for start in range(0, len(ids), BLOCK):  # one task holds a block of cosines
                near = vectors[start: start + BLOCK] @ vectors.T
                near[own[start: start + BLOCK, None] == own] = -2
                if len(ids) > size:
                    near[near < np.partition(near, -size, 1)[:, -size, None]] = -2
                a, b = np.nonzero(near >= least)
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[start + a]), pa.array(ids[b]), pa.array(near[a, b])], ["a", "b", "cosine"])

    return tiles.dealt(df.select(key, "id", "vector", F.col(apart).alias("own")), key).mapInArrow(compare, _FOUND)


def _best(pairs: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest neighbours found for each vector.

    A pair that was compared twice can differ in the last digits, which are cut off, so that no
    neighbour takes two places of a list.
    """
    cosine = (F.floor(F.col("cosine") * 1e12) / 1e12).alias("cosine")
    return (pairs.groupBy("a").agg(F.slice(F.reverse(F.array_sort(F.collect_set(F.struct(cosine, "b")))), 1, size)
                                   .alias("list"))
            .select("a", F.inline("list")).select("a", "b", "cosine"))


def _first_graph(vectors: DataFrame, n: int, width: int, threshold: float, least: float, size: int,
                 seed: int, miss: float) -> DataFrame:
    """Neighbours within blocks of vectors on the same sides of random hyperplanes.

    There are as many rounds of hyperplanes as leave a linked pair apart with chance ``miss``.
    """
    planes = max(0, ceil(log2(max(n, 1) / (BLOCK / 2))))
    together = (1 - acos(threshold) / pi) ** planes
    tables = 1 if together == 1 else ceil(log(miss) / log(1 - together))
    normals = np.random.default_rng(seed).normal(size=(width, tables * planes))

    @F.arrow_udf("array<bigint>")
    def codes(column: pa.Array) -> pa.Array:
        sides = (tiles.matrix(column) @ normals > 0).reshape(len(column), tables, planes)
        keys = sides @ (1 << np.arange(planes, dtype=np.int64)) + (np.arange(tables, dtype=np.int64) << 40)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables, dtype=np.int32)), pa.array(keys.ravel()))

    placed = vectors.select("*", F.explode(codes("vector")).alias("code"))
    crowded = placed.groupBy("code").count().where(F.col("count") > BLOCK)
    placed = join_groups(placed, crowded, ["code"], "left").withColumn(
        "block", F.xxhash64("code", F.pmod(F.xxhash64("id", "code"), F.ceil(F.coalesce("count", F.lit(1)) / BLOCK))))
    return _compare(placed, "block", least, size)


def _descend(graph: DataFrame, vectors: DataFrame, least: float, size: int) -> DataFrame:
    """One round: the neighbours of each vector, in both directions, are compared with each other.

    The neighbours of a vector that very many others list are compared in blocks.
    """
    both = graph.select("a", "b").union(graph.select("b", "a")).distinct()
    crowded = both.groupBy("a").count().where(F.col("count") > BLOCK)
    met = (join_groups(both, crowded, ["a"], "left")
           .select(F.xxhash64("a", F.pmod(F.xxhash64("b", "a"), F.ceil(F.coalesce("count", F.lit(1)) / BLOCK)))
                   .alias("centre"), F.col("b").alias("id")).join(vectors, "id"))
    return _compare(met, "centre", least, size)


def _join_full_lists(links: DataFrame, vectors: DataFrame, width: int, threshold: float, size: int,
                     seed: int, miss: float) -> DataFrame:
    """``links`` and those between groups that lists full of closer links had no room for.

    Only two vectors with full lists can both have left out their link.
    """
    full = links.groupBy("a").count().where(F.col("count") >= size).select(F.col("a").alias("id"))
    full = stored(vectors.join(full, "id"), "full-lists")
    n = full.count()
    while n:
        apart = full.join(components(links).toDF("id", "component"), "id", "left").withColumn(
            "component", F.coalesce("component", "id"))
        seed += 1
        found = stored(_first_graph(apart, n, width, threshold, threshold, size, seed, miss).select("a", "b"), "links-across")
        if found.isEmpty():
            break
        links = links.union(found)
    return links


def _count_links(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """``id`` and its number of links ``n`` within its group (``id``, ``component``)."""
    members = vectors.join(groups, "id")
    middle = vectors.select(F.col("id").alias("component"), F.col("vector").alias("middle"))
    dot = F.aggregate(F.zip_with("vector", "middle", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    close = cos(acos(threshold) / 2) + 1e-9  # two such vectors are within the angle of a link
    members = stored(members.join(middle, "component").withColumn("core", dot >= close).drop("middle"), "members")
    sizes = members.groupBy("component").agg(
        F.count_if("core").alias("core_size"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("tiles"),
        F.count_if(~F.col("core")).alias("outer"))
    sized = join_groups(members, sizes, ["component"])
    core = sized.where("core").select("id", (F.col("core_size") - 1).alias("n"))
    # Every member outside the core meets all members, tile by tile.
    tiled = sized.where("outer > 0").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    steps = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    left = tiled.where("not core").select("*", steps).select(
        F.xxhash64("component", "tile", "other").alias("pair"), "id", "vector", "core", F.lit(True).alias("left"))
    right = tiled.select("*", steps).select(
        F.xxhash64("component", "other", "tile").alias("pair"), "id", "vector", "core", F.lit(False).alias("left"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tiles.groups(batches):
            side = group["left"].to_numpy()
            ids, vectors = group["id"].to_numpy(), tiles.matrix(group["vector"].combine_chunks())
            linked = vectors[side] @ vectors[~side].T >= threshold
            linked &= ids[side][:, None] != ids[~side]
            inner = group["core"].to_numpy()[~side]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[side], ids[~side][inner]])),
                 pa.array(np.concatenate([linked.sum(1), linked.sum(0)[inner]]).astype(np.int64))], ["id", "n"])

    counted = tiles.dealt(left.union(right), "pair").mapInArrow(count, _COUNTS)
    return core.union(counted).groupBy("id").agg(F.sum("n").alias("n"))


def audit(links: DataFrame, vectors: DataFrame, threshold: float, sample: int = 400) -> float:
    """Recall of ``links``: how many of the true links of ``sample`` vectors join two members of one group.

    The true links come from brute force. Every vector counts the same, so a large group cannot
    hide what others miss. The sample has a fixed size, so comparing it with every vector grows
    with the input only. Links within a group are all counted in the end, so its members are enough.
    """
    groups = components(links)
    placed = stored(vectors.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "vector", F.coalesce("component", "id").alias("component")), "placed")
    chosen = placed.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(sample).toPandas()
    if not len(chosen):
        return 1.0
    ids, own, queries = chosen["id"].to_numpy(), chosen["component"].to_numpy(), np.stack(chosen["vector"].to_numpy())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true, joined = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            linked = ((queries @ tiles.matrix(batch.column("vector")).T >= threshold)
                      & (ids[:, None] != batch.column("id").to_numpy()))
            true += linked.sum(1)
            joined += (linked & (own[:, None] == batch.column("component").to_numpy())).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(true), pa.array(joined)], ["id", "linked", "joined"])

    found = placed.mapInArrow(count, "id bigint, linked bigint, joined bigint").groupBy("id").agg(
        F.sum("joined").alias("joined"), F.sum("linked").alias("linked")).where("linked > 0")
    share = found.agg(F.avg(F.col("joined") / F.col("linked"))).first()[0]
    return 1.0 if share is None else share


def _unit(column: Column) -> Column:
    """A vector scaled to length one in double precision; null if it has none.

    Components whose squares would leave the range of a double are divided by the largest first.
    """
    values = F.transform(column, lambda x: x.cast("double"))
    largest = F.array_max(F.transform(values, F.abs))
    values = F.when(largest.between(1e-100, 1e100), values).otherwise(
        F.transform(values, lambda x: F.try_divide(x, largest)))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))
    usable = (length > 0) & (length < float("inf"))  # false for null and NaN components too
    return F.when(usable, F.transform(values, lambda x: x / length))


def _linked(vectors: DataFrame, n: int, width: int, threshold: float, size: int, least_recall: float) -> DataFrame:
    """``id``, links ``n`` and ``component`` of those of ``n`` vectors of one length that have links."""
    least = max(0.0, 2 * threshold ** 2 - 1)
    links = None
    for seed in range(1, MOST_SEARCHES + 1):
        graph = stored(_best(_first_graph(vectors, n, width, threshold, least, size, seed, FIRST_MISS), size), "graph")
        before = None
        while True:
            state = graph.agg(F.count(F.lit(1)), F.sum("cosine")).first()
            if before and state[0] <= before[0] * 1.001 and (state[1] or 0) <= (before[1] or 0) * 1.001:
                break
            before = state
            graph = stored(_best(graph.union(_descend(graph, vectors, least, size)), size), "graph")
        new = graph.where(F.col("cosine") >= threshold).select("a", "b")
        links = _join_full_lists(new if links is None else links.union(new), vectors, width, threshold, size,
                                 1000 * seed, miss=0.002)
        links = stored(links.distinct(), "found-links")
        if audit(links, vectors, threshold) >= least_recall:
            break
    else:
        raise RuntimeError(f"{MOST_SEARCHES} searches left links of the audited vectors unfound")
    groups = components(links)
    groups = groups.union(groups.select("component", "component").distinct()).toDF("id", "component")
    return stored(_count_links(groups, vectors, threshold), "links").join(groups, "id")


def near_duplicate_vectors(df: DataFrame, id: str = "vec_id", embedding: str = "embedding",
                           threshold: float = 0.9, size: int = 10, least_recall: float = 0.98) -> DataFrame:
    """One row per row of ``df``: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same length are linked at a cosine of ``threshold`` or more; each length that
    several vectors have gets a search of its own, which goes on until an audit finds
    ``least_recall`` of the links. ``component_id`` is the smallest id reachable by links, ``kept``
    marks the vector that has it. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing. An id that repeats counts once, with the smallest of its vectors;
    a row without an id has no component. Other columns are ignored; an empty table gives none.
    """
    rows = df.select(F.col(f"`{id}`").alias("id"), _unit(F.col(f"`{embedding}`")).alias("vector"))
    vectors = stored(rows.where("id is not null and vector is not null").groupBy("id").agg(
        F.min("vector").alias("vector")), "vectors")
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().where("count > 1").collect()
    found = df.sparkSession.createDataFrame([], "id bigint, n bigint, component bigint")
    for width, n in lengths:
        found = found.unionByName(
            _linked(vectors.where(F.size("vector") == width), n, width, threshold, size, least_recall))
    return (rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept")))
