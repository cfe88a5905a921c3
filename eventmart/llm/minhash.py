"""Near-duplicate documents by weighted min-hashing over word shingles.

Each distinct shingle of a text sends a stream of random arrivals whose rate is the
shingle's weight; each arrival hits a random register, and a register keeps the shingle
that arrived first. Two texts agree in a register with the probability Jaccard similarity
of their weighted shingles. Links are defined on plain sets of shingles, so a text whose
shingles repeat is also followed with all weights equal. A stream is followed only until its next arrival would come
after every register's present minimum, so that long texts cost about one step a shingle.

Registers are hashed in bands. Texts that share a band are candidates; each is compared
with the band's smallest document, exactly, from the texts. Where this leaves open whether
other members of a band are similar to each other, an exact search settles it: these texts are
listed under the few rare shingles of which linked texts must share one, each is compared first
with the most typical text of a list, which joins most groups, and then with those of other
groups that it can still be linked with. Members of one group are never paired off, and texts
that differ too much from all others are in no list, so a large family costs no more than its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm import arrays
from eventmart.llm.components import components
from eventmart.operators.shapes import join_groups
from eventmart.llm.storage import stored

_STEP = np.uint64(0xD1B54A32D192ED03)


def _shingles(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and number of occurrences of each distinct shingle of each text.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    data, offsets = arrays.text_bytes(text)
    starts, ends, first = arrays.word_spans(data, offsets)
    words = arrays.word_hashes(data, starts, ends)
    at = np.flatnonzero(arrays.inside(first, len(words), size))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    begin = np.concatenate([at, first[short]])
    end = np.concatenate([at + size, first[short + 1]])
    document = np.searchsorted(first, begin, "right") - 1
    hashes = arrays.span_hashes(words, begin, end)
    # Salting with the text's index lets one sort find the repeats within each text.
    _, index, counts = np.unique(arrays.mixed(hashes + document.astype(np.uint64) * _STEP),
                                 return_index=True, return_counts=True)
    return document[index], hashes[index], counts


def _registers(document: np.ndarray, hashes: np.ndarray, weights: np.ndarray,
               n: int, registers: int) -> np.ndarray:
    """The first shingle to arrive at each register of each of ``n`` texts."""
    times = np.full(n * registers, np.inf)
    firsts = np.zeros(n * registers, np.uint64)
    clock, turn = np.zeros(len(hashes)), 0
    while len(hashes):
        turn += 1
        draw = arrays.mixed(hashes + np.uint64(turn * int(_STEP) % 2 ** 64))
        clock = clock - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / weights
        register = (arrays.mixed(draw + _STEP) % np.uint64(registers)).astype(np.int64)
        cell = document * registers + register
        np.minimum.at(times, cell, clock)
        won = times[cell] == clock
        firsts[cell[won]] = hashes[won]
        going = clock < times.reshape(n, registers).max(1)[document]
        document, hashes, weights, clock = document[going], hashes[going], weights[going], clock[going]
    return firsts.reshape(n, registers)


def _band_hasher(size: int, bands: int, rows: int):
    """Band keys of each text with equal weights and, where shingles repeat, with their own too."""

    def keys_of(document: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        firsts = _registers(document, hashes, weights, n, bands * rows)
        edges = np.arange(0, firsts.size, rows)
        keys = arrays.span_hashes(firsts.ravel(), edges, edges + rows).reshape(n, bands)
        return arrays.mixed(keys + np.arange(bands, dtype=np.uint64) * _STEP)

    @F.arrow_udf("array<bigint>")
    def band_keys(text: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text, 1 << 20, (1 << 22) // (bands * rows)):
            document, hashes, counts = _shingles(text[a:b], size)
            filled = np.bincount(document, minlength=b - a) > 0
            # Without repeats all weights are one, and the second set of bands would be the first.
            repeats = np.bincount(document, counts > 1, b - a) > 0
            again, place = repeats[document], np.cumsum(repeats) - 1
            keys = np.concatenate([
                keys_of(document, hashes, np.ones(len(hashes)), b - a)[filled],
                keys_of(place[document[again]], hashes[again], 1 + np.log2(counts[again]), repeats.sum())])
            order = np.argsort(np.concatenate([np.flatnonzero(filled), np.flatnonzero(repeats)]), kind="stable")
            ends = np.append(0, np.cumsum((filled.astype(int) + repeats) * bands)).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(
                pa.array(ends), pa.array(keys[order].ravel().view(np.int64))))
        return arrays.joined(parts, pa.list_(pa.int64()))

    return band_keys


def _similarity(size: int):
    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(left):
            for c, d in arrays.slices(right[a:b]):
                sides = []
                for column in (left, right):
                    document, hashes, _ = _shingles(column[a + c: a + d], size)
                    sides.append((document, arrays.mixed(hashes ^ arrays.mixed(document.astype(np.uint64)))))
                shared = np.isin(sides[0][1], sides[1][1], assume_unique=True)
                both = np.bincount(sides[0][0][shared], minlength=d - c)
                total = sum(np.bincount(x, minlength=d - c) for x, _ in sides) - both
                parts.append(pa.array(both / np.maximum(total, 1)))
        return arrays.joined(parts, pa.float64())

    return jaccard


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Pairs of ids ``a`` and ``b`` with the similarity of their texts."""
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .withColumn("similarity", _similarity(size)("text_a", "text_b"))
            .drop("text_a", "text_b"))


def _shingle_sets(size: int):
    @F.arrow_udf("array<bigint>")
    def sets(text: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text):
            document, hashes, _ = _shingles(text[a:b], size)
            order = np.argsort(document, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(document, minlength=b - a))).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[order].view(np.int64))))
        return arrays.joined(parts, pa.list_(pa.int64()))

    return sets


def _listed(texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Under which shingles (``shingle``) each text (``id``) can meet one that it is linked with.

    Every text puts its shingles in one order, rare ones first. Two texts are linked only if they
    share enough of them, so the first one that they share stands early in both: at each place it
    is known how many shingles (``reach``) the other text has at most. Later places, and shingles
    that no other text has, are left out. A text with too many of its own is not listed at all.
    """
    sets = texts.select("id", _shingle_sets(size)("text").alias("all"))
    every = stored(sets.select("id", F.size("all").alias("size"), F.explode("all").alias("shingle")), "shingles")
    often = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    places = join_groups(every, often, ["shingle"]).withColumns({
        "left": F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("n", "shingle")) + 1})
    return (places.withColumn("reach", F.col("left") * (1 + threshold) / threshold - F.col("size") + 1e-6)
            .where(F.col("reach") >= threshold * F.col("size")).select("id", "shingle", "size", "reach"))


def _grouped(listed: DataFrame, groups: DataFrame) -> DataFrame:
    """Listed texts with the group that each is in so far."""
    return (listed.join(groups, F.col("id") == F.col("node"), "left")
            .select("id", "shingle", "size", "reach", F.coalesce("component", "id").alias("group")))


def _with_one(listed: DataFrame) -> DataFrame:
    """Each text under a shingle with the one that has the fewest shingles of its own, if in another group."""
    chosen = (listed.groupBy("shingle").agg(
        F.max_by(F.struct("id", "group", "size", "reach"), F.struct(F.col("reach") / F.col("size"), "id")).alias("m"))
        .select("shingle", F.col("m.id").alias("b"), F.col("m.group").alias("other"), F.col("m.size").alias("extent"),
                F.col("m.reach").alias("bound")))
    return (join_groups(listed, chosen, ["shingle"])
            .where((F.col("group") != F.col("other")) & (F.col("size") <= F.col("bound")) & (F.col("extent") <= F.col("reach")))
            .select(F.col("id").alias("a"), "b").distinct())


def _across(listed: DataFrame) -> DataFrame:
    """All pairs of texts under a shingle that are in different groups and can be linked.

    Members of the largest group under a shingle are met by the others only, never by each other.
    """
    largest = (listed.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("least"),
                                                      F.max("reach").alias("most"))
               .groupBy("shingle").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.min("least").alias("least"),
                                       F.max("most").alias("most"), F.count(F.lit(1)).alias("groups"))
               .where("groups > 1").drop("groups"))
    mixed = stored(join_groups(listed, largest, ["shingle"]).where("size <= most and least <= reach"), "mixed-lists")
    others = mixed.where(F.col("group") != F.col("largest")).select(
        "shingle", F.col("id").alias("a"), F.col("group").alias("other"), F.col("size").alias("extent"),
        F.col("reach").alias("bound"))
    return (others.join(mixed, "shingle")
            .where((F.col("group") != F.col("other")) & ((F.col("group") == F.col("largest")) | (F.col("a") < F.col("id")))
                   & (F.col("size") <= F.col("bound")) & (F.col("extent") <= F.col("reach")))
            .select("a", F.col("id").alias("b")).distinct())


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 5,
                    threshold: float = 0.8, bands: int = 25, rows: int = 5) -> DataFrame:
    """One row per row of ``df``: its id and ``group_id``, the smallest id of its group.

    Documents are linked when their sets of ``shingle``-word runs have a Jaccard similarity
    of ``threshold`` or more, and grouped over any number of links. The candidate search
    draws bands with equal weights, and for texts with repeats also with weights of 1 + log2
    of a shingle's occurrences. With the default bands a pair at similarity 0.8 is a
    candidate with a chance over 0.9999, however often its shingles repeat.

    Equal texts are always one group, empty ones too. Texts of fewer words than a shingle
    count as one shingle. A null text links with nothing, and a row without an id gets a
    null group. Ids are expected to be unique; rows that repeat an id with other text are
    compared by each of their texts. Other columns are ignored; an empty table gives none.
    """
    documents = df.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    present = documents.where("id is not null and text is not null")
    digest = [F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y")]
    first = present.select("id", *digest).groupBy("x", "y").agg(F.min("id").alias("first"))
    copies = stored(join_groups(documents.select("id", F.col("text").isNull().alias("none"), *digest),
                                first, ["x", "y"], "left")
                    .select("id", F.when(F.col("none") | F.col("id").isNull(), F.col("id"))
                            .otherwise(F.col("first")).alias("first")), "copies")

    distinct = copies.where("id = first").select("id").distinct()
    signed = present.select("id", _band_hasher(shingle, bands, rows)("text").alias("keys"))
    members = stored(signed.join(distinct, "id").select("id", F.explode(F.array_distinct("keys")).alias("band")), "bands")
    low = (members.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
           .where("n > 1").drop("n"))
    shared = join_groups(members, low, ["band"]).withColumnRenamed("id", "a")
    compared = stored(_compared(shared.where("a != b").select("a", "b").distinct(), present, shingle),
                      "compared")
    links = compared.where(F.col("similarity") >= threshold).select("a", "b")
    groups = components(links)

    # Two members of a band can still be an unseen link if both are outside the group of the
    # band's document, or if one is inside and their similarities to the document differ by no
    # more than a link allows (triangle inequality). Such texts are searched exactly.
    outside = F.coalesce("component", "a") != F.coalesce("whole", "b")
    unsettled = (shared.join(compared, ["a", "b"], "left")
                 .join(groups, F.col("a") == F.col("node"), "left").join(groups.toDF("b", "whole"), "b", "left")
                 .groupBy("band").agg(F.count_if(outside).alias("n"),
                                      F.max(F.when(outside, F.col("similarity"))).alias("high"),
                                      F.min(F.when(~outside, F.col("similarity"))).alias("low"))
                 .where((F.col("n") > 1) | (F.col("high") >= F.col("low") - (1 - threshold) - 1e-9)))
    open_ = stored(join_groups(members, unsettled.select("band"), ["band"]).select("id").distinct(), "open")
    listed = stored(_listed(present.join(open_, "id"), shingle, threshold), "listed")
    for pairs in (_with_one, _across):
        late = stored(_compared(pairs(_grouped(listed, groups)), present, shingle)
                      .where(F.col("similarity") >= threshold).select("a", "b"), "late-links")
        if not late.isEmpty():
            links = links.union(late)
            groups = components(links)
    return (copies.join(groups, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id), F.coalesce("component", "first").alias("group_id")))
