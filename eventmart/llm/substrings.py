"""Remove long word passages that occur more than once anywhere in a corpus.

Seed and extend. Every run of ``passage`` consecutive words has a seed: among the short
word runs inside it, the one with the smallest hash. Equal passages have equal seeds at
equal places, so only documents that share a seed can share a passage, and a text has
about one seed per fifteen words. Seeds that occur once are dropped by an aggregation.
Around each repeated seed the match is extended to both sides: where all surroundings
agree as far as any passage around the seed reaches, everything there repeats; elsewhere
each passage around the seed is compared by its own hash, so that exactly the maximal
repeats remain.

No pairs of documents are formed. A seed or passage shared by very many documents is
counted by partial aggregation before any shuffle, and the joins that carry the counts
back are equality joins that Spark splits where a key is frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm import arrays
from eventmart.operators.shapes import join_groups
from eventmart.llm.storage import stored

_SEEDS = "array<struct<start:int,stop:int,seed:bigint,around:bigint>>"
_PASSAGES = "array<struct<start:int,seed:bigint,hash:bigint>>"
_KEPT = "struct<text:string,n_words:bigint,n_removed:bigint>"


def _words(column: pa.Array):
    data, offsets = arrays.text_bytes(column)
    starts, ends, first = arrays.word_spans(data, offsets)
    return data, offsets, starts, ends, first


def _seed_finder(passage: int, seed_words: int):
    @F.arrow_udf(_SEEDS)
    def seeds(text: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text):
            data, _, starts, ends, first = _words(text[a:b])
            words = arrays.word_hashes(data, starts, ends)
            grams = arrays.gram_hashes(words, seed_words)
            chosen = arrays.window_minima(grams, passage - seed_words + 1)
            at = np.flatnonzero(arrays.inside(first, len(chosen), passage))
            new = np.ones(len(at), bool)
            new[1:] = chosen[at[1:]] != chosen[at[:-1]]
            begin = at[new]
            last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1] if len(at) else at
            document = np.searchsorted(first, begin, "right") - 1
            parts.append(arrays.lists(
                np.bincount(document, minlength=b - a),
                start=(begin - first[document]).astype(np.int32),
                stop=(last + 1 - first[document]).astype(np.int32),
                seed=grams[chosen[begin]].view(np.int64),
                around=arrays.span_hashes(words, begin, last + passage).view(np.int64)))
        return arrays.joined(parts, pa.list_(pa.struct(
            {"start": pa.int32(), "stop": pa.int32(), "seed": pa.int64(), "around": pa.int64()})))

    return seeds


def _flat(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Length of each list (null: 0) and all items."""
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return counts.astype(np.int64), column.flatten()


def _field(items: pa.Array, name: str) -> np.ndarray:
    return items.field(name).to_numpy(zero_copy_only=False)


def _passage_hasher(passage: int):
    @F.arrow_udf(_PASSAGES)
    def passages(text: pa.Array, runs: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text):
            data, _, starts, ends, first = _words(text[a:b])
            words = arrays.word_hashes(data, starts, ends)
            counts, items = _flat(runs[a:b])
            begin, stop = (_field(items, x).astype(np.int64) for x in ("start", "stop"))
            document = np.repeat(np.arange(b - a), counts)
            size = stop - begin
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            start = np.repeat(begin, size) + step
            at = start + np.repeat(first[document], size)
            parts.append(arrays.lists(
                np.bincount(document, weights=size, minlength=b - a).astype(np.int64),
                start=start.astype(np.int32), seed=np.repeat(_field(items, "seed"), size),
                hash=arrays.span_hashes(words, at, at + passage).view(np.int64)))
        return arrays.joined(parts, pa.list_(pa.struct(
            {"start": pa.int32(), "seed": pa.int64(), "hash": pa.int64()})))

    return passages


def _cutter(passage: int):
    @F.arrow_udf(_KEPT)
    def cut(text: pa.Array, runs: pa.Array, single: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text):
            data, offsets, starts, _, first = _words(text[a:b])
            change = np.zeros(len(starts) + 1, np.int64)
            counts, items = _flat(runs[a:b])
            base = np.repeat(first[:-1], counts)
            np.add.at(change, base + _field(items, "start"), 1)
            np.add.at(change, base + _field(items, "stop") + passage - 1, -1)
            counts, items = _flat(single[a:b])
            at = np.repeat(first[:-1], counts) + items.to_numpy(zero_copy_only=False)
            np.add.at(change, at, 1)
            np.add.at(change, at + passage, -1)
            removed = np.cumsum(change[:-1]) > 0
            # A removed word takes the white space behind it along.
            until = np.append(starts[1:], len(data))[: len(starts)]
            filled = np.flatnonzero(np.diff(first))
            until[first[1:][filled] - 1] = offsets[1:][filled]
            edges = np.zeros(len(data) + 1, np.int8)
            edges[starts[removed]] += 1
            edges[until[removed]] -= 1
            keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
            kept_before = np.zeros(len(data) + 1, np.int64)
            np.cumsum(keep, out=kept_before[1:])
            totals = np.append(0, np.cumsum(removed))
            parts.append(pa.StructArray.from_arrays(
                [arrays.texts(data[keep], kept_before[offsets]), pa.array(np.diff(first)),
                 pa.array(np.diff(totals[first]))], ["text", "n_words", "n_removed"]))
        return arrays.joined(parts, pa.struct(
            {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}))

    return cut


def remove_repeats(df: DataFrame, text: str = "text", passage: int = 35,
                   seed_words: int = 8) -> DataFrame:
    """``df`` without the words of any passage that also starts somewhere else.

    A passage is ``passage`` consecutive words of one text; words are runs of characters
    other than ASCII white space, compared unchanged. All copies of a repeated passage go,
    the first one too, and repeats within one text count. Passages are judged on the texts
    as they come, not on what is left.

    All columns are returned, ``text`` with the repeated words and the white space behind
    them cut out, plus ``n_words`` (before) and ``n_removed``; input columns of these two
    names are replaced. A null text stays null with no words; texts shorter than a passage
    stay as they are; equal rows count as copies of each other; an empty table gives none.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    value = F.col("row").getField(text)
    keys = [F.xxhash64("row").alias("a"), F.xxhash64(F.lit(1), "row").alias("b")]

    seeds = rows.select(*keys, F.inline(_seed_finder(passage, seed_words)(value)))
    repeated = (seeds.groupBy("seed")
                .agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("low"),
                     F.max("around").alias("high"))
                .where("n > 1").select("seed", (F.col("low") == F.col("high")).alias("whole")))
    runs = stored((join_groups(seeds.drop("around"), repeated, ["seed"]).groupBy("a", "b")
                   .agg(F.collect_set(F.struct("start", "stop", "seed", "whole")).alias("runs"))),
                  "repeated-seeds")
    seeded = rows.select("row", *keys).join(runs, ["a", "b"], "left")

    partly = F.filter("runs", lambda r: ~r["whole"])
    passages = (seeded.where(F.exists("runs", lambda r: ~r["whole"]))
                .select(*keys, F.inline(_passage_hasher(passage)(value, partly))))
    # Reading a row key here as well keeps the shuffle of the texts the same for all
    # three branches that use it, so Spark runs it once and reuses it.
    again = (passages.groupBy("seed", "hash").agg(F.count(F.lit(1)).alias("n"), F.max("a").alias("any"))
             .where("n > 1 and any is not null").select("seed", "hash"))
    single = (join_groups(passages, again, ["seed", "hash"]).groupBy("a", "b")
              .agg(F.collect_set("start").alias("single")))

    kept = _cutter(passage)(value, F.filter("runs", lambda r: r["whole"]), F.col("single"))
    out = (seeded.join(single, ["a", "b"], "left").select("row", kept.alias("kept"))
           .select("row.*", F.col("kept").alias("__kept")))
    return out.withColumns({
        text: F.when(F.col(f"`{text}`").isNotNull(), F.col("__kept.text")),
        "n_words": F.col("__kept.n_words"),
        "n_removed": F.col("__kept.n_removed")}).drop("__kept")
