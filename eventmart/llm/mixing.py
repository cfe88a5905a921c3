"""Sample a corpus towards target shares of its sources, languages and topics.

Iterative proportional fitting: the tokens of each combination of source, language and topic
are scaled, one dimension after the other, until the sums of every dimension meet their targets.
No factor exceeds one, for a document cannot be sampled more than once: values that have less
than their target keep everything, and the others fill the budget in proportion to theirs. The
factor of its combination is each document's probability to stay; a hash of its content
decides, so that a repeated run takes the same documents.

A table of combinations of known size is raked on the driver. A larger one, as from very many
sources, stays distributed, and each step is an aggregate by one dimension and a join with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm import arrays
from eventmart.llm.storage import stored
from eventmart.operators.shapes import join_groups

#: Bytes from which on a word can be the key term of a text.
_LONG = 5
#: Combinations up to which the driver rakes, and which a broadcast may hold.
MOST_LOCAL = 100_000


def with_topic(df: DataFrame, text: str = "text", topics: int = 12) -> DataFrame:
    """``df`` with ``tokens``, the number of words of a text, and ``topic``.

    The topic stands for the text's key term, the word of five bytes or more that it repeats
    most (of equals, the one with the smallest hash), dealt over ``topics`` groups: texts on the
    same term share a topic. Texts without such a word have topic -1; a null text has no words.
    """

    @F.arrow_udf("struct<tokens:bigint,topic:int>")
    def described(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(texts):
            data, offsets = arrays.text_bytes(texts[a:b])
            starts, ends, first = arrays.word_spans(data, offsets)
            long = np.flatnonzero(ends - starts >= _LONG)
            document = np.searchsorted(first, long, "right") - 1
            hashes = arrays.word_hashes(data, starts[long], ends[long])
            order = np.lexsort((hashes, document))
            document, hashes = document[order], hashes[order]
            new = np.ones(len(order), bool)
            new[1:] = (document[1:] != document[:-1]) | (hashes[1:] != hashes[:-1])
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(order)))
            best = np.lexsort((hashes[at], -times, document[at]))
            top, where = np.unique(document[at][best], return_index=True)
            topic = np.full(b - a, -1, np.int32)
            topic[top] = (hashes[at][best][where] % np.uint64(topics)).astype(np.int32)
            parts.append(pa.StructArray.from_arrays([pa.array(np.diff(first)), pa.array(topic)],
                                                    ["tokens", "topic"]))
        return arrays.joined(parts, pa.struct({"tokens": pa.int64(), "topic": pa.int32()}))

    return (df.withColumn("__described", described(F.col(f"`{text}`")))
            .withColumns({"tokens": F.col("__described.tokens"), "topic": F.col("__described.topic")})
            .drop("__described"))


def tempered(shares: np.ndarray, power: float) -> np.ndarray:
    """Shares raised to ``power`` and scaled to a sum of one: below 1 it evens them out."""
    raised = np.where(shares > 0, shares, 0) ** power * (shares > 0)
    return raised / max(raised.sum(), 1e-300)


def within_reach(sizes: np.ndarray, shares: np.ndarray, budget: float) -> np.ndarray:
    """Sums that add up to ``budget``, in proportion to ``shares`` but never above ``sizes``."""
    wanted = shares > 0
    budget = min(budget, float(sizes[wanted].sum()))
    sums, open_ = np.zeros(len(sizes)), wanted & (sizes > 0)
    while open_.any():
        part = (budget - sums[~open_].sum()) * shares / shares[open_].sum()
        full = open_ & (part >= sizes)
        if not full.any():
            sums[open_] = part[open_]
            break
        sums[full], open_ = sizes[full], open_ & ~full
    return sums


def rake(codes: np.ndarray, tokens: np.ndarray, targets: Sequence[np.ndarray],
         tolerance: float = 1e-9, most_rounds: int = 2_000) -> np.ndarray:
    """Factors up to 1 by which to scale ``tokens`` so that each dimension's sums meet its targets.

    ``codes`` holds a row for each combination and a column for each dimension. Targets that
    cannot all be met end after ``most_rounds`` with a compromise.
    """
    factors = np.ones(len(tokens))
    for _ in range(most_rounds):
        worst = 0.0
        for column, target in zip(codes.T, targets):
            sums = np.bincount(column, factors * tokens, len(target))
            step = np.divide(target, sums, out=np.ones(len(target)), where=sums > 0)
            factors = np.minimum(factors * step[column], 1)
            worst = max(worst, float(np.abs(sums - target).max()))
        if worst <= tolerance:
            break
    return factors


def _rake_locally(cells: DataFrame, names: Sequence[str], targets: Sequence[Mapping[str, float] | None],
                  power: float, budget: float) -> DataFrame:
    """``cells`` with ``probability``, worked out on the driver."""
    table = cells.toPandas()
    size = table["size"].to_numpy(float)
    codes, wanted = [], []
    for name, given in zip(names, targets):
        code, values = table[name].factorize(sort=True)
        sizes = np.bincount(code, size, len(values))
        share = tempered(sizes, power) if given is None else np.array([given.get(v, 0.0) for v in values])
        codes.append(code)
        wanted.append(within_reach(sizes, share, budget))
    table["probability"] = rake(np.stack(codes, 1), size, wanted) if len(table) else size
    return F.broadcast(cells.sparkSession.createDataFrame(
        pa.Table.from_pandas(table[[*names, "size", "probability"]], preserve_index=False)))


def _wanted(cells: DataFrame, name: str, given: Mapping[str, float] | None, power: float, budget: float) -> DataFrame:
    """Each value of one dimension with its ``wanted`` sum: in proportion to its share, but never above its size."""
    sizes = cells.groupBy(name).agg(F.sum("size").alias("sum"))
    if given is None:
        sizes = sizes.withColumn("share", F.when(F.col("sum") > 0, F.pow("sum", F.lit(power))).otherwise(0.0))
    else:
        asked = cells.sparkSession.createDataFrame(list(given.items()), f"{name} string, share double")
        sizes = sizes.join(asked, name, "left").fillna(0.0, ["share"])
    sizes = stored(sizes, "sizes")
    level, full = 0.0, F.col("sum") <= F.col("share") * F.lit(0.0)
    while True:  # values that are smaller than their part leave the rest to the others
        taken, open_ = sizes.agg(F.sum(F.when(full & (F.col("share") > 0), F.col("sum"))),
                                 F.sum(F.when(~full, F.col("share")))).first()
        if not open_ or (budget - (taken or 0.0)) / open_ <= level:
            break
        level = (budget - (taken or 0.0)) / open_
        full = F.col("sum") <= F.col("share") * F.lit(level)
    reach = F.when(F.col("share") > 0, F.least("sum", F.col("share") * level if open_ else F.col("sum"))).otherwise(0.0)
    return stored(sizes.select(name, reach.alias("wanted")), "wanted")


def _rake_distributed(cells: DataFrame, names: Sequence[str], targets: Sequence[Mapping[str, float] | None],
                      power: float, budget: float, tolerance: float = 1e-4, most_rounds: int = 50) -> DataFrame:
    """``cells`` with ``probability``, by aggregates and joins alone.

    Ends when the sums of each dimension are off by ``tolerance`` of all tokens in total.
    """
    wanted = [_wanted(cells, name, given, power, budget) for name, given in zip(names, targets)]
    raked = cells.withColumn("probability", F.lit(1.0))
    for _ in range(most_rounds):
        off = 0.0
        for name, target in zip(names, wanted):
            reached = stored(raked.groupBy(name).agg(F.sum(F.col("size") * F.col("probability")).alias("reached"))
                             .join(target, name), "reached")
            off = max(off, reached.agg(F.sum(F.abs(F.col("reached") - F.col("wanted")))).first()[0] or 0.0)
            step = F.coalesce(F.try_divide("wanted", "reached"), F.lit(1.0))
            raked = stored(join_groups(raked, reached.select(name, step.alias("step")), [name]).select(
                *names, "size", F.least(F.col("probability") * F.col("step"), F.lit(1.0)).alias("probability")), "raked")
        if off <= tolerance:
            break
    return raked


def mixed(df: DataFrame, dimensions: Sequence[str] = ("source", "lang", "topic"), tokens: str = "tokens",
          targets: Mapping[str, Mapping[object, float]] | None = None, power: float = 0.5,
          budget: float = 0.8) -> DataFrame:
    """``df`` with ``probability`` (0 to 1) and ``kept``, whether the sample holds the row.

    The sample holds about ``budget`` of all tokens. ``targets`` gives the wanted share of each
    value of a dimension; values left out get none. A dimension without targets gets its present
    token shares raised to ``power``, which makes large values smaller without levelling them.
    ``reached_shares`` tells how near the sample comes to all this.

    A null is a value like any other. Equal rows are all kept or all left out. Rows without
    tokens take the probability of their combination (1 where nobody there has tokens). Input
    columns named like the two new ones are replaced. An empty table gives none.
    """
    names = [f"__{i}" for i in range(len(dimensions))]
    rows = df.select("*", *[_key(d).alias(n) for d, n in zip(dimensions, names)])
    cells = stored(rows.groupBy(*names).agg(F.coalesce(F.sum(f"`{tokens}`").cast("double"), F.lit(0.0)).alias("n")), "cells")
    count, total = cells.agg(F.count(F.lit(1)), F.sum("n")).first()
    cells = cells.select(*names, (F.col("n") / max(total or 0.0, 1.0)).alias("size"))
    given = [None if not (targets or {}).get(d) else
             {"" if v is None else f"={v}": float(share) for v, share in targets[d].items()} for d in dimensions]
    fit = _rake_locally if count <= MOST_LOCAL else _rake_distributed
    chance = F.when(F.col("size") > 0, F.col("probability")).otherwise(1.0)
    chances = fit(cells, names, given, power, budget).select(*names, chance.alias("__chance"))
    joined = rows.join(chances, names) if count <= MOST_LOCAL else join_groups(rows, chances, names)
    drawn = F.pmod(F.xxhash64(F.lit(11), *[F.col(f"`{c}`") for c in df.columns]), F.lit(1 << 40)) / (1 << 40)
    return (joined.withColumn("__drawn", drawn).withColumn("probability", F.col("__chance"))
            .withColumn("kept", F.col("__drawn") < F.col("__chance")).drop("__drawn", "__chance", *names))


def _key(dimension: str) -> Column:
    """A value as text that is never null, so that joins find it: empty for null, else behind an equals sign."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{dimension}`").cast("string")), F.lit(""))


def reached_shares(sample: DataFrame, dimension: str, targets: Mapping[object, float] | None = None,
                   tokens: str = "tokens") -> DataFrame:
    """How near a result of ``mixed`` comes to its targets: one row per value of ``dimension``.

    ``before``, ``expected`` and ``sampled`` are shares of the tokens of all rows, of the mean
    sample and of this sample; ``target`` is the share asked for, null where none was. A value
    that has too few tokens, or none, stays below its target. Values with a target but no rows are listed too.
    """
    n = F.coalesce(F.col(f"`{tokens}`"), F.lit(0))
    sums = sample.groupBy(F.col(f"`{dimension}`").cast("string").alias("value")).agg(
        F.sum(n).alias("a"), F.sum(n * F.col("probability")).alias("b"), F.sum(F.when(F.col("kept"), n)).alias("c"))
    total = sums.agg(*[F.sum(c).alias(f"all_{c}") for c in "abc"])
    asked = sample.sparkSession.createDataFrame(
        [(None if v is None else str(v), float(share)) for v, share in (targets or {}).items()],
        "asked string, target double")
    shares = [F.coalesce(F.try_divide(c, f"all_{c}"), F.lit(0.0)).alias(name)
              for c, name in zip("abc", ("before", "expected", "sampled"))]
    return (sums.withColumn("found", F.lit(True)).join(asked, F.col("value").eqNullSafe(F.col("asked")), "full")
            .crossJoin(F.broadcast(total))
            .select(F.when(F.col("found"), F.col("value")).otherwise(F.col("asked")).alias("value"), "target", *shares))
