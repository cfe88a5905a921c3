"""Hard negatives for contrastive training, by a vertical scan of the embeddings.

For each anchor and each of its nearest rows of the same label, the hardest rows of other labels
are wanted whose score lies in a window below the positive's score: near enough to teach
something, not so near that they are likely to be unlabelled positives.

Anchors and rows are dealt into blocks, and each pair of blocks is one tile of work. Within a tile
the embeddings stand by dimension. An anchor reads the dimensions in descending order of its own
magnitudes, a few at a time, and adds up partial scores. The least and the greatest value of
each dimension bound what the unread ones can still add. Rows whose bounds miss every
window, or stay below the best rows found for it, leave the bitmap of candidates, until the scores
of the rest are exact. Scores are inner products of integers, so no order of additions changes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm import tiles
from eventmart.llm.storage import stored

#: Rows and anchors of a tile, and dimensions read between two looks at the bounds.
ROWS, ANCHORS, STEP = 8192, 1024, 16
_FOUND = "anchor bigint, target int, id bigint, score bigint"


class Tile:
    """Embeddings by dimension, with the range of each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def best(self, anchor: np.ndarray, candidates: np.ndarray, windows: list[tuple[float, float]],
             size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Of each window (least and greatest score): its number, its best ``size`` rows, their scores.

        ``candidates`` is a bitmap over the rows. Equal scores are taken by smaller id.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor[order] * self.low[order], anchor[order] * self.high[order]
        least, most = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (np.minimum(*ends), np.maximum(*ends)))
        at = np.flatnonzero(candidates)
        score = np.zeros(len(at))
        for start in range(0, len(order), STEP):
            read = order[start: start + STEP]
            whole = len(at) == len(self.ids)
            score = score + anchor[read] @ (self.columns[read] if whole else self.columns[np.ix_(read, at)])
            rest = min(start + STEP, len(order))
            lower, upper = score + least[rest], score + most[rest]
            open_ = np.zeros(len(at), bool)
            for low, high in windows:
                possible = (upper >= low) & (lower <= high)
                inside = lower[(lower >= low) & (upper <= high)]
                if len(inside) > size:  # so many rows are in the window for certain
                    possible &= upper >= np.partition(inside, -size)[-size]
                open_ |= possible
            if not open_.all():
                at, score = at[open_], score[open_]
        for number, (low, high) in enumerate(windows):
            found = np.flatnonzero((score >= low) & (score <= high))
            found = found[np.argsort(-score[found], kind="stable")][:size]
            if len(found):
                yield number, self.ids[at[found]], score[found]


def _search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], size: int,
            window: tuple[int, int] | None) -> DataFrame:
    """The best ``size`` rows for each target of each anchor.

    Without a ``window`` an anchor has one target, its own label. With one, targets are the
    positives' scores in ``scores``, and rows of other labels count from ``window[0]`` to ``window[1]``
    percent of each.
    """
    parts = (("anchor", anchors, blocks[0], blocks[1]), ("row", rows, blocks[1], blocks[0]))
    sides = []
    for side, df, own, other in parts:
        block, met = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("met")
        scores = F.col("scores") if "scores" in df.columns else F.array().cast("array<bigint>").alias("scores")
        df = df.select("id", "label", "vector", scores, block.cast("int").alias("block"), met)
        pair = ("block", "met") if side == "anchor" else ("met", "block")
        # Vectors of different lengths never meet.
        sides.append(df.select(F.xxhash64(*pair, F.size("vector")).alias("tile"), "id", "label", "vector", "scores",
                               F.lit(side == "anchor").alias("asks")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in tiles.groups(batches):
            asks = group["asks"].to_numpy()
            ids, labels = group["id"].to_numpy(), group["label"].to_numpy()
            vectors, scores = tiles.matrix(group["vector"].combine_chunks()), group["scores"].to_pylist()
            if asks.all():
                continue
            tile = Tile(ids[~asks], labels[~asks], vectors[~asks])
            found = []
            for i in np.flatnonzero(asks):
                if window is None:
                    windows, wanted = [(-np.inf, np.inf)], (tile.labels == labels[i]) & (tile.ids != ids[i])
                else:
                    windows = [(-(-window[0] * s // 100), window[1] * s // 100) for s in scores[i]]
                    wanted = tile.labels != labels[i]
                found += [(ids[i], number, a, b) for number, near, score in tile.best(vectors[i], wanted, windows, size)
                          for a, b in zip(near, score)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(x).astype(kind)) for x, kind in zip(zip(*found), ("i8", "i4", "i8", "i8"))],
                    ["anchor", "target", "id", "score"])

    found = tiles.dealt(sides[0].union(sides[1]), "tile").mapInArrow(search, _FOUND)
    place = F.row_number().over(Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= size)


def hard_negatives(df: DataFrame, anchor: Column, id: str = "vec_id", embedding: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), levels: int = 256) -> DataFrame:
    """For each anchor and positive up to ``negatives`` rows of other labels, hardest first.

    Anchors are the rows for which the condition ``anchor`` holds; all rows are searched. Components
    are rounded down to multiples of 1 / ``levels``, and scores are inner products in these units.
    An anchor's positives are its ``positives`` best other rows of the same label; negatives score
    from ``window[0]`` to ``window[1]`` percent of the positive. Higher scores come first, ties
    by smaller id. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Pairs without negatives have no row.

    Rows without id or label, and vectors that are null, empty or hold null or non-finite components, take no
    part; vectors of different lengths never meet. An id that repeats counts once, with its smallest
    label and vector. Ids and labels are whole numbers. Other columns are ignored.
    """
    value = F.col(f"`{embedding}`")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(value, lambda x: F.floor(x.cast("double") * levels).cast("double"))
    usable = (df.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                        units.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("asks"), finite.alias("finite"))
              .where("id is not null and label is not null and finite and size(vector) > 0"))
    rows = stored(usable.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("id", "r.*"), "rows")
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = -(-max(asking, 1) // ANCHORS), -(-max(n, 1) // ROWS)
    anchors = rows.where("asks").drop("asks")

    near = stored(_search(anchors, rows.drop("asks"), blocks, positives, None), "positives")
    scores = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("s"))
    asked = anchors.join(scores.select(F.col("anchor").alias("id"), F.col("s.score").alias("scores")), "id")
    found = _search(asked, rows.drop("asks"), blocks, negatives, window)
    positive = near.select("anchor", (F.col("rank") - 1).alias("target"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
