"""Language identification word by word with a linear-chain conditional random field.

A word scores for each language by learned weights of its letter trigrams, its first and
last letters (affixes) and its whole form (lexicon), all hashed into fixed tables. Learned
transition weights tie neighbouring words together, and forward-backward gives each word's
probability of each language, so a text that switches language is labelled part by part.
A document's language is the one with the largest expected share of its words.

The model is fitted with NumPy on a bounded sample of labelled rows. Training sequences mix
spans of documents in different languages, which is where the transitions are learned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm import arrays

_TRIGRAMS, _WORDS, _AFFIX, _BLOCK = 1 << 16, 1 << 17, 4, 64
UNDETERMINED = "und"

#: Characters of training text that are worked through at once.
SHARD = 1 << 18

#: Bytes that belong to words: ASCII letters, in lower case, and all of other characters.
_LETTER = np.zeros(256, np.uint8)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


def _features(data: np.ndarray, offsets: np.ndarray):
    """Of each byte in a word: its trigram and word; of each word: three hashes; word offsets."""
    codes = _LETTER[data]
    # Latin capitals with accents are two bytes, of which the second differs from lower case.
    second = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)) + 1
    codes[second] |= 0x20
    solid = codes > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(codes) + 1, np.uint32), np.zeros(len(codes) + 1, np.uint32)
    before[1:], after[:-2] = codes, codes[1:]
    before, after = np.where(edge, 0, before)[:-1], np.where(edge[1:], 0, after[:-1])
    starts, ends = np.flatnonzero(solid & (before == 0)), np.flatnonzero(solid & (after == 0)) + 1
    triple = (before << np.uint32(16)) | (codes.astype(np.uint32) << np.uint32(8)) | after
    triple = (triple * np.uint32(0x9E3779B1)) >> np.uint32(16)
    wide = codes.astype(np.uint64)
    forms = [arrays.span_hashes(wide, a, b) for a, b in (
        (starts, ends), (starts, np.minimum(starts + _AFFIX, ends)), (np.maximum(ends - _AFFIX, starts), ends))]
    forms = [((h + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int64)
             for i, h in enumerate(forms)]
    return triple[solid], ends - starts, forms, np.searchsorted(starts, offsets)


@dataclass
class Model:
    """Weights of a fitted field: see ``fit``."""

    labels: list[str]
    trigrams: np.ndarray = field(repr=False)
    forms: np.ndarray = field(repr=False)
    transitions: np.ndarray = field(repr=False)
    known: np.ndarray = field(repr=False)

    def scores(self, triple: np.ndarray, sizes: np.ndarray, forms: list[np.ndarray]) -> np.ndarray:
        """Emission score of each word for each label; trigrams are averaged over the word."""
        sums = np.zeros((len(triple) + 1, len(self.labels)))
        np.cumsum(self.trigrams[triple], axis=0, dtype=float, out=sums[1:])
        ends = np.cumsum(sizes)
        out = (sums[ends] - sums[ends - sizes]) / np.sqrt(sizes)[:, None]
        for h in forms:
            out += self.forms[h]
        return out


def forward_backward(scores: np.ndarray, transitions: np.ndarray,
                     first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``first`` holds where the words of each sequence begin, with the end last. Sequences are
    cut into blocks; each block is one matrix product, a short scan over the blocks carries
    the messages between them, and all blocks are then worked through side by side.
    """
    n, k = scores.shape
    moves = np.exp(transitions)
    odds = np.exp(scores - scores.max(1, keepdims=True))
    blocks = -(-np.diff(first) // _BLOCK)
    base = np.append(0, np.cumsum(blocks))
    inner = np.arange(base[-1]) - np.repeat(base[:-1], blocks)
    start = np.repeat(first[:-1], blocks) + inner * _BLOCK
    size = np.minimum(_BLOCK, np.repeat(first[1:], blocks) - start)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    where = np.empty_like(order)
    where[order] = np.arange(len(order))
    active = [int(np.searchsorted(-size, -t, "left")) for t in range(_BLOCK)]  # size > t

    def unit(x, axes=-1):
        return x / x.sum(axes, keepdims=True)

    whole = np.broadcast_to(np.eye(k), (len(start), k, k)).copy()
    for t, m in enumerate(active):
        if m:
            whole[:m] = unit((whole[:m] @ moves) * odds[start[:m] + t][:, None, :], (1, 2))
    into, onto = np.full((len(start), k), 1 / k), np.full((len(start), k), 1 / k)
    most = int(blocks.max(initial=0))
    for j in range(1, most):
        here = where[base[:-1][blocks > j] + j]
        prior = where[base[:-1][blocks > j] + j - 1]
        into[here] = unit(np.einsum("sa,sab->sb", into[prior], whole[prior]))
        here = where[base[1:][blocks > j] - 1 - j]
        later = where[base[1:][blocks > j] - j]
        onto[here] = unit(np.einsum("sab,sb->sa", whole[later], onto[later]))
    alpha, beta = np.empty((n, k)), np.empty((n, k))
    for t, m in enumerate(active):
        into[:m] = unit((into[:m] @ moves) * odds[start[:m] + t])
        alpha[start[:m] + t] = into[:m]
    for t in reversed(range(_BLOCK)):
        m = active[t]
        beta[start[:m] + t] = onto[:m]
        onto[:m] = unit((onto[:m] * odds[start[:m] + t]) @ moves.T)
    follows = np.ones(max(n - 1, 0), bool)
    follows[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < n)] - 1] = False
    left, right = alpha[:-1][follows], (odds[1:] * beta[1:])[follows]
    total = np.einsum("ta,ab,tb->t", left, moves, right)
    return unit(alpha * beta), moves * ((left / total[:, None]).T @ right)


def _shard(texts: list[str], codes: list[int], k: int, random: np.random.Generator) -> dict:
    """Features, labels and sequences of a part of the training texts, in small number types.

    Sequences mix spans of the texts, so that languages follow each other.
    """
    triple, sizes, forms, first = _features(*arrays.text_bytes(pa.array(texts, pa.string())))
    n = len(sizes)
    truth = np.repeat(codes, np.diff(first)).astype(np.int64)
    cuts = np.unique(np.concatenate([first, np.cumsum(random.integers(5, 80, n // 40 + 1)) % max(n, 1)]))
    order = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in random.permutation(len(cuts) - 1)] or [[]]).astype(int)
    bounds = np.unique(np.append(np.arange(0, n, 400), n))
    follows = np.ones(max(n - 1, 0), bool)
    follows[bounds[1:-1] - 1] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[order][:-1][follows], truth[order][1:][follows]), 1)
    return {"triple": triple.astype(np.uint16), "sizes": sizes, "forms": [h.astype(np.int32) for h in forms],
            "truth": truth, "order": order, "bounds": bounds, "seen": seen}


def _slope(model: Model, part: dict) -> list[np.ndarray]:
    """How the likelihood of a shard's labels changes with the weights."""
    triple, sizes, forms, order = (part[x] for x in ("triple", "sizes", "forms", "order"))
    n, k = len(sizes), len(model.labels)
    chances, moved = forward_backward(model.scores(triple, sizes, forms)[order], model.transitions, part["bounds"])
    error = np.empty((n, k))
    error[order] = -chances
    error[np.arange(n), part["truth"]] += 1
    scaled = error / np.sqrt(sizes)[:, None]
    return [np.stack([np.bincount(triple, np.repeat(scaled[:, j], sizes), _TRIGRAMS) for j in range(k)], 1),
            np.stack([sum(np.bincount(h, error[:, j], _WORDS) for h in forms) for j in range(k)], 1),
            part["seen"] - moved]


def fit(texts: list[str], langs: list[str], rounds: int = 12, rate: float = 0.3, seed: int = 7) -> Model:
    """A field fitted on texts of known language by gradient steps with adaptive rates.

    Each step works through the texts in shards of about ``SHARD`` characters, so memory depends
    on the size of a shard, not on the number of texts.
    """
    labels = sorted(set(langs))
    k = len(labels)
    model = Model(labels, np.zeros((_TRIGRAMS, k), np.float32), np.zeros((_WORDS, k), np.float32), np.zeros((k, k)),
                  np.zeros(_TRIGRAMS, bool))
    codes, random, parts, start, size = np.searchsorted(labels, langs).tolist(), np.random.default_rng(seed), [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SHARD or i == len(texts) - 1:
            parts.append(_shard(texts[start: i + 1], codes[start: i + 1], k, random))
            model.known[parts[-1]["triple"]] = True
            start, size = i + 1, 0
    if k < 2:
        return model
    past = [np.full(w.shape, 1e-6) for w in (model.trigrams, model.forms, model.transitions)]
    for _ in range(rounds):
        steps = [np.zeros(w.shape) for w in past]
        for part in parts:
            for total, step in zip(steps, _slope(model, part)):
                total += step
        for weights, squares, step in zip((model.trigrams, model.forms, model.transitions), past, steps):
            squares += step ** 2
            weights += (rate * step / np.sqrt(squares)).astype(weights.dtype)
    return model


def training_rows(df: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  most: int = 600, letters: int = 1500) -> tuple[list[str], list[str]]:
    """A repeatable sample of labelled rows: about ``most`` of each language.

    Each row gives up to ``letters`` characters from a random place in its text. These two
    bounds limit what reaches the driver; predictions always use whole texts.
    """
    rows = df.select(F.xxhash64(F.lit(3), f"`{id}`").alias("draw"), F.col(f"`{text}`").alias("text"),
                     F.col(f"`{lang}`").alias("lang")).where("text is not null and lang is not null")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, most / r["count"]))])
    start = 1 + F.pmod("draw", F.greatest(F.lit(1), F.char_length("text") - letters))
    sample = (rows.where(F.pmod("draw", F.lit(1 << 30)) / (1 << 30) < share[F.col("lang")])
              .select("draw", F.substring("text", start.cast("int"), F.lit(letters)).alias("text"), "lang").toPandas())
    sample = sample.sort_values(["draw", "lang", "text"])
    return sample["text"].tolist(), sample["lang"].tolist()


def predicted(text: Column, model: Model) -> Column:
    """``lang``, ``score`` and ``known`` of a text.

    These are its main language, that language's expected share of the words, and the share of
    its letter trigrams that occur in the training texts. ``score`` compares the languages of the
    model only; ``known`` is low for text in any other language, however few the model has.

    The language is ``und`` and both shares are 0 where a text is null or holds no letter, or where
    the model knows no language. The whole text counts, whatever its length.
    """

    @F.arrow_udf("struct<lang:string,score:double,known:double>")
    def identify(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(texts):
            triple, sizes, forms, first = _features(*arrays.text_bytes(texts[a:b]))
            chances, _ = forward_backward(model.scores(triple, sizes, forms), model.transitions, first)
            sums = np.vstack([np.zeros(len(model.labels)), np.cumsum(chances, axis=0)])
            shares = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
            letters = np.append(0, np.cumsum(sizes))[first]
            known = np.append(0, np.cumsum(model.known[triple]))[letters]
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.array(model.labels, object)[shares.argmax(1)], pa.string()),
                 pa.array(np.clip(shares.max(1), 0, 1)), pa.array(np.diff(known) / np.maximum(np.diff(letters), 1))],
                ["lang", "score", "known"]))
        return arrays.joined(parts, pa.struct({"lang": pa.string(), "score": pa.float64(), "known": pa.float64()}))

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    if not model.labels:
        return nothing
    # Spark repeats a deterministic function in every filter on its result; this one is costly.
    return F.when(text.rlike(r"\p{L}"), identify.asNondeterministic()(text)).otherwise(nothing)


def word_languages(text: str, model: Model) -> list[tuple[str, str]]:
    """Each word of one text with its most probable language."""
    data, offsets = arrays.text_bytes(pa.array([text]))
    triple, sizes, forms, first = _features(data, offsets)
    if not len(sizes):
        return []
    chances, _ = forward_backward(model.scores(triple, sizes, forms), model.transitions, first)
    solid = np.flatnonzero(_LETTER[data])
    ends = np.cumsum(sizes)
    return [(data[solid[e - s]: solid[e - 1] + 1].tobytes().decode(), model.labels[i])
            for e, s, i in zip(ends, sizes, chances.argmax(1))]
