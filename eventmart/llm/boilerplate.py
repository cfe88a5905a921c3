"""Quality rules for documents: repetition within a text, and lines that a host repeats.

Navigation, licence notes and slogans stand on many pages of a site. Lines are normalised (case
and digits of ASCII text, white space), hashed, and counted by the number of documents of the
same host that hold them. Lines above the limit are removed, and a document of which too little
is left is rejected.

A document sends each different line once, and counts are aggregated in every task before they
are shuffled, so neither a large host nor a line that stands everywhere gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from eventmart.llm import arrays
from eventmart.operators.shapes import join_groups
from eventmart.llm.storage import stored

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

#: ASCII capitals count as small letters, and all digits as the same one.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 0x20
_PLAIN[0x30:0x3A] = 0x30

_STEP = np.uint64(0xD1B54A32D192ED03)
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class _Lines:
    """The words of many texts and the lines, separated by line feeds, that hold at least one."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = arrays.text_bytes(column)
        self.starts, self.ends, self.first = arrays.word_spans(self.data, self.offsets)
        self.feeds = np.flatnonzero(self.data == 0x0A)
        self.owner = np.repeat(np.arange(len(column)), np.diff(self.first))
        line = np.searchsorted(self.feeds, self.starts)
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (self.owner[1:] != self.owner[:-1])
        self.word = np.append(np.flatnonzero(new), len(line))  # first word of each line, end last
        self.number, self.document = line[new], self.owner[new]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each line."""
        feeds = np.concatenate([[-1], self.feeds, [len(self.data)]])
        return (np.maximum(feeds[self.number] + 1, self.offsets[self.document]),
                np.minimum(feeds[self.number + 1], self.offsets[self.document + 1]))

    def normal_hashes(self) -> np.ndarray:
        """A hash of each line's normalised words."""
        words = arrays.word_hashes(_PLAIN[self.data], self.starts, self.ends)
        return arrays.span_hashes(words, self.word[:-1], self.word[1:])


def _repeated(hashes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occur twice or more in their document, and which are not the first there."""
    salted = arrays.mixed(hashes + document.astype(np.uint64) * _STEP)
    order = np.argsort(salted, kind="stable")
    same = salted[order][1:] == salted[order][:-1]
    twice, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    twice[order[:-1][same]] = twice[order[1:][same]] = later[order[1:][same]] = True
    return twice, later


def _measurer(window: int):
    @F.arrow_udf(f"struct<{','.join(f'{m}:bigint' for m in _MEASURES)}>")
    def measured(text: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(text):
            lines = _Lines(text[a:b])
            data, offsets, starts, first = lines.data, lines.offsets, lines.starts, lines.first

            def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[edges])

            characters = ((data & 0xC0) != 0x80) & ~arrays.SEPARATORS[data]
            codes = arrays.word_hashes(data, *lines.spans())
            _, copies = _repeated(codes, lines.document)
            words = arrays.word_hashes(data, starts, lines.ends)
            at = np.flatnonzero(arrays.inside(first, len(words), window))
            at = at[_repeated(arrays.span_hashes(words, at, at + window), lines.owner[at])[0]]
            change = np.zeros(len(words) + 1, np.int64)
            change[at] += 1
            change[at + window] -= 1
            parts.append(pa.StructArray.from_arrays([pa.array(x) for x in (
                np.diff(first), total(characters, offsets), total(_SYMBOLS[data], offsets),
                np.bincount(lines.document[copies], minlength=b - a), total(np.cumsum(change[:-1]) > 0, first),
            )], list(_MEASURES)))
        return arrays.joined(parts, pa.struct({m: pa.int64() for m in _MEASURES}))

    return measured


@F.arrow_udf(ArrayType(StructType([StructField("line", LongType()), StructField("words", IntegerType())])))
def _different_lines(text: pa.Array) -> pa.Array:
    """The hash of each different normalised line of a text, with the words of all its copies."""
    parts = []
    for a, b in arrays.slices(text):
        lines = _Lines(text[a:b])
        hashes = lines.normal_hashes()
        order = np.lexsort((hashes, lines.document))
        hashes, document, words = hashes[order], lines.document[order], np.diff(lines.word)[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
        sums = np.add.reduceat(words, np.flatnonzero(new)) if len(words) else words
        parts.append(arrays.lists(np.bincount(document[new], minlength=b - a),
                                  line=hashes[new].view(np.int64), words=sums.astype(np.int32)))
    return arrays.joined(parts, pa.list_(pa.struct({"line": pa.int64(), "words": pa.int32()})))


@F.arrow_udf(StringType())
def _without(text: pa.Array, removed: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are listed, and their line feeds."""
    parts = []
    for a, b in arrays.slices(text):
        lines = _Lines(text[a:b])
        wanted = removed[a:b]
        counts = np.diff(wanted.offsets.to_numpy()) if len(wanted) else np.zeros(0, int)
        owner = np.repeat(np.arange(b - a), counts).astype(np.uint64)
        listed = arrays.mixed(wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + owner * _STEP)
        gone = np.isin(arrays.mixed(lines.normal_hashes() + lines.document.astype(np.uint64) * _STEP), listed)
        begin, end = (x[gone] for x in lines.spans())
        end = np.minimum(end + 1, lines.offsets[lines.document[gone] + 1])
        edges = np.zeros(len(lines.data) + 1, np.int8)
        edges[begin] += 1
        edges[end] -= 1
        keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
        parts.append(arrays.texts(lines.data[keep], np.append(0, np.cumsum(keep))[lines.offsets]))
    return arrays.joined(parts, pa.string())


def apply_line_rules(df: DataFrame, text: str = "text", host: str = "source", most_share: float = 0.1,
                     least_documents: int = 10, least_left: float = 0.5, least_words: int = 20,
                     most_repeated: int = 30, window: int = 8) -> DataFrame:
    """``df`` with the measures of each text, its lines that the host repeats cut out, and a verdict.

    A line is removed from a document when more than ``most_share`` of the documents of its host
    hold it, ``least_documents`` at least. Added columns:

    * ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``;
      ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
      runs of ``window`` words that occur twice or more in the text
    * ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated`` percent of them repeated
    * ``n_line_words``: words in removed lines
    * ``kept``: false if ``base_failed``, or if less than ``least_left`` of the words are left

    ``text`` comes back without the removed lines; input columns with the added names are
    replaced. A null text stays null with no words and fails. A null host counts as one host. Every row
    is a document, repeated ones too. An empty table gives none.
    """
    value, place = F.col(f"`{text}`"), F.col(f"`{host}`")
    keys = [F.xxhash64(place, value).alias("__a"), F.xxhash64(F.lit(1), place, value).alias("__b")]
    site = F.xxhash64(place, place.isNull()).alias("site")
    lines = stored(df.select(*keys, site, F.inline(_different_lines(value))), "lines")
    hosts = df.groupBy(site).agg((F.count(F.lit(1)) * most_share).alias("most"))
    common = lines.groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_documents)
    common = common.join(hosts, "site").where("n > most").select("site", "line")
    # Rows with equal host and text have the same lines, so they may share an entry.
    removed = (join_groups(lines, common, ["site", "line"]).groupBy("__a", "__b")
               .agg(F.collect_set(F.struct("line", "words")).alias("__removed")))

    out = df.select("*", *keys, _measurer(window)(value).alias("__measures")).join(removed, ["__a", "__b"], "left")
    measures = {m: F.col(f"__measures.{m}") for m in _MEASURES}
    gone = F.coalesce(F.aggregate("__removed", F.lit(0).cast("long"), lambda n, x: n + x["words"]), F.lit(0).cast("long"))
    failed = ((measures["n_words"] < least_words)
              | (100 * measures["n_repeat_words"] > most_repeated * measures["n_words"]))
    cut = F.when(F.col("__removed").isNull(), value).otherwise(
        _without(value, F.coalesce(F.col("__removed.line"), F.array().cast("array<bigint>"))))
    return (out.withColumns(measures | {
        text: cut, "n_line_words": gone, "base_failed": failed,
        "kept": ~failed & (measures["n_words"] - gone >= least_left * measures["n_words"]),
    }).drop("__a", "__b", "__measures", "__removed"))
