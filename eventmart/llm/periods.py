"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run is a stretch of consecutive words in which words ``q`` apart are identical, for its
smallest such ``q`` (the period), and which no neighbouring word continues. Seed and extend on
diagonals: a run of period ``q`` agrees with itself, shifted by ``q``, over a guaranteed number
of words. Word groups of that size are indexed, and each occurrence is paired with the next one
in the same text; the distance between them is the lag. A group at least as long as the lag
cannot recur sooner inside a run, so these pairs find every run, and a text in which
one word stands a million times gives a million pairs, not their square.

Lags are taken in classes, each with the longest group that its runs guarantee. Only places whose
group recurs stay in the index for the next class, so ordinary prose leaves it at once. On each lag
the furthest place reached so far is kept: a seed within it belongs to the run that is
being extended, and only seeds beyond it start another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.llm import arrays

_RUN = {"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}


def find_runs(words: np.ndarray, first: np.ndarray, least_length: int = 6,
              least_repeats: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of texts laid end to end, by start, then period.

    ``words`` holds a number for each word, ``first`` where the words of each text begin, with
    the end last. Runs have ``least_length`` words and ``least_repeats`` (2 or more) periods.
    """
    end = np.repeat(first[1:], np.diff(first))
    longest = int(np.diff(first).max(initial=0))
    place, low, runs = np.arange(len(words)), 1, [np.zeros((3, 0), np.int64)]
    while len(place) and max(least_length, least_repeats * low) <= longest:
        # The fewest words over which a run of this lag or a longer one agrees with itself.
        gram = min(max(least_length, least_repeats * q) - q for q in range(low, max(low, least_length) + 1))
        place = place[end[place] - place >= gram]
        keys = arrays.span_hashes(words, place, place + gram)
        order = np.argsort(keys, kind="stable")
        place, keys = place[order], keys[order]
        again = (keys[1:] == keys[:-1]) & (end[place[1:]] == end[place[:-1]])
        left, right = place[:-1][again], place[1:][again]
        place = np.union1d(left, right)

        lag = right - left
        of_class = (lag >= low) & (lag <= gram)
        left, lag = left[of_class], lag[of_class]
        order = np.lexsort((left, lag))
        left, lag = left[order], lag[order]
        fresh = np.ones(len(left) + 1, bool)
        reached = left[:-1] + 1
        fresh[1:-1] = (lag[1:] != lag[:-1]) | (left[1:] > reached)
        start, last = left[fresh[:-1]], left[fresh[1:]]
        runs.append(np.stack([start, last + gram + lag[fresh[:-1]] - start, lag[fresh[:-1]]]))
        low = gram + 1
    start, length, period = np.concatenate(runs, 1)
    whole = length >= np.maximum(least_length, least_repeats * period)
    order = np.lexsort((period[whole], start[whole]))
    return start[whole][order], length[whole][order], period[whole][order]


def _joined_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    before = np.append(0, np.cumsum(kept))
    # Each kept word but a text's first one takes the separator in front of it along, as a space.
    lead = kept & (before[:-1] > np.repeat(before[first[:-1]], np.diff(first)))
    data = data.copy()
    data[starts[lead] - 1] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[(starts - lead)[kept]] += 1
    edges[ends[kept]] -= 1
    solid = np.cumsum(edges[:-1], dtype=np.int8) > 0
    return arrays.texts(data[solid], np.append(0, np.cumsum(solid))[offsets])


def periodic_runs(text: Column | str, least_length: int = 6, least_repeats: int = 4) -> Column:
    """The runs of a text, and the text with each run cut down to its first period.

    A struct of ``runs`` (an array of ``start``, the number of the first word from 0, ``length``
    and ``period``, ordered by start, then period) and ``collapsed``, the words that are left,
    joined by single spaces: a word goes if any run holds it after that run's first period. Words
    are runs of characters other than ASCII white space, compared unchanged. Null, empty and blank
    texts have no runs and an empty ``collapsed``. Whole texts are searched, whatever their length.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(texts):
            data, offsets = arrays.text_bytes(texts[a:b])
            starts, ends, first = arrays.word_spans(data, offsets)
            start, length, period = find_runs(arrays.word_hashes(data, starts, ends), first,
                                              least_length, least_repeats)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            document = np.searchsorted(first, start, "right") - 1
            runs = arrays.lists(np.bincount(document, minlength=b - a),
                                start=start - first[document], length=length, period=period)
            collapsed = _joined_words(data, offsets, starts, ends, first, np.cumsum(change[:-1]) == 0)
            parts.append(pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"]))
        return arrays.joined(parts, pa.struct({"runs": pa.list_(pa.struct(_RUN)), "collapsed": pa.string()}))

    return found(text)
