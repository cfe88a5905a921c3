"""NumPy helpers for Arrow batches of text: words, rolling hashes, window minima.

Everything works on the bytes or code points of many texts laid end to end, so that
a task spends a few vector operations per character and no Python step per word.
Batches are cut into slices of bounded size first, which bounds the memory of a task
whatever the length of single texts up to one text per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def slices(column: pa.Array, most: int = SLICE_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``rows`` rows of a string column with at most ``most`` bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        stop = min(stop, start + rows)
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][: len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where the words of each text begin (n + 1)."""
    solid = ~SEPARATORS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & (edge[:-1] | ~before))
    ends = np.flatnonzero(solid & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    return _power_table(base, max(1 << 20, 1 << n.bit_length()))[:n]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, the same wherever equal codes stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64, out=sums[1:])
    back = _powers(_INVERSE, len(codes) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(_BYTE_CODES[data], starts, ends)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` codes; entry i starts at i."""
    starts = np.arange(max(0, len(codes) - size + 1))
    return span_hashes(codes, starts, starts + size)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest hash of each window of ``width``, the rightmost of equals.

    Hashes count as equal when their upper 44 bits are. The lower 20 carry the position, so
    that one minimum finds both; only texts of a million items and more need the slower way.
    """
    n, low = len(values), np.uint64((1 << 20) - 1)
    if n < width:
        return np.zeros(0, np.int64)
    packed, reach = n <= 1 << 20, 1
    best = (values & ~low) | (low - np.arange(n, dtype=np.uint64)) if packed else np.arange(n)
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[: len(best) - step], best[step:]
        if packed:
            best = np.minimum(left, right)
        else:
            best = np.where(values[right] >> np.uint64(20) <= values[left] >> np.uint64(20), right, left)
        reach += step
    return (low - (best & low)).astype(np.int64) if packed else best


def span_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position of the smallest hash of each span, chosen as in ``window_minima``.

    Spans are not empty, do not overlap and are shorter than a million items.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    place = np.arange(len(values), dtype=np.uint64) & low
    best = np.append((values & ~low) | (low - place), ~np.uint64(0))
    best = np.minimum.reduceat(best, np.column_stack([starts, ends]).ravel())[::2]
    return starts + ((low - (best & low)).astype(np.int64) - starts) % (1 << 20)


def inside(counts_at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of the runs of ``size`` items starting at 0..n-1 stay within one text.

    ``counts_at`` holds where the items of each text begin, with the end last.
    """
    left = np.repeat(counts_at[1:], np.diff(counts_at)) - np.arange(counts_at[-1])
    return left[:n] >= size


def lists(counts: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """A list of structs per text from flat field arrays and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    items = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets), items)


def joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    """The results of all slices of a batch as one array."""
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes end to end and n + 1 offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
