"""Document fingerprints by winnowing, with a match guarantee.

All runs of ``gram`` bytes of a text are hashed, and each window of ``window`` successive
runs keeps its smallest hash, the rightmost of equal ones, with its position. So any two
texts that share ``gram + window - 1`` bytes in a row share a hash of their fingerprints,
and a fingerprint holds about two hashes per window length. A text with fewer runs than a
window is one window, so that the same rule holds at every length.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventmart.llm import arrays


def fingerprint(text: Column | str, gram: int = 12, window: int = 16) -> Column:
    """The chosen hashes of a text and their byte positions, in text order.

    With the default window a text of 90 bytes has about nine hashes. Texts with fewer runs
    than a window keep their smallest hash, and texts shorter than a run have one hash of
    everything. An empty or null text has no hashes.
    """

    @F.arrow_udf("array<struct<hash:bigint,position:int>>")
    def winnowed(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in arrays.slices(texts):
            data, offsets = arrays.text_bytes(texts[a:b])
            size = np.diff(offsets)
            codes = data.astype(np.uint64) + np.uint64(1)
            grams = arrays.gram_hashes(codes, gram)
            chosen = arrays.window_minima(grams, window)
            chosen = chosen[arrays.inside(offsets, len(chosen), gram + window - 1)]
            new = np.ones(len(chosen), bool)
            new[1:] = chosen[1:] != chosen[:-1]
            few = np.flatnonzero((size >= gram) & (size < gram + window - 1))
            at = np.concatenate([chosen[new], arrays.span_minima(
                grams, offsets[few], offsets[few + 1] - gram + 1)])
            hashes = grams[at]
            tiny = np.flatnonzero((size > 0) & (size < gram))
            at = np.concatenate([at, offsets[tiny]])
            hashes = np.concatenate([hashes, arrays.span_hashes(codes, offsets[tiny], offsets[tiny + 1])])
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            document = np.searchsorted(offsets, at, "right") - 1
            parts.append(arrays.lists(np.bincount(document, minlength=b - a), hash=hashes.view(np.int64),
                                      position=(at - offsets[document]).astype(np.int32)))
        return arrays.joined(parts, pa.list_(pa.struct({"hash": pa.int64(), "position": pa.int32()})))

    return winnowed(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of distinct hashes that two fingerprints have in common (0 to 1).

    Two empty fingerprints are alike (1), an empty one is unlike any other (0).
    """
    a, b = (F.array_distinct(F.col(x).getField("hash") if isinstance(x, str) else x.getField("hash"))
            for x in (left, right))
    shared = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


@F.arrow_udf(StringType())
def as_text(fingerprints: pa.Array) -> pa.Array:
    """A fingerprint as text: the low 32 bits of its hashes in order, in base64."""
    ends = np.append(0, np.cumsum(pc.fill_null(
        pc.list_value_length(fingerprints), 0).to_numpy(zero_copy_only=False))) * 4
    data = fingerprints.flatten().field("hash").to_numpy(zero_copy_only=False).astype("<u4").tobytes()
    return pa.array([base64.b64encode(data[a:b]).decode() for a, b in zip(ends, ends[1:])], pa.string())
