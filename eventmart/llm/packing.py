"""Pack tokenized documents into fixed-length sequences with minimum slack.

A document is cut into full sequences and one remainder. Remainders share sequences: each
sequence starts with the longest one left and is topped up with the set of remaining
lengths that comes closest to its capacity, found by dynamic programming over the bits of
one integer (bit n: a sum of n is reachable) and traced back to how often each length is
used. Such a pattern is applied as often as the counts of its lengths allow, so the driver
plans with a histogram of at most ``capacity`` lengths, whatever the number of documents;
Spark ranks the pieces of each length and looks their places up.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.storage import stored

_PIECES = "array<struct<start:bigint,length:int,ids_crc32:bigint,doc_tokens:bigint>>"
_PLACE = "struct<sequence_id:bigint,offset:bigint>"


@lru_cache(maxsize=2)
def encoder(path: str):
    """Token ids of a text under a byte-level BPE file of the ``tokenizers`` library.

    The vocabulary is read from the file and applied by ``tiktoken``, which gives the same
    ids several times faster. Special tokens written in a text count as such.
    """
    import tiktoken
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The file writes each byte as a printable character: printable Latin-1 bytes as
    # themselves, the others in order from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    assert set(byte_of) == set(ByteLevel.alphabet())
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in tokenizer.get_vocab().items() if token not in special}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    bpe = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: bpe.encode_to_numpy(text, allowed_special="all")


def token_pieces(df: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                 capacity: int = 1024, end: int = 0) -> DataFrame:
    """The pieces of each document: ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``.

    A document is its token ids followed by ``end``; a null text is ``end`` alone. Pieces are
    full except the last. ``ids_crc32`` is the checksum of the piece's ids as little-endian
    32-bit integers, ``doc_tokens`` the length of the whole document. ``tokenizer`` is a file
    that every machine can open; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    @F.arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        encode, rows = encoder(path), []
        for value in texts:
            ids = np.append(encode(value.as_py() or ""), end).astype("<u4")
            rows.append([{"start": a, "length": len(ids[a: a + capacity]), "doc_tokens": len(ids),
                          "ids_crc32": zlib.crc32(ids[a: a + capacity].tobytes())}
                         for a in range(0, len(ids), capacity)])
        return pa.array(rows, pa.list_(pa.struct({
            "start": pa.int64(), "length": pa.int32(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64()})))

    return df.select(F.col(f"`{id}`").alias(id), F.inline(pieces(F.col(f"`{text}`"))))


def _fill(counts: dict[int, int], space: int) -> dict[int, int]:
    """How often to use each available length to come closest to ``space`` from below."""
    mask, reachable, stages = (1 << (space + 1)) - 1, 1, []
    for length in sorted((x for x in counts if x <= space), reverse=True):
        stages.append((length, reachable))
        left, block = min(counts[length], space // length), 1
        while left:  # counts in doubling blocks cover every number up to the count
            block = min(block, left)
            reachable |= reachable << (length * block) & mask
            left, block = left - block, block * 2
        if reachable >> space & 1:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, before in reversed(stages):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def patterns(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Contents of sequences (length: times) and how many sequences get them, until all is used."""
    counts = {length: n for length, n in counts.items() if n}
    while counts:
        longest = max(counts)
        rest = {x: n - (x == longest) for x, n in counts.items() if n > (x == longest)}
        used = _fill(rest, capacity - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in used.items())
        for x, n in used.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
        yield used, times


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` there of each.

    ``length`` (1 to ``capacity``) is all that counts; other columns pass through, and input
    columns named like the two new ones are replaced. Sequences are filled without gaps from
    offset 0. Equal rows are pieces of their own. An empty table gives none.
    """
    salted = pieces.withColumn("__salt", F.pmod(F.xxhash64(*pieces.columns), F.lit(1 << 12)))
    ranked = salted.groupBy("length", "__salt").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.select("length", "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}

    sequence, slots = 0, {}
    for used, times in patterns(counts, capacity):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            places = slots.setdefault(length, [])
            start = places[-1][1] if places else 0
            places.append((start, start + n * times, sequence, n, offset))
            offset += n * length
        sequence += times

    @F.arrow_udf(_PLACE)
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequences, offsets = [], []
        for size, k in zip(length.to_pylist(), rank.to_pylist()):
            places = slots[size]
            start, _, first, n, offset = places[bisect.bisect_right(places, k, key=lambda p: p[0]) - 1]
            sequences.append(first + (k - start) // n)
            offsets.append(offset + (k - start) % n * size)
        return pa.StructArray.from_arrays([pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                          ["sequence_id", "offset"])

    order = Window.partitionBy("length", "__salt").orderBy(*[F.col(f"`{c}`") for c in pieces.columns])
    placed = (salted.withColumn("__rank", F.row_number().over(order) - 1).join(ranked, ["length", "__salt"])
              .withColumn("__place", place("length", F.col("__rank") + F.col("__before"))))
    keep = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*keep, "__place.sequence_id", "__place.offset")


def pack_documents(df: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   capacity: int = 1024) -> DataFrame:
    """Every piece of every document of ``df`` with its place in a sequence.

    See ``token_pieces`` and ``pack``. The token counts are written once to the shared folder.
    """
    return pack(stored(token_pieces(df, id, text, tokenizer, capacity), "pieces"), capacity)
