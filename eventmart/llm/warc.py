"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a ``.warc.zst`` file of independent Zstandard frames, each holding whole records,
followed by a seek table in a skippable frame (the public seekable format): any Zstandard
tool can unpack it, and a reader that wants one record unpacks one frame. An index row for
each record names its bundle, its frame and its offset within the unpacked frame.

Pages with equal payloads are stored once: the one with the smallest id is a ``response``
record, the others are ``revisit`` records that refer to it.

Tasks write and read the bundles themselves, through ``pyarrow.fs``, in a folder that all
executors share (a mounted path, or a store such as S3 or HDFS that pyarrow can reach). File
names are new for every attempt, and only bundles named in the index count, so a task that is
lost or repeated leaves no record missing or doubled.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.shapes import join_groups

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id string, bundle string, frame int, offset bigint, length bigint"
_RECORDS = ("record_id string, url string, record_type string, refers_to string, "
            "payload_digest string, payload_bytes bigint, payload binary")


class BundleWriter:
    """Collects records into frames and closes the file with their seek table."""

    def __init__(self, path: str):
        self.path, self.frames, self.waiting, self.size, self.written = path, [], [], 0, 0
        system, name = fs.FileSystem.from_uri(path)
        system.create_dir(name.rsplit("/", 1)[0], recursive=True)
        self.file = system.open_output_stream(name, compression=None)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset of the record."""
        if self.size and self.size + len(record) > FRAME_BYTES:
            self._flush()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _flush(self) -> None:
        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.waiting))
        self.file.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table) + len(footer)) + table + footer)
        self.file.close()


def seek_table(file) -> list[tuple[int, int]]:
    """Position and packed size of each frame, from the end of a bundle."""
    end = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    table, position, frames = file.read_at(8 * count, end - 9 - 8 * count), 0, []
    for packed, _ in struct.iter_unpack("<II", table):
        frames.append((position, packed))
        position += packed
    return frames


def frame(file, place: tuple[int, int]) -> bytes:
    """One unpacked frame."""
    return zstandard.ZstdDecompressor().decompress(file.read_at(place[1], place[0]))


def record_at(bundle: str, number: int, offset: int) -> dict:
    """The single record at an index entry's place; unpacks one frame."""
    system, name = fs.FileSystem.from_uri(bundle)
    with system.open_input_file(name) as file:
        return next(records(frame(file, seek_table(file)[number])[offset:]))


def _clean(value: str) -> str:
    """A header value without control characters, which are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
            f"WARC-Record-ID: <urn:page:{_clean(record_id)}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Target-URI: {_clean(url)}"] if url is not None else []
    head += [f"WARC-Refers-To: <urn:page:{_clean(refers_to)}>",
             "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to else []
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(data: bytes) -> Iterator[dict]:
    """The records of an unpacked frame; a response whose payload misses its digest is an error."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at: body - 4].decode().split("\r\n")[1:])
        at = body + int(head["Content-Length"]) + 4
        http, _, payload = data[body: at - 4].partition(b"\r\n\r\n")
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        yield {"record_id": head["WARC-Record-ID"][10:-1], "url": head.get("WARC-Target-URI"),
               "record_type": head["WARC-Type"], "refers_to": head.get("WARC-Refers-To", "")[10:-1] or None,
               "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
               "payload": None if revisit else payload}


def write_archives(df: DataFrame, folder: str, id: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per row into bundles under ``folder``; returns the index of the records.

    The payload is ``html`` in UTF-8, empty for a null. Of rows with equal payloads of at least
    ``least_bytes`` the smallest id is the response; shorter payloads are all responses. Rows
    that repeat an id with an equal payload are written as responses each; a row without an id is
    left out, since nothing could refer to it. Other columns are ignored. The index is lazy: write
    or store it once, for each evaluation writes new bundles.
    """
    pages = df.select(F.col(f"`{id}`").alias("id"), F.col(f"`{url}`").alias("url"),
                      F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("html")).where("id is not null")
    pages = pages.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    first = pages.groupBy("digest").agg(F.min("id").alias("first"))
    marked = join_groups(pages, first, ["digest"]).select(
        F.col("id").cast("string").alias("id"), "url", "html",
        F.when((F.col("first") != F.col("id")) & (F.octet_length("html") >= least_bytes),
               F.col("first").cast("string")).alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            for row in zip(*(batch.column(c) for c in ("id", "url", "html", "first"))):
                key, address, text, refers_to = (v.as_py() for v in row)
                if bundle is None:
                    bundle = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                data = record(key, address, text.encode(), refers_to, date)
                number, offset = bundle.add(data)
                index.append({"record_id": key, "bundle": bundle.path, "frame": number,
                              "offset": offset, "length": len(data)})
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pa.RecordBatch.from_pylist(index, pa.schema({
                "record_id": pa.string(), "bundle": pa.string(), "frame": pa.int32(),
                "offset": pa.int64(), "length": pa.int64()}))
        if bundle is not None:
            bundle.close()

    return marked.mapInArrow(write, _INDEX)


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the bundles that ``index`` names, read frame by frame.

    Frames are dealt over the tasks, so that a large bundle is no single task's work. They are
    dealt by a key of their own: the distinct frames already lie by bundle and frame, and Spark would
    leave them there, gathered in few tasks because the index is small.
    """
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.select("bundle", "frame").distinct().repartition(parts, F.xxhash64("frame", "bundle"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"record_id": pa.string(), "url": pa.string(), "record_type": pa.string(),
                            "refers_to": pa.string(), "payload_digest": pa.string(),
                            "payload_bytes": pa.int64(), "payload": pa.binary()})
        for batch in batches:
            wanted: dict[str, list[int]] = {}
            for bundle, number in zip(*(c.to_pylist() for c in batch.columns)):
                wanted.setdefault(bundle, []).append(number)
            for bundle, numbers in wanted.items():
                system, name = fs.FileSystem.from_uri(bundle)
                with system.open_input_file(name) as file:
                    places = seek_table(file)
                    for number in sorted(numbers):
                        yield pa.RecordBatch.from_pylist(list(records(frame(file, places[number]))), schema)

    return frames.mapInArrow(read, _RECORDS)
