"""Stored tables that are replaced as a whole, and stay readable while that happens.

A store is a folder. Every version writes its tables into new subfolders; then one small file
in ``versions`` names them, and from that moment on readers get the new version. A job that
fails before leaves the last version as it was, and several tables always change together.
Older versions stay on disk and can be read by number; delete their folders when no reader needs them.

One job at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSIONS = "number bigint, tables map<string,array<string>>, schemas map<string,string>, mark string"


@dataclass
class Version:
    """Tables that belong together: the folders and the schema (as JSON) of each, and a free ``mark``."""

    spark: SparkSession
    path: str
    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    mark: str | None = None

    def table(self, name: str) -> DataFrame:
        """A table of this version."""
        schema = StructType.fromJson(json.loads(self.schemas[name]))
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for f in self.tables[name]])


def latest(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """The newest version of the store at ``path``, or the one with a number; None if there is none."""
    try:
        known = spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = known.where(F.lit(number is None) | (F.col("number") == number)).orderBy(F.desc("number")).first()
    return row and Version(spark, path, row["number"], row["tables"], row["schemas"], row["mark"])


class Draft:
    """The next version of a store, invisible to readers until it is published."""

    def __init__(self, spark: SparkSession, path: str):
        self.base = latest(spark, path)
        self.next = Version(spark, path, (self.base.number if self.base else 0) + 1)
        self._folder = uuid.uuid4().hex

    def write(self, name: str, df: DataFrame, append: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as a table of the version; with ``append`` behind the rows it has so far.

        Returns the rows written now, as read back.
        """
        folder = f"{name}/{self._folder}"
        df.write.partitionBy(*partition_by).parquet(f"{self.next.path}/{folder}")
        before = self.base.tables.get(name, []) if append and self.base else []
        self.next.tables[name] = [*before, folder]
        self.next.schemas[name] = df.schema.json()
        return self.next.spark.read.schema(df.schema).parquet(f"{self.next.path}/{folder}")

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Store several tables in concurrent jobs: small ones use slots that large ones leave free."""
        with ThreadPoolExecutor(max_workers=min(16, max(1, len(tables)))) as pool:
            list(pool.map(lambda name: self.write(name, tables[name]), tables))

    def publish(self, mark: str | None = None) -> Version:
        """Make this the version that readers get. Tables not written to are no longer part of it."""
        new = self.next
        new.mark = mark
        row = [(new.number, new.tables, new.schemas, mark)]
        new.spark.createDataFrame(row, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{new.path}/versions")
        return new


def source_mark(df: DataFrame) -> str:
    """A checksum of the files behind ``df``: their paths, sizes and times of change.

    Reads no column. Kept with a version, it tells whether its source has changed since.
    """
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return str(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()[:])
