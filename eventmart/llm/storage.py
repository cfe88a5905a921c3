"""Intermediate results written once to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventmart.sources.workspace import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read back.

    Cuts the lineage: branches that use the result read files instead of computing it
    again, and a lost executor costs a read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
