"""Where jobs write: a fresh folder under the shared checkpoint folder of the session.

On a cluster ``spark.checkpoint.dir`` names a shared, durable folder every executor
can reach; written tables and stream checkpoints go there, never to a machine-local
temporary folder. Only when the session has no such setting (a local session, as
in tests) is a local temporary folder created and set as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local temporary folder only if unset."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="eventmart-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/eventmart/{name}-{uuid.uuid4().hex}"


def stored_path(spark: SparkSession, name: str, source: str) -> str:
    """The one path under the checkpoint folder for what a job derives from ``source``.

    The same for every call, so a repeated job replaces its table and a stopped stream
    finds its checkpoint again.
    """
    mark = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/eventmart/{name}-{mark}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan: the
    branches read the written result instead of recomputing it, and a lost
    executor costs a re-read, not a recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
