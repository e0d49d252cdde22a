"""Session helpers: shared scratch locations and session-independent settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# Session settings for a large cluster (hundreds of executors, tens of TB
# per run), applied with ``SparkSession.builder.config(map=LARGE_CLUSTER_CONF)``.
# Shuffles start with many partitions and adaptive execution merges them to
# about 256 MB each and splits skewed join partitions; scans read 512 MB
# splits; lookups under 64 MB are broadcast by measured size.  The streaming
# jobs keep no operator state, so their batches merge small shuffle
# partitions as batch queries do.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


TASK_ROWS = 250_000  # that a task after a shuffle should get


def tasks_for(rows: int) -> int:
    """Tasks among which a shuffle of so many rows is dealt, so that each task's share stays the same."""
    return max(1, -(-rows // TASK_ROWS))


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let shuffles that run inside the block grow with ``rows``: they start with
    ``tasks_for(rows)`` partitions, or with the session's own number if that is larger."""
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    spark.conf.set(name, str(max(int(own), tasks_for(rows))))
    try:
        yield
    finally:
        spark.conf.set(name, own)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage (HDFS, object store),
    so checkpoints, staged tables and stream state survive the loss of an
    executor.  Without the setting, a local session (one machine) gets a
    folder under its warehouse directory; on a cluster that is an error, as
    other machines could not read what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
