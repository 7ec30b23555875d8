"""Helpers that read settings from the caller's SparkSession."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    ``spark.checkpoint.dir`` names it on a cluster.  Where it is unset, a folder under the session's
    table warehouse (``spark.sql.warehouse.dir``, which is shared storage wherever tables are shared)
    is registered instead, so lineage cuts never land on one machine's local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that its readers don't compute it again.

    Unlike a checkpoint the copy is compressed, and each reader reads only the columns it needs.
    """
    folder = posixpath.join(checkpoint_dir(df.sparkSession), f"rows-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where an operator must fix a partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
