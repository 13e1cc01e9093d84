"""Shared working folders for staging, checkpoints and stream state.

Everything a job stages lives under the session's checkpoint folder (``spark.checkpoint.dir``), which on
a cluster names shared storage that every executor can reach.  Only when that setting is absent does the
library fall back to a folder under the SQL warehouse directory, which is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Writer options for envelopes.  They are Base64 of random bytes, which Spark's default codec cannot shrink.
PACKED = {"compression": "zstd"}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder under which jobs stage data: the checkpoint folder, else the warehouse."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_sealwright"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the session's folder, or set one under the scratch root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or (scratch_root(spark) + "/checkpoints")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new, unused path under ``root``, or else under the scratch root, unique per call."""
    return f"{(root or scratch_root(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back.  Unlike a checkpoint's, its size is then known to Spark's joins."""
    path = fresh_folder(df.sparkSession, label)
    df.write.options(**PACKED).parquet(path)
    return df.sparkSession.read.parquet(path)
