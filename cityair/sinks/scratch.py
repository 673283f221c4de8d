"""Shared scratch folders for checkpoints, stream state and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this setting must name shared storage. Only a local-mode session
    without the setting gets a fresh local folder, which is then registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    root = tempfile.mkdtemp(prefix="cityair-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to a new folder under the shared scratch root and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and lets later passes read only the columns they need.
    """
    path = new_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
