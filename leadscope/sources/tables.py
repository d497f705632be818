"""Table access by name, and the shared work folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "impressions",
    "log_lines",
    "segment_catalog",
    "metros",
    "segment_roles",
    "model_weights",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a DataFrame as a parquet table; the write is distributed."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="leadscope-")
        spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the work folder for one run's tables."""
    return f"{work_root(spark)}/leadscope/{purpose}/{uuid.uuid4().hex}"
