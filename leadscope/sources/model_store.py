"""Model store: a parquet table partitioned by model_id.

``publish_models`` merges a model set into a store: it overwrites exactly the
model_id partitions the set contains (dynamic partition overwrite), so models the
update lacks stay untouched, and publishing the same set twice changes nothing.
Replacing the whole store must be asked for.

``publish_run`` stores what one training run fitted as a whole.  Each run has a
folder of its own, which counts once Spark has marked it complete; readers then see
the new run and nothing of earlier ones, also where it lacks a model they had.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MODEL_COLUMNS = ["version", "slot", "segment_id", "weight", "trained_at", "model_id"]


def publish_models(update: DataFrame, store_path: str, *, replace_store: bool = False) -> None:
    """Merge ``update`` into the store by model_id (or replace the store when asked)."""
    rows = update.select(*[c for c in MODEL_COLUMNS if c in update.columns])
    overwrite = "static" if replace_store else "dynamic"
    rows.write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("model_id").parquet(store_path)


def complete_runs(spark: SparkSession, store_path: str) -> list[str]:
    """Folders of the complete training runs in a store, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store_path}/run=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in found)


def publish_run(models: DataFrame, store_path: str) -> None:
    """Store all models of one training run; they replace those of earlier runs when the last file is written.

    The folder's name holds a running number and a random part, so runs that end
    at the same time don't mix, and a run that broke off is never read.
    """
    runs = complete_runs(models.sparkSession, store_path)
    number = int(runs[-1][4:].split("-")[0]) + 1 if runs else 1
    rows = models.select(*[c for c in MODEL_COLUMNS if c in models.columns])
    rows.write.partitionBy("model_id").parquet(f"{store_path}/run={number:08d}-{uuid.uuid4().hex}")


def read_models(spark: SparkSession, store_path: str) -> DataFrame:
    """The latest complete run of a store, or else all its models; model_id comes back from the partition folders."""
    runs = complete_runs(spark, store_path)
    return spark.read.parquet(f"{store_path}/{runs[-1]}" if runs else store_path)
