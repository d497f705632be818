"""Tables written one folder per micro-batch, with exactly-once replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches' rows, with their ``batch_id``; empty (with ``schema``) when none exist yet."""
    if not exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], f"{schema}, batch_id int")
    return spark.read.parquet(path)
