"""Row identity and work tables shared by the operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.sources.tables import fresh_path

ROW_KEY = ["key_a", "key_b"]


def row_key() -> list[Column]:
    """128 bits that identify a document by its id and text.

    Rows repeated in both share a key and always get the same result; rows that
    share only the id are told apart.  Nulls are allowed.
    """
    return [F.xxhash64("doc_id", "text").alias("key_a"), F.xxhash64("text", "doc_id", F.lit(7)).alias("key_b")]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, the row key, and all columns packed in ``row`` so that no name can clash."""
    return docs.select("doc_id", "text", *row_key(), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


class WorkFolder:
    """Tables of one run in the cluster's shared folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.path = spark, fresh_path(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back: lineage ends here and lost executors cost no recomputation."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def delete(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def work_folder(spark: SparkSession, purpose: str):
    """A work folder that is deleted, with its tables, at the end of the block."""
    folder = WorkFolder(spark, purpose)
    try:
        yield folder
    finally:
        folder.delete()
