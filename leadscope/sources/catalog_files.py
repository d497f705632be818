"""Segment catalog exports: comma-separated text read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_CATALOG_SCHEMA = "slot string, segment_id string, segment_name string"


def read_segment_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalog (slot int, segment_id string, segment_name string, slot_text string) from CSV files.

    The first three fields are taken by position whatever the header calls
    them; quoted fields keep their commas.  Every line equal to the header,
    including a header repeated where exports were concatenated, is dropped.
    Empty fields stay empty text rather than null.  A slot that is no integer is null,
    with ``slot_text`` as it was read; cleaning sets such rows aside.
    """
    rows = spark.read.csv(path, schema=RAW_CATALOG_SCHEMA, header=False, mode="PERMISSIVE", emptyValue="")
    head = rows.first()
    if head is not None:
        same = [F.col(c).eqNullSafe(F.lit(head[c])) for c in ("slot", "segment_id", "segment_name")]
        rows = rows.where(~(same[0] & same[1] & same[2]))
    return rows.select(
        F.col("slot").try_cast("int").alias("slot"),
        F.coalesce("segment_id", F.lit("")).alias("segment_id"),
        F.coalesce("segment_name", F.lit("")).alias("segment_name"),
        F.coalesce("slot", F.lit("")).alias("slot_text"),
    )
