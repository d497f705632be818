"""Exact global ranks without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.operators.joins import broadcast_bounded
from leadscope.sources.tables import write_table


def global_rank(df: DataFrame, order: list[Column], path: str) -> tuple[DataFrame, int]:
    """Add a 1-based ``rank`` in ``order`` over the whole DataFrame.

    A distributed range sort orders the rows; each sorted partition numbers
    its own rows, and the per-partition counts (one number per partition)
    give every partition its offset.  The sorted rows are stored once so
    the numbering is computed on a fixed table.  Returns the ranked rows and
    their count.
    """
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    )
    write_table(sorted_rows, path)
    stored = df.sparkSession.read.parquet(path)
    firsts = stored.groupBy("_part").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for r in sorted(firsts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], r["_first"], running))
        running += r["_n"]
    offs = df.sparkSession.createDataFrame(offsets, "_part int, _first long, _offset long")
    ranked = stored.join(F.broadcast(offs), "_part").withColumn(
        "rank", (F.col("_mono") - F.col("_first") + F.col("_offset") + 1).cast("long")
    )
    return ranked.drop("_part", "_mono", "_first", "_offset"), running


def running_total(counts: DataFrame, group: list[str], order: str, value: str, path: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows with a smaller ``order``.

    ``counts`` holds one row per group and ``order``.  Its rows are sorted into
    ranges, stored once at ``path``; each range adds up its own rows, and the sums of
    the ranges before it are added per group, so no task reads a whole group.
    """
    write_table(counts.orderBy(*group, order).withColumn("_part", F.spark_partition_id()), path)
    stored = counts.sparkSession.read.parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = stored.groupBy("_part", *group).agg(F.sum(value).alias("_sum"))
    offsets = ranges.select(
        "_part", *group, F.coalesce(F.sum("_sum").over(earlier.partitionBy(*group).orderBy("_part")), F.lit(0)).alias("_offset")
    )
    own = F.coalesce(F.sum(value).over(earlier.partitionBy("_part", *group).orderBy(order)), F.lit(0))
    joined = stored.withColumn("_own", own).join(broadcast_bounded(offsets), ["_part", *group])
    return joined.withColumn("before", F.col("_own") + F.col("_offset")).drop("_part", "_own", "_offset")


def auc(scored: DataFrame, group: list[str], path: str) -> DataFrame:
    """Per group, the share of all pairs of a row with label 1 and one with label 0 in which the first scores higher.

    Equal scores count half; null without pairs.  Rows are counted per score, and
    running totals take the place of pairs.
    """
    label = F.col("label")
    counts = scored.groupBy(*group, "score").agg(
        F.sum(label).cast("bigint").alias("ones"), F.sum(1 - label).cast("bigint").alias("zeros")
    )
    below = running_total(counts, group, "score", "zeros", path)
    wins = F.sum(F.col("ones") * (F.col("before") + F.col("zeros") / 2))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return below.groupBy(*group).agg(
        F.sum(F.col("ones") + F.col("zeros")).alias("rows"), F.sum("ones").alias("ones"), F.try_divide(wins, pairs).alias("auc")
    )
