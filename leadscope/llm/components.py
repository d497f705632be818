"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import WorkFolder


def connected_components(links: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a``, ``b``): one label per component.

    Every round maps each node to its smallest neighbour, takes one more step
    along that map, and redraws the links between what is left.  At least every
    node with a smaller neighbour disappears, so a few rounds suffice even for
    long chains.  Each round's result is a table; nothing reaches the driver.
    """
    both = links.where("a != b")
    links = work.save(both.union(both.select("b", "a")).distinct(), f"{name}-links-0")
    labels = links.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        parent = links.groupBy("a").agg(F.least("a", F.min("b")).alias("up"))
        parent = work.save(parent, f"{name}-parent-{turn}")
        higher = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
        jump = work.save(parent.join(higher, "up").select("a", "top"), f"{name}-jump-{turn}")
        labels = work.save(
            labels.join(jump, F.col("label") == F.col("a"), "left").select("node", F.coalesce("top", "label").alias("label")),
            f"{name}-labels-{turn}",
        )
        moved = links.join(jump, "a").select(F.col("top").alias("a"), F.col("b"))
        moved = moved.join(jump.select(F.col("a").alias("b"), F.col("top").alias("far")), "b")
        links = work.save(moved.select("a", F.col("far").alias("b")).where("a != b").distinct(), f"{name}-links-{turn}")
    return labels
