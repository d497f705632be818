"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes, written as JSON, that a lookup table may have to be shipped to every task.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_bounded(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that its rows take at most ``max_bytes``.

    Use it on lookup tables derived from small inputs (catalog, roles, metro
    list, model set).  Nothing is cached, so each job sees the tables as they
    are when it runs.  Past the bound the table is returned unhinted and Spark
    plans a shuffle join, with adaptive execution free to pick a strategy from
    runtime sizes.
    """
    size = df.select(F.octet_length(F.to_json(F.struct("*"))).alias("size")).agg(F.sum("size")).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
