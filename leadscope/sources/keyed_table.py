"""Tables with one row per key that are kept current by upserts.

Rows lie in buckets by a hash of their key, and an upsert rewrites only the buckets
it touches.  Each bucket has two slots.  New content goes to the slot that isn't in
use, and a small state table, written last, then names the slots in use.  Readers so
always see a complete table, an upsert that broke off changes nothing, and the table
takes at most twice its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
UNUSED = -1


def _latest_state(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """Number of the last complete upsert, and the slot in use of each bucket."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/state/upsert=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    last = max((int(status.getPath().getParent().getName()[7:]) for status in found), default=0)
    if not last:
        return 0, {}
    return last, {r["bucket"]: r["slot"] for r in spark.read.parquet(f"{path}/state/upsert={last}").collect()}


def _rows(spark: SparkSession, path: str, slots: dict[int, int]) -> DataFrame | None:
    folders = [f"{path}/data/bucket={b}/slot={s}" for b, s in slots.items() if s != UNUSED]
    return spark.read.parquet(*folders) if folders else None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table."""
    rows = _rows(spark, path, _latest_state(spark, path)[1])
    if rows is None:
        raise FileNotFoundError(f"no complete upsert under {path}")
    return rows


def upsert(incoming: DataFrame, path: str, key: list[str], newest: str | None = None, buckets: int = BUCKETS) -> None:
    """Replace or add the rows of ``incoming``, which has one row per key.

    With ``newest``, a stored row stays if its value in that column is greater than
    the incoming one's.  Repeating an upsert changes nothing.  ``buckets`` counts
    when the table is first written; one job at a time may write to it.
    """
    spark = incoming.sparkSession
    number, slots = _latest_state(spark, path)
    slots = slots or dict.fromkeys(range(buckets), UNUSED)
    bucket = F.pmod(F.xxhash64(*key), F.lit(len(slots))).cast("int")
    columns = [c for c in incoming.columns if c not in key]
    incoming = incoming.persist()
    touched = {r[0] for r in incoming.select(bucket).distinct().collect()}
    if touched:
        stored = _rows(spark, path, {b: slots[b] for b in touched})
        rows = incoming.withColumn("_new", F.lit(1))
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("_new", F.lit(0)))
        order = F.struct(*([newest] if newest else []), "_new")
        dealt = rows.withColumn("bucket", bucket).repartition(len(touched), "bucket")
        merged = dealt.groupBy("bucket", *key).agg(F.max_by(F.struct(*columns), order).alias("row")).select("bucket", *key, "row.*")
        free = {b: int(slots[b] == 0) for b in touched}
        places = F.broadcast(spark.createDataFrame(sorted(free.items()), "bucket int, slot int"))
        writer = merged.join(places, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "slot").parquet(f"{path}/data")
        state = spark.createDataFrame(sorted((slots | free).items()), "bucket int, slot int")
        state.coalesce(1).write.mode("overwrite").parquet(f"{path}/state/upsert={number + 1}")
    incoming.unpersist()
