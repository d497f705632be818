"""Streaming ingest, running profiles, running scores and hourly counts with lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadscope.functions import segment_tokens, user_id, utc_hour
from leadscope.operators import metros as met
from leadscope.operators import scoring as sc
from leadscope.sources import log_files as lf
from leadscope.sources.keyed_table import read_keyed, upsert
from leadscope.streaming.batches import read_batches, write_batch

PROFILE_KEY = ["user_id", "metro_id"]
# Rows older than the greatest event time of earlier files minus this are dropped.
LATENESS_HOURS = 72


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- ingest

def stream_ingest(spark: SparkSession, landing: str, checkpoint: str, output: str, files_per_batch: int = 20) -> None:
    """Parse landing line files (file_name, line_no, line) into ``rows`` and ``quarantine``.

    A file is always whole inside one batch, so its own line 1 gives its
    header and delimiter exactly as in a batch ingest.
    """
    schema = StructType.fromDDL("file_name string, line_no bigint, line string")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = lf.classify_lines(batch).persist()
        write_batch(lf.parsed_rows(classified), f"{output}/rows", batch_id)
        write_batch(lf.quarantine(classified), f"{output}/quarantine", batch_id)
        classified.unpersist()

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, handle)


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/rows").drop("batch_id")


def ingested_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/quarantine").drop("batch_id")


# ---------------------------------------------------------------- running profiles

def _profile_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Running profiles: Spark's streaming aggregation keeps each profile's token set as state."""
    rows = _source(spark, landing, schema, files_per_batch)
    tokens = rows.select(
        user_id("custom_targeting").alias("user_id"),
        "metro_id",
        F.explode_outer(segment_tokens("audience_segment_ids")).alias("token"),
    )
    return tokens.groupBy(*PROFILE_KEY).agg(F.array_sort(F.collect_set("token")).alias("segments"))


def stream_profiles(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, output: str,
                    files_per_batch: int = 20) -> None:
    """Maintain (user_id, metro_id) segment profiles; each batch upserts the changed ones."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, output, PROFILE_KEY)

    _run(_profile_stream(spark, landing, schema, files_per_batch), checkpoint, handle, "update")


def current_profiles(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed(spark, output).select(*PROFILE_KEY, "segments")


def stream_scores(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, output: str,
                  routable: DataFrame, weights: DataFrame, files_per_batch: int = 20) -> None:
    """Keep scores current: each batch re-scores the profiles whose token sets changed.

    ``routable`` (metro ids with their own model) and ``weights`` (the model
    set's token weights) are small static tables.
    """
    routable, weights = routable.persist(), weights.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = sc.score_routed(met.route_model(batch, routable), weights)
        upsert(scored.select(*PROFILE_KEY, "model_id", "score"), output, PROFILE_KEY)

    _run(_profile_stream(spark, landing, schema, files_per_batch), checkpoint, handle, "update")


def current_scores(spark: SparkSession, output: str) -> DataFrame:
    return read_keyed(spark, output).select(*PROFILE_KEY, "model_id", "score")


# ---------------------------------------------------------------- hourly counts with a lateness limit

def stream_hourly(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, output: str,
                  lateness_hours: int = LATENESS_HOURS, files_per_batch: int = 20) -> None:
    """Hourly rows per metro over a stream, dropping rows too late for their file.

    The limit in force for a file is the greatest event time of all files
    before it (in arrival order, which is file-name order) minus
    ``lateness_hours``; the first file has none.  Each batch stores its
    files' greatest event times, so the limit is exact for every file even
    with several files per batch and across restarts.  Dropped rows are
    counted per file in a side output.
    """
    micros = lateness_hours * 3_600_000_000
    summary_schema = "file_name string, max_event_time timestamp"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("file_name", "event_time", "metro_id").persist()
        earlier = read_batches(spark, f"{output}/files", summary_schema).where(F.col("batch_id") < batch_id)
        base = earlier.agg(F.max("max_event_time").alias("m")).first()["m"]
        files = rows.groupBy("file_name").agg(F.max("event_time").alias("max_event_time"))
        before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
        prior = F.max("max_event_time").over(before)
        if base is not None:
            prior = F.greatest(prior, F.lit(base))
        limits = files.select(
            "file_name", "max_event_time", F.timestamp_micros(F.unix_micros(prior) - F.lit(micros)).alias("limit")
        )
        limits = limits.persist()
        tagged = rows.join(F.broadcast(limits.select("file_name", "limit")), "file_name")
        late = F.col("limit").isNotNull() & (F.col("event_time") < F.col("limit"))
        kept = tagged.where(~late).groupBy(utc_hour("event_time").alias("hour"), "metro_id").agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        dropped = tagged.where(late).groupBy("file_name").agg(F.count(F.lit(1)).alias("dropped_rows"))
        write_batch(kept, f"{output}/counts", batch_id)
        write_batch(dropped, f"{output}/dropped", batch_id)
        write_batch(limits.select("file_name", "max_event_time"), f"{output}/files", batch_id)
        limits.unpersist()
        rows.unpersist()

    _run(_source(spark, landing, schema, files_per_batch), checkpoint, handle)


def hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final hourly counts: the per-batch partial counts summed."""
    parts = read_batches(spark, f"{output}/counts")
    return parts.groupBy("hour", "metro_id").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))


def dropped_rows(spark: SparkSession, output: str) -> DataFrame:
    """Side output: rows dropped as too late, per file."""
    return read_batches(spark, f"{output}/dropped", "file_name string, dropped_rows bigint").drop("batch_id")
