"""Named jobs: parsing impressions, building profiles, labels and features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import segment_tokens, user_id
from leadscope.operators import catalog as cat
from leadscope.operators import profiles as prof
from leadscope.plans.inputs import Inputs
from leadscope.sources.tables import fresh_path, write_table


def extract_user_id(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor id of every impression row, from its targeting tags."""
    imp = Inputs(spark, folder).impressions
    return imp.select("event_time", "file_name", "custom_targeting", user_id("custom_targeting").alias("user_id"))


def split_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Segment id tokens of every impression row, by the log's separator rule."""
    imp = Inputs(spark, folder).impressions
    return imp.select(
        "event_time", "file_name", "audience_segment_ids", segment_tokens("audience_segment_ids").alias("segments")
    )


def user_segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Union of segments per (visitor, metro) over the whole log window."""
    return prof.user_segment_profiles(Inputs(spark, folder).impressions)


def window_profiles(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Profiles from rows with start <= event_time < end only (filter pushed to the scan)."""
    imp = Inputs(spark, folder).impressions
    rows = imp.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    return prof.user_segment_profiles(rows)


def label_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """1 for profiles that ever carried a lead segment, else 0."""
    return prof.label_conversions(Inputs(spark, folder).profiles())


def exclude_leakage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile segments without lead and barred ids."""
    return prof.exclude_leakage_segments(Inputs(spark, folder).profiles())


def keep_catalog_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Profile segments that the cleaned catalog knows, compared as text."""
    return prof.keep_catalog_segments(Inputs(spark, folder).profiles())


def map_segments_to_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based feature indices of each profile's usable catalog segments."""
    return prof.map_segments_to_slots(Inputs(spark, folder).profiles())


def build_labeled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """One unsampled training example per profile."""
    return prof.build_labeled_examples(Inputs(spark, folder).profiles())


def multi_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's features as binary sparse-vector parts of catalog size."""
    inp = Inputs(spark, folder)
    return prof.multi_hot_features(prof.build_labeled_examples(inp.profiles()), inp.vector_size)


def clean_segment_catalog(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cleaned catalog, written as a table with its quarantine beside it.

    Returns the written table.  ``output`` defaults to a fresh folder under
    the shared work folder.
    """
    inp = Inputs(spark, folder)
    out = output or fresh_path(spark, "clean_segment_catalog")
    write_table(cat.clean_segment_catalog(inp.raw_catalog), f"{out}/catalog")
    write_table(cat.quarantine_segment_catalog(inp.raw_catalog), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalog")


def segment_slot_index(spark: SparkSession, folder: str) -> DataFrame:
    """One feature slot per catalog segment and the vector size."""
    return Inputs(spark, folder).slot_index


def catalog_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """What is wrong in the raw catalog: retired, malformed, repeated, ambiguous."""
    return cat.catalog_anomalies(Inputs(spark, folder).raw_catalog)
