"""Named reports: traffic, audience reach, lead rates, log quality and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators import metros as met
from leadscope.operators import sketches as sk
from leadscope.operators import traffic as tr
from leadscope.operators.profiles import KEY, build_labeled_examples, user_segment_profiles
from leadscope.plans.inputs import Inputs
from leadscope.sources.tables import fresh_path, write_table


def hourly_impressions_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and distinct identified visitors per UTC event hour and metro."""
    return tr.hourly_impressions_by_metro(Inputs(spark, folder).impressions)


def daily_visitors_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct identified visitors and rows per UTC day and metro."""
    return tr.daily_visitors_by_metro(Inputs(spark, folder).impressions)


def anonymous_traffic_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each metro's impressions without a visitor id."""
    return tr.anonymous_traffic_by_metro(Inputs(spark, folder).impressions)


def top_visitors_by_impressions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Busiest identified visitors (shared devices, crawlers) by impression count."""
    return tr.top_visitors_by_impressions(Inputs(spark, folder).impressions, k)


def multi_metro_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Identified visitors seen in more than one metro."""
    return tr.multi_metro_visitors(Inputs(spark, folder).impressions)


def line_item_lead_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors each line item reaches and the share of them with a lead."""
    inp = Inputs(spark, folder)
    return tr.line_item_lead_reach(inp.impressions, inp.profiles().select(*KEY, "label"))


def lead_rate_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Share of profiles with a lead, per metro."""
    return tr.lead_rate_by_metro(Inputs(spark, folder).profiles())


def profile_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles and converters per number of usable features."""
    return tr.profile_size_histogram(build_labeled_examples(Inputs(spark, folder).profiles()))


def _feature_ids(inp: Inputs) -> DataFrame:
    return inp.slot_index.select("segment_id").join(inp.roles.select("segment_id"), "segment_id", "left_anti")


def segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles, visitors and converted profiles per catalog segment."""
    inp = Inputs(spark, folder)
    return tr.segment_reach(inp.profiles(), inp.slot_index)


def segment_reach_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct identified visitors per metro and catalog segment."""
    inp = Inputs(spark, folder)
    return tr.segment_reach_by_metro(inp.profiles(), inp.slot_index)


def segment_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Lead rate with each feature segment relative to the overall lead rate."""
    inp = Inputs(spark, folder)
    path = fresh_path(spark, "profiles")
    write_table(inp.profiles().select(*KEY, "segments", "label"), path)
    return tr.segment_lift(spark.read.parquet(path), _feature_ids(inp))


def segment_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles carrying each pair of feature segments together."""
    inp = Inputs(spark, folder)
    return tr.segment_cooccurrence(inp.profiles(), _feature_ids(inp))


def unknown_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Logged segment tokens the catalog does not know, with frequency and reach."""
    inp = Inputs(spark, folder)
    return tr.unknown_segment_ids(inp.impressions, inp.lookup)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file, rows that arrived after their event hour and by how much."""
    return tr.late_arrivals(Inputs(spark, folder).impressions)


def dedupe_impressions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Impressions without repeated deliveries, written as a table."""
    out = output or fresh_path(spark, "impressions_deduped")
    write_table(tr.dedupe_impressions(Inputs(spark, folder).impressions), out)
    return spark.read.parquet(out)


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file, counts of problem rows to vet a day before training."""
    inp = Inputs(spark, folder)
    return tr.log_quality_report(inp.impressions, inp.lookup)


def approx_daily_visitors_by_metro(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct identified visitors per UTC day and metro."""
    return sk.approx_daily_visitors_by_metro(Inputs(spark, folder).impressions)


def approx_segment_reach(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct identified visitors per catalog segment."""
    inp = Inputs(spark, folder)
    return sk.approx_segment_reach(inp.impressions, inp.slot_index)


def approx_profile_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per profile in each metro."""
    profiles = user_segment_profiles(Inputs(spark, folder).impressions)
    sizes = profiles.select("metro_id", F.size("segments").alias("size"))
    out = sk.approx_quantiles(sizes, "metro_id", "size", [0.5, 0.9, 0.99], "size_q")
    return out.select("metro_id", "q", F.col("size_q").cast("int").alias("size_q"))


def approx_heavy_hitter_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors holding at least one percent of all impressions."""
    return sk.heavy_hitters(Inputs(spark, folder).impressions, 0.01)


def metro_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Metro ids logged under several names, and metro names logged under several ids."""
    return met.metro_name_conflicts(Inputs(spark, folder).impressions)
