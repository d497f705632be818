"""Examples without hindsight, and how segment delivery shifts from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions import segment_tokens, utc_day
from leadscope.operators.joins import broadcast_bounded
from leadscope.operators.profiles import KEY, visitor_tokens

NEW_DAY = "new"


def daily_lead_examples(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """What each identified visitor carried before a day, and whether the first lead came on that day.

    One row per profile and logged day after its first one, up to the day of its first
    lead: ``user_id, metro_id, day, label, feature_idx``.  A profile is reduced to the
    day on which it first carried each feature, so repeated rows cost nothing and its
    days are spread out only at the end.  Rows without a time belong to no day.
    """
    day = utc_day("event_time")
    days = impressions.select(F.collect_set(day)).scalar()
    tokens = visitor_tokens(impressions, day.alias("day")).where("user_id != '' AND day IS NOT NULL")
    since = tokens.join(lookup, "token", "left").groupBy(*KEY, "feature_idx").agg(
        F.min("day").alias("since"), F.min(F.when(F.col("is_lead"), F.col("day"))).alias("lead_day")
    )
    feature = F.when(F.col("feature_idx").isNotNull(), F.struct("feature_idx", "since"))
    profiles = since.groupBy(*KEY).agg(
        F.min("since").alias("first_day"), F.min("lead_day").alias("lead_day"), F.array_sort(F.collect_list(feature)).alias("features")
    )
    open_days = F.filter("days", lambda d: (d > F.col("first_day")) & (F.col("lead_day").isNull() | (d <= F.col("lead_day"))))
    return profiles.withColumn("days", days).withColumn("day", F.explode(open_days)).select(
        *KEY, "day",
        F.coalesce((F.col("day") == F.col("lead_day")).cast("int"), F.lit(0)).alias("label"),
        F.filter("features", lambda f: f["since"] < F.col("day"))["feature_idx"].alias("feature_idx"),
    )


def segment_drift(past: DataFrame, new: DataFrame, models: DataFrame) -> DataFrame:
    """Share of rows that carry each segment of a model set: past days against a new one.

    ``past`` and ``new`` are impression rows, ``models`` holds ``model_id, segment_id,
    weight``.  The log is reduced to one count per segment and day in one pass; a
    segment missing on a day has share 0 there.
    """
    segments = models.groupBy("segment_id").agg(
        F.count_distinct(F.when(F.col("weight") != 0, F.col("model_id"))).alias("models_using")
    )
    rows = (
        past.select(utc_day("event_time").cast("string").alias("day"), "audience_segment_ids").where("day IS NOT NULL")
        .unionByName(new.select(F.lit(NEW_DAY).alias("day"), "audience_segment_ids"))
    )
    totals = rows.groupBy("day").agg(F.count("*").alias("total"))
    tokens = broadcast_bounded(segments.select("segment_id", F.col("segment_id").cast("string").alias("token")))
    carried = (
        rows.select("day", F.explode(segment_tokens("audience_segment_ids")).alias("token"))
        .join(tokens, "token").groupBy("segment_id", "day").agg(F.count("*").alias("n"))
    )
    days = totals.select(F.collect_list(F.struct("day", "total"))).scalar()
    share = (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")
    shares = segments.select("*", F.inline_outer(days)).join(carried, ["segment_id", "day"], "left").select("segment_id", "models_using", "day", share)
    before = F.when(F.col("day") != NEW_DAY, F.col("share"))
    moved = F.min(before) < F.max(before)
    return shares.groupBy("segment_id", "models_using").agg(
        F.avg(before).alias("mean_share"), F.stddev_samp(before).alias("sd_share"),
        F.max(F.when(F.col("day") == NEW_DAY, F.col("share"))).alias("new_share"), moved.alias("moved"),
    ).select(
        "segment_id", "mean_share", "sd_share", "new_share",
        F.when(F.col("moved"), (F.col("new_share") - F.col("mean_share")) / F.col("sd_share")).alias("z"), "models_using",
    )
