"""Bounded-memory approximate reports: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions import segment_tokens, user_id, utc_day

# HyperLogLog++ relative standard deviation; 5 sd stays inside a 5% error bound.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Visitors in the frequency sketch: counts are then off by at most 3.5 / 16,384 of all rows.
TRACKED_VISITORS = 10_000


def approx_daily_visitors_by_metro(impressions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct identified visitors per UTC day and metro id."""
    rows = impressions.select(utc_day("event_time").alias("day"), "metro_id", user_id("custom_targeting").alias("u"))
    return rows.groupBy("day", "metro_id").agg(
        F.approx_count_distinct(F.when(F.col("u") != "", F.col("u")), rsd).alias("visitors_est")
    )


def approx_segment_reach(impressions: DataFrame, slot_index: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct identified visitors per slot-index segment."""
    ids = F.broadcast(slot_index.select("segment_id", F.col("segment_id").cast("string").alias("token")))
    carried = (
        impressions.select(user_id("custom_targeting").alias("user_id"), F.explode(segment_tokens("audience_segment_ids")).alias("token"))
        .where(F.col("user_id") != "")
        .join(ids, "token")
        .groupBy("segment_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("visitors_est"))
    )
    return slot_index.select("segment_id").join(carried, "segment_id", "left").select(
        "segment_id", F.coalesce("visitors_est", F.lit(0)).cast("bigint").alias("visitors_est")
    )


def approx_quantiles(df: DataFrame, group: str, value: str, qs: list[float], out: str,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, values at the given quantiles from a mergeable quantile sketch."""
    per = df.groupBy(group).agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    return per.select(
        group,
        F.posexplode("_v").alias("_i", out),
    ).select(group, F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), out)


def heavy_hitters(impressions: DataFrame, share: float = 0.01) -> DataFrame:
    """Identified visitors with about ``share`` of all rows or more, with estimated row counts.

    One pass with a frequency sketch of fixed size, merged across tasks.  A count is never
    too low and at most 0.03 % of all rows too high, so every visitor with ``share`` of
    the rows is in the result, and only visitors with nearly as many are besides.
    """
    most = int(2 / share) + 1
    visitor = user_id("custom_targeting").alias("user_id")
    found = impressions.select(visitor).agg(
        F.expr(f"approx_top_k(user_id, {most}, {TRACKED_VISITORS})").alias("top"), F.count("*").alias("n")
    )
    top = found.select("n", F.explode("top").alias("t")).select("n", "t.*")
    return top.where((F.col("item") != "") & (F.col("count") >= share * F.col("n"))).select(
        F.col("item").alias("user_id"), F.col("count").alias("est_rows")
    )
