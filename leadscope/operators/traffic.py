"""Traffic, audience and log-quality reports over the impression log.

Distinct-visitor counts are grouped aggregations that Spark plans as a
two-level hash aggregate (deduplicate, then count), both levels with
map-side partial aggregation, so a visitor holding a large share of the
rows is collapsed before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions import digits_only, file_hour, segment_tokens, user_id, utc_day, utc_hour
from leadscope.operators.joins import broadcast_bounded

MICROS_PER_HOUR = 3_600_000_000


def _visitor() -> F.Column:
    return user_id("custom_targeting")


def _distinct_visitors(uid: str = "user_id") -> F.Column:
    return F.count_distinct(F.when(F.col(uid) != "", F.col(uid)))


def hourly_impressions_by_metro(impressions: DataFrame) -> DataFrame:
    """Rows and distinct identified visitors per UTC event hour and metro id."""
    rows = impressions.select(utc_hour("event_time").alias("hour"), "metro_id", _visitor().alias("user_id"))
    return rows.groupBy("hour", "metro_id").agg(
        F.count(F.lit(1)).alias("n_rows"), _distinct_visitors().alias("visitors")
    )


def daily_visitors_by_metro(impressions: DataFrame) -> DataFrame:
    """Distinct identified visitors and rows per UTC event day and metro id."""
    rows = impressions.select(utc_day("event_time").alias("day"), "metro_id", _visitor().alias("user_id"))
    return rows.groupBy("day", "metro_id").agg(
        _distinct_visitors().alias("visitors"), F.count(F.lit(1)).alias("n_rows")
    )


def anonymous_traffic_by_metro(impressions: DataFrame) -> DataFrame:
    """Share of each metro's rows that carry no visitor id."""
    rows = impressions.select("metro_id", (_visitor() == "").alias("anon"))
    return rows.groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("anon"), 1)).alias("anonymous_rows")
    ).withColumn("share", F.col("anonymous_rows") / F.col("n_rows"))


def visitor_activity(impressions: DataFrame) -> DataFrame:
    """Per identified visitor: rows over all metros and distinct metro ids."""
    rows = impressions.select(_visitor().alias("user_id"), "metro_id").where(F.col("user_id") != "")
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("metro_id").alias("n_metros")
    )


def top_visitors_by_impressions(impressions: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest identified visitors by rows, ties by id.

    The ranking window has no partition key, so the top k are first taken
    per task (a partial top-k with map-side pruning); only k rows per task
    reach the final ranking.
    """
    activity = visitor_activity(impressions)
    order = [F.col("n_rows").desc(), F.col("user_id").asc()]
    top = activity.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "n_rows", "n_metros"
    )


def multi_metro_visitors(impressions: DataFrame) -> DataFrame:
    """Identified visitors seen under two or more metro ids, with those ids."""
    pairs = impressions.select(_visitor().alias("user_id"), "metro_id").where(F.col("user_id") != "").distinct()
    return (
        pairs.groupBy("user_id")
        .agg(F.array_sort(F.collect_list("metro_id")).alias("metros"))
        .where(F.size("metros") >= 2)
        .select("user_id", F.size("metros").cast("int").alias("n_metros"), "metros")
    )


def line_item_lead_reach(impressions: DataFrame, labels: DataFrame) -> DataFrame:
    """Per line item: rows, distinct visitors and how many of them ever led.

    ``labels`` is (user_id, metro_id, label); a visitor counts as a lead
    visitor when any of their profiles has label 1.
    """
    leads = labels.where((F.col("label") == 1) & (F.col("user_id") != "")).select("user_id").distinct()
    reach = impressions.select("line_item_id", _visitor().alias("user_id"))
    per_visitor = reach.where(F.col("user_id") != "").select("line_item_id", "user_id").distinct()
    visitors = (
        per_visitor.join(leads.withColumn("lead", F.lit(1)), "user_id", "left")
        .groupBy("line_item_id")
        .agg(F.count(F.lit(1)).alias("visitors"), F.count("lead").alias("lead_visitors"))
    )
    rows = reach.groupBy("line_item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        rows.join(visitors, "line_item_id", "left")
        .select(
            "line_item_id",
            "n_rows",
            F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
            F.coalesce("lead_visitors", F.lit(0)).cast("bigint").alias("lead_visitors"),
        )
        .withColumn("lead_share", F.try_divide(F.col("lead_visitors").cast("double"), F.col("visitors").cast("double")))
    )


def lead_rate_by_metro(profiles: DataFrame) -> DataFrame:
    """Profiles, positives and lead rate per metro id."""
    return profiles.groupBy("metro_id").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("label").cast("bigint").alias("positives")
    ).withColumn("lead_rate", F.col("positives") / F.col("profiles"))


def profile_size_histogram(examples: DataFrame) -> DataFrame:
    """Profiles and positives per number of usable features."""
    return examples.groupBy(F.size("feature_idx").cast("int").alias("n_features")).agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("label").cast("bigint").alias("positives")
    )


def _profile_tokens(profiles: DataFrame, slot_index: DataFrame, column: str = "segments") -> DataFrame:
    """(profile, segment_id) for tokens that are slot-index ids (broadcast lookup)."""
    ids = broadcast_bounded(slot_index.select("segment_id", F.col("segment_id").cast("string").alias("token")))
    return profiles.select("user_id", "metro_id", "label", F.explode(column).alias("token")).join(ids, "token")


def segment_reach(profiles: DataFrame, slot_index: DataFrame) -> DataFrame:
    """Per slot-index segment: profiles, distinct identified visitors and converted profiles."""
    carried = _profile_tokens(profiles, slot_index).groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("visitors"),
        F.sum("label").cast("bigint").alias("positives"),
    )
    return slot_index.select("segment_id").join(carried, "segment_id", "left").select(
        "segment_id",
        F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
    )


def segment_reach_by_metro(profiles: DataFrame, slot_index: DataFrame) -> DataFrame:
    """Distinct identified visitors per (metro id, slot-index segment)."""
    rows = _profile_tokens(profiles.where(F.col("user_id") != ""), slot_index)
    return rows.groupBy("metro_id", "segment_id").agg(F.count_distinct("user_id").alias("visitors"))


def segment_lift(profiles: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """Lead rate among profiles carrying each feature segment, relative to the overall rate.

    ``feature_ids`` lists the usable (slot-index, role-free) segment ids.
    The overall rate is one scalar aggregate, joined back as a literal.
    """
    totals = profiles.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
    overall = (totals["p"] or 0) / totals["n"] if totals["n"] else None
    per = _profile_tokens(profiles, feature_ids).groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("profiles_with"), F.sum("label").cast("bigint").alias("positives_with")
    )
    rate = F.col("positives_with") / F.col("profiles_with")
    lift = F.lit(None).cast("double") if not overall else rate / F.lit(overall)
    return per.select("segment_id", "profiles_with", "positives_with", rate.alias("rate_with"), lift.alias("lift"))


# Different pairs that a task counts before it hands them on.
PAIRS_HELD = 1 << 22


def _pairs(row: np.ndarray, segment: np.ndarray, n_ids: int) -> np.ndarray:
    """Every pair of segments within a row as one number; both arrays are sorted by row, then segment."""
    place = np.arange(len(row))
    left = np.searchsorted(row, row, "right") - place - 1
    pairs, gap = [], 1
    while len(place := place[left[place] >= gap]):
        pairs.append(segment[place] * n_ids + segment[place + gap])
        gap += 1
    return np.concatenate(pairs) if pairs else np.zeros(0, np.int64)


def _cooccurrence_counts(ids: pa.Array, rows_at_once: int = 1024):
    """mapInArrow function: pairs of positions in ``ids`` with the number of a task's profiles that carry both.

    Only pairs that occur are counted, so memory doesn't depend on the number of ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (held // len(ids), held % len(ids), counts)], ["a", "b", "n"])

        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                lists = batch["segments"].slice(at, rows_at_once)
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                segment = pc.index_in(lists.flatten(), value_set=ids).fill_null(-1).to_numpy().astype(np.int64)
                known = np.flatnonzero(segment >= 0)
                known = known[np.lexsort((segment[known], row[known]))]
                new, n = np.unique(_pairs(row[known], segment[known], len(ids)), return_counts=True)
                held, where = np.unique(np.concatenate((held, new)), return_inverse=True)
                counts = np.bincount(where, np.concatenate((counts, n)), len(held)).astype(np.int64)
                if len(held) > PAIRS_HELD:
                    yield handed_on()
                    held, counts = held[:0], counts[:0]
        yield handed_on()

    return run


def segment_cooccurrence(profiles: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """Profiles carrying each pair of feature segments together (segment_a < segment_b).

    ``feature_ids`` is the catalog's list of usable ids.  Each task counts its
    profiles' pairs, and only these counts are shuffled and summed.
    """
    ids = sorted(r["segment_id"] for r in feature_ids.select("segment_id").distinct().collect())
    counts = profiles.select("segments").mapInArrow(
        _cooccurrence_counts(pa.array([str(i) for i in ids], pa.string())), "a bigint, b bigint, n bigint"
    ).groupBy("a", "b").agg(F.sum("n").alias("profiles"))
    index = profiles.sparkSession.createDataFrame(list(enumerate(ids)), "pos bigint, segment_id bigint")
    ia = F.broadcast(index.select(F.col("pos").alias("a"), F.col("segment_id").alias("segment_a")))
    ib = F.broadcast(index.select(F.col("pos").alias("b"), F.col("segment_id").alias("segment_b")))
    return counts.join(ia, "a").join(ib, "b").select("segment_a", "segment_b", "profiles")


def unknown_segment_ids(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tokens that are not a catalog id's decimal text, with rows, visitors and role flag."""
    rows = impressions.select(
        _visitor().alias("user_id"), F.explode(segment_tokens("audience_segment_ids")).alias("token")
    ).join(lookup.select("token", "in_catalog", "is_role"), "token", "left")
    unknown = rows.where(~F.coalesce(F.col("in_catalog"), F.lit(False)))
    return unknown.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_visitors().alias("n_visitors"),
        F.coalesce(F.max("is_role"), F.lit(False)).alias("in_roles"),
    )


def late_arrivals(impressions: DataFrame) -> DataFrame:
    """Per file: rows whose event hour precedes the file's hour, and the largest gap in hours."""
    lateness = (
        (F.unix_micros(file_hour("file_name")) - F.unix_micros(utc_hour("event_time"))) / F.lit(MICROS_PER_HOUR)
    ).cast("int")
    rows = impressions.select("file_name", lateness.alias("late"))
    return (
        rows.where(F.col("late") > 0)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("late").cast("int").alias("max_late_hours"))
    )


def dedupe_impressions(impressions: DataFrame) -> DataFrame:
    """One copy of each whole row; nulls equal nulls, text compared exactly."""
    return impressions.dropDuplicates()


def unknown_token_rows(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per delivery file, the rows with at least one token that is not a catalog id's decimal text."""
    # Rows are numbered first: in one select, explode would number each token instead.
    numbered = impressions.select("file_name", "audience_segment_ids", F.monotonically_increasing_id().alias("_row"))
    tokens = numbered.select("file_name", "_row", F.explode(segment_tokens("audience_segment_ids")).alias("token"))
    unknown = tokens.join(lookup.where("in_catalog").select("token"), "token", "left_anti")
    return unknown.groupBy("file_name").agg(F.count_distinct("_row").alias("unknown_token_rows"))


def log_quality_report(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per delivery file: rows, distinct rows and counts of anonymous, null-targeting,
    segment-less, bad-metro, unknown-token and late rows.

    Identical rows have identical flags, so one aggregation by the whole row
    (with its multiplicity) feeds a second, small one by file.  Unknown tokens
    are found by joining the rows' tokens with the catalog ``lookup``.
    """
    cols = impressions.columns
    grouped = impressions.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    toks = segment_tokens("audience_segment_ids")
    c = F.col("_c")

    def rows_where(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    report = grouped.groupBy("file_name").agg(
        F.sum(c).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        rows_where(_visitor() == "").alias("anonymous"),
        rows_where(F.col("custom_targeting").isNull()).alias("null_targeting"),
        rows_where(F.size(toks) == 0).alias("no_segments"),
        rows_where(~digits_only("metro_id")).alias("bad_metro_id"),
        rows_where(F.col("event_time") < file_hour("file_name")).alias("late_rows"),
    )
    unknown = unknown_token_rows(impressions, lookup).withColumnRenamed("file_name", "_file")
    return report.join(unknown, F.col("file_name").eqNullSafe(F.col("_file")), "left").select(
        "file_name", "n_rows", "distinct_rows", "anonymous", "null_targeting", "no_segments", "bad_metro_id",
        F.coalesce("unknown_token_rows", F.lit(0)).cast("bigint").alias("unknown_token_rows"), "late_rows",
    )
