"""Visitor segment profiles, lead labels and sparse features.

The grain is (user_id, metro_id): a visitor seen in two metros has two
profiles.  Every profile-level result is one hash aggregation keyed by that
pair, with map-side partial aggregation, so a hot visitor (or the anonymous
'' visitor of a metro) reaches its reducer as one bounded set per map task,
never as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.functions import segment_tokens, user_id

KEY = ["user_id", "metro_id"]


def with_user_id(impressions: DataFrame, targeting: str = "custom_targeting") -> DataFrame:
    """Add ``user_id`` taken from the targeting tags ('' when anonymous)."""
    return impressions.withColumn("user_id", user_id(targeting))


def with_segments(impressions: DataFrame, field: str = "audience_segment_ids") -> DataFrame:
    """Add ``segments``: the row's distinct, text-sorted segment id tokens."""
    return impressions.withColumn("segments", segment_tokens(field))


def visitor_tokens(impressions: DataFrame, *more: Column) -> DataFrame:
    """One row per (impression, token), with the columns ``more``; rows without tokens keep a null token.

    The visitor id and ``more`` are worked out before the tokens are spread out,
    so once per impression and not once per token.
    """
    tokens = segment_tokens("audience_segment_ids").alias("tokens")
    rows = impressions.select(user_id("custom_targeting").alias("user_id"), "metro_id", *more, tokens)
    return rows.select(*rows.columns[:-1], F.explode_outer("tokens").alias("token"))


def _sorted_set(c) -> F.Column:
    return F.array_sort(F.collect_set(c))


def user_segment_profiles(impressions: DataFrame) -> DataFrame:
    """Union of every token a (user_id, metro_id) carried over the input rows.

    Row order, file boundaries and repeated rows do not matter; a profile
    may have no segments.
    """
    return visitor_tokens(impressions).groupBy(*KEY).agg(_sorted_set("token").alias("segments"))


def annotated_tokens(impressions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Visitor tokens joined to the (broadcast) token lookup of the catalog and roles."""
    return visitor_tokens(impressions).join(lookup, "token", "left")


def profile_table(annotated: DataFrame) -> DataFrame:
    """All profile-level facts in one aggregation.

    Columns: segments (all tokens), catalog_segments (tokens of catalog ids),
    usable_segments (tokens without a role), label (1 if any lead token),
    feature_idx (distinct sorted zero-based slots of usable catalog ids).
    Callers select what they need; Catalyst prunes the other aggregates.
    """
    in_cat = F.coalesce(F.col("in_catalog"), F.lit(False))
    is_role = F.coalesce(F.col("is_role"), F.lit(False))
    return annotated.groupBy(*KEY).agg(
        _sorted_set("token").alias("segments"),
        _sorted_set(F.when(in_cat, F.col("token"))).alias("catalog_segments"),
        _sorted_set(F.when(~is_role, F.col("token"))).alias("usable_segments"),
        F.coalesce(F.max(F.col("is_lead").cast("int")), F.lit(0)).alias("label"),
        _sorted_set(F.col("feature_idx")).alias("feature_idx"),
    )


def label_conversions(profiles: DataFrame) -> DataFrame:
    return profiles.select(*KEY, "label")


def exclude_leakage_segments(profiles: DataFrame) -> DataFrame:
    return profiles.select(*KEY, F.col("usable_segments").alias("segments"))


def keep_catalog_segments(profiles: DataFrame) -> DataFrame:
    return profiles.select(*KEY, F.col("catalog_segments").alias("segments"))


def map_segments_to_slots(profiles: DataFrame) -> DataFrame:
    return profiles.select(*KEY, "feature_idx")


def build_labeled_examples(profiles: DataFrame) -> DataFrame:
    """One example per profile: key, lead label and feature indices, before sampling."""
    return profiles.select(*KEY, "label", "feature_idx")


def multi_hot_features(examples: DataFrame, vector_size: int) -> DataFrame:
    """Binary sparse vector parts: size, sorted indices and 1.0 values.

    How often a segment was seen does not matter; an empty vector is valid.
    """
    return examples.select(
        *KEY,
        F.lit(vector_size).cast("int").alias("size"),
        F.col("feature_idx").alias("indices"),
        F.transform("feature_idx", lambda _: F.lit(1.0)).alias("vals"),
    )


def to_ml_vectors(examples: DataFrame, vector_size: int, input_col: str = "feature_idx", output_col: str = "features") -> DataFrame:
    """Attach an ``ml`` SparseVector column of 1.0s, built JVM-side.

    A vocabulary of one term per index turns the index array into a binary
    count vector without any Python in the task.
    """
    from pyspark.ml.feature import CountVectorizerModel

    terms = "_terms"
    with_terms = examples.withColumn(terms, F.transform(input_col, lambda i: i.cast("string")))
    model = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(vector_size)], inputCol=terms, outputCol=output_col, binary=True
    )
    return model.transform(with_terms).drop(terms)
