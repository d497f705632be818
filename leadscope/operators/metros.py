"""Major metros: resolving names to logged ids, routing profiles to models, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.functions import digits_only
from leadscope.operators.joins import broadcast_bounded


def metro_candidates(impressions: DataFrame) -> DataFrame:
    """Distinct (metro, metro_id) pairs whose id is all digits and fits an integer, as model ids do."""
    return (
        impressions.where(digits_only("metro_id"))
        .groupBy("metro", "metro_id")
        .agg(F.lit(1).alias("_one"))
        .select("metro", F.col("metro_id").try_cast("int").alias("id"))
        .where(F.col("id").isNotNull())
    )


def resolve_metro_ids(impressions: DataFrame, metros: DataFrame) -> DataFrame:
    """Logged metro id for each major-metro name, by substring match.

    A pair matches a name when its logged metro contains the name
    (case-sensitive).  An exact name match wins, lowest id first; otherwise
    the lowest id of all matches.  Unmatched names get no row, and two names
    may resolve to one id.  The metro list is a caller parameter and is
    broadcast after a size check; the candidate pairs are the distinct
    metros of the log, so the theta join is small on both sides.
    """
    names = broadcast_bounded(metros.select("metro_name").distinct())
    pairs = metro_candidates(impressions).join(names, F.col("metro").contains(F.col("metro_name")))
    exact = F.min(F.when(F.col("metro") == F.col("metro_name"), F.col("id")))
    return pairs.groupBy("metro_name").agg(
        F.coalesce(exact, F.min("id")).cast("int").alias("metro_id")
    )


def routable_models(resolved: DataFrame, model_weights: DataFrame, version: str) -> DataFrame:
    """Resolved major-metro ids that have a stored model of ``version``."""
    stored = model_weights.where(F.col("version") == version).select("model_id").distinct()
    return (
        resolved.select(F.col("metro_id").alias("model_id"))
        .distinct()
        .join(stored, "model_id", "left_semi")
    )


def metro_model_id(metro_id: F.Column | str = "metro_id") -> F.Column:
    """Integer value of a digits-only metro id, else null."""
    c = F.col(metro_id) if isinstance(metro_id, str) else metro_id
    return F.when(digits_only(c), c.try_cast("int"))


def route_model(profiles: DataFrame, routable: DataFrame) -> DataFrame:
    """Add ``model_id``: the metro's own model when routable, else 0 (global).

    Non-numeric and empty metro ids, and stored models of metros outside the
    major list, always fall back to the global model.
    """
    small = broadcast_bounded(routable.select(F.col("model_id").alias("_routed")))
    return (
        profiles.withColumn("_mid", metro_model_id())
        .join(small, F.col("_mid") == F.col("_routed"), "left")
        .withColumn("model_id", F.coalesce(F.col("_routed"), F.lit(0)).cast("int"))
        .drop("_mid", "_routed")
    )


def metro_name_conflicts(impressions: DataFrame) -> DataFrame:
    """Metro ids logged under several names, and names logged under several ids."""
    pairs = impressions.groupBy("metro", "metro_id").agg(F.count(F.lit(1)).alias("n"))

    def side(kind: str, value: str, other: str) -> DataFrame:
        return (
            pairs.groupBy(F.col(value).alias("value"))
            .agg(F.array_sort(F.collect_set(other)).alias("others"), F.sum("n").alias("n_rows"))
            .where(F.size("others") >= 2)
            .select(F.lit(kind).alias("kind"), "value", "others", "n_rows")
        )

    return side("id_with_many_names", "metro_id", "metro").unionByName(
        side("name_with_many_ids", "metro", "metro_id")
    )
