"""Scoring profiles with stored models.

A profile's tokens are looked up one by one in the model set, by a hash join on
model and token, so the work per token doesn't depend on the size of the
catalog.  The hits come together again by profile; profiles aggregated by visitor
and metro already lie together, so this adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.functions import sigmoid
from leadscope.operators.joins import broadcast_bounded


def token_weights(weights: DataFrame, roles: DataFrame | None = None) -> DataFrame:
    """``model_id, token, slot, weight``: slot and weight of each id text in each model.

    ``weights`` holds (model_id, slot, segment_id, weight) of one model set.
    Ids listed in ``roles`` never count.  An id in several slots takes the highest.
    """
    w = weights.select("model_id", "slot", "segment_id", "weight")
    if roles is not None:
        w = w.join(roles.select("segment_id").distinct(), "segment_id", "left_anti")
    per_token = w.groupBy("model_id", F.col("segment_id").cast("string").alias("token"))
    return per_token.agg(F.max(F.struct("slot", "weight")).alias("hit")).select("model_id", "token", "hit.slot", "hit.weight")


def last_of_each_slot(hits: str) -> Column:
    """Of sorted (slot, weight) pairs, the last one of every slot."""
    return F.filter(hits, lambda hit, i: F.coalesce(F.get(F.col(hits), i + 1)["slot"] != hit["slot"], F.lit(True)))


def score_with(profiles: DataFrame, sets: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Replace ``segments`` by scores under one or more model sets.

    ``sets`` maps each column of ``profiles`` that names a model to the column
    for its score and to the set's ``token_weights``.  The other columns must tell
    profiles apart.  score = 1 / (1 + exp(-s)), where s sums the weights of the
    distinct slots hit; a profile hitting no weighted slot scores exactly 0.5.  Of
    several matching ids in one slot the highest weight counts.
    """
    carried = [c for c in profiles.columns if c != "segments"]
    rows = profiles.select(*carried, F.explode_outer("segments").alias("token"))
    for model, (score, weights) in sets.items():
        hits = weights.select(F.col("model_id").alias(model), "token", F.struct("slot", "weight").alias(f"{score}_hit"))
        rows = rows.join(broadcast_bounded(hits), [model, "token"], "left")
    scores = [score for score, _ in sets.values()]
    grouped = rows.groupBy(*carried).agg(*[F.array_sort(F.collect_set(f"{s}_hit")).alias(s) for s in scores])
    total = {s: F.aggregate(last_of_each_slot(s), F.lit(0.0), lambda acc, hit: acc + F.coalesce(hit["weight"], F.lit(0.0)))
             for s in scores}
    return grouped.select(*carried, *[sigmoid(total[s]).alias(s) for s in scores])


def score_routed(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace ``segments`` by ``score`` under the model that ``model_id`` names."""
    return score_with(profiles, {"model_id": ("score", weights)})


def score_reasons(profiles: DataFrame, weights: DataFrame, roles: DataFrame, names: DataFrame) -> DataFrame:
    """The slots behind each profile's score, strongest first.

    ``profiles`` holds (user_id, metro_id, segments, model_id), ``weights`` one model
    set and ``names`` a name per segment id.  One row per profile and slot whose
    weight, not 0, enters the profile's sum; its weights add up to that sum.  Of
    several matching ids in one slot the lowest gives the name.  ``rank`` orders a
    profile's slots by signed weight, ties by slot.
    """
    key = ["user_id", "metro_id", "model_id"]
    hits = broadcast_bounded(token_weights(weights, roles).where("weight != 0"))
    tokens = profiles.select(*key, F.explode("segments").alias("token")).join(hits, ["model_id", "token"])
    slots = tokens.groupBy(*key, "slot").agg(
        F.max("weight").alias("weight"), F.min(F.col("token").cast("bigint")).alias("segment_id")
    )
    order = Window.partitionBy(*key).orderBy(F.col("weight").desc(), "slot")
    ranked = slots.withColumn("rank", F.row_number().over(order))
    return ranked.join(broadcast_bounded(names), "segment_id", "left").select(
        *key, "rank", "slot", "segment_id", "segment_name", "weight"
    )
