"""Named jobs that judge and explain scores: calibration, a test on the next day, reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators import metros as met
from leadscope.operators import scoring as sc
from leadscope.operators.calibration import calibrate
from leadscope.operators.profiles import KEY, user_segment_profiles
from leadscope.operators.ranking import auc
from leadscope.plans.inputs import CURRENT_VERSION, Inputs
from leadscope.plans.logs import ingest_lines
from leadscope.sources.tables import fresh_path, write_table

# Scores count as equal if they agree to this many decimals, whatever order their weights were added in.
SCORE_DECIMALS = 9


def calibrate_scores(spark: SparkSession, folder: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Each profile's score and the lead rate observed at such scores.

    Models are trained on a rebalanced class mix, so their scores run far above the
    share of visitors who submit a lead.  One non-decreasing function serves all models.
    """
    inp = Inputs(spark, folder)
    scored = inp.score_profiles(inp.profiles().select(*KEY, "segments", "label"), version)
    path = fresh_path(spark, "labelled-scores")
    write_table(scored.select(*KEY, F.round("score", SCORE_DECIMALS).alias("score"), "label"), path)
    return calibrate(spark.read.parquet(path)).select(*KEY, "score", "lead_probability")


def backtest_on_next_day(spark: SparkSession, folder: str, version: str = CURRENT_VERSION) -> DataFrame:
    """How well the week's scores rank visitors without a lead by whether their first one came the next day.

    One row for all of them and one per model that scores any; ``auc_global`` is the
    same measure under the national model alone.
    """
    inp = Inputs(spark, folder)
    profiles = inp.profiles().select(*KEY, "segments", "label").where("user_id != '' and label = 0").drop("label")
    routable = met.routable_models(inp.resolved(), inp.model_weights, version)
    routed = met.route_model(profiles, routable).withColumn("national", F.lit(0))
    weights = sc.token_weights(inp.model_set(version), inp.roles)
    scored = sc.score_with(routed, {"model_id": ("own", weights), "national": ("global", weights.where("model_id = 0"))})

    rows, _ = ingest_lines(spark, inp.log_lines, fresh_path(spark, "ingest"))
    new_leads = inp.profiles(rows).where("label = 1").select(*KEY, F.lit(1).alias("label"))
    path = fresh_path(spark, "backtest-scores")
    write_table(
        scored.join(new_leads, KEY, "left").select(
            F.explode(F.array(F.lit("all"), F.col("model_id").cast("string"))).alias("scope"),
            F.coalesce("label", F.lit(0)).alias("label"), "own", "global",
        ),
        path,
    )
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.round(k, SCORE_DECIMALS).alias("score")) for k in ("own", "global")]))
    both = spark.read.parquet(path).select("scope", "label", kinds.alias("s")).select("scope", "label", "s.*")
    found = auc(both, ["scope", "kind"], fresh_path(spark, "backtest-counts"))
    return found.groupBy("scope").agg(
        F.max("rows").alias("profiles"),
        F.max("ones").alias("new_leads"),
        F.max(F.when(F.col("kind") == "own", F.col("auc"))).alias("auc"),
        F.max(F.when(F.col("kind") == "global", F.col("auc"))).alias("auc_global"),
    )


def score_reasons(spark: SparkSession, folder: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Which segments raised or lowered each visitor's score, by name and weight, strongest first."""
    inp = Inputs(spark, folder)
    routable = met.routable_models(inp.resolved(), inp.model_weights, version)
    routed = met.route_model(user_segment_profiles(inp.impressions), routable)
    names = inp.clean_catalog.groupBy("segment_id").agg(F.min("segment_name").alias("segment_name"))
    return sc.score_reasons(routed, inp.model_set(version), inp.roles, names)
