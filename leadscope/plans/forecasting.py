"""Named jobs that look ahead: next-day lead examples, first-lead forecast, segment drift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions.columns import sigmoid
from leadscope.operators import forecasting as fc
from leadscope.operators import training as trn
from leadscope.operators.profiles import KEY
from leadscope.plans.inputs import CURRENT_VERSION, Inputs
from leadscope.plans.logs import ingest_lines
from leadscope.plans.training import TrainingData
from leadscope.sources.model_store import publish_run
from leadscope.sources.tables import fresh_path, write_table

FORECAST_VERSION = "first-lead"


def daily_lead_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Training examples without hindsight: what a visitor carried before each day, and whether the first lead came on it."""
    inp = Inputs(spark, folder)
    return fc.daily_lead_examples(inp.impressions, inp.lookup)


def forecast_first_leads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Learn who submits a first lead the next day, and score every visitor who has submitted none.

    Under ``output``: ``forecast_models``, a store with a folder for each run, apart from
    the lead models, and the ``scores``, which are returned.  A log without first leads
    gives a model without weights, so every score is 0.5.
    """
    out = output or fresh_path(spark, "forecast")
    inp = Inputs(spark, folder)
    data = TrainingData(inp, examples=fc.daily_lead_examples(inp.impressions, inp.lookup))
    weights = np.zeros(inp.vector_size)
    if data.p:
        rows = data.model_rows(metros=False)
        weights = trn.fit_l1_logistic(rows, inp.vector_size, state_path=f"{out}/fit_state").get(0, weights)
    table = trn.weights_table(spark, {0: weights}, inp.slot_index)
    publish_run(table.withColumn("version", F.lit(FORECAST_VERSION)).withColumn("trained_at", F.current_timestamp()),
                f"{out}/forecast_models")

    by_feature = spark.createDataFrame([(weights.tolist(),)], "w array<double>").scalar()
    total = F.aggregate("feature_idx", F.lit(0.0), lambda sum_, i: sum_ + F.get("weights", i))
    profiles = inp.profiles().where("user_id != '' AND label = 0")
    profiles = profiles.withColumn("weights", by_feature)
    write_table(profiles.select(*KEY, sigmoid(total).alias("score")), f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def segment_drift_on_new_day(spark: SparkSession, folder: str, version: str = CURRENT_VERSION,
                             output: str | None = None) -> DataFrame:
    """Segments delivered far more or less often on the new day than before, and how many models rely on them."""
    inp = Inputs(spark, folder)
    rows, _ = ingest_lines(spark, inp.log_lines, output or fresh_path(spark, "ingest"))
    return fc.segment_drift(inp.impressions, rows, inp.model_set(version))
