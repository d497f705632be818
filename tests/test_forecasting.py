"""Jobs that look ahead, against SQL and small tables with known results."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from leadscope.operators import forecasting as fc
from leadscope.plans import forecasting, forecasting_sql, profiling
from leadscope.sources.tables import fresh_path
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["daily_lead_examples", "segment_drift_on_new_day"])
def test_matches_sql(spark, mid_dir, name):
    assert_same(getattr(forecasting, name)(spark, mid_dir), mid_dir, getattr(forecasting_sql, name.upper() + "_SQL"))


def impressions(spark, rows):
    """Impressions made up for the test: visitor, day of January and segment field."""
    at = lambda day: None if day is None else dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)
    data = [(at(day), f"a=1;jy={who}", "5", field) for who, day, field in rows]
    return spark.createDataFrame(data, "event_time timestamp, custom_targeting string, metro_id string, audience_segment_ids string")


def test_examples_end_with_the_first_lead(spark):
    log = [("v", 1, "11"), ("v", 2, "12|99"), ("v", 2, "12|99"), ("v", 3, "13"), ("w", 2, None), ("w", None, "11"), ("", 1, "11"), ("x", 4, "11")]
    lookup = spark.createDataFrame(
        [("11", 0, False), ("12", 1, False), ("13", 2, False), ("99", None, True)], "token string, feature_idx int, is_lead boolean"
    )
    got = {(r["user_id"], r["day"].day): (r["label"], r["feature_idx"]) for r in fc.daily_lead_examples(impressions(spark, log), lookup).collect()}
    assert got == {("v", 2): (1, [0]), ("w", 3): (0, []), ("w", 4): (0, [])}


def test_drift_of_segments(spark):
    past = impressions(spark, [("v", 1, "1|2"), ("v", 1, "2"), ("v", 2, "2,3"), ("w", 2, None)])
    new = impressions(spark, [("v", 9, "1"), ("w", 9, "1|1"), ("w", 9, ""), ("w", 9, "2")])
    models = spark.createDataFrame([(0, 1, 0.5), (7, 1, -1.0), (0, 2, 0.0), (0, 4, 1.0)], "model_id int, segment_id bigint, weight double")
    got = {r["segment_id"]: tuple(r)[1:] for r in fc.segment_drift(past, new, models).collect()}
    sd = math.sqrt(0.125)
    assert got[1] == pytest.approx((0.25, sd, 0.5, 0.25 / sd, 2))
    assert got[2] == pytest.approx((0.75, sd, 0.25, -0.5 / sd, 0))
    assert got[4] == (0.0, 0.0, 0.0, None, 1) and len(got) == 3


def test_forecast_scores_visitors_without_a_lead(spark, mid_dir):
    out = fresh_path(spark, "forecast-test")
    scores = forecasting.forecast_first_leads(spark, mid_dir, out)
    weights = {r["slot"] - 1: r["weight"] for r in spark.read.parquet(f"{out}/forecast_models/run=*").collect()}
    assert any(weights.values())
    features = profiling.build_labeled_examples(spark, mid_dir).where((F.col("user_id") != "") & (F.col("label") == 0))
    want = {(r["user_id"], r["metro_id"]): 1 / (1 + math.exp(-sum(weights[i] for i in r["feature_idx"]))) for r in features.collect()}
    assert {(r["user_id"], r["metro_id"]): r["score"] for r in scores.collect()} == pytest.approx(want)
