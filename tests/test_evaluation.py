"""Calibration, ranking quality and reasons of scores against brute force."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadscope.operators.calibration import calibrate
from leadscope.operators.ranking import auc
from leadscope.operators.scoring import score_reasons, score_routed, token_weights
from leadscope.plans import evaluation
from leadscope.plans.inputs import Inputs
from leadscope.sources.tables import fresh_path


def closest_rising_function(labels_by_score):
    """For each score, the largest over all starts of the smallest lead rate of any stretch from there over the score."""
    scores = sorted(labels_by_score)

    def rate(a, b):
        labels = [x for s in scores[a : b + 1] for x in labels_by_score[s]]
        return sum(labels) / len(labels)

    rates = {(a, b): rate(a, b) for a in range(len(scores)) for b in range(a, len(scores))}
    return {
        s: max(min(rates[a, b] for b in range(k, len(scores))) for a in range(k + 1)) for k, s in enumerate(scores)
    }


@pytest.mark.parametrize("seed", range(4))
def test_calibration_is_the_closest_rising_function(spark, seed):
    pick = random.Random(seed)
    rows = [(s := pick.randint(0, 30) / 30, int(pick.random() < s * s)) for _ in range(300)]
    labels = defaultdict(list)
    for score, label in rows:
        labels[score].append(label)
    want = closest_rising_function(labels)
    got = calibrate(spark.createDataFrame(rows, "score double, label int").repartition(5)).collect()
    assert len(got) == len(rows)
    assert all(abs(r["lead_probability"] - want[r["score"]]) < 1e-12 for r in got)


def test_calibration_of_one_label_and_of_nothing(spark):
    same = spark.createDataFrame([(0.5, 0), (0.7, 0)], "score double, label int")
    assert {r["lead_probability"] for r in calibrate(same).collect()} == {0.0}
    assert calibrate(same.limit(0)).count() == 0


def pair_share(rows):
    ones, zeros = ([s for s, label in rows if label == x] for x in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
    return wins / (len(ones) * len(zeros)) if ones and zeros else None


def test_auc_counts_all_pairs(spark):
    pick = random.Random(3)
    rows = [(pick.choice("abc"), pick.randint(0, 40) / 8, int(pick.random() < 0.2)) for _ in range(600)]
    rows += [("no pairs", 0.5, 0), ("no pairs", 0.6, 0)]
    table = spark.createDataFrame(rows, "scope string, score double, label int").repartition(7)
    got = {r["scope"]: r for r in auc(table, ["scope"], fresh_path(spark, "test-auc")).collect()}
    for scope in {r[0] for r in rows}:
        own = [(s, label) for g, s, label in rows if g == scope]
        want = pair_share(own)
        assert (got[scope]["rows"], got[scope]["ones"]) == (len(own), sum(x for _, x in own))
        assert got[scope]["auc"] == want if want is None else abs(got[scope]["auc"] - want) < 1e-12


def test_calibrated_scores_average_to_the_lead_rate(spark, small_dir):
    got = evaluation.calibrate_scores(spark, small_dir).agg(F.avg("lead_probability").alias("p"), F.count("*").alias("n")).first()
    labels = Inputs(spark, small_dir).profiles().agg(F.avg("label").alias("p"), F.count("*").alias("n")).first()
    assert got["n"] == labels["n"] and got["p"] == pytest.approx(labels["p"])


def test_reasons_add_up_to_the_score(spark):
    # Made-up model: ids 1 and 2 share slot 1 with different weights, 5 is barred, 6 has weight 0.
    weights = spark.createDataFrame(
        [(0, 1, 1, 0.5), (0, 1, 2, 0.9), (0, 3, 3, -0.7), (0, 4, 4, 0.5), (0, 5, 5, 2.0), (0, 6, 6, 0.0)],
        "model_id int, slot int, segment_id bigint, weight double",
    )
    roles = spark.createDataFrame([(5,)], "segment_id bigint")
    names = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "segment_id bigint, segment_name string")
    profiles = spark.createDataFrame(
        [("a", "7", ["1", "2", "3", "4", "5", "6", "03"], 0), ("b", "7", ["1"], 0), ("c", "7", ["5", "x"], 0), ("", "8", [], 0)],
        "user_id string, metro_id string, segments array<string>, model_id int",
    )
    got = {}
    for r in score_reasons(profiles, weights, roles, names).orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["slot"], r["segment_id"], r["segment_name"], r["weight"]))
    assert got == {
        "a": [(1, 1, 1, "one", 0.9), (2, 4, 4, None, 0.5), (3, 3, 3, "three", -0.7)],
        "b": [(1, 1, 1, "one", 0.5)],
    }
    scores = {r["user_id"]: r["score"] for r in score_routed(profiles, token_weights(weights, roles)).collect()}
    assert scores["a"] == pytest.approx(1 / (1 + 2.718281828459045 ** -0.7)) and scores["c"] == scores[""] == 0.5
