import math

import numpy as np
from pyspark.sql import functions as F

from leadscope.operators import profiles as profiles_of_log
from leadscope.plans import training
from leadscope.plans.inputs import Inputs


def _numpy_fit(rows, vector_size, iterations=100, reg=0.005, tol=0.001):
    """Brute-force proximal gradient descent on collected rows (small data only)."""
    w = np.zeros(vector_size)
    total = sum(r["copies"] for r in rows)
    for t in range(1, iterations + 1):
        g = np.zeros(vector_size)
        for r in rows:
            idx = list(r["feature_idx"])
            p = 1.0 / (1.0 + math.exp(-w[idx].sum())) if idx else 0.5
            g[idx] += r["copies"] * (p - r["label"])
        g /= total
        step = 1.0 / math.sqrt(t)
        v = w - step * g
        new = np.sign(v) * np.maximum(0.0, np.abs(v) - reg * step)
        if t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1.0):
            return new
        w = new
    return w


def _objective(rows, w, reg=0.005):
    total = sum(r["copies"] for r in rows)
    f = 0.0
    for r in rows:
        z = w[list(r["feature_idx"])].sum()
        f += r["copies"] * (math.log1p(math.exp(-abs(z))) + max(z, 0.0) - r["label"] * z)
    return f / total + reg * np.abs(w).sum()


def _train_rows(spark, folder):
    inp = Inputs(spark, folder)
    data = training.TrainingData(inp)
    return inp, data.model_rows(global_model=True, metros=False)


def test_metro_models_train_on_own_rows_only(spark, small_dir):
    models = training.fit_metro_models(spark, small_dir)
    inp = Inputs(spark, small_dir)
    resolved = {r["metro_id"] for r in inp.resolved().collect()}
    assert {r["model_id"] for r in models.select("model_id").distinct().collect()} <= resolved
    assert models.where(F.col("model_id") == 0).count() == 0


def test_scoring_uses_the_models_just_trained(spark, small_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "run")
    gathered = []
    tokens = profiles_of_log.visitor_tokens
    monkeypatch.setattr(profiles_of_log, "visitor_tokens", lambda rows: gathered.append(1) or tokens(rows))
    scores = training.train_and_score_visitors(spark, small_dir, out).toPandas()
    assert len(gathered) == 1
    weights = {}
    for r in spark.read.parquet(f"{out}/models").collect():
        weights.setdefault(r["model_id"], {})[str(r["segment_id"])] = (r["slot"], r["weight"])
    inp = Inputs(spark, small_dir)
    barred = {str(r["segment_id"]) for r in inp.roles.collect()}
    profiles = {(r["user_id"], r["metro_id"]): r["segments"] for r in inp.profiles().collect()}
    assert len(scores) == len(profiles) and scores["score"].nunique() > 1
    for r in scores.itertuples():
        model = weights[r.model_id]
        hit = dict(model[t] for t in profiles[r.user_id, r.metro_id] if t in model and t not in barred)
        assert abs(r.score - 1 / (1 + math.exp(-sum(hit.values())))) < 1e-9
