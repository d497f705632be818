"""Whitening against numpy's own eigenvectors, on vectors made up for the test."""

import numpy as np
import pytest

from leadscope.llm.whitening import fit_whitening, leading_eigenvectors, whiten

SCHEMA = "vec_id bigint, embedding array<float>, whitened int, x int"


def matrices():
    pick = np.random.default_rng(2)
    for size in (1, 2, 3, 20, 90):
        a = pick.normal(size=(size, 2 * size))
        yield a @ a.T
    yield np.diag([5.0] * 8 + [2.0] * 8)
    yield np.ones((30, 30)) + np.eye(30)
    yield np.zeros((4, 4))


@pytest.mark.parametrize("matrix", list(matrices()), ids=lambda m: str(len(m)))
def test_eigenvectors(matrix):
    k = min(16, len(matrix))
    values, vectors = leading_eigenvectors(matrix, k)
    size = max(1e-300, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], atol=1e-12 * size * len(matrix))
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)


def test_whitened_vectors(spark):
    pick = np.random.default_rng(5)
    vectors = (pick.normal(size=(400, 10)) * np.linspace(0.1, 2, 10) + 3).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *vectors[:50], *[vectors[0]] * 200])]
    odd = [None, [], [1.0] * 9, [None] + [1.0] * 9, [float("nan")] + [1.0] * 9, [float("inf")] * 10, [3e38] * 10]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + [(-1, v) for v in odd]], SCHEMA)
    model = fit_whitening(table.repartition(5), components=6)
    got = {r["vec_id"]: r for r in whiten(table, model).collect()}
    assert sorted(got) == [i for i, _ in rows]

    x = np.floor(64 * np.array([v for _, v in rows])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1], directions[:, ::-1][:, :6]
    want = (x - fit.mean(axis=0)) @ directions / np.sqrt(values[:6])
    found = np.array([got[i]["whitened"] for i, _ in rows])
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert model.n == len(fit) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:6] / values.sum())
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [got[i]["deviation"] for i, _ in rows] == exact.tolist()


def test_too_little_variance(spark):
    for rows in ([], [None], [[1.0, 2.0]] * 3):
        table = spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(rows)], SCHEMA)
        model = fit_whitening(table)
        assert all(r["whitened"] == [] for r in whiten(table, model).collect())
    flat = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], 1, 2) for i in range(9)], SCHEMA)
    assert len(fit_whitening(flat).explained) == 1
