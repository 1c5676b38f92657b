"""Whitened embeddings against numpy on all rows at once."""

import math

import numpy as np

from recspark.llm.whitening import covariance, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v if v is None else [None if c is None else float(c) for c in v], "extra") for k, v in enumerate(vectors)], SCHEMA)


def test_whitened_values_are_those_of_the_whole_matrix(spark):
    made = np.random.default_rng(1)
    vectors = (made.normal(size=(400, 5)) @ made.normal(size=(5, 12)) + made.normal(size=(400, 12)) / 4 + 3).astype(np.float32)
    odd = [None, [], [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11]
    rows = whiten(table(spark, vectors.tolist() + odd)).collect()
    steps = np.floor(vectors.astype(np.float64) * 1024).astype(int) + 100_000
    cov = np.cov(steps.T, bias=True)
    values, components = np.linalg.eigh(cov)
    assert len(rows) == 400 * 8 and {r.n for r in rows} == {400} and {r.vec_id for r in rows} == set(range(400))
    for row in rows:
        deviation = sum((400 * int(x) - int(total)) ** 2 for x, total in zip(steps[row.vec_id], steps.sum(axis=0)))
        place = (steps[row.vec_id] - steps.mean(axis=0)) @ components[:, -row.component] / math.sqrt(values[-row.component])
        assert row.deviation == deviation
        assert math.isclose(abs(row.whitened), abs(place), rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row.explained, values[-row.component] / np.trace(cov), rel_tol=1e-9)
        assert row.identity_error < 1e-9


def test_sums_stay_exact_far_from_zero(spark):
    """Values so large that doubles would lose what tells them apart."""
    steps = [[10**12 + k % 3, 10**12 + k % 2] for k in range(12)]
    wide = spark.createDataFrame([(k, [x / 1024 for x in row]) for k, row in enumerate(steps)], "vec_id long, embedding array<double>")
    rows = whiten(wide).collect()
    assert {r.identity_error < 1e-9 for r in rows} == {True}
    assert {r.component: round(r.explained, 9) for r in rows} == {1: round(8 / 11, 9), 2: round(3 / 11, 9)}


def test_components_without_variance_are_null(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(rows) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in rows)
    rows = whiten(table(spark, [[0.0, 0.0], [1.0, 1.0]])).collect()
    assert [r.whitened is None for r in sorted(rows, key=lambda r: r.component)] == [False, False, True, True]
    assert whiten(table(spark, [None])).count() == 0


def test_covariance_from_sums_of_squares():
    made = np.random.default_rng(2).integers(-50, 50, (30, 4))
    squares = {(i, j): int(((made[:, i] + made[:, j] * (i != j)) ** 2).sum()) for i in range(4) for j in range(i, 4)}
    assert np.allclose(covariance(30, made.sum(axis=0).tolist(), squares), np.cov(made.T, bias=True), rtol=1e-12)
