"""Singular vectors against NumPy's, and whitened vectors against a covariance computed whole."""

import numpy as np
import pytest

from chanlake.llm import bidiagonal, whitening


def matrices():
    rng = np.random.default_rng(5)
    turn = lambda n: np.linalg.qr(rng.normal(size=(n, n)))[0]
    yield from (rng.normal(size=(n, n)) for n in (1, 2, 3, 17, 60))
    yield rng.normal(size=(30, 30)) * np.logspace(0, -7, 30)
    yield turn(20) @ np.diag([5.0] * 4 + [3.0] * 6 + [0.0] * 10) @ turn(20)  # equal values
    yield np.eye(9)
    yield np.zeros((4, 4))
    yield np.outer(rng.normal(size=9), rng.normal(size=9))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_singular_vectors(matrix):
    n = len(matrix)
    squares, vectors = bidiagonal.right_singular_vectors(matrix, n)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(want[0], 1e-300)
    assert np.abs(squares - want).max() <= 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() <= 1e-12 * scale


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 100
    data[:, 4] = 7  # no variance
    data[490:] = data[0]  # repeated vectors
    rows = [(i % 400, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None], "x"), (903, [float("nan")] * 12, "x"), (904, [float("-inf")] * 12, "x"), (905, [1.0] * 3, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(70)
    vectors = whitening.valid_vectors(table)
    how = whitening.fit_whitening(vectors, components=32)
    white = whitening.whiten(vectors, how)
    got = sorted((r.vec_id, r.deviation, r.whitened) for r in white.collect())
    x = np.floor(64 * data).astype(np.int64)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[:0:-1], directions[:, :0:-1]  # one direction has no variance
    want = centred @ directions / np.sqrt(values)
    want = sorted((i % 400, int(d), w.tolist()) for i, (d, w) in enumerate(zip(((len(x) * x - x.sum(0)) ** 2).sum(1), want)))
    assert [g[:2] for g in got] == [w[:2] for w in want] and how.n == 500
    # A component may point either way, the same for all rows.
    a, b = (np.array([r[2] for r in rows]) for rows in (got, want))
    assert np.abs(a * np.sign((a * b).sum(0)) - b).max() < 1e-8
    assert np.allclose(how.explained, values / values.sum(), rtol=1e-10)
    assert whitening.identity_error(white, 11) < 1e-9


def test_few_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(whitening.valid_vectors(none)) is None
    one = whitening.valid_vectors(spark.createDataFrame([(1, [0.5, 2.0])], "vec_id long, embedding array<float>"))
    white = whitening.whiten(one, how := whitening.fit_whitening(one))
    assert [tuple(r) for r in white.collect()] == [(1, [], 0)] and whitening.identity_error(white, len(how.variances)) == 0
