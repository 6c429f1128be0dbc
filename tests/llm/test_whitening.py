"""Whitening against numpy and plain integers."""

from __future__ import annotations

import numpy as np

from fundlake.llm import exact_eigen
from fundlake.llm.whitening import scatter, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, x string"


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    raw = (rng.normal(size=(500, 20)) @ rng.normal(size=(20, 20)) * 0.3).astype(np.float32)
    raw[100:260] = raw[7]  # a third are copies, which count once in the covariance
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(raw)]
    odd = [(900, None, 0, ""), (901, [float("nan")] * 20, 0, ""), (902, [None] + [0.0] * 19, 0, ""), (903, [float("-inf")] * 20, 0, ""), (904, [1.0, 2.0], 0, ""), (905, [], 0, "")]
    out = whiten(spark.createDataFrame(rows + odd + rows[:1], SCHEMA).repartition(5), 16).collect()
    x = np.floor(64 * raw.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    cov = np.cov(fit.T, bias=True)
    values = np.linalg.eigvalsh(cov)[::-1]
    assert len(out) == 501 * 16 and {r.n for r in out} == {n}
    at = np.zeros((500, 16))
    for r in out:
        at[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total))
        assert abs(r.explained - values[r.component - 1] / np.trace(cov)) < 1e-12 and r.identity_error < 1e-9
    centred = x - fit.mean(0)
    for k in range(16):  # undone, the projection is an eigenvector
        axis = np.linalg.lstsq(centred, at[:, k] * np.sqrt(values[k]), rcond=None)[0]
        assert abs(np.linalg.norm(axis) - 1) < 1e-9 and np.abs(cov @ axis - values[k] * axis).max() < 1e-7 * values[0]


def test_no_spread(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 0, ""), (2, [], 0, "")], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(i, [0.5, 1.0], 0, "") for i in range(9)], SCHEMA)).count() == 0
    flat = whiten(spark.createDataFrame([(i, [0.5, float(i), 1e30], 0, "") for i in range(9)], SCHEMA)).collect()
    assert [(r.vec_id, r.component) for r in flat] == [(i, 1) for i in range(9)] and all(abs(r.explained - 1) < 1e-12 for r in flat)


def test_scatter_of_large_numbers():
    x = np.random.default_rng(1).integers(-(1 << 30), 1 << 30, (300, 4))
    assert (scatter(x) == x.astype(object).T @ x.astype(object)).all()


def test_equal_and_close_eigenvalues():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)
    for diagonal in ([5, 5, 5, 0], [10**15 + 1, 10**15, 7, 7], [3, 0, 0, 0]):
        matrix = turn.T @ np.diag(np.array(diagonal, object)) @ turn  # eigenvalues are four times these
        poly = exact_eigen.combine({p: exact_eigen.polynomial_modulo(matrix, p) for p in exact_eigen.primes(exact_eigen.primes_needed(matrix))})
        roots = exact_eigen.largest_roots(poly, int(np.trace(matrix)), 4)
        assert [float(r) for r in roots for _ in range(r.times)] == [4.0 * d for d in diagonal if d]
        axes = np.concatenate([exact_eigen.null_space(matrix, r) for r in roots], 1)
        assert np.abs(axes.T @ axes - np.eye(axes.shape[1])).max() < 1e-15
        if diagonal[0] > 10**15:
            assert np.allclose(np.abs(axes[:, :2]), 0.5, atol=1e-15)
