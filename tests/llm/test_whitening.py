"""Whitening against NumPy's own eigenvalues and exact integer sums."""

import math

import numpy as np
import pytest

from strata.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def brute(rows, most):
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    apart = n * x - sums
    covariance = (apart.T @ apart / n**3).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    deviation = [int((a * a).sum()) for a in apart]
    return values[order], vectors[:, order], deviation, (apart / n).astype(float), np.trace(covariance)


def test_equals_numpy_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.4] + 2).astype(np.float32).tolist()
    good[7] = good[8]
    odd = [None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] + [1.0] * 5, []]
    rows = [(i, v, "x", None) for i, v in enumerate(good + odd)] + [(None, good[0], None, None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect()
    values, vectors, deviation, centred, trace = brute(good + [good[0]], 4)
    assert len(found) == 301 * 4
    expected = centred @ vectors / np.sqrt(values)
    got = {(r.vec_id, r.component): r for r in found}
    for c in range(4):
        column = np.array([got[i, c + 1].whitened for i in [*range(300), None]])
        sign = np.sign(column @ expected[:, c])
        assert np.allclose(sign * column, expected[:, c], atol=1e-9)
    for (i, c), r in got.items():
        assert r.n == 301 and r.deviation == deviation[300 if i is None else i]
        assert r.explained == pytest.approx(values[c - 1] / trace, rel=1e-9) and r.identity_error < 1e-9


def test_vectors_that_do_not_vary_and_other_widths(spark):
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1.0, 2.0], "", ""), (2, [3.0, 2.0], "", ""), (3, [1.0], "", ""), (4, [9.0], "", "")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in found) == [(i, 1, 2, 1.0) for i in (1, 2, 3, 4)]


@pytest.mark.parametrize("values", [[4, 4, 4, 1], [9, 1 + 1e-9, 1, 0], [1e-7, 1e-3, 1e3, 2e3, 2e3], [0, 0, 3]])
def test_close_and_equal_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenpairs(matrix, len(values))
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-11 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(values))


def test_counts_of_a_diagonal_matrix():
    assert whitening.count_above(np.array([3.0, 1.0, 2.0]), np.zeros(2), np.array([0.0, 1.5, 2.5, 3.5])).tolist() == [3, 2, 1, 0]
    found, _ = whitening.leading_eigenpairs(np.diag([3.0, 1.0, 2.0]), 2)
    assert found.tolist() == [3.0, 2.0]
