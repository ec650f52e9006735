"""Whitening against numpy's eigenvectors of the whole covariance matrix, on made-up vectors."""

import numpy as np
import pytest

from proculus.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "id long, vector array<double>, n string, component int"


def whitened(spark, vectors, **options):
    rows = spark.createDataFrame([(i, v, "x", 0) for i, v in vectors], SCHEMA).repartition(2)
    return sorted(whiten(rows, "id", "vector", **options).collect(), key=lambda r: (r.id is None, r.id, r.component))


@pytest.mark.parametrize("width, components", [(20, 4), (3, 32)])
def test_equals_eigenvectors_of_covariance(spark, width, components):
    random = np.random.default_rng(width)
    given = random.normal(size=(300, width)) * np.linspace(1, 2, width) + 1e6
    got = whitened(spark, list(enumerate(given.tolist())), components=components)
    kept = min(width, components)
    grid = np.floor(given * 64)
    exact = [[int(x) for x in row] for row in grid]
    sums = [sum(column) for column in zip(*exact)]
    away = grid - grid.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / 300)
    want = (away @ axes / np.sqrt(values))[:, ::-1][:, :kept]
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(want).ravel(), atol=1e-8)
    assert np.allclose([r.explained for r in got[:kept]], values[::-1][:kept] / values.sum(), rtol=1e-9)
    assert [r.deviation for r in got[::kept]] == [sum((300 * x - s) ** 2 for x, s in zip(row, sums)) for row in exact]
    assert {r.n for r in got} == {300} and got[0].identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0])]
    assert whitened(spark, []) == whitened(spark, odd[:2]) == []
    assert whitened(spark, [*odd, (7, [3.0, 4.0]), (8, [3.0, 4.0])]) == []  # no variance at all
    got = whitened(spark, [*odd, (7, [0.0, 4.0]), (7, [1.0, 4.0]), (None, [2.0, 4.0])])  # variance in one direction
    assert [(r.id, r.component, r.n, round(r.explained, 12)) for r in got] == [(7, 1, 3, 1.0), (7, 1, 3, 1.0), (None, 1, 3, 1.0)]
    assert np.allclose(sorted(r.whitened for r in got), [-(1.5**0.5), 0, 1.5**0.5])
    assert whitened(spark, [(1, [0.0]), (2, [1e12])])[0].deviation is None  # too large for a long


def test_filter_finds_close_eigenvalues():
    random = np.random.default_rng(1)
    values = np.r_[400.0, 130.0, np.linspace(70, 48, 62)]
    turn = np.linalg.qr(random.normal(size=(64, 64)))[0]
    matrix, passes = turn * values @ turn.T, []

    def times(columns):
        passes.append(columns.shape)
        return matrix @ columns

    found, axes = leading_eigenpairs(times, 64, 32)
    assert np.allclose(found, values[:32], rtol=1e-12)
    assert np.abs(np.abs(np.sum(axes * turn[:, :32], 0)) - 1).max() < 1e-12
    assert len(passes) < 80 and max(width for _, width in passes) == 48
