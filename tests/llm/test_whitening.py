"""Whitening against an eigendecomposition in numpy."""

import numpy as np

from channelscope.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "name long, vector array<double>")


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * [1, 1, 1, 1, 1, 1e-4] + 1e6
    odd = [None, [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    frame = _frame(spark, [*rows.tolist(), *odd]).repartition(7)
    found = whitening.fit_whitening(frame)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    assert found.count == len(rows)
    assert np.allclose(found.variances, values[::-1], rtol=1e-6)
    assert np.allclose(np.abs(found.components.T @ vectors[:, ::-1]), np.eye(6), atol=1e-7)
    assert whitening.identity_error(frame, found) < 1e-9
    whitened = {r.name: r.whitened for r in whitening.whiten(frame, whitening.leading(found, 2)).collect()}
    assert [whitened[len(rows) + i] for i in range(len(odd))] == [None] * len(odd)
    given = np.array([whitened[i] for i in range(len(rows))])
    assert np.allclose(given, centred @ found.components[:, :2] / np.sqrt(found.variances[:2]), atol=1e-6)


def test_directions_without_variance_have_no_component(spark):
    rows = np.random.default_rng(2).normal(size=(50, 3))
    rows = np.hstack([rows, rows[:, :1], np.ones((50, 1))])
    found = whitening.fit_whitening(_frame(spark, rows.tolist()))
    assert len(found.variances) == 3 and whitening.identity_error(_frame(spark, rows.tolist()), found) < 1e-9


def test_few_or_no_vectors(spark):
    for rows in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        frame = _frame(spark, rows)
        found = whitening.fit_whitening(frame)
        assert not len(found.variances) and whitening.identity_error(frame, found) == 0
        assert [r.whitened for r in whitening.whiten(frame, found).collect()] == [None if r is None else [] for r in rows]
