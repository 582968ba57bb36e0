"""Whitening against a direct decomposition, with exact integers."""

import math
import random

import numpy as np
import pytest

from facility_analytics.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    mixed = [[rng.gauss(0, 1 + j) for j in range(12)] for _ in range(12)]
    vectors = (np.random.default_rng(5).normal(size=(900, 12)) @ np.array(mixed) / 20).tolist()
    return [(i, v, None) for i, v in enumerate(vectors)] + [(7, vectors[7], 1), (None, vectors[8], 1)]


def test_equals_a_direct_decomposition(spark, rows):
    odd = [(1000, None, 1), (1001, [], 1), (1002, [None] * 12, 1), (1003, [math.nan] * 12, 1), (1004, [math.inf] + [0.0] * 11, 1), (1005, [1.0], 1)]
    result = whitening.whiten(frame(spark, rows + odd))
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert result.n == n and result.identity_error < 1e-9
    assert np.allclose(result.explained, values[:3:-1] / values.sum(), rtol=1e-9)
    want = centred @ axes[:, :3:-1] / np.sqrt(values[:3:-1])
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    got = result.rows.collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _, _ in rows)
    at = {str(i): k for k, (i, _, _) in enumerate(rows)}
    signs = np.sign([got[0].whitened[c] * want[at[str(got[0].vec_id)], c] for c in range(8)])
    for r in got:
        assert r.deviation == deviations[at[str(r.vec_id)]]
        assert np.allclose(r.whitened, want[at[str(r.vec_id)]] * signs, atol=1e-8)


def test_rows_per_component(spark, rows):
    got = whitening.per_component(whitening.whiten(frame(spark, rows), components=3))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.groupBy("component").count().orderBy("component").collect() == [(c, len(rows)) for c in (1, 2, 3)]


def test_tables_without_variance_have_no_rows(spark):
    for made in ([], [(1, [1.0, 2.0], 0)], [(i, [1.0, 2.0], 0) for i in range(5)], [(1, None, 0)]):
        assert whitening.per_component(whitening.whiten(frame(spark, made))).collect() == []
    # Points on a line vary along one component only.
    line = whitening.whiten(frame(spark, [(i, [float(i), 2.0 * i], 0) for i in range(9)]))
    assert len(line.explained) == 1 and line.explained[0] == pytest.approx(1)
    # One long can't hold this deviation.
    far = whitening.whiten(frame(spark, [(0, [0.0], 0), (1, [1e9], 0)]))
    assert [r.deviation for r in far.rows.collect()] == [None, None] and far.identity_error < 1e-9
