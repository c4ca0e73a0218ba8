"""Whitening against covariances computed with Python's integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martforge.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("spread", [1, 40, 2**20, 2**33])
def test_cross_products_are_exact(spread, monkeypatch):
    monkeypatch.setattr(whitening, "PACKED_ROWS", 128)
    rows = np.random.default_rng(1).integers(-spread, spread, (300, 5)) + np.array([0, 5, -(10**6), 10**9, 7])
    rows[:, 4] = 7
    wide = [[*map(int, r), 1] for r in rows]
    out = whitening.cross_products(rows)
    assert all(out[i][j] == sum(r[i] * r[j] for r in wide) for i in range(6) for j in range(i, 6))


@pytest.mark.parametrize("value", [0, 5, -1, -(2**130), 2**125 + 12345, -(2**42)])
def test_limbs_add_up(value):
    assert sum(piece << (k * whitening.LIMB_BITS) for k, piece in enumerate(whitening._limbs(value))) == value


def test_matches_exact_covariance(spark):
    random = np.random.default_rng(4)
    good = (random.normal(size=(400, 6)) @ np.diag([3, 2, 1, 0.7, 0.4, 0.2])).tolist()
    odd = [None, [], [1.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [1.0] * 5]
    vectors = [*good, *odd, *good[:50], good[0], good[0]]
    rows = whitening.whiten(table(spark, vectors), components=4).collect()
    used = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in enumerate(vectors) if v in good}
    assert len(rows) == 4 * len(used) and {r.vec_id for r in rows} == set(used)

    distinct = {tuple(x) for x in used.values()}
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    centred = np.array([[a * n - s for a, s in zip(x, sums, strict=True)] for x in distinct], dtype=np.float64) / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    for r in rows:
        away = [a * n - s for a, s in zip(used[r.vec_id], sums, strict=True)]
        value, direction = values[-r.component], directions[:, -r.component]
        assert (r.n, r.deviation) == (n, sum(a * a for a in away))
        assert abs(r.whitened) == pytest.approx(abs(np.array(away) / n @ direction / math.sqrt(value)), abs=1e-8)
        assert r.explained == pytest.approx(value / np.trace(covariance)) and r.identity_error < 1e-9
    first = {r.vec_id: r.whitened for r in rows if r.component == 1}
    assert first[0] == first[len(vectors) - 1]  # the same sign on all rows


def test_no_variance_and_no_vectors(spark):
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    flat = whitening.whiten(table(spark, [[1.0, 0.0], [2.0, 0.0], [1e30, 0.0], [2.0**50, 0.0]])).collect()
    assert {r.component for r in flat} == {1} and {r.vec_id for r in flat} == {0, 1, 3} and all(r.deviation is None for r in flat)
