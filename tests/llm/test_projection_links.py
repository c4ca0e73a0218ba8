"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from martforge.llm import projection_links

SCHEMA = "vec_id long, embedding array<double>, component_id string"


def table(spark, vectors):
    plain = [v if v is None else [c if c is None else float(c) for c in v] for v in vectors]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(plain)], SCHEMA).repartition(3)


def plain_links(vectors: list, least: float) -> dict[int, tuple[int, int]]:
    good = {i: np.array(v, dtype=float) for i, v in enumerate(vectors) if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    length = max({len(v) for v in good.values()}, key=lambda n: sum(len(v) == n for v in good.values())) if good else 0
    ids = [i for i, v in good.items() if len(v) == length]
    matrix = np.array([good[i] / np.abs(good[i]).max() for i in ids]).reshape(len(ids), -1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= least
    name = np.arange(len(ids))
    while len(ids):
        after = np.array([name[row].min() for row in near])
        if (after == name).all():
            break
        name = after
    found = {i: (int(near[k].sum()) - 1, ids[name[k]]) for k, i in enumerate(ids)}
    return {i: found.get(i, (0, i)) for i in range(len(vectors))}


def links(frame, **options) -> dict[int, tuple[int, int]]:
    rows = projection_links.link(frame, **options).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows) and len({r.vec_id for r in rows}) == len(rows)
    return {r.vec_id: (r.n_links, r.component_id) for r in rows}


def test_groups_of_copies_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 24))
    near = [base[i % 5] + random.normal(size=24) * 0.1 for i in range(60)]
    many = [base[7] * s + random.normal(size=24) * 0.03 for s in np.linspace(0.1, 3, 250)]
    odd = [None, [], [0.0] * 24, [1.0], [math.nan] * 24, [math.inf] * 24, [None] + [1.0] * 23]
    vectors = [v if v is None else list(v) for v in [*odd, *base, *near, *many, *base[:20], base[0] * 1e200, base[0] * 1e-200, base[0]]]
    assert links(table(spark, vectors)) == plain_links(vectors, 0.9)


def test_recall_at_the_limit(spark):
    """Pairs barely above the limit, where they are hardest to find, and as many barely below it."""
    random = np.random.default_rng(6)
    vectors, good = [], 0
    for i in range(500):
        one, other = random.normal(size=(2, 64))
        one /= np.linalg.norm(one)
        other -= one * (one @ other)
        other /= np.linalg.norm(other)
        cosine = 0.901 if i % 2 else 0.899
        vectors += [list(one), list(cosine * one + math.sqrt(1 - cosine**2) * other)]
    found = links(table(spark, vectors))
    for i in range(0, 1000, 2):
        if i // 2 % 2:
            good += found[i] == (1, i) and found[i + 1] == (1, i)
        else:
            assert found[i] == (0, i) and found[i + 1] == (0, i + 1)
    assert good >= 0.95 * 250


def test_no_vectors(spark):
    assert links(table(spark, [])) == {}
    assert links(table(spark, [None, [0.0]])) == {0: (0, 0), 1: (0, 1)}
    assert links(table(spark, [[1.0], [2.0], [-1.0]])) == {0: (1, 0), 1: (1, 0), 2: (0, 2)}
