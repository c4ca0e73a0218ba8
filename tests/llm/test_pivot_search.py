"""Nearest vectors against a search over all of them."""

from __future__ import annotations

import numpy as np
import pytest

from martforge.llm import pivot_search

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain_search(vectors: dict[int, np.ndarray], query: int, nearest: int) -> list[tuple[int, float]]:
    scores = [(-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:nearest]]


@pytest.mark.parametrize("lengths", [False, True])
def test_recall_and_scores(spark, lengths, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK_ROWS", 1500)
    monkeypatch.setattr(pivot_search, "CHUNK_ROWS", 50)
    random = np.random.default_rng(3)
    rows = random.normal(size=(4000, 32)) * (random.uniform(0.5, 1, (4000, 1)) if lengths else 1)
    rows = rows.astype(np.float32)
    frame = table(spark, rows.tolist())
    out = pivot_search.search(frame, frame.where("vec_id % 40 = 0"), 20).collect()
    exact = {i: v.astype(np.float64) for i, v in enumerate(rows)}
    hits = 0
    for query in range(0, 4000, 40):
        found = sorted((r for r in out if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert all(abs(r.score - exact[query] @ exact[r.vec_id]) < 1e-9 for r in found)
        hits += len({r.vec_id for r in found} & {i for i, _ in plain_search(exact, query, 20)})
    assert hits / 2000 >= 0.9


def test_recall_in_one_block(spark):
    rows = np.random.default_rng(8).normal(size=(3400, 64)).astype(np.float32)
    frame = table(spark, rows.tolist())
    out = pivot_search.search(frame, frame.where("vec_id % 40 = 0"), 20).collect()
    exact = {i: v.astype(np.float64) for i, v in enumerate(rows)}
    near = {(query, i) for query in range(0, 3400, 40) for i, _ in plain_search(exact, query, 20)}
    assert len(near & {(r.query_id, r.vec_id) for r in out}) >= 0.9 * len(near)


def test_copies_and_unusable_vectors(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    vectors = [[1.0, 0.5]] * 300 + odd + [[0.5, 1.0], [-1.0, 0.0]]
    frame = table(spark, vectors)
    out = pivot_search.search(frame, frame, 5).collect()
    assert {r.query_id for r in out} == {*range(300), 307, 308}
    for query in (0, 3, 299):
        assert [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == query] == [i for i in range(6) if i != query][:5]


def test_few_or_no_vectors(spark):
    assert pivot_search.search(table(spark, [None]), table(spark, [None])).count() == 0
    two = table(spark, [[1.0, 0.0], [0.5, 0.5]])
    assert [(r.query_id, r.vec_id, r.score) for r in pivot_search.search(two, two).orderBy("query_id").collect()] == [(0, 1, 0.5), (1, 0, 0.5)]
