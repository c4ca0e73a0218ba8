"""Shards with equal mixtures, and mixtures of sources by weight."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martforge.llm import interleave, mixing
from tests.llm.samples import ODD_TEXTS, WORD, documents, prose


def test_shards_are_equal_and_mixed(spark):
    rows = spark.range(1003).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 == 0, "small").alias("source"), F.lit(9).alias("shard")
    )
    out = interleave.interleave(rows, 8).collect()
    sizes = Counter(r.shard for r in out)
    assert sorted(r.doc_id for r in out) == list(range(1003))
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(size))
    whole = Counter(r.source for r in out)
    for (_, source), n in Counter((r.shard, r.source) for r in out).items():
        assert abs(n - whole[source] / 8) <= 2
    assert sorted(map(tuple, out)) == sorted(map(tuple, interleave.interleave(rows.repartition(5), 8).collect()))


def test_many_small_sources_are_spread(spark):
    """Half of the rows have a source of their own."""
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "big").otherwise(F.col("id").cast("string")).alias("source"))
    small = Counter(r.shard for r in interleave.interleave(rows, 8).collect() if r.source != "big")
    assert set(small) == set(range(8)) and all(abs(n - 250) < 60 for n in small.values())


def test_few_equal_or_no_rows(spark):
    row = spark.createDataFrame([(None, None)], "doc_id long, source string")
    assert [(r.shard, r.slot) for r in interleave.interleave(row, 8).collect()] == [(0, 0)]
    assert interleave.interleave(row.limit(0), 8).count() == 0
    copies = interleave.interleave(row.crossJoin(spark.range(20).select()), 8).collect()
    assert len({(r.shard, r.slot) for r in copies}) == 20


def plain_targets(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Share out the budget round by round until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, budget = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        left = budget - sum(full.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s: 2.0 * sizes[s] for s in free if shares[s] > 2 * sizes[s]}
        if not above:
            return {**full, **shares}
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_mixture_meets_targets(spark, seed):
    texts = [*ODD_TEXTS[:-2], *(prose(i + seed, 5 + i * (seed + 1) % 90) for i in range(150))]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") % 11 > 5, "hot").otherwise(F.col("source")))
    rows = docs.select("doc_id", "source", "kept", mixing.word_count("text").alias("size"))
    out = mixing.mix_sources(rows).collect()
    assert len(out) == len(texts)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert targets == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(rows.repartition(7)).collect()))


def test_texts_are_written_out_in_passes(spark):
    docs = documents(spark, [*(prose(i, 30) for i in range(40)), "  a b  c ", None, ""])
    sized = docs.withColumn("size", mixing.word_count("text"))
    mixed = mixing.mix_sources(sized)
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    out = mixing.write_out(mixed)
    assert out.columns == docs.columns
    words = Counter()
    for r in out.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == Counter({k: v for k, v in taken.items() if v})


def test_empty_mixture(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    only = spark.createDataFrame([(1, None, 0)], "doc_id long, source string, size long")
    assert [r.taken for r in mixing.mix_sources(only).collect()] == [0]
