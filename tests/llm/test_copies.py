"""Near copies by shingles and repeated passages, against plain searches over all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martforge.llm import repeated_text, set_join
from martforge.llm.textblocks import TextBlock, blocks, prefix_hashes
from tests.llm.samples import ODD_TEXTS, VOCABULARY, WORD, documents, prose


def edited(text: str, changes: int, seed: int) -> str:
    pick = random.Random(seed)
    words = text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = pick.choice(VOCABULARY) + str(pick.randrange(99))
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain_groups(texts: list[str | None]) -> dict[int, int]:
    sets, name = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i: int) -> int:
        while name[i] != i:
            i = name[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                name[y] = x
    return {i: top(i) for i in range(len(texts))}


def test_components_match_all_pairs(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for i in range(40):
        base = prose(i, 8 + i * 9)
        texts += [base, base.upper(), *(edited(base, 1 + k * i // 8, k) for k in range(5)), base + " more words at its end"]
    passage = prose(999, 60)
    texts += [prose(2000 + i, 25) + " " + passage for i in range(40)]
    rows = set_join.link(documents(spark, texts).repartition(3)).collect()
    expected = plain_groups(texts)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)


def test_large_group_of_edited_copies(spark):
    base, passage = prose(7, 70), prose(8, 30)
    texts = [edited(base, 1 + i % 3, i) for i in range(250)] + [passage + " " + prose(5000 + i, 12) for i in range(100)]
    rows = set_join.link(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(texts)


def test_one_of_each_keeps_any_id_and_column(spark):
    texts = [prose(1, 40), prose(1, 40), None, prose(2, 40)]
    docs = documents(spark, texts).selectExpr("concat('d', doc_id) AS doc_id", "text", "1 AS _id", "2 AS component_id", "3 AS `set`")
    kept = set_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == ["d0", "d2", "d3"]


def test_sets_with_many_empty_segments_are_cut_anew():
    pick = np.random.default_rng(5)
    place = pick.integers(0, 12, 100, dtype=np.uint64) << np.uint64(59)  # few of the segments are filled
    larger = np.unique(place | pick.integers(0, 2**50, 100, dtype=np.uint64))
    smaller = np.delete(larger, slice(0, None, 6))
    assert len(set_join.signatures(larger)) > 30
    assert len(np.intersect1d(set_join.signatures(larger), set_join.signatures(smaller)))


def test_shingles_of_many_texts_take_little_memory():
    texts = pa.array([prose(i, 400) for i in range(50)] * 40)
    assert texts.nbytes > 4_000_000
    list(set_join.shingle_sets(texts[:1]))
    tracemalloc.start()
    for _ in set_join.shingle_sets(texts):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 32_000_000


def test_sketches_never_rule_out_a_link():
    pick = np.random.default_rng(6)
    for size in (1, 5, 9, 40, 200, 3000):
        larger = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
        smaller = larger[: -(-size * 4 // 5)]
        assert set_join._likeness(set_join.sketch(larger)[None], set_join.sketch(smaller)[None])[0] >= 0.8


def test_fine_sketches_rule_out_large_sets_that_differ_and_no_link():
    pick = np.random.default_rng(8)
    for size in (1, 9, 40, 700, 1023, 1200, 3000, 20_000):
        larger = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
        smaller, half = larger[: -(-size * 4 // 5)], larger[: size // 2]
        assert set_join.may_link(set_join.fine_sketch(larger), set_join.fine_sketch(smaller))
        other = np.union1d(half, pick.integers(0, 2**64, size - len(half), dtype=np.uint64))
        assert size < 40 or not set_join.may_link(set_join.fine_sketch(larger), set_join.fine_sketch(other))


def test_shuffle_files_of_finished_steps_are_removed(spark, monkeypatch):
    name, seen = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", []
    before, compare = spark.conf.get(name), set_join._compare
    monkeypatch.setattr(set_join, "_compare", lambda *a: seen.append(spark.conf.get(name)) or compare(*a))
    set_join.link(documents(spark, [prose(1, 40), prose(1, 40) + " end"]))
    assert set(seen) == {"true"} and spark.conf.get(name) == before


def test_names_of_few_sets_are_looked_up_without_a_shuffle(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (40, 50), (60, 50)], "leader long, `set` long")
    rounds, renamed = [], set_join._renamed
    monkeypatch.setattr(set_join, "_renamed", lambda *a: rounds.append(renamed(*a)) or rounds[-1])
    for limit in (250_000, 0):
        monkeypatch.setattr(set_join, "SENT_NAMES", limit)
        found = {r.set: r.component for r in set_join.components(links).collect()}
        assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 40, 50, 60), 30)}
    plan = rounds[0]._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("hashpartitioning") == 1


def test_no_links(spark):
    assert set_join.link(documents(spark, ["x"]).limit(0)).count() == 0
    assert {r.component_id for r in set_join.link(documents(spark, ["a b", None, "", "c"])).collect()} == {0, 1, 2, 3}


@pytest.mark.parametrize("size", [70_000, 100_000, 140_000, 300_000])
def test_long_documents_of_unequal_size_share_a_signature(size):
    pick = np.random.default_rng(size)
    for percent in (80, 82, 85, 90, 97) * 4:
        larger = np.unique(pick.integers(0, 2**64, size, dtype=np.uint64))
        smaller = np.sort(pick.permutation(larger)[: -(-size * percent // 100)])
        assert len(np.intersect1d(set_join.signatures(larger), set_join.signatures(smaller)))


def plain_removal(texts: list[str | None], length: int) -> list[tuple]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return out


def test_removal_matches_plain_search(spark):
    long, short = prose(5, 80), prose(6, 17)
    texts = [None, "", "é" * 300, "ab" * 400, *(prose(i, 60) for i in range(30))]
    for i in range(12):
        texts.append(prose(100 + i, 30) + " " + (long[i * 7 :] if i % 2 else long[: 500 - i * 25]) + prose(200 + i, 20))
        texts.append(prose(300 + i, 10) + short + prose(400 + i, 10 + i) + long[:199])
    texts += [texts[6], texts[7] + "x", long[100:300], long[101:300]]
    docs = documents(spark, texts).repartition(2)
    for batches in (1, 5):
        rows = repeated_text.remove_repeats(docs, 200, batches).collect()
        expected = plain_removal(texts, 200)
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], texts[r.doc_id]


def test_surroundings_of_a_key_do_not_meet_in_one_task(spark):
    shared = prose(7, 60)
    docs = documents(spark, [prose(i, 30) + shared + prose(50 + i, 30) for i in range(20)])
    around = repeated_text._surroundings(docs.withColumnRenamed("doc_id", "owner"), None, 200).checkpoint()
    reach = repeated_text._stretches(around, 200)
    dealt = re.findall(r"hashpartitioning\(([^)]*), \d+\)", reach._jdf.queryExecution().executedPlan().toString())
    assert dealt and not [by for by in dealt if re.fullmatch(r"key#\d+L?", by)]
    assert reach.count()


def test_texts_searched_together_keep_the_suffixes_of_each():
    texts = ["", prose(1, 60), prose(2, 20), None, prose(3, 90), "x", "ab" * 150, prose(1, 60)]

    def found(block: TextBlock) -> list[int]:
        return repeated_text.suffixes(block, prefix_hashes(block.data), 200)[1].tolist()

    together, = blocks(pa.array(texts))
    alone = [found(block) for text in texts for block in blocks(pa.array([text], pa.string()))]
    assert found(together) == sum(alone, []) and len(alone[1]) > 1


def test_repeated_rows_are_copies(spark):
    docs = documents(spark, [prose(1, 60)])
    assert [r.kept for r in repeated_text.remove_repeats(docs.union(docs)).collect()] == [b"", b""]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_removal_with_many_different_surroundings_of_a_key(spark, monkeypatch):
    shared = prose(7, 60)
    texts = [prose(i, 30) + shared[i * 3 :] + prose(50 + i, 30) for i in range(12)] + [prose(90, 60), prose(90, 50) + "x"]
    for limit in (3, 200):
        monkeypatch.setattr(repeated_text, "MAX_COMPARED", limit)
        rows = repeated_text.remove_repeats(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == dict(enumerate(plain_removal(texts, 200)))


def test_few_surroundings_of_a_key_are_compared_without_listing_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_passages", lambda rows, length: pytest.fail("listed passages"))
    texts = [prose(1, 40) + prose(2, 60), prose(3, 40) + prose(2, 60)]
    rows = repeated_text.remove_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: n[1] for i, n in enumerate(plain_removal(texts, 200))}
    assert all(r.n_removed >= len(prose(2, 60)) for r in rows)
