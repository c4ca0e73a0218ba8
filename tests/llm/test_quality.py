"""Rule statistics, the isolation forest and the learned quality score."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from martforge.llm import isolation, pu_classifier
from tests.llm.samples import ODD_TEXTS, WORD, documents, prose

LABELS = "doc_id long, quality int, toxic int"


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and repeated words, one text at a time."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(covered)


def junk(seed: int) -> str:
    """Text made up to be bad: symbols after each word, or one word over and over."""
    pick = random.Random(seed)
    if seed % 2:
        return " ".join(w + pick.choice(["###", "$$$", "%%%"]) for w in prose(seed, 120).split())
    return " ".join(w.upper() + "!!" for w in prose(seed, 120).split())


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [junk(i) if i % 6 == 0 else prose(i, 60 + i % 200) for i in range(600)]
    docs = documents(spark, texts).coalesce(3)
    labels = spark.createDataFrame([(i, int(i % 6 != 0), None) for i in range(0, 600)], LABELS)
    return docs, labels


def test_counts_match_plain_code(spark):
    texts = [*ODD_TEXTS, *(prose(i, 40) + "\n" + prose(i, 30) for i in range(20)), *ODD_TEXTS]
    rows = isolation.verdicts(documents(spark, texts), None).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_counts(texts[row.doc_id])
        assert tuple(row[name] for name in isolation.BASE_COUNTS) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row.kept == (not row.base_failed)


def test_forest_parts_good_from_bad(corpus):
    docs, labels = corpus
    forest = isolation.fit(docs, labels.where("doc_id % 2 = 0"))
    rows = [r for r in isolation.verdicts(docs, forest).collect() if r.doc_id % 2 or r.doc_id % 6 == 0]
    good = [r.kept for r in rows if r.doc_id % 6]
    bad = [r.kept for r in rows if r.doc_id % 6 == 0]
    assert np.mean(good) > 0.95 and np.mean(bad) < 0.05


def test_keep_good_returns_whole_rows(corpus):
    docs, labels = corpus
    forest = isolation.fit(docs, labels)
    kept = isolation.keep_good(docs, forest)
    assert kept.schema == docs.schema
    chosen = {r.doc_id for r in isolation.verdicts(docs, forest).collect() if r.kept}
    assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in docs.collect() if r.doc_id in chosen}


def test_empty_tables_and_missing_labels(spark, corpus):
    docs, labels = corpus
    assert isolation.fit(docs, labels.limit(0)) is None
    assert isolation.verdicts(docs.limit(0), None).count() == 0
    assert pu_classifier.fit(docs, labels.limit(0)) is None
    assert {r.score for r in pu_classifier.score(docs.limit(5), None).collect()} == {0.5}


def test_scores_of_held_out_documents(spark, corpus):
    docs, labels = corpus
    network = pu_classifier.fit(docs, labels.where("doc_id % 5 <> 0"))
    rows = pu_classifier.score(docs.where("doc_id % 5 = 0"), network).collect()
    right = [r.predicted == int(r.doc_id % 6 != 0) for r in rows]
    assert len(rows) == 120 and np.mean(right) > 0.95
    odd = pu_classifier.score(documents(spark, ODD_TEXTS), network).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
