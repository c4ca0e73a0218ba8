"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from martforge.llm import phrase_mining
from tests.llm.samples import DOCUMENTS, ODD_TEXTS, document_rows, prose


def plain_collocations(rows: list[tuple], least: int, longest: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                found = (" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
                counts.setdefault(lang or "und", Counter()).update(found)
    out = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= least and " " in p}
        scored = []
        for phrase, a in often.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in often.items() if len(longer) > len(phrase)):
                continue
            words = phrase.split(" ")
            cuts = []
            for k in range(1, len(words)):
                left, right = count[" ".join(words[:k])], count[" ".join(words[k:])]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize(("least", "longest", "top"), [(5, 5, 2000), (2, 3, 40), (30, 5, 7)])
def test_matches_plain_count(spark, least, longest, top):
    pick = random.Random(5)
    fixed = ["New York City", "as well as", "é ﬁ ß", "la la la la"]
    texts = [*ODD_TEXTS, "Same text, same text; und\x0bsame text\x0csame\ttext"]
    for i in range(60):
        words = prose(i, 60).split(" ")
        for _ in range(6):
            words.insert(pick.randrange(len(words)), pick.choice(fixed))
        texts.append(" ".join(words))
    rows = document_rows(texts)
    out = phrase_mining.collocations(spark.createDataFrame(rows, DOCUMENTS).repartition(3), least, longest, top)
    found = [tuple(r) for r in out.collect()]
    expected = plain_collocations(rows, least, longest, top)
    assert len(found) == len(expected) and set(found) == expected


def test_no_documents(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0
