"""Packing of token sequences: nothing lost, nothing overlapping, little padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from martforge.llm import jobs, packing
from tests.llm.samples import ODD_TEXTS, documents, prose

SIZE = 256


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_every_token_has_its_place(spark, ranks, encode):
    texts = [*ODD_TEXTS[:-1], *(prose(i, 3 + i * 7 % 120) for i in range(300)), *["copied text"] * 50]
    rows = packing.pack(documents(spark, texts).repartition(3), ranks, SIZE).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(pieces) == set(range(len(texts)))
    total = 0
    for doc_id, parts in pieces.items():
        ids = np.array(encode(texts[doc_id]), dtype="<u4")
        total += len(ids)
        parts.sort(key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert len(parts) == -(-len(ids) // SIZE) and all(r.length == SIZE for r in parts[1:])
        at = 0
        for r in parts:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= SIZE
    assert len(sequences) <= -(-total // SIZE) + 2


def test_added_tokens_in_texts(spark, encode, tmp_path):
    # Texts made up for this test: they hold the mark that usually stands between texts.
    texts = ["<|endoftext|>", "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext", "plain"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.packed_sequences(spark, str(tmp_path)).collect():
        ids = np.array(encode(texts[r.doc_id]), dtype="<u4")
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))


def test_no_documents(spark, ranks):
    assert packing.pack(documents(spark, ["x"]).limit(0), ranks, SIZE).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_each_length(seed):
    random = np.random.default_rng(seed)
    histogram = np.zeros(SIZE + 1, dtype=np.int64)
    histogram[1:] = random.integers(0, [2, 5, 50, 500, 5][seed], SIZE)
    if seed == 4:
        histogram[[3, 100, 129]] = 10_000
    rows = packing.plan(histogram, SIZE)
    assert (np.bincount(rows[:, 0], rows[:, 2], minlength=SIZE + 1) == histogram).all()
    used = int((rows[:, 4] + -(-rows[:, 2] // rows[:, 3])).max())
    alone = sum(times for _, times in packing.best_fit(histogram.copy(), SIZE))
    assert used <= alone * 1.05 + 1


def test_patterns_fill_a_sequence():
    found = {tuple(r) for r in packing.patterns(np.array([1, 2, 3, 4, 6]), 6).tolist()}
    assert found == {(6, 0, 0), (4, 2, 0), (4, 1, 1), (3, 3, 0), (3, 2, 1), (2, 2, 2)}
