"""The whole pipeline on a small corpus of its own."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from martforge.llm import secret_scan
from tests.llm.samples import ODD_TEXTS, documents, prose


def test_stages_take_effect(spark, tmp_path):
    good = [prose(i, 70 + i % 40) for i in range(90)]
    bad = [" ".join(w + "###" for w in prose(500 + i, 90).split()) for i in range(12)]
    secret = "password = made-up-for-this-test"
    texts = [*good, *bad, good[0], good[1] + " end", good[2] + "\n" + secret, *ODD_TEXTS]
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels = [(i, int(i < 90), None) for i in range(102)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "kept"]
        kept[name] = docs.collect()
    ids = {name: [r.doc_id for r in rows] for name, rows in kept.items()}
    assert not {*range(90, 102)} & set(ids["quality rules"]) and len(set(ids["quality rules"]) & set(range(90))) >= 85
    assert sorted(ids["near copies"]) == sorted(set(ids["quality rules"]) - {102, 103, 104})
    assert ids["secrets"] == ids["near copies"]
    assert not any(secret_scan.find((r.text or "").encode()) for r in kept["secrets"])
    assert set(ids["source mixture"]) <= set(ids["secrets"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(ids["source mixture"])


def test_columns_named_like_those_of_the_mixture(spark, tmp_path):
    names = ["size", "source_size", "target", "taken"]
    docs = documents(spark, [prose(i, 20) for i in range(30)])
    docs = docs.select(*(F.concat(F.lit(name), "doc_id").alias(name) for name in names), "*")
    mixed = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)
    assert corpus_pipeline.mix_by_source(spark, docs.select("doc_id", "text", "source"), str(tmp_path)).count() == len(rows)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_path, "labels.parquet"))
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)) if docs.columns[0] == "doc_id" else docs
        assert docs.count() == 0
