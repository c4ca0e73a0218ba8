"""Corpus jobs over stored tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from martforge.llm import (
    interleave, isolation, mixing, packing, phrase_mining, pivot_search, projection_links, pu_classifier,
    repeated_text, secret_scan, set_join, url_cascade, whitening,
)
from martforge.session import checkpoint_root

#: Hosts and paths that the address job allows or blocks.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table by name."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind them."""
    docs = table(spark, folder, "documents")
    return isolation.verdicts(docs, isolation.fit(docs, table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    network = pu_classifier.fit(docs, table(spark, folder, "labels").where(~held_out))
    return pu_classifier.score(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of the documents with equal row counts and equal mixtures of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave.interleave(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with a digest of the spans found without checksums."""
    found = secret_scan.scan(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mixture of sources takes."""
    checkpoint_root(spark)
    rows = table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(rows.checkpoint()).select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses the host and path rules allow or block."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_cascade.judge(table(spark, folder, "pages"), rules)


def rank_file() -> bytes:
    """The token ranks in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


def added_tokens() -> tuple[tuple[str, int], ...]:
    """Strings with an id beside the ranks, such as the mark between texts, from the same folder."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), rank_file(), 2048, added=added_tokens())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return pivot_search.search(vectors, vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return set_join.link(table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice."""
    out = repeated_text.remove_repeats(table(spark, folder, "documents"), 200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 directions in which vectors vary most, scaled to equal variance."""
    return whitening.whiten(table(spark, folder, "embeddings"), 16)


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together far more often than by chance."""
    return phrase_mining.collocations(table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return projection_links.link(table(spark, folder, "embeddings"))
