"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the one before it kept, and the
folder that holds the other tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martforge.llm import isolation, mixing, packing, secret_scan, set_join
from martforge.llm.jobs import added_tokens, rank_file, table
from martforge.session import scratch_path


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, fitted on the labelled ones among them."""
    return isolation.keep_good(docs, isolation.fit(docs, table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return set_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secret_scan.redact(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mixture of sources; a document that the mixture takes twice has two rows."""
    used = ("doc_id", "text", "source")
    # The other columns travel in one, as their names may be those of the mixture's own columns.
    others = F.struct(*(c for c in docs.columns if c not in used)).alias("_others")
    mixed = mixing.write_out(mixing.mix_sources(docs.select(*used, mixing.word_count("text").alias("size"), others)))
    return mixed.select(*(c if c in used else F.col("_others").getField(c).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return packing.pack(docs, rank_file(), 2048, added=added_tokens())


STAGES = [
    ("quality rules", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mixture", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what a stage returns is stored before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
