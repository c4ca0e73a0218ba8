"""CSV ingestion, whole-table replacement, manifest loads and the load audit."""

from __future__ import annotations

import os
import sys
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from martforge.sources import (
    publish_view,
    replace_table,
    row_counts,
    scan,
)
from martforge.sources.catalog import NameTakenError, expire_versions

# Made-up rows: a quoted value with a doubled quote and a comma, surrounding
# blanks and a tab, a blank cell, an all-blank column, a code with leading zeros
# and an empty quoted string.
CSV_TEXT = (
    'id,name,code,empty,order\n'
    '1,"a ""q"", b",007,,10\n'
    '2, spaced\t,12,,\n'
    '3,"",,,30\n'
    '4,plain,none,,40\n'
)


def _write(tmp_path, name: str, text: str) -> str:
    path = os.path.join(tmp_path, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_replace_table_replaces_schema_and_creates_database(spark):
    wide = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id bigint, name string, extra bigint")
    assert replace_table(wide, "src_new_db", "t") == 2
    narrow = wide.where("id = 2").select("id", "name")
    assert replace_table(narrow, "src_new_db", "t") == 1
    again = replace_table(narrow, "src_new_db", "t")
    stored = scan(spark, "t", "src_new_db")
    assert again == 1 and stored.columns == ["id", "name"] and [tuple(r) for r in stored.collect()] == [(2, "b")]
    assert len([t for t in spark.catalog.listTables("src_new_db") if t.name.startswith("t__v")]) == 3


def test_replace_after_read_sees_new_rows(spark):
    replace_table(spark.createDataFrame([(1,)], "id bigint"), "src_reread", "t")
    before = scan(spark, "t", "src_reread")
    assert before.count() == 1
    replace_table(spark.createDataFrame([(1,), (2,)], "id bigint"), "src_reread", "t")
    assert scan(spark, "t", "src_reread").count() == 2
    assert before.count() == 1


def test_replace_takes_over_a_stored_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS src_foreign")
    spark.createDataFrame([(1,)], "id bigint").write.mode("overwrite").saveAsTable("src_foreign.kept")
    replace_table(spark.createDataFrame([("a",)], "name string"), "src_foreign", "kept")
    assert [tuple(r) for r in spark.table("src_foreign.kept").collect()] == [("a",)]


def test_replace_refuses_a_foreign_view_before_writing(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS src_foreign_view")
    spark.sql("CREATE OR REPLACE VIEW src_foreign_view.own AS SELECT 1 AS id")
    with pytest.raises(NameTakenError):
        replace_table(spark.createDataFrame([(2,)], "id bigint"), "src_foreign_view", "own")
    assert [t.name for t in spark.catalog.listTables("src_foreign_view") if not t.isTemporary] == ["own"]


def test_earlier_frames_stay_readable_until_versions_expire(spark):
    def write(n: int) -> None:
        replace_table(spark.range(n), "src_versions", "t")

    write(1)
    early = spark.table("src_versions.t")
    for n in range(2, 7):
        write(n)
    assert early.count() == 1 and spark.table("src_versions.t").count() == 6
    assert expire_versions(spark, "src_versions", datetime(2000, 1, 1, tzinfo=UTC)) == []
    assert len(expire_versions(spark, "src_versions", datetime(2100, 1, 1, tzinfo=UTC))) == 5
    assert spark.table("src_versions.t").count() == 6


def test_view_is_published_without_rows(spark):
    replace_table(spark.createDataFrame([(1, "x")], "id bigint, name string"), "src_views", "base")
    publish_view(spark, "base_view", "SELECT * FROM src_views.base", database="src_views")
    table = spark.catalog.getTable("src_views.base_view")
    assert table.tableType == "VIEW"
    assert [tuple(r) for r in scan(spark, "base_view", "src_views").collect()] == [(1, "x")]


def test_row_counts(spark):
    a = spark.createDataFrame([(1,), (1,), (None,)], "x bigint")
    b = spark.range(0).select(F.col("id").alias("x"))
    assert {r["table_name"]: r["n_rows"] for r in row_counts({"a": a, "b": b}).collect()} == {"a": 3, "b": 0}


def test_stored_tables_are_packed_with_zstd(spark):
    replace_table(spark.range(10), "packed", "numbers")
    assert all(name.endswith(".zstd.parquet") for name in scan(spark, "numbers", "packed").inputFiles())
