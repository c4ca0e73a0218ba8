"""Edge cases of the domain-free operators, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.functions import flag_to_boolean, integer_pointer, tier
from martforge.operators import (
    Check,
    accepted_range,
    accepted_values,
    count_failures,
    distinct_keys,
    enrich,
    fits_broadcast,
    keep_values,
    lookup_domain,
    missing_from,
    not_null,
    ordered_list,
    pivot_by_lookup,
    pivot_slots,
    reconcile,
    relationship,
    stage,
    total,
    unique,
    unique_combination,
)
from martforge.operators.reshape import PivotDomainError

BANDS = [(580, "S"), (500, "A"), (420, "B"), (320, "C")]


def test_tier_bounds_are_inclusive(spark):
    values = [319, 320, 419, 420, 499, 500, 579, 580, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r["t"] for r in df.select(tier("v", BANDS, "D").alias("t")).collect()]
    assert got == ["D", "C", "C", "B", "B", "A", "A", "S", "D"]


def test_flags_and_reserved_names(spark):
    df = spark.createDataFrame([(1, 0, 7), (2, 3, None), (3, None, 9)], "id bigint, flag bigint, `order` bigint")
    out = stage(df, {"key": "id", "is_set": "flag", "position": "order"}, flags=["is_set"])
    assert out.columns == ["key", "is_set", "position"]
    assert [tuple(r) for r in out.collect()] == [(1, False, 7), (2, True, None), (3, None, 9)]
    assert [r[0] for r in df.select(flag_to_boolean("flag")).collect()] == [False, True, None]


def test_integer_pointer(spark):
    texts = ["12", " 12\t", "+12", "-3", "007", "none", "?", "1.5", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(integer_pointer("t")).collect()]
    assert got == [12, 12, 12, -3, 7, None, None, None, None, None, None]


def test_keep_values_pushes_to_scan(spark, tmp_path):
    path = str(tmp_path / "events")
    spark.createDataFrame([(i, f"k{i % 4}") for i in range(20)], "id bigint, kind string").write.parquet(path)
    kept = keep_values(spark.read.parquet(path), "kind", ["k1", "k2"])
    assert kept.count() == 10
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(kind" in plan or "In(kind" in plan


LOOKUP = [(1, "hp"), (2, "special-attack"), (3, "unused")]


def test_pivot_by_lookup_columns_come_from_lookup(spark):
    facts = spark.createDataFrame(
        [(1, 1, 10), (1, 1, 30), (1, 2, 5), (2, 42, 7), (3, 2, None)], "k bigint, pid bigint, v bigint"
    )
    lookup = spark.createDataFrame(LOOKUP, "id bigint, name string")
    out = pivot_by_lookup(facts, "k", "pid", "v", lookup, "id", "name", agg="max", prefix="p_")
    assert out.columns == ["k", "p_hp", "p_special_attack", "p_unused"]
    rows = {r["k"]: tuple(r)[1:] for r in out.collect()}
    assert rows == {1: (30, 5, None), 2: (None, None, None), 3: (None, None, None)}
    counted = pivot_by_lookup(facts, "k", "pid", "v", lookup, "id", "name", agg="count", prefix="n_")
    assert {r["k"]: tuple(r)[1:] for r in counted.collect()} == {1: (2, 1, 0), 2: (0, 0, 0), 3: (0, 0, 0)}


def test_pivot_by_lookup_edges(spark):
    facts = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k bigint, pid string, v bigint")
    empty = spark.createDataFrame([], "id string, name string")
    assert sorted(r["k"] for r in pivot_by_lookup(facts, "k", "pid", "v", empty, "id", "name").collect()) == [1, 2]
    strings = spark.createDataFrame([("a", "first"), ("b", "second")], "id string, name string")
    out = pivot_by_lookup(facts, "k", "pid", "v", strings, "id", "name", agg="sum")
    assert {r["k"]: (r["first"], r["second"]) for r in out.collect()} == {1: (10, None), 2: (None, 20)}
    clash = spark.createDataFrame([("a", "a-b"), ("b", "a_b")], "id string, name string")
    with pytest.raises(PivotDomainError):
        pivot_by_lookup(facts, "k", "pid", "v", clash, "id", "name")
    nulls = spark.createDataFrame([("a", None)], "id string, name string")
    with pytest.raises(PivotDomainError):
        pivot_by_lookup(facts, "k", "pid", "v", nulls, "id", "name")


def test_pivot_is_one_shuffle(spark):
    facts = spark.range(1000).select((F.col("id") % 10).alias("k"), (F.col("id") % 3).alias("pid"), F.col("id").alias("v"))
    lookup = spark.createDataFrame(LOOKUP, "id bigint, name string")
    plan = pivot_by_lookup(facts, "k", "pid", "v", lookup, "id", "name")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_lookup_domain_order_and_names(spark):
    lookup = spark.createDataFrame([(3, "b-c"), (1, "A-b"), (1, "A-b")], "id bigint, name string")
    rows = lookup_domain(lookup, "id", "name", "x_").collect()
    assert [tuple(r) for r in rows] == [(1, "A-b", "x_A_b"), (3, "b-c", "x_b_c")]


def test_pivot_slots_and_total(spark):
    links = spark.createDataFrame(
        [(1, 1, "red"), (1, 1, "blue"), (1, 3, "green"), (2, 2, "x")], "k bigint, slot bigint, name string"
    )
    out = {r["k"]: (r["first"], r["second"]) for r in pivot_slots(links, "k", "slot", "name", {1: "first", 2: "second"}).collect()}
    assert out == {1: ("red", None), 2: (None, "x")}
    facts = spark.createDataFrame([(1, 1, 5), (1, 1, 5), (1, 2, None), (2, 2, None), (3, 9, 1)], "k bigint, m bigint, v bigint")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (9, "z")], "m bigint, name string")
    got = {r["k"]: r["total"] for r in total(facts, "k", "v", lookup, "m", "name", ["a", "b"]).collect()}
    assert got == {1: 10, 2: None}


def test_ordered_list(spark):
    rows = [(1, "b", 2), (1, "a", 2), (1, None, 1), (1, "c", 0), (2, None, 1), (3, " é ", 1), (3, "", 2),
            (None, "n2", 2), (None, "n1", 1)]
    df = spark.createDataFrame(rows, "k bigint, v string, o bigint")
    got = {r["k"]: r["list"] for r in ordered_list(df, "k", "v", "o").collect()}
    assert got == {1: "c, a, b", 2: None, 3: " é , ", None: "n1, n2"}


def test_enrich_and_missing_from(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99)], "id bigint, ref bigint")
    lookup = spark.createDataFrame([(10, "ten"), (20, "twenty")], "key bigint, name string")
    joined = enrich(facts, lookup, ("ref", "key"), ["name"])
    assert sorted(tuple(r) for r in joined.select("id", "name").collect()) == [(1, "ten"), (2, "twenty")]
    assert fits_broadcast(lookup) and not fits_broadcast(lookup, max_rows=1)
    forced = enrich(facts, lookup, ("ref", "key"), ["name"], max_rows=1)
    assert forced.count() == 2
    assert sorted(r["id"] for r in missing_from(facts, lookup, ("ref", "key")).collect()) == [3, 4]


def test_checks_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "a", 100), (1, "a", 800), (None, None, 99), (None, None, 801), (2, "b", None)],
        "id bigint, code string, score bigint",
    )
    assert not_null(df, "id").count() == 2
    assert [tuple(r) for r in unique(df, "id").collect()] == [(1, 2)]
    assert sorted((r["id"] is None, r["n_records"]) for r in unique_combination(df, ["id", "code"]).collect()) == [(False, 2), (True, 2)]
    assert sorted(r["score"] for r in accepted_range(df, "score", 100, 800).collect()) == [99, 801]
    assert [tuple(r) for r in accepted_values(df, "code", ["a"]).collect()] == [("b", 1)]
    parents = spark.createDataFrame([(1,), (1,)], "pid bigint")
    assert sorted(r["id"] for r in relationship(df, "id", parents, "pid").collect()) == [2]
    texts = spark.createDataFrame([(1, "2"), (2, "none"), (3, None), (4, " 1 ")], "id bigint, ptr string")
    assert sorted(r["id"] for r in relationship(texts, "ptr", texts, "id", parse_text=True).collect()) == [2]
    empty = spark.createDataFrame([], "id bigint, code string, score bigint")
    assert unique(empty, "id").count() == 0 and not_null(empty, "id").count() == 0
    seen = parents.withColumnRenamed("pid", "id")
    assert [tuple(r) for r in reconcile(df.where("id IS NOT NULL"), seen, "id", ["id", "code"]).collect()] == [(2, "b")]


def test_count_failures_matches_violation_frames(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None), (5, 12), (5, 12)], "id bigint, ref bigint")
    parent = spark.createDataFrame([(10,), (11,), (11,), (None,)], "key bigint")
    seen = spark.createDataFrame([(1,), (2,)], "id bigint")
    tables = {"child": child, "parent": parent, "seen": seen}
    checks = [
        Check("parent", "unique", ("key",)),
        Check("parent", "not_null", ("key",)),
        Check("child", "relationships", ("ref",), to="parent", field="key"),
        Check("child", "unique", ("id",)),
        Check("child", "not_null", ("ref",)),
        Check("child", "accepted_range", ("ref",), min_value=10, max_value=11, severity="warn"),
        Check("child", "unique_combination", ("id", "ref")),
        Check("child", "reconciliation", ("id",), to="seen"),
    ]
    assert count_failures(checks, tables) == [1, 1, 2, 1, 1, 2, 1, 4]


def test_distinct_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None)], "a bigint, b bigint")
    assert distinct_keys(df, "a").count() == 2 and distinct_keys(df, ["a", "b"]).count() == 2


def test_hot_key_join_is_split(spark):
    """A key holding a third of the fact rows is split across tasks when the
    lookup side is too large to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        n = 30000
        fact = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("ref"), F.col("id").alias("v")
        )
        lookup = spark.range(n).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
        joined = enrich(fact, lookup, ("ref", "key"), ["twice"], max_rows=10)
        assert len(joined.collect()) == n
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "skew=true" in plan
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_ordered_list_splits_hot_group(spark):
    rows = [(1, f"v{i:05d}", 5000 - i) for i in range(5000)] + [(2, "x", 1), (2, None, 2), (3, None, 1)]
    df = spark.createDataFrame(rows, "k bigint, v string, o bigint")
    listed = ordered_list(df, "k", "v", "o", pieces=8)
    got = {r["k"]: r["list"] for r in listed.collect()}
    assert got[1] == ", ".join(f"v{i:05d}" for i in reversed(range(5000)))
    assert got[2] == "x" and got[3] is None
    plan = listed._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan
    pieces = (
        df.repartitionByRange(8, F.col("k").asc(), F.col("o").asc_nulls_last())
        .where("k = 1")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert pieces > 1


def test_facts_are_not_sorted_to_look_things_up(spark):
    """With a lookup too large to broadcast, the rows of a hot key pass its task one by one."""
    fact = spark.range(1000).select(F.when(F.col("id") < 900, 0).otherwise(F.col("id")).alias("ref"), "id")
    lookup = spark.range(1000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("twice"))
    joined = enrich(fact, lookup, ("ref", "key"), ["twice"], max_rows=10)
    assert joined.where("twice = 0").count() == 900
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
