"""Pointer walks against a direct walk, one species at a time."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martforge.plans.lineage_jobs import line_sizes, species_cycles, species_lineages
from tests.conftest import data_dir

SCHEMA = "id bigint, evolves_from_species_id string"


def _parse(text):
    if text is None:
        return None
    stripped = text.strip(" \t")
    return int(stripped) if re.fullmatch(r"[+-]?[0-9]+", stripped) else None


def brute_lineage(rows):
    ids = {i for i, _ in rows}
    pointer = dict(rows)
    out = {}
    for start in ids:
        seen, node, depth = {start}, start, 0
        while True:
            text = pointer[node]
            if text is None:
                out[start] = (node, depth, "ok")
                break
            target = _parse(text)
            if target not in ids:
                out[start] = (node, depth, "broken")
                break
            if target in seen:
                out[start] = (None, None, "cycle")
                break
            seen.add(target)
            node, depth = target, depth + 1
    return out


def brute_cycles(rows):
    ids = {i for i, _ in rows}
    pointer = {i: _parse(t) for i, t in rows}
    out = {}
    for start in ids:
        node, length = pointer[start], 1
        while node in ids and node != start and length <= len(ids):
            node, length = pointer[node], length + 1
        if node == start:
            out[start] = length
    return out


# Made-up pointer rows: a long line, a broken tail, loops of 1, 2 and 3 with
# tails leading into them, text that is not a number, and blanks around numbers.
ODD_ROWS = (
    [(1, None)]
    + [(n, str(n - 1)) for n in range(2, 60)]
    + [(100, "999"), (101, "100"), (102, " 101\t"), (103, "none"), (104, "?"), (105, "+104")]
    + [(200, "200"), (201, "200")]
    + [(300, "301"), (301, "300"), (302, "301"), (303, "302")]
    + [(400, "401"), (401, "402"), (402, "400"), (403, "-5"), (404, "")]
)


def _collect_lineage(df):
    return {r["species_id"]: (r["root_id"], r["depth"], r["status"]) for r in df.collect()}


def test_lineage_on_odd_rows(spark):
    species = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = _collect_lineage(species_lineages(species))
    assert got == brute_lineage(ODD_ROWS)
    assert got[59] == (1, 58, "ok")
    assert got[102] == (100, 2, "broken")


def test_cycles_on_odd_rows(spark):
    species = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = {r["species_id"]: r["cycle_length"] for r in species_cycles(species).collect()}
    assert got == brute_cycles(ODD_ROWS)
    assert got == {200: 1, 300: 2, 301: 2, 400: 3, 401: 3, 402: 3}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_walks_on_tables(spark, scale):
    path = f"{data_dir(scale)}/species.parquet"
    table = pq.read_table(path, columns=["id", "evolves_from_species_id"]).to_pylist()
    rows = [(r["id"], r["evolves_from_species_id"]) for r in table]
    species = spark.read.parquet(path)
    assert _collect_lineage(species_lineages(species)) == brute_lineage(rows)
    got = {r["species_id"]: r["cycle_length"] for r in species_cycles(species).collect()}
    assert got == brute_cycles(rows)


def test_long_lines_and_loops(spark):
    line = [(1, None)] + [(n, str(n - 1)) for n in range(2, 3001)]
    loop = [(10000 + i, str(10000 + (i + 1) % 500)) for i in range(500)]
    tail = [(20000, "10000")] + [(20000 + i, str(20000 + i - 1)) for i in range(1, 1000)]
    rows = line + loop + tail
    species = spark.createDataFrame(rows, SCHEMA)
    got = _collect_lineage(species_lineages(species))
    assert got[3000] == (1, 2999, "ok")
    assert got[10123] == (None, None, "cycle") and got[20999] == (None, None, "cycle")
    assert got == brute_lineage(rows)
    cycles = {r["species_id"]: r["cycle_length"] for r in species_cycles(species).collect()}
    assert cycles == {10000 + i: 500 for i in range(500)}


def test_line_sizes_on_odd_rows(spark):
    species = spark.createDataFrame(ODD_ROWS, SCHEMA)
    got = {(r["root_id"], r["status"]): (r["n_species"], r["max_depth"]) for r in line_sizes(species_lineages(species)).collect()}
    expected = {}
    for root, depth, status in brute_lineage(ODD_ROWS).values():
        if root is None:
            continue
        n, deepest = expected.get((root, status), (0, -1))
        expected[(root, status)] = (n + 1, max(deepest, depth))
    assert got == expected
    assert got[(1, "ok")] == (59, 58)


def test_species_without_parent_are_spread_over_tasks(spark):
    """Most species here start a line; a task gets its share of them."""
    species = spark.range(4000).selectExpr("id", "IF(id % 10 = 9, string(id - 1), NULL) AS evolves_from_species_id")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        walked = species_lineages(species).withColumn("part", F.spark_partition_id())
        assert walked.groupBy("part").count().agg(F.max("count")).first()[0] < 1000
        assert walked.where("depth = 1").count() == 400
    finally:
        for name in settings:
            spark.conf.unset(name)
