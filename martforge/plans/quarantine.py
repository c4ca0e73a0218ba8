"""Raw rows that break the raw layer's declared checks, set aside with all that depends on them.

What is checked is read from the declared checks: keys that must be unique, columns that
must be filled, and references. Tables are judged in the order of their references, so a
row learns from one join whether what it points at exists and whether that was set aside.
Species point at each other; there the walk along their pointers tells which lines end
at a fault, however long they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.names import as_column
from martforge.operators.joins import keyed_side
from martforge.operators.lineage import BROKEN
from martforge.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE
from martforge.plans.catalogue import raw_relation, read_sources
from martforge.plans.lineage_jobs import species_lineages
from martforge.plans.suite import raw_checks
from martforge.sources.catalog import publish_view, qualified, quote, replace_table, scan

OWN, KNOCK_ON, REPEAT = "own", "knock_on", "repeat"
# Every table after those it refers to.
ORDER = ("species", "stat_kinds", "type_kinds", "abilities", "creatures", "forms", "creature_stats", "creature_types", "creature_abilities")
# All rows with the reason they were set aside for, if any; two views over each table part them.
JUDGED, KEPT, ASIDE = "judged", "clean", "quarantine"


def _state(judged: DataFrame, field: str) -> DataFrame:
    """For each key: whether all rows that have it were set aside."""
    gone = F.min(F.col("cause").isNotNull() & (F.col("cause") != REPEAT)).alias("_gone")
    return judged.where(as_column(field).isNotNull()).groupBy(as_column(field).alias("_key")).agg(gone)


def judge(relation: str, rows: DataFrame, judged: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of a raw table with ``cause``: why a row is set aside, or NULL if it stays.

    ``own`` rows have a fault of their own in the tables as given, ``knock_on`` rows refer
    to a row that is set aside, and ``repeat`` rows are surplus copies of a key that must
    be unique. ``judged`` holds the tables referred to, judged before.
    """
    columns = rows.columns
    checks = [c for c in raw_checks() if c.relation == relation]
    own: Column = reduce(Column.__or__, (as_column(c.columns[0]).isNull() for c in checks if c.check_name == NOT_NULL))
    knock_on = F.lit(False)
    for i, check in enumerate(c for c in checks if c.check_name == RELATIONSHIPS):
        column = as_column(check.columns[0])
        if check.to == relation:
            walked = species_lineages(rows.dropDuplicates([check.field])).where(F.col("status") == BROKEN)
            state = walked.select(F.col("species_id").alias(f"_key{i}"), (F.col("depth") == 0).alias(f"_first{i}"))
            rows = rows.join(keyed_side(state), as_column(check.field) == F.col(f"_key{i}"), "left")
            own, knock_on = own | F.coalesce(F.col(f"_first{i}"), F.lit(False)), knock_on | F.col(f"_key{i}").isNotNull()
            continue
        state = _state(judged[check.to], check.field).toDF(f"_key{i}", f"_gone{i}")
        rows = rows.join(keyed_side(state), column == F.col(f"_key{i}"), "left")
        own, knock_on = own | (column.isNotNull() & F.col(f"_key{i}").isNull()), knock_on | F.coalesce(F.col(f"_gone{i}"), F.lit(False))
    found = rows.select(*map(as_column, columns), F.when(own, OWN).when(knock_on, KNOCK_ON).alias("cause"))
    for check in (c for c in checks if c.check_name == UNIQUE):
        copies = Window.partitionBy(as_column(check.columns[0]), "cause").orderBy(*map(as_column, columns))
        surplus = F.col("cause").isNull() & (F.row_number().over(copies) > 1)
        found = found.withColumn("_surplus", surplus).select(*map(as_column, columns), F.when(F.col("_surplus"), REPEAT).otherwise(F.col("cause")).alias("cause"))
    return found


def set_aside(spark: SparkSession, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Part all raw rows; returns ``relation``, ``row_id`` and ``cause`` of those set aside.

    ``clean.raw_<name>`` then holds the rows that stay, for the later layers, and
    ``quarantine.raw_<name>`` the others with all their columns and the cause. The rows
    that stay pass every raw check, and no larger set of rows would. ``raw`` itself is only read.
    """
    judged: dict[str, DataFrame] = {}
    for name in ORDER:
        relation = raw_relation(name)
        replace_table(judge(relation, raw[name], judged), JUDGED, relation)
        judged[relation] = scan(spark, relation, JUDGED)
        stored, columns = qualified(JUDGED, relation), ", ".join(map(quote, raw[name].columns))
        publish_view(spark, relation, f"SELECT {columns} FROM {stored} WHERE cause IS NULL", KEPT)
        publish_view(spark, relation, f"SELECT * FROM {stored} WHERE cause IS NOT NULL", ASIDE)
    found = [
        scan(spark, raw_relation(name), ASIDE).select(F.lit(raw_relation(name)).alias("relation"), as_column(raw[name].columns[0]).alias("row_id"), "cause")
        for name in ORDER
    ]
    return reduce(DataFrame.unionByName, found)


def raw_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Part the exports' rows and return those set aside."""
    return set_aside(spark, read_sources(spark, folder))
