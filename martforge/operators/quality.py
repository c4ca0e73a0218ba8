"""Data-quality checks: each returns its violations, and an empty result passes.

There are two views of every check. The violation frames (:func:`not_null`,
:func:`unique`, :func:`relationship`, ...) return the offending rows or values
for inspection. :func:`run_checks` counts failures for a whole list of checks at
once: row-level checks on one relation share a single aggregation pass, all key
checks share one grouping with map-side partial counts, so a hot key moves as one
row per task, and all counts come back in one small collect, bounded by the
number of declared checks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.functions.columns import integer_pointer
from martforge.functions.names import as_column
from martforge.operators.joins import distinct_key_side

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
UNIQUE_COMBINATION = "unique_combination"
ACCEPTED_VALUES = "accepted_values"
ACCEPTED_RANGE = "accepted_range"
RECONCILIATION = "reconciliation"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("columns", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


# Violation frames ------------------------------------------------------------


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(as_column(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` occurring more than once, with ``n_records``."""
    col = as_column(column)
    return (
        df.where(col.isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column tuple occurring more than once, with ``n_records``; NULLs are equal."""
    return (
        df.groupBy(*[as_column(c) for c in columns])
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def _child_key(column: str, parse_text: bool) -> Column:
    col = as_column(column)
    return integer_pointer(col) if parse_text else col


def relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str, *, parse_text: bool = False
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field`` value.

    With ``parse_text`` the child value is text naming an integer key: blanks
    around it are ignored and anything that is not a plain integer counts as
    unmatched rather than raising. Child and parent may be the same frame.
    """
    keys = distinct_key_side(parent, field, "__parent_key")
    candidates = child.where(as_column(column).isNotNull()).withColumn(
        "__child_key", _child_key(column, parse_text)
    )
    return candidates.join(keys, F.col("__child_key") == F.col("__parent_key"), "left_anti").drop(
        "__child_key"
    )


def accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside ``values``, with ``n_records``."""
    col = as_column(column)
    return (
        df.where(col.isNotNull() & ~col.isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def _out_of_range(col: Column, min_value, max_value) -> Column:
    cond = None
    if min_value is not None:
        cond = col < F.lit(min_value)
    if max_value is not None:
        above = col > F.lit(max_value)
        cond = above if cond is None else (cond | above)
    return cond if cond is not None else F.lit(False)


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Rows outside the inclusive bounds; NULL passes."""
    return df.where(_out_of_range(as_column(column), min_value, max_value))


def reconcile(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``left`` rows whose ``key`` has no row at all in ``right``."""
    keys = distinct_key_side(right, key, "__right_key")
    return left.join(keys, as_column(key) == F.col("__right_key"), "left_anti").select(
        *[as_column(c) for c in columns]
    )


# Declared checks and the suite runner -----------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check on a named relation.

    ``to``/``field`` name the target of a relationship (or the right side of a
    reconciliation), ``values`` the accepted list, ``min_value``/``max_value``
    the inclusive range. ``parse_text`` marks a text column naming integer keys.
    """

    relation: str
    check_name: str
    columns: tuple[str, ...]
    severity: str = "error"
    to: str | None = None
    field: str | None = None
    values: tuple = ()
    min_value: object = None
    max_value: object = None
    parse_text: bool = False
    layer: str = ""

    @property
    def columns_label(self) -> str:
        """The checked columns joined by ', ', as reports show them."""
        return ", ".join(self.columns)


def violations(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The violation frame of one declared check."""
    df = tables[check.relation]
    kind = check.check_name
    if kind == NOT_NULL:
        return not_null(df, check.columns[0])
    if kind == UNIQUE:
        return unique(df, check.columns[0])
    if kind == UNIQUE_COMBINATION:
        return unique_combination(df, check.columns)
    if kind == RELATIONSHIPS:
        return relationship(df, check.columns[0], tables[check.to], check.field, parse_text=check.parse_text)
    if kind == ACCEPTED_VALUES:
        return accepted_values(df, check.columns[0], check.values)
    if kind == ACCEPTED_RANGE:
        return accepted_range(df, check.columns[0], check.min_value, check.max_value)
    if kind == RECONCILIATION:
        return reconcile(df, tables[check.to], check.columns[0], check.columns)
    raise ValueError(f"unknown check {kind!r}")


def _row_condition(check: Check) -> Column | None:
    """Checks counted row by row, as a condition; ``None`` for the others."""
    if check.check_name == NOT_NULL:
        return as_column(check.columns[0]).isNull()
    if check.check_name == ACCEPTED_RANGE:
        return _out_of_range(as_column(check.columns[0]), check.min_value, check.max_value)
    return None


def _count_frame(index: int, check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """A one-row ``(idx, failures)`` frame for a grouped check on its own columns."""
    offending = violations(check, tables)
    counted = offending.agg(F.count(F.lit(1)).alias("failures"))
    return counted.select(F.lit(index).alias("idx"), F.col("failures").cast("bigint"))


def _explode_counts(counts: DataFrame, indexes: Sequence[int]) -> DataFrame:
    pairs = F.array(
        *[F.struct(F.lit(i).alias("idx"), F.col(f"c{i}").cast("bigint").alias("failures")) for i in indexes]
    )
    return counts.select(F.explode(pairs).alias("p")).select("p.idx", "p.failures")


def _domains_frame(
    by_domain: Mapping[tuple[str, str], Sequence[tuple[int, Check]]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Counts for every check on every key domain, in a single shuffle.

    A domain is a key column of one relation. Its members are the uniqueness
    check on that column and the relationship (or reconciliation) checks whose
    target it is. The key values of every domain and of every child are tagged,
    unioned and grouped once by (domain, key), with map-side partial counts, so
    a hot key crosses the network as one row per map task. Per group, the counts
    give the number of domain rows and of each child's rows; uniqueness fails
    where the domain count exceeds one, and a child's rows are orphans where it
    is zero.
    """
    domains = list(by_domain.items())
    key_types = {tables[relation].schema[column].dataType for (relation, column), _ in domains}
    key_type = key_types.pop() if len(key_types) == 1 else T.StringType()
    parts: list[DataFrame] = []
    children: list[int] = []
    for position, ((relation, column), members) in enumerate(domains):
        parent_key = as_column(column)
        parts.append(
            tables[relation]
            .where(parent_key.isNotNull())
            .select(F.lit(position).alias("__d"), parent_key.cast(key_type).alias("__k"), F.lit(-1).alias("__tag"))
        )
        for index, check in members:
            if check.check_name == UNIQUE:
                continue
            child = tables[check.relation]
            if check.check_name == RECONCILIATION:
                rows, key = child, as_column(check.columns[0])
            else:
                rows = child.where(as_column(check.columns[0]).isNotNull())
                key = _child_key(check.columns[0], check.parse_text)
            parts.append(rows.select(F.lit(position).alias("__d"), key.cast(key_type).alias("__k"), F.lit(index).alias("__tag")))
            children.append(index)
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    tag = F.col("__tag")
    per_key = union.groupBy("__d", "__k").agg(
        F.count_if(tag == -1).alias("__domain_rows"),
        *[F.count_if(tag == index).alias(f"n{index}") for index in children],
    )
    found = F.col("__domain_rows")
    aggregates = []
    indexes = []
    for position, (_, members) in enumerate(domains):
        for index, check in members:
            indexes.append(index)
            if check.check_name == UNIQUE:
                aggregates.append(F.count_if((F.col("__d") == position) & (found > 1)).alias(f"c{index}"))
            else:
                orphans = F.sum(F.when(found == 0, F.col(f"n{index}")))
                aggregates.append(F.coalesce(orphans, F.lit(0)).alias(f"c{index}"))
    return _explode_counts(per_key.agg(*aggregates), indexes)


def _domain_of(check: Check) -> tuple[str, str] | None:
    if check.check_name == UNIQUE:
        return (check.relation, check.columns[0])
    if check.check_name == RELATIONSHIPS:
        return (check.to, check.field)
    if check.check_name == RECONCILIATION:
        return (check.to, check.columns[0])
    return None


def count_failures(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> list[int]:
    """Failure counts of ``checks``, in order, computed in one Spark action.

    Failures are offending rows for not-null, relationship, range and
    reconciliation checks, and offending distinct values or tuples for the
    uniqueness, combination and accepted-values checks. Row-level checks of one
    relation share one aggregation pass; all uniqueness and relationship checks
    share one grouping by (key domain, key) (see :func:`_domains_frame`).
    """
    frames: list[DataFrame] = []
    by_relation: dict[str, list[tuple[int, Column]]] = {}
    by_domain: dict[tuple[str, str], list[tuple[int, Check]]] = {}
    for index, check in enumerate(checks):
        cond = _row_condition(check)
        domain = _domain_of(check)
        if cond is not None:
            by_relation.setdefault(check.relation, []).append((index, cond))
        elif domain is not None:
            by_domain.setdefault(domain, []).append((index, check))
        else:
            frames.append(_count_frame(index, check, tables))
    for relation, conds in by_relation.items():
        counts = tables[relation].agg(*[F.count_if(cond).alias(f"c{index}") for index, cond in conds])
        frames.append(_explode_counts(counts, [index for index, _ in conds]))
    if by_domain:
        frames.append(_domains_frame(by_domain, tables))
    if not frames:
        return []
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    found = {int(row["idx"]): int(row["failures"]) for row in union.collect()}
    return [found[index] for index in range(len(checks))]


def status_of(failures: int, severity: str) -> str:
    """``pass`` when nothing fails, else the check's severity."""
    return "pass" if failures == 0 else severity


def report_rows(checks: Sequence[Check], failures: Sequence[int]) -> list[tuple]:
    """Report tuples in the column order of :data:`REPORT_SCHEMA`."""
    return [
        (c.relation, c.check_name, c.columns_label, c.severity, n, status_of(n, c.severity))
        for c, n in zip(checks, failures)
    ]


def run_checks(spark: SparkSession, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run every check and report ``relation, check_name, columns, severity,
    failures, status``, one row per check in declaration order. Every check runs
    whatever the others find."""
    failures = count_failures(checks, tables)
    return spark.createDataFrame(report_rows(checks, failures), REPORT_SCHEMA)
