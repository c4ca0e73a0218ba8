"""Reshaping operators: lookup-driven pivots, slot pivots, totals, ordered lists.

Pivots are written as conditional aggregates (``agg(CASE WHEN id = k THEN v
END)``) inside one ``groupBy``, which is one shuffle with map-side partial
aggregation. A key holding a large share of the rows is therefore reduced to one
partial row per map task before anything moves. The pivot's column list comes
from a lookup table: it is read once, with a hard bound on its size, and its ids
become literals in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.names import as_column, pivot_column_name, pivot_column_name_expr
from martforge.operators.joins import sized_side

# Aggregates a pivot cell may use, by name.
AGGREGATES = {
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "mean": F.avg,
}


class PivotDomainError(ValueError):
    """The lookup cannot define a pivot: too many rows, NULL entries or name clashes."""


@dataclass(frozen=True)
class DomainEntry:
    """One pivot column: the lookup id, its name and the output column name."""

    id: object
    name: str
    column_name: str


def lookup_domain(lookup: DataFrame, id_col: str, name_col: str, prefix: str = "") -> DataFrame:
    """Distinct ``(id, name)`` pairs of a lookup ordered by id, with the column
    name each produces: ``prefix`` plus the name with ``-`` replaced by ``_``."""
    return (
        lookup.select(as_column(id_col).alias(id_col), as_column(name_col).alias(name_col))
        .distinct()
        .withColumn("column_name", pivot_column_name_expr(name_col, prefix))
        .orderBy(as_column(id_col))
    )


def pivot_max_values(lookup: DataFrame) -> int:
    """The session's bound on pivot columns (``spark.sql.pivotMaxValues``)."""
    return int(lookup.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))


def collect_domain(
    lookup: DataFrame,
    id_col: str,
    name_col: str,
    prefix: str = "",
    max_values: int | None = None,
) -> list[DomainEntry]:
    """Read a pivot's column list from the lookup, bounded.

    Reads at most ``max_values + 1`` distinct pairs and raises
    :class:`PivotDomainError` when there are more, when an id or name is NULL,
    or when two entries would produce the same output column.
    """
    limit = pivot_max_values(lookup) if max_values is None else max_values
    rows = (
        lookup.select(as_column(id_col).alias("id"), as_column(name_col).alias("name"))
        .distinct()
        .orderBy("id")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise PivotDomainError(f"lookup has more than {limit} distinct entries")
    entries = []
    seen: dict[str, object] = {}
    for row in rows:
        if row["id"] is None or row["name"] is None:
            raise PivotDomainError(f"lookup entry with a NULL id or name: {row}")
        column_name = pivot_column_name(row["name"], prefix)
        if column_name in seen:
            raise PivotDomainError(f"lookup entries {seen[column_name]!r} and {row['id']!r} both give column {column_name!r}")
        seen[column_name] = row["id"]
        entries.append(DomainEntry(row["id"], row["name"], column_name))
    return entries


def pivot_columns(pivot_id: str, value: str, domain: Sequence[DomainEntry], agg: str = "max") -> list[Column]:
    """One conditional aggregate per domain entry, named by its column name."""
    try:
        func = AGGREGATES[agg]
    except KeyError as exc:
        raise ValueError(f"unsupported pivot aggregate {agg!r}") from exc
    key = as_column(pivot_id)
    cell = as_column(value)
    return [func(F.when(key == F.lit(entry.id), cell)).alias(entry.column_name) for entry in domain]


def pivot_by_lookup(
    df: DataFrame,
    keys: str | Sequence[str],
    pivot_id: str,
    value: str,
    lookup: DataFrame,
    lookup_id: str,
    lookup_name: str,
    agg: str = "max",
    prefix: str = "",
    extra: Sequence[Column] = (),
    max_values: int | None = None,
) -> DataFrame:
    """Long-to-wide pivot whose columns come from a lookup table.

    One output row per distinct key in ``df``, whatever its pivot ids. One column
    per distinct lookup ``(id, name)`` in id order: an id no fact uses gives an
    all-NULL column (all-0 for ``count``); a fact id missing from the lookup adds
    no column. ``extra`` aggregates are computed in the same pass. A lookup of more
    than ``max_values`` entries raises; the default is ``spark.sql.pivotMaxValues``.
    """
    key_list = [keys] if isinstance(keys, str) else list(keys)
    domain = collect_domain(lookup, lookup_id, lookup_name, prefix, max_values)
    aggregates = pivot_columns(pivot_id, value, domain, agg) + list(extra)
    grouped = df.groupBy(*[as_column(k) for k in key_list])
    if not aggregates:
        return df.select(*[as_column(k) for k in key_list]).distinct()
    return grouped.agg(*aggregates)


def pivot_slots(df: DataFrame, key: str, slot: str, value: str, names: Mapping[object, str]) -> DataFrame:
    """Spread numbered slots into fixed columns: ``names`` maps slot to column.

    One row per key; a slot absent for a key gives NULL, several rows in one
    slot give the largest value, and slots not named contribute nothing.
    """
    slot_col = as_column(slot)
    cell = as_column(value)
    return df.groupBy(as_column(key)).agg(
        *[F.max(F.when(slot_col == F.lit(n), cell)).alias(out) for n, out in names.items()]
    )


def ids_named(
    lookup: DataFrame, id_col: str, name_col: str, include: Iterable[str], max_values: int | None = None
) -> list | None:
    """Ids of lookup rows whose name is exactly one of ``include``.

    Returns ``None`` when there are more than ``max_values`` of them, so callers
    can fall back to a join instead of a literal list.
    """
    limit = pivot_max_values(lookup) if max_values is None else max_values
    rows = (
        lookup.where(as_column(name_col).isin(list(include)))
        .select(as_column(id_col).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        return None
    return sorted(row["id"] for row in rows)


def rows_named(
    df: DataFrame,
    on: str,
    lookup: DataFrame,
    lookup_id: str,
    lookup_name: str,
    include: Iterable[str],
) -> DataFrame:
    """Rows of ``df`` whose ``on`` id names a lookup row with a name in ``include``.

    Each row is kept once however many lookup rows match. A bounded id list
    becomes an ``IN`` filter that reaches the scan; a long one is a semi-join.
    """
    names = list(include)
    ids = ids_named(lookup, lookup_id, lookup_name, names)
    if ids is not None:
        return df.where(as_column(on).isin(ids)) if ids else df.where(F.lit(False))
    keys = lookup.where(as_column(lookup_name).isin(names)).select(as_column(lookup_id).alias("__named_id"))
    return df.join(sized_side(keys.distinct()), as_column(on) == F.col("__named_id"), "left_semi")


def total(
    df: DataFrame,
    key: str,
    value: str,
    lookup: DataFrame,
    on: str | tuple[str, str],
    name: str,
    include: Iterable[str],
    alias: str = "total",
) -> DataFrame:
    """Per-key sum of ``value`` over rows whose lookup name is in ``include``.

    Repeated rows add again, NULLs are skipped and an all-NULL group sums to
    NULL. Keys with no selected row get no output row.
    """
    fact_key, lookup_key = (on, on) if isinstance(on, str) else on
    selected = rows_named(df, fact_key, lookup, lookup_key, name, include)
    return selected.groupBy(as_column(key)).agg(F.sum(as_column(value)).alias(alias))


def _listagg(value: str, order: Sequence[str], sep: str) -> Column:
    literal_sep = sep.replace("\\", "\\\\").replace("'", "\\'")
    refs = ["`" + name.replace("`", "``") + "`" for name in (value, *order)]
    ordering = ", ".join(f"{ref} ASC NULLS LAST" for ref in refs[1:])
    return F.expr(f"listagg({refs[0]}, '{literal_sep}') WITHIN GROUP (ORDER BY {ordering})")


def ordered_list(
    df: DataFrame,
    key: str,
    value: str,
    order_by: str,
    sep: str = ", ",
    alias: str = "list",
    pieces: int | None = None,
) -> DataFrame:
    """Join each group's non-NULL strings with ``sep``, ordered by ``order_by``.

    Ties on ``order_by`` are broken by the value itself, so the result does not
    depend on the input order. A group with no non-NULL value gives NULL.

    A key may hold a large share of the rows, so no group is ordered in one
    task: the rows are range-partitioned on ``(key, order_by)`` into ``pieces``
    ordered ranges (by default the session's shuffle partitions, which adaptive
    execution may merge when small), each range's
    part of a group is ordered and joined in its own task, and a group's few
    parts are then joined in range order. Only the finished value of a group
    is ever held by one task.
    """
    order = [as_column(key).asc(), as_column(order_by).asc_nulls_last()]
    # Without a fixed count, adaptive execution may merge neighbouring small
    # ranges, which keeps their order.
    ranged = df.repartitionByRange(pieces, *order) if pieces else df.repartitionByRange(*order)
    parts = (
        ranged.select(
            as_column(key).alias(key),
            as_column(value).alias(value),
            as_column(order_by).alias(order_by),
            F.spark_partition_id().alias("__piece"),
        )
        .groupBy(key, "__piece")
        .agg(_listagg(value, [order_by, value], sep).alias("__part"))
    )
    return parts.groupBy(key).agg(_listagg("__part", ["__piece"], sep).alias(alias))


def distinct_keys(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Distinct values of one column or distinct tuples of several."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.select(*[as_column(c) for c in cols]).distinct()
