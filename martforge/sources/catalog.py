"""Catalog operations: databases, whole-table replacement, views and scans.

Stored tables are managed Parquet tables, so the catalog owns their files. A
table is published under its name as a view over its current version: a
replacement writes a new version first and then repoints the name in one
catalog operation, so a failed write leaves the old version exactly as it was,
and no reader ever sees a partly written or missing table. Version names are
unique, so a replacement never collides with folders left by earlier runs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote one identifier part for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    """``database.table`` with both parts quoted."""
    return f"{quote(database)}.{quote(table)}"


def literal(text: str) -> str:
    """``text`` as a string in Spark SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it does not exist; an existing one is left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Whether ``database.table`` exists in the catalog (a view counts too)."""
    if not spark.catalog.databaseExists(database):
        return False
    return spark.catalog.tableExists(qualified(database, table))


# Marks the views published here. Which versions a view reads stands in its own text, so a switch is one catalog change.
PUBLISHED_PROPERTY = "martforge.version"
_VERSION_NAME = re.compile(r"(.+)__v(\d{14})_[0-9a-f]{12}")
# Parts that a table may gather by appending before they are written together.
MAX_PARTS = 24
# Merged rows are written into the table once they are more than this share of its rows.
MAX_MERGED_SHARE = 0.25
_GONE = "_gone"


class NameTakenError(RuntimeError):
    """The name is held by a view that :func:`replace_table` did not publish."""


def replace_table(
    df: DataFrame,
    database: str,
    table: str,
    *,
    location: str | None = None,
    format: str = "parquet",
    comment: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> int:
    """Fully replace the table published as ``database.table`` with ``df``.

    The rows are written to a new managed table ``<table>__v<time>_<id>``; only when
    that write has succeeded does the name switch to it, in one catalog operation:
    the name is a view over the current version. A failed write leaves the previous
    version published and untouched, and the schema is replaced, never merged. A
    stored table that holds the name becomes a version of its own first; a view that
    someone else published is refused before anything is written. Returns the number
    of rows written, counted by an observation during the write rather than by a
    second scan. No version is dropped here, so frames read earlier stay readable;
    :func:`expire_versions` drops old ones.

    ``comment`` describes the table and ``columns`` its columns, by name; both are stored
    in the catalog, where any later session finds them.
    """
    spark = df.sparkSession
    if columns:
        df = df.select(*[F.col(quote(c)).alias(c, metadata={"comment": columns[c]}) if c in columns else F.col(quote(c)) for c in df.columns])
    ensure_database(spark, database, location)
    _holder(spark, database, table)
    version, n_rows = _write_version(df, database, table, format)
    try:
        _switch(spark, database, table, f"SELECT * FROM {qualified(database, version)}")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, version)}")
        raise
    if comment and spark.catalog.getTable(qualified(database, table)).description != comment:
        spark.sql(f"ALTER VIEW {qualified(database, table)} SET TBLPROPERTIES ('comment' = {literal(comment)})")
    return n_rows


def append_table(df: DataFrame, database: str, table: str, *, hidden: Sequence[str] = ()) -> None:
    """Add rows to the table published as ``database.table``, or publish them if it is missing.

    The rows are written as a part of their own, which joins the table in one catalog
    change: readers see all of them or none. ``hidden`` columns are stored with the rows
    but not published; :func:`stored_rows` reads them.
    """
    spark, target = df.sparkSession, qualified(database, table)
    ensure_database(spark, database)
    if _holder(spark, database, table) is None:
        replace_table(df.drop(*hidden), database, table)
        return
    columns = spark.table(target).columns
    parts = _whole_parts(spark, database, table)
    parts.append(_write_version(df.select(*map(quote, [*columns, *hidden])), database, table)[0])
    if len(parts) > MAX_PARTS:
        parts = [_write_version(_union(spark, database, parts), database, table)[0]]
    _switch(spark, database, table, " UNION ALL ".join(_select(spark, database, part, columns) for part in parts))


def merge_table(
    changes: DataFrame, database: str, table: str, keys: Sequence[str], gone: Column | None = None, hidden: Sequence[str] = ()
) -> None:
    """Replace the rows of a published table that have the keys of ``changes``, and add the others.

    ``changes`` has the table's columns and one row per key (NULLs are equal); rows for which
    ``gone`` is true only remove. Changed rows are stored beside the table and take the
    place of older ones when it is read, so a merge writes about as much as has changed.
    Once they are a quarter of the table, it is written anew. Readers see the table
    before or after a merge, never between, and merging the same rows again changes nothing.
    ``hidden`` columns are stored but not published; with rows that are gone, too, they
    stay readable through :func:`stored_rows` until the table is replaced.
    """
    spark, target = changes.sparkSession, qualified(database, table)
    if _holder(spark, database, table) is None:
        raise ValueError(f"{database}.{table} doesn't exist")
    columns = spark.table(target).columns
    left = F.coalesce(gone, F.lit(False)) if gone is not None else F.lit(False)
    # The changes are read more than once, so they are written first.
    delta, n_rows = _write_version(changes.select(*map(quote, [*columns, *hidden]), left.alias(_GONE)), database, table)
    if not n_rows:
        spark.sql(f"DROP TABLE {qualified(database, delta)}")
        return
    if _is_merged(spark, target):
        base, earlier = current_versions(spark, database, table)
        offered = delta
        delta, n_rows = _write_version(_overlaid(spark, database, earlier, delta, keys), database, table)
        spark.sql(f"DROP TABLE {qualified(database, offered)}")
    else:
        parts = _whole_parts(spark, database, table)
        base = parts[0] if len(parts) == 1 else _write_version(_union(spark, database, parts), database, table)[0]
    if n_rows > MAX_MERGED_SHARE * spark.table(qualified(database, base)).count():
        whole = _write_version(_overlaid(spark, database, base, delta, keys), database, table)[0]
        _switch(spark, database, table, _select(spark, database, whole, columns))
        return
    same = " AND ".join(f"b.{quote(k)} <=> d.{quote(k)}" for k in keys)
    kept = f"{_select(spark, database, base, columns, f'b LEFT ANTI JOIN {qualified(database, delta)} d ON {same}')}"
    _switch(spark, database, table, f"{kept} UNION ALL {_select(spark, database, delta, columns)}")


def stored_rows(spark: SparkSession, database: str, table: str, keys: Sequence[str] = ()) -> DataFrame:
    """The rows of a published table with their hidden columns; of merged tables (with these ``keys``) also rows that are gone."""
    target = qualified(database, table)
    if _holder(spark, database, table) == "table":
        return spark.table(target)
    versions = current_versions(spark, database, table)
    return _overlaid(spark, database, *versions, keys) if _is_merged(spark, target) else _union(spark, database, versions)


def _union(spark: SparkSession, database: str, versions: Sequence[str]) -> DataFrame:
    frames = (spark.table(qualified(database, v)) for v in versions)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _overlaid(spark: SparkSession, database: str, base: str, delta: str, keys: Sequence[str]) -> DataFrame:
    """All rows of ``delta`` and those of ``base`` with other keys."""
    above = spark.table(qualified(database, delta))
    below = spark.table(qualified(database, base))
    others = above.select(*[F.col(quote(k)).alias(f"_key{i}") for i, k in enumerate(keys)])
    same = [below[quote(k)].eqNullSafe(others[f"_key{i}"]) for i, k in enumerate(keys)]
    return below.join(others, reduce(Column.__and__, same), "left_anti").unionByName(above, allowMissingColumns=True)


def _select(spark: SparkSession, database: str, version: str, columns: Sequence[str], rest: str = "") -> str:
    """SQL for the published rows of one stored version; ``rest`` follows its name."""
    there = f" WHERE {_GONE} IS NOT TRUE" if _GONE in spark.table(qualified(database, version)).columns else ""
    prefix = "b." if rest else ""
    return f"SELECT {', '.join(prefix + quote(c) for c in columns)} FROM {qualified(database, version)} {rest}{there}"


def _whole_parts(spark: SparkSession, database: str, table: str) -> list[str]:
    """The versions that a table is made of; rows merged beside it, or a stored table of that name, become a version first."""
    target = qualified(database, table)
    holder = _holder(spark, database, table)
    if holder == "table" or _is_merged(spark, target):
        replace_table(spark.table(target), database, table)
    return current_versions(spark, database, table)


def _version_name(table: str) -> str:
    return f"{table}__v{datetime.now(UTC):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:12]}"


def _write_version(df: DataFrame, database: str, table: str, format: str = "parquet") -> tuple[str, int]:
    """Write ``df`` as a new version of a table, not yet published; its name and number of rows."""
    version = _version_name(table)
    observation = Observation(f"rows_{version}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    packed = {"compression": "zstd"} if format == "parquet" else {}
    try:
        counted.write.format(format).options(**packed).mode("errorifexists").saveAsTable(qualified(database, version))
    except Exception:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {qualified(database, version)}")
        raise
    return version, int(observation.get.get("n_rows", 0))


def _view_text(spark: SparkSession, target: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'View Text'").first()["data_type"]


def _is_merged(spark: SparkSession, target: str) -> bool:
    """Whether rows beside the table take the place of older ones in it."""
    return spark.catalog.getTable(target).tableType == "VIEW" and " LEFT ANTI JOIN " in _view_text(spark, target)


def current_versions(spark: SparkSession, database: str, table: str) -> list[str]:
    """The stored versions that a published table reads, oldest first."""
    text = _view_text(spark, qualified(database, table))
    return list(dict.fromkeys(re.findall(re.escape(table) + r"__v\d{14}_[0-9a-f]{12}", text)))


def _holder(spark: SparkSession, database: str, table: str) -> str | None:
    """What holds the name: ``view`` (a published one), ``table`` or nothing; raises for a foreign view."""
    target = qualified(database, table)
    if not spark.catalog.tableExists(target):
        return None
    if spark.catalog.getTable(target).tableType != "VIEW":
        return "table"
    if spark.sql(f"SHOW TBLPROPERTIES {target}").where(F.col("key") == PUBLISHED_PROPERTY).isEmpty():
        raise NameTakenError(f"{database}.{table} is a view that replace_table did not publish")
    return "view"


def _switch(spark: SparkSession, database: str, table: str, query: str) -> None:
    """Point ``database.table`` at finished versions, in one catalog change where it is published already."""
    target = qualified(database, table)
    holder = _holder(spark, database, table)
    if holder == "view":
        spark.sql(f"ALTER VIEW {target} AS {query}")
        return
    aside = qualified(database, _version_name(table)) if holder == "table" else None
    if aside:
        spark.sql(f"ALTER TABLE {target} RENAME TO {aside}")
    try:
        spark.sql(f"CREATE VIEW {target} TBLPROPERTIES ('{PUBLISHED_PROPERTY}' = 'true') AS {query}")
    except Exception:
        if aside:
            spark.sql(f"ALTER TABLE {aside} RENAME TO {target}")
        raise


def expire_versions(spark: SparkSession, database: str, older_than: datetime, table: str | None = None) -> list[str]:
    """Drop versions (of one table, if named) written before ``older_than`` that no published name points to.

    Works from the catalog, so versions of earlier runs go, too. Choose a time before
    which no reader that is still running began. Returns the names dropped.
    """
    dropped = []
    names = {t.name for t in spark.catalog.listTables(quote(database)) if not t.isTemporary}
    for name in sorted(names):
        parts = _VERSION_NAME.fullmatch(name)
        if not parts or parts[1] != (table or parts[1]) or parts[2] >= f"{older_than.astimezone(UTC):%Y%m%d%H%M%S}":
            continue
        published = qualified(database, parts[1])
        if parts[1] in names and spark.catalog.getTable(published).tableType == "VIEW" and name in _view_text(spark, published):
            continue
        spark.sql(f"DROP TABLE {qualified(database, name)}")
        dropped.append(name)
    return dropped


def publish_view(
    spark: SparkSession,
    name: str,
    query: DataFrame | str,
    database: str | None = None,
    *,
    comment: str | None = None,
    columns: Mapping[str, str] | None = None,
) -> None:
    """Publish a query under ``name`` without storing its rows.

    SQL text over catalog tables becomes a persistent view in ``database``; a
    DataFrame becomes a temporary view of this session (a persistent view
    cannot refer to session-local plans). A persistent view can be described by ``comment``
    and ``columns`` (all of them, in order); it is then created anew only if its text changes.
    """
    if isinstance(query, str):
        target = qualified(database, name) if database else quote(name)
        if database:
            ensure_database(spark, database)
            if spark.catalog.tableExists(target):
                described = not columns or spark.catalog.getTable(target).description == comment
                if described and _view_text(spark, target) == query:
                    return
                if not columns:
                    # One catalog change, so the name never disappears.
                    spark.sql(f"ALTER VIEW {target} AS {query}")
                    return
        names = f" ({', '.join(f'{quote(c)} COMMENT {literal(text)}' for c, text in columns.items())})" if columns else ""
        note = f" COMMENT {literal(comment)}" if comment else ""
        spark.sql(f"CREATE OR REPLACE VIEW {target}{names}{note} AS {query}")
    else:
        query.createOrReplaceTempView(name)


def scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a stored table or a view by its logical name."""
    return spark.table(qualified(database, name) if database else quote(name))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact row count of each named frame, as ``(table_name, n_rows)``.

    All counts run as one Spark job: one global aggregate per input, combined
    with ``unionByName``.
    """
    if not tables:
        raise ValueError("row_counts needs at least one table")
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
