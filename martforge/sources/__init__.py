"""Sources and sinks: CSV ingestion, the load audit and catalog tables."""

from martforge.sources.catalog import (
    append_table,
    ensure_database,
    expire_versions,
    merge_table,
    publish_view,
    replace_table,
    row_counts,
    scan,
    stored_rows,
    table_exists,
)

__all__ = [
    "append_table",
    "ensure_database",
    "expire_versions",
    "merge_table",
    "publish_view",
    "replace_table",
    "row_counts",
    "scan",
    "stored_rows",
    "table_exists",
]
