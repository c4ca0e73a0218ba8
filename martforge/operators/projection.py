"""Projection operators: staging selects and literal-list filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from martforge.functions.columns import flag_to_boolean
from martforge.functions.names import as_column


def stage(
    df: DataFrame,
    columns: Mapping[str, str] | Sequence[tuple[str, str]],
    flags: Iterable[str] = (),
) -> DataFrame:
    """Select, order and rename columns in one projection.

    ``columns`` maps each output name to its source column, in output order.
    Outputs named in ``flags`` are cast from a 0/1 flag to boolean. Source
    names are always read as columns, so a column called ``order`` works. No
    row is filtered, deduplicated or trimmed.
    """
    pairs = list(columns.items()) if isinstance(columns, Mapping) else list(columns)
    flagged = set(flags)
    unknown = flagged - {out for out, _ in pairs}
    if unknown:
        raise ValueError(f"flag columns not in the output: {sorted(unknown)}")
    return df.select(
        *[
            (flag_to_boolean(src) if out in flagged else as_column(src)).alias(out)
            for out, src in pairs
        ]
    )


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of the literal ``values`` (NULL never is).

    The filter is a plain ``IN`` list, so it reaches the Parquet scan as a pushed
    filter.
    """
    return df.where(as_column(column).isin(list(values)))
