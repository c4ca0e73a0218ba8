"""Domain-free operators over DataFrames: projections, joins, reshaping,
data checks, pointer walks and sketches."""

from martforge.operators.joins import (
    attach,
    enrich,
    enrich_all,
    fits_broadcast,
    fits_broadcast_many,
    lookup_side,
    missing_from,
    sized_side,
)
from martforge.operators.lineage import find_cycles, walk_to_roots
from martforge.operators.projection import keep_values, stage
from martforge.operators.quality import (
    Check,
    accepted_range,
    accepted_values,
    count_failures,
    not_null,
    reconcile,
    relationship,
    run_checks,
    unique,
    unique_combination,
    violations,
)
from martforge.operators.reshape import (
    collect_domain,
    distinct_keys,
    lookup_domain,
    ordered_list,
    pivot_by_lookup,
    pivot_columns,
    pivot_slots,
    rows_named,
    total,
)
from martforge.operators.sketches import approx_distinct_by

__all__ = [
    "Check",
    "accepted_range",
    "accepted_values",
    "approx_distinct_by",
    "attach",
    "collect_domain",
    "count_failures",
    "distinct_keys",
    "enrich",
    "enrich_all",
    "find_cycles",
    "fits_broadcast",
    "fits_broadcast_many",
    "keep_values",
    "lookup_domain",
    "lookup_side",
    "missing_from",
    "not_null",
    "ordered_list",
    "pivot_by_lookup",
    "pivot_columns",
    "pivot_slots",
    "reconcile",
    "relationship",
    "rows_named",
    "run_checks",
    "sized_side",
    "stage",
    "total",
    "unique",
    "unique_combination",
    "violations",
    "walk_to_roots",
]
