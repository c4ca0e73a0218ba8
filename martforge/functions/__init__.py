"""Column-level functions: flags, tiers, text pointers and generated names."""

from martforge.functions.columns import flag_to_boolean, integer_pointer, tier
from martforge.functions.names import as_column, pivot_column_name, pivot_column_name_expr

__all__ = [
    "as_column",
    "flag_to_boolean",
    "integer_pointer",
    "pivot_column_name",
    "pivot_column_name_expr",
    "tier",
]
