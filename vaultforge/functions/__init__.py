"""Column expressions used across the jobs; all are built-in Spark SQL."""

from vaultforge.functions.keys import hash_key, HASH_MASK
from vaultforge.functions.dates import (
    month_diff,
    shift_months,
    trunc_day,
    minus_years,
)
from vaultforge.functions.numeric import exact_ratio
from vaultforge.functions.text import (
    cut_utf8,
    is_int_text,
    is_ts_text,
    parse_bool,
    BOOL_TRUE,
    BOOL_FALSE,
)

__all__ = [
    "hash_key",
    "HASH_MASK",
    "month_diff",
    "shift_months",
    "trunc_day",
    "minus_years",
    "exact_ratio",
    "cut_utf8",
    "is_int_text",
    "is_ts_text",
    "parse_bool",
    "BOOL_TRUE",
    "BOOL_FALSE",
]
