"""Surrogate hash keys for hubs and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest signed 64-bit value: clearing the top bit keeps keys non-negative.
HASH_MASK = 9223372036854775807

NULL_MARK = "\\N"
SEPARATOR = "|"


def _part(c: Column | str, text: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    s = col.cast("string")
    if text:
        s = F.replace(F.replace(s, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))
    return F.coalesce(s, F.lit(NULL_MARK))


def hash_key(*cols: Column | str, text: bool = False) -> Column:
    """Order-sensitive 63-bit key of one or more columns.

    The parts are cast to strings, a NULL becomes ``\\N`` and the parts are
    joined with ``|`` (with ``\\`` and ``|`` escaped when ``text`` is set), so
    ``(1, NULL)`` and ``(NULL, 1)`` differ.  The key is the first 16 hex
    digits of the MD5 of that string with the top bit cleared.  The same
    formula is expressible in other SQL engines, which lets reference
    queries reproduce the keys exactly.
    """
    if not cols:
        raise ValueError("hash_key needs at least one column")
    parts = [_part(c, text) for c in cols]
    s = parts[0] if len(parts) == 1 else F.concat_ws(SEPARATOR, *parts)
    return (
        F.conv(F.substring(F.md5(s), 1, 16), 16, -10)
        .cast("bigint")
        .bitwiseAND(F.lit(HASH_MASK))
    )
