"""Field rules for delimited deliveries: integers, timestamps, booleans, widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words accepted for a boolean field, compared case-insensitively.
BOOL_TRUE = ("true", "t", "1", "yes", "y")
BOOL_FALSE = ("false", "f", "0", "no", "n")

INT_PATTERN = r"^-?[0-9]+\z"
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(s: Column | str) -> Column:
    """True when the text is an optional '-' and digits that fit in 64 bits."""
    s = _c(s)
    return s.rlike(INT_PATTERN) & s.try_cast("bigint").isNotNull()


def is_ts_text(s: Column | str) -> Column:
    """True for a valid 'yyyy-MM-dd HH:mm:ss' with up to six fraction digits."""
    s = _c(s)
    return s.rlike(TS_PATTERN) & s.try_cast("timestamp_ntz").isNotNull()


def parse_bool(s: Column | str) -> Column:
    """Boolean from the accepted words; NULL for anything else."""
    low = F.lower(_c(s))
    return F.when(low.isin(*BOOL_TRUE), F.lit(True)).when(
        low.isin(*BOOL_FALSE), F.lit(False)
    )


def _byte_at(b: Column, pos: int) -> Column:
    return F.hex(F.substring(b, pos, 1))


def cut_utf8(s: Column | str, max_bytes: int) -> Column:
    """Longest prefix of whole characters within ``max_bytes`` UTF-8 bytes.

    Values that fit are returned unchanged.  Otherwise the bytes are cut at
    ``max_bytes`` and, if the cut falls inside a character (the next byte is
    a continuation byte, 0x80-0xBF), the partial character's bytes are
    dropped before decoding, so the result is always valid text.
    """
    s = _c(s)
    b = F.encode(s, "UTF-8")
    n = max_bytes

    def is_cont(pos: int) -> Column:
        h = _byte_at(b, pos)
        return (h >= F.lit("80")) & (h < F.lit("C0"))

    def is_lead(pos: int) -> Column:
        return _byte_at(b, pos) >= F.lit("C0")

    keep = (
        F.when(~is_cont(n + 1), F.lit(n))
        .when(is_lead(n), F.lit(n - 1))
        .when(is_lead(n - 1), F.lit(n - 2))
        .otherwise(F.lit(n - 3))
    )
    cut = F.decode(F.substring(b, F.lit(1), keep), "UTF-8")
    return F.when(F.octet_length(s) <= n, s).otherwise(cut)
