"""Exact division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` of two integers as ``decimal(38,18)``, rounded half-up once.

    A zero or NULL divisor gives NULL instead of an error.  Dividing
    ``decimal(38,18)`` by ``decimal(19,0)`` keeps 18 fraction digits, so the
    quotient is rounded a single time.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("decimal(38,18)"), den.cast("decimal(19,0)")).cast(
        "decimal(38,18)"
    )
