"""Calendar arithmetic on zoneless timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_diff(a: Column | str, b: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``a`` to ``b``.

    Unlike ``months_between`` (fractional) and ``timestampdiff(MONTH)``
    (whole months elapsed), 31 January to 1 February counts as 1.
    """
    a, b = _c(a), _c(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def shift_months(ts: Column | str, n: Column | int) -> Column:
    """Move a timestamp by ``n`` calendar months, keeping the time of day.

    The day is clamped to the last day of the target month.
    """
    n = F.lit(n) if isinstance(n, int) else n
    return F.timestamp_add("MONTH", n, _c(ts))


def trunc_day(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, still zoneless."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def minus_years(ts: dt.datetime, years: int) -> dt.datetime:
    """A fixed clock moved back by whole years (29 February to 28)."""
    try:
        return ts.replace(year=ts.year - years)
    except ValueError:
        return ts.replace(year=ts.year - years, day=28)
