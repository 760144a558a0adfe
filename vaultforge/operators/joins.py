"""Join helpers with explicit NULL semantics and size-checked broadcasts.

Spark plans equi-joins itself; these helpers only pin down the semantics the
warehouse needs (``NOT IN`` versus anti join) and decide broadcasts from a
counted size instead of an estimate.  Shuffle joins are left to adaptive
execution, which splits a skewed partition (a hot group or a bot user)
into several tasks at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is broadcast: one or two 64-bit key
# columns stay well under 100 MB in the executors' hash tables.
BROADCAST_ROWS = 1_000_000
# A set of single 64-bit keys is broadcast up to this many rows.
BROADCAST_KEYS = 4_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The size is counted, not estimated, so the broadcast has a proven bound;
    above it the join stays a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def key_lookup(keys: DataFrame) -> DataFrame:
    """Distinct ``keys`` to look rows up in, as the right side of a join.

    Few keys are broadcast.  Otherwise each task hashes its share of the keys
    and lets the other side stream past, which needs no sort of that side.
    """
    return broadcast_if_small(keys.hint("shuffle_hash"))


def rows_asked_for(table: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` whose ``key`` occurs in ``asked``, which has at most ``BROADCAST_KEYS`` rows.

    A small delivery is compared with a large table this way: only the
    delivery's keys and what they match move, never the table.
    """
    return table.join(F.broadcast(asked.select(key).where(F.col(key).isNotNull()).distinct()), key, "left_semi")


def unknown_keys(rows: DataFrame, columns: Sequence[str], ids: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``columns`` that column ``key`` of ``ids`` lacks, under that name; NULL is none of them.

    Most references are good, so these are few even where the known ids are
    many.  Rows marked by them stay where they are; a lookup among many ids
    would shuffle every row.
    """
    asked = rows.select(F.explode(F.array(*columns)).alias(key)).where(F.col(key).isNotNull()).distinct()
    return asked.join(key_lookup(ids.select(key)), key, "left_anti")


def not_in(df: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows where ``df[col] NOT IN (SELECT parent_col FROM parent)``.

    Three-valued logic: a NULL probe never passes; one NULL in the subquery
    makes every probe unknown, so nothing passes; an empty subquery lets
    every probe pass, NULL included.  The two guards are one scalar
    aggregate of the parent, so the row work stays a hash anti join instead
    of the nested loop Spark plans for a nullable ``NOT IN``.
    """
    guard = parent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(parent_col).isNull()).alias("nulls"),
    ).first()
    if guard["n"] == 0:
        return df
    if guard["nulls"] > 0:
        return df.where(F.lit(False))
    keys = parent.select(F.col(parent_col).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
