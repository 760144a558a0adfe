"""Data-quality checks that return the violating rows or their counts.

Parquet tables cannot enforce ``PRIMARY KEY``, ``FOREIGN KEY``, ``CHECK`` or
``NOT NULL`` declarations, so each declaration is a validation job here.
Every check pre-aggregates per key value before any join, so a repeated or
hot value costs one row in the shuffle, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.operators.joins import broadcast_if_small


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Positional ``UNION ALL``; the first frame names the columns."""
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def key_profile(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], approx_rsd: float | None = None) -> DataFrame:
    """Row count beside distinct non-NULL key count, one row per dataset.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with
    that relative standard deviation, which needs no distinct shuffle.
    """
    parts = []
    for name, (df, keys) in tables.items():
        if len(keys) == 1:
            key = F.col(keys[0])
        else:
            key = F.when(
                F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False), F.struct(*keys)
            )
        if approx_rsd is None:
            distinct = F.count_distinct(key).alias("distinct_keys")
        else:
            distinct = F.approx_count_distinct(
                F.to_json(key) if len(keys) > 1 else key, approx_rsd
            ).cast("double").alias("approx_keys")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total_rows"), distinct).select(
                F.lit(name).alias("dataset"), "*"
            )
        )
    return union_all(parts)


def date_bounds(tables: Mapping[str, tuple[DataFrame, str]], floor, as_of) -> DataFrame:
    """Per dataset: latest time before the clock, earliest time not before ``floor``.

    NULL times are ignored; both flags are NULL for a dataset without times.
    """
    parts = []
    for name, (df, ts) in tables.items():
        parts.append(
            df.agg(
                (F.max(ts) < F.lit(as_of).cast("timestamp_ntz")).alias("no_future_dates"),
                (F.min(ts) >= F.lit(floor).cast("timestamp_ntz")).alias("no_false_start_dates"),
            ).select(F.lit(name).alias("dataset"), "*")
        )
    return union_all(parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeats and NULL keys included."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    )


def assert_none(df: DataFrame, cond: Column, message: str) -> None:
    """Fail with ``message`` if any row matches ``cond``.

    The check is a filter followed by ``isEmpty``, so it cannot be pruned
    away the way a projected ``raise_error`` is under a count.
    """
    if not df.where(cond).isEmpty():
        raise AssertionError(message)


def pk_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur in two or more rows, with their row counts."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))


def fk_violations(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values without a parent, with the number of child rows holding them."""
    values = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    keys = parent.select(F.col(parent_col).alias("missing_value")).where(F.col("missing_value").isNotNull()).distinct()
    return values.join(broadcast_if_small(keys), "missing_value", "left_anti")


def check_violations(df: DataFrame, key: str, rules: Mapping[str, Column]) -> DataFrame:
    """Per rule and key value: rows where the rule is false (NULL passes).

    All rules are evaluated in one scan; each violating row yields one
    ``(rule, key)`` tuple, and tuples are counted.
    """
    names = list(rules)
    flags = F.array(*[F.when(~F.coalesce(rules[n], F.lit(True)), F.lit(n)) for n in names])
    hits = df.select(F.col(key).alias("key_value"), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule"))
    return hits.groupBy("rule", "key_value").agg(F.count(F.lit(1)).alias("n_rows")).select("rule", "key_value", "n_rows")


def null_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NULL count of each required column, 0 included, from one scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")
