"""Aggregation helpers that stay skew-safe at scale."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows that one task sorts or groups at once; with a handful of columns, about 100 MB.
TASK_ROWS = 1_000_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as give each about ``TASK_ROWS`` of ``rows`` rows.

    More data then means more tasks, not larger ones.  Small data still goes to
    every core.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *keys)


def distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Several exact ``count(DISTINCT ...)`` per group in one shuffle.

    ``measures`` maps an output name to ``(condition, value)``: the measure
    counts distinct non-NULL ``value`` over rows where ``condition`` holds.
    Each input row is exploded into one ``(measure, value)`` tuple per
    measure it feeds, the tuples are deduplicated (with a map-side partial
    aggregate, so a hot group is collapsed before the shuffle), and a final
    grouped count per measure is pivoted into columns.  This replaces the
    ``Expand`` Spark plans for several distinct aggregates, which copies
    every row once per measure before shuffling.
    Groups with no tuple for a measure get 0.  Values of one type keep it, since
    numbers take less room than their texts; mixed ones are compared as text.
    """
    names = list(measures)
    types = {field.dataType for field in df.select(*(val.alias(name) for name, (_, val) in measures.items())).schema}
    shared = types.pop() if len(types) == 1 else "string"
    tagged = F.array(
        *[
            F.when(cond & val.isNotNull(), F.struct(F.lit(i).alias("m"), val.cast(shared).alias("v")))
            for i, (cond, val) in enumerate(measures.values())
        ]
    )
    exploded = df.select(*by, F.explode(F.filter(tagged, lambda x: x.isNotNull())).alias("t"))
    tuples = exploded.select(*by, F.col("t.m").alias("m"), F.col("t.v").alias("v")).distinct()
    counts = tuples.groupBy(*by).agg(
        *[F.count_if(F.col("m") == i).alias(n) for i, n in enumerate(names)]
    )
    return counts


def cube_counts(df: DataFrame, by: Mapping[str, str], measures: Mapping[str, str]) -> DataFrame:
    """Distinct values of several columns for every combination of dimensions, subtotals included.

    ``by`` maps a name used in ``level`` to a column, ``measures`` an output
    name to the column whose distinct values it counts.  Each value is shuffled
    once, with the set of dimension values it occurs with.  It then adds one to
    each subtotal that it belongs to, and those are summed before the second
    shuffle; a plain ``cube`` with distinct counts shuffles every row once per
    subtotal and measure.
    """
    columns = list(by.values())
    levels = [[n for i, n in enumerate(by) if mask >> i & 1] for mask in range(2 ** len(by))]

    def subtotals(at: Column) -> Column:
        rows = []
        for level in levels:
            values = [(at[c] if n in level else F.lit(None).cast(df.schema[c].dataType)).alias(c) for n, c in by.items()]
            rows.append(F.struct(F.lit("+".join(level) or "all").alias("level"), *values))
        return F.array(*rows)

    counted = []
    for name, value in measures.items():
        places = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.collect_set(F.struct(*columns)).alias("places"))
        keys = F.array_distinct(F.flatten(F.transform("places", subtotals)))
        counted.append(places.select(F.explode(keys).alias("at"), F.lit(name).alias("measure")))
    rows = reduce(DataFrame.unionByName, counted)
    sums = rows.groupBy("at").agg(*[F.count_if(F.col("measure") == name).alias(name) for name in measures])
    return sums.select("at.*", *measures)
