"""Table upkeep on plain Parquet: day partitions, partition swaps, age tiers, upserts.

Parquet tables have no ``MERGE``, ``DELETE`` or atomic partition exchange,
so each operation is a staged rewrite: the new contents are written first,
then the affected partitions are replaced with dynamic partition overwrite,
and partitions the new contents leave empty are removed explicitly.  What is
staged stays, so an operation that was stopped can be called again with the
same stage folder and finishes what is left.  A single writer per table is
assumed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, StructField, StructType

from vaultforge.functions import month_diff


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def partition_dirs(spark: SparkSession, path: str, col: str) -> list[str]:
    """Values of the ``col=value`` partition folders directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{col}="):
            out.append(name[len(col) + 1:])
    return out


def drop_partitions(spark: SparkSession, path: str, col: str, values: Sequence[str]) -> None:
    """Remove partition folders of a table this job wrote itself."""
    for v in values:
        fs, p = _fs(spark, f"{path}/{col}={v}")
        if fs.exists(p):
            fs.delete(p, True)


def write_by_day(df: DataFrame, path: str, ts: str, part: str = "part_day", sort: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by the date of ``ts``, sorted within partitions.

    Range partitioning on the day and the sort keys gives each task a
    contiguous slice, so a busy day is split across several tasks and every
    task writes few, sorted files.  NULL times land in the default
    partition and read back as a NULL day.
    """
    out = df.withColumn(part, F.to_date(ts))
    keys = [part, *sort]
    write_parts(out.repartitionByRange(*keys).sortWithinPartitions(*keys), path, part)


def write_parts(df: DataFrame, path: str, part: str) -> None:
    """Write a table partitioned by ``part`` that can be read even without rows."""
    df.write.mode("overwrite").partitionBy(part).parquet(path)
    if not partition_dirs(df.sparkSession, path, part):
        keep_schema(df, path, part)


def clone_empty(spark: SparkSession, src: str, dst: str, part: str) -> None:
    """Create an empty table with the schema and partition column of ``src``."""
    write_parts(read_by_day(spark, src, part).limit(0), dst, part)


def keep_schema(like: DataFrame, path: str, part: str) -> None:
    """Add a file without rows to the partition of NULL days, so that a table without rows can be read."""
    empty = like.sparkSession.createDataFrame([], like.drop(part).schema)
    empty.write.mode("append").parquet(f"{path}/{part}=__HIVE_DEFAULT_PARTITION__")


def read_by_day(spark: SparkSession, path: str, part: str) -> DataFrame:
    """A table partitioned by day; the day is a date even where no row has one."""
    return read_parts(spark, path, part, DateType())


def read_parts(spark: SparkSession, path: str, part: str, kind: DataType) -> DataFrame:
    """A partitioned table whose partition column has the given type even without rows."""
    found = spark.read.parquet(path).schema
    return spark.read.schema(StructType([StructField(part, kind) if f.name == part else f for f in found])).parquet(path)


def _part_values(df: DataFrame, part: str) -> set[str]:
    return {str(r[0]) for r in df.select(part).distinct().collect() if r[0] is not None}


def marked(spark: SparkSession, path: str, name: str) -> bool:
    """Whether a step of an operation is done, by its marker in the stage folder."""
    fs, p = _fs(spark, f"{path}/_{name}")
    return fs.exists(p)


def mark(spark: SparkSession, path: str, name: str) -> None:
    fs, p = _fs(spark, f"{path}/_{name}")
    fs.create(p, True).close()


def replace_parts(spark: SparkSession, target: str, staged: str, like: DataFrame, part: str, old: set[str]) -> None:
    """Put the staged partitions into a table in place of its ``old`` ones; doing it again changes nothing.

    Dynamic overwrite leaves a partition alone when the new data has no rows
    for it, so those are removed afterwards.
    """
    rows = spark.read.schema(like.schema).parquet(staged)
    new = _part_values(rows, part)
    if new:
        rows.select(*like.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(target)
    else:
        keep_schema(like, target, part)
    drop_partitions(spark, target, part, sorted(old - new))


def swap_range(spark: SparkSession, a: str, b: str, part: str, lo: dt.date, hi: dt.date, stage: str) -> None:
    """Exchange the day partitions ``lo``..``hi`` (inclusive) of two like tables.

    Both slices are copied to ``stage`` before either table is touched, and a
    marker tells when they are complete.  If the exchange is stopped after
    that, calling it again with the same ``stage`` finishes it; once finished,
    it does nothing.  Swapping the range again in another ``stage`` restores
    both tables.
    """
    if marked(spark, stage, "swapped"):
        return
    in_range = (F.col(part) >= F.lit(lo)) & (F.col(part) <= F.lit(hi))
    tables = {side: read_by_day(spark, path, part) for side, path in (("a", a), ("b", b))}
    if not marked(spark, stage, "staged"):
        for side, table in tables.items():
            write_parts(table.where(in_range), f"{stage}/{side}", part)
        mark(spark, stage, "staged")
    days = {side: _part_values(spark.read.schema(table.schema).parquet(f"{stage}/{side}"), part) for side, table in tables.items()}
    replace_parts(spark, a, f"{stage}/b", tables["a"], part, days["a"])
    replace_parts(spark, b, f"{stage}/a", tables["b"], part, days["b"])
    mark(spark, stage, "swapped")


def tier_of(d: Column, as_of: dt.date, years: int = 2, months: int = 3) -> tuple[Column, Column]:
    """Age tier of a date: (tier_date, tier_kind).

    ``years`` or more calendar years before the clock: the first day of the
    year; else ``months`` or more calendar months: the first day of the
    month; else the day itself (future days too).  NULL stays NULL.
    """
    clock = F.lit(as_of)
    year_gap = F.year(clock) - F.year(d)
    month_gap = month_diff(d, clock)
    tier_date = (
        F.when(year_gap >= years, F.trunc(d, "year"))
        .when(month_gap >= months, F.trunc(d, "month"))
        .otherwise(d)
    )
    kind = (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(year_gap >= years, F.lit("year"))
        .when(month_gap >= months, F.lit("month"))
        .otherwise(F.lit("day"))
    )
    return tier_date, kind


def compact_by_tier(df: DataFrame, ts: str, path: str, as_of: dt.date, years: int = 2, months: int = 3) -> None:
    """Rewrite rows partitioned by age tier, every row kept unchanged.

    Old data merges into month and year partitions, recent data stays
    daily.  The tier is recomputed from ``ts`` (never from a previous tier
    column), so compacting the output again with the same clock writes the
    same partitions.
    """
    write_parts(in_tiers(df, ts, as_of, years, months), path, "tier_date")


def in_tiers(df: DataFrame, ts: str, as_of: dt.date, years: int, months: int) -> DataFrame:
    """The rows with their ``tier_date`` and ``tier_kind``, sorted for a write by tier."""
    tier_date, kind = tier_of(F.to_date(ts), as_of, years, months)
    out = df.drop("tier_date", "tier_kind").withColumn("tier_date", tier_date).withColumn("tier_kind", kind)
    return out.repartitionByRange("tier_date", ts).sortWithinPartitions("tier_date", ts)


def advance_tiers(spark: SparkSession, path: str, ts: str, as_of: dt.date, stage: str, years: int = 2, months: int = 3) -> list[dt.date]:
    """Bring a table that ``compact_by_tier`` wrote up to a later date; return the partitions rewritten.

    Only partitions whose age class has changed are read and merged into
    larger ones; the files of all others stay as they are.  A call that was
    stopped is finished by another with the same ``stage``.
    """
    table = read_by_day(spark, path, "tier_date")
    if not marked(spark, stage, "staged"):
        tier_date, kind = tier_of(F.col("tier_date"), as_of, years, months)
        kept = (F.col("tier_kind") == "month") & (kind != "year")  # its first day alone could still be recent
        moved = table.select("tier_date", "tier_kind").distinct().where(~kept & ((kind != F.col("tier_kind")) | (tier_date != F.col("tier_date"))))
        dates = [r.tier_date for r in moved.select("tier_date").collect()]
        write_parts(in_tiers(table.where(F.col("tier_date").isin(dates)), ts, as_of, years, months), f"{stage}/rows", "tier_date")
        spark.createDataFrame([(d,) for d in dates], "tier_date date").write.mode("overwrite").parquet(f"{stage}/dates")
        mark(spark, stage, "staged")
    old = sorted(r.tier_date for r in spark.read.parquet(f"{stage}/dates").collect())
    if old and not marked(spark, stage, "advanced"):
        replace_parts(spark, path, f"{stage}/rows", table, "tier_date", set(map(str, old)))
    mark(spark, stage, "advanced")
    return old


def changed(old: Sequence[Column], new: Sequence[Column], null_safe: bool) -> Column:
    """True when any attribute differs.

    The default is SQL ``<>``, true only when both sides are non-NULL and
    unequal, so a change to or from NULL alone is not seen; ``null_safe``
    treats NULL as a value.
    """
    tests = []
    for o, n in zip(old, new):
        tests.append(~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False)))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


class ConflictingDeltaError(ValueError):
    """A delta holds two different rows for one key."""


def one_row_per_key(delta: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The delta without exact repeats; different rows for one key raise ``ConflictingDeltaError``."""
    rows = delta.select(*keys, *cols).distinct()
    if not rows.groupBy(*keys).count().where(F.col("count") > 1).isEmpty():
        raise ConflictingDeltaError("the delta has conflicting rows for one key")
    return rows


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Merge ``delta`` into ``target`` on ``keys``: update changed rows, insert new keys.

    Exact repeats in the delta count once; two different delta rows for
    one key raise ``ConflictingDeltaError`` before anything is written.
    Nothing is deleted.  One full outer join on the key does both the
    update and the insert.
    """
    d = one_row_per_key(delta, keys, cols)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    n = d.select(*keys, *[F.col(c).alias(f"_d_{c}") for c in cols], F.lit(True).alias("_in_d"))
    j = t.join(n, list(keys), "full_outer")
    in_t, in_d = F.col("_in_t").isNotNull(), F.col("_in_d").isNotNull()
    diff = changed([F.col(f"_t_{c}") for c in cols], [F.col(f"_d_{c}") for c in cols], null_safe)
    take_delta = (~in_t) | (in_d & diff)
    out = [F.when(take_delta, F.col(f"_d_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in cols]
    return j.select(*keys, *out)


#: The partition column of a bucketed table begins with this and ends with the number of buckets.
BUCKET_OF = "bucket_of_"


def in_bucket(df: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """The rows with the bucket of their key; one key is always in the same bucket."""
    buckets = int(part.removeprefix(BUCKET_OF))
    return df.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> None:
    """Write a table in key buckets, for ``upsert_buckets`` to keep current."""
    part = f"{BUCKET_OF}{buckets}"
    write_parts(in_bucket(df, keys, part).repartition(part), path, part)


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    part = next(c for c in spark.read.parquet(path).columns if c.startswith(BUCKET_OF))
    return read_parts(spark, path, part, IntegerType())


def upsert_buckets(
    spark: SparkSession, path: str, delta: DataFrame, keys: Sequence[str], cols: Sequence[str], stage: str, null_safe: bool = False
) -> list[int]:
    """Merge ``delta`` into a table that ``write_buckets`` wrote, as ``upsert`` does; return the buckets rewritten.

    Rows that change nothing are left out first, so only buckets with a changed
    or new key are rewritten and the files of all others stay as they are.  A
    call that was stopped is finished by another with the same ``stage``.
    """
    table = read_buckets(spark, path)
    part = next(c for c in table.columns if c.startswith(BUCKET_OF))
    if not marked(spark, stage, "staged"):
        rows = in_bucket(one_row_per_key(delta, keys, cols), keys, part)
        old = table.select(part, *keys, *[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
        differs = changed([F.col(f"_t_{c}") for c in cols], [F.col(c) for c in cols], null_safe)
        news = rows.join(old, [part, *keys], "left").where(F.col("_in_t").isNull() | differs).select(part, *keys, *cols)
        write_parts(news, f"{stage}/changes", part)
        changes = read_parts(spark, f"{stage}/changes", part, IntegerType())
        touched = [int(b) for b in _part_values(changes, part)]  # no more than there are buckets
        merged = upsert(table.where(F.col(part).isin(touched)), changes, keys, cols, null_safe)
        write_parts(in_bucket(merged, keys, part).repartition(part), f"{stage}/rows", part)
        mark(spark, stage, "staged")
    touched = _part_values(read_parts(spark, f"{stage}/changes", part, IntegerType()), part)
    if touched and not marked(spark, stage, "merged"):
        replace_parts(spark, path, f"{stage}/rows", table, part, touched)
    mark(spark, stage, "merged")
    return sorted(map(int, touched))
