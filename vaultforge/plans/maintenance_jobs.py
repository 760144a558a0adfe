"""Upkeep jobs on the dialogs and members tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import DEFAULT_CONTEXT, RunContext, run_dir
from vaultforge.functions import shift_months
from vaultforge.operators.maintenance import (
    advance_tiers,
    clone_empty,
    compact_by_tier,
    read_buckets,
    read_by_day,
    swap_range,
    upsert,
    upsert_buckets,
    write_buckets,
    write_by_day,
)
from vaultforge.operators.quality import assert_none
from vaultforge.sources.staging import read_table

DIALOG_COLUMNS = ["message_id", "message_ts", "message_from", "message_to", "message", "message_group", "message_type"]
PART = "part_day"


def dialogs_day_partitioned_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write dialogs by day of message_ts, sorted by sender and time; report per partition."""
    path = f"{run_dir(spark, 'dialogs_by_day')}/dialogs"
    write_by_day(read_table(spark, folder, model.DIALOGS), path, "message_ts", PART, ["message_from", "message_ts"])
    back = read_by_day(spark, path, PART)
    return back.groupBy(PART).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("message_ts").alias("min_ts"),
        F.max("message_ts").alias("max_ts"),
    )


def fill_types(df: DataFrame) -> DataFrame:
    """NULL message types become the placeholder '0'."""
    return df.withColumn("message_type", F.coalesce(F.col("message_type"), F.lit("0")))


# The inclusive day range exchanged by the swap job.
SWAP_FROM = dt.date(2022, 1, 1)
SWAP_TO = dt.date(2022, 1, 31)


def dialogs_partition_swap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Swap a month of day partitions between dialogs and a repaired copy."""
    base = run_dir(spark, "dialogs_swap")
    dialogs = read_table(spark, folder, model.DIALOGS)
    write_by_day(dialogs, f"{base}/a", "message_ts", PART, ["message_from", "message_ts"])
    write_by_day(fill_types(dialogs), f"{base}/b", "message_ts", PART, ["message_from", "message_ts"])
    swap_range(spark, f"{base}/a", f"{base}/b", PART, SWAP_FROM, SWAP_TO, f"{base}/_stage")
    parts = []
    for side in ("a", "b"):
        t = read_by_day(spark, f"{base}/{side}", PART)
        parts.append(
            t.groupBy(PART).agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("message_type").isNull()).alias("null_types")
            ).select(F.lit(side).alias("side"), PART, "n_rows", "null_types")
        )
    return parts[0].unionByName(parts[1])


REPAIR_MONTHS = 4


def repair_recent(spark: SparkSession, table: str, work: str, ctx: RunContext = DEFAULT_CONTEXT, months: int = REPAIR_MONTHS) -> DataFrame:
    """Set NULL message types to '0' in the last ``months`` calendar months of dialogs stored by day at ``table``.

    Clones the table's layout empty in the folder ``work``, fills the clone
    with the repaired window, asserts the clone is clean, swaps the window's
    day partitions into the table and asserts the table is clean in the
    window.  The window starts with the first day of its first month and
    includes future days; earlier days are neither read nor written.  Give
    each repair its own ``work``; a repair that was stopped while it swapped
    is finished by calling it again with the same one.
    """
    clone = f"{work}/clone"
    clone_empty(spark, table, clone, PART)
    start = spark.range(1).select(shift_months(F.lit(ctx.as_of.date().replace(day=1)), F.lit(1 - months)).cast("date")).first()[0]
    in_window = F.coalesce(F.col(PART) >= F.lit(start), F.lit(False))
    current = read_by_day(spark, table, PART)
    window_rows = fill_types(current.where(in_window))
    window_rows.select(*current.columns).write.mode("append").partitionBy(PART).parquet(clone)
    assert_none(read_by_day(spark, clone, PART), F.col("message_type").isNull(), "clone still has NULL message types")
    swap_range(spark, table, clone, PART, start, dt.date.max, f"{work}/stage")
    after = read_by_day(spark, table, PART)
    assert_none(after, in_window & F.col("message_type").isNull(), "dialogs still have NULL types in the window")
    return after.select(*DIALOG_COLUMNS)


def dialogs_recent_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store dialogs by day, then repair the table's last months."""
    base = run_dir(spark, "dialogs_repair")
    write_by_day(read_table(spark, folder, model.DIALOGS), f"{base}/dialogs", "message_ts", PART, ["message_from", "message_ts"])
    return repair_recent(spark, f"{base}/dialogs", f"{base}/repair")


def age_tier_compaction_job(spark: SparkSession, folder: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Rewrite dialogs partitioned by age tier; report rows per tier."""
    path = f"{run_dir(spark, 'dialogs_tiers')}/dialogs"
    compact_by_tier(read_table(spark, folder, model.DIALOGS), "message_ts", path, ctx.as_of.date())
    return tier_counts(spark, path)


def tier_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_by_day(spark, path, "tier_date").groupBy("tier_date", "tier_kind").agg(F.count(F.lit(1)).alias("n_rows"))


def age_tier_advance_job(spark: SparkSession, folder: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Tier dialogs as of three months ago, then merge only what has aged since; report rows per tier."""
    base = run_dir(spark, "dialogs_tiers")
    before = shift_months(F.lit(ctx.as_of), -3).cast("date")
    earlier = spark.range(1).select(before).first()[0]
    compact_by_tier(read_table(spark, folder, model.DIALOGS), "message_ts", f"{base}/dialogs", earlier)
    advance_tiers(spark, f"{base}/dialogs", "message_ts", ctx.as_of.date(), f"{base}/stage")
    return tier_counts(spark, f"{base}/dialogs")


MEMBER_COLUMNS = ["age", "gender", "email"]


def _upsert_job(null_safe: bool):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        members = read_table(spark, folder, model.MEMBERS)
        delta = read_table(spark, folder, model.MEMBERS_INC)
        merged = upsert(members, delta, ["id"], MEMBER_COLUMNS, null_safe)
        path = f"{run_dir(spark, 'members_snapshot')}/members"
        merged.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return job


members_upsert_job = _upsert_job(False)
members_upsert_job.__doc__ = "Merge the member delta with the plain <> change test; write a new snapshot."
members_upsert_null_safe_job = _upsert_job(True)
members_upsert_null_safe_job.__doc__ = "Merge the member delta with a NULL-safe change test; write a new snapshot."

#: Buckets of the stored member table; about as many as give files of some hundred MB.
MEMBER_BUCKETS = 64


def members_bucket_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the members in key buckets and merge the delta by rewriting only the buckets it changes."""
    base = run_dir(spark, "members_buckets")
    write_buckets(read_table(spark, folder, model.MEMBERS).select("id", *MEMBER_COLUMNS), f"{base}/members", ["id"], MEMBER_BUCKETS)
    upsert_buckets(spark, f"{base}/members", read_table(spark, folder, model.MEMBERS_INC), ["id"], MEMBER_COLUMNS, f"{base}/stage")
    return read_buckets(spark, f"{base}/members").select("id", *MEMBER_COLUMNS)
