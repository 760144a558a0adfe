"""How many different users were active in each group, from stored daily summaries.

A summary is a HyperLogLog sketch of the users active in a group on a day.
Sketches of several days merge into one that counts nobody twice, so any
window of whole days is answered without the events, and new events only add
sketches of their own days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.context import DEFAULT_CONTEXT, RunContext, run_dir
from vaultforge.operators.tables import TableStore
from vaultforge.plans.marts import known_events
from vaultforge.sources.staging import Staging

#: Each sketch has 2**14 registers at most: a standard error of 0.8 %.  Small sets are stored as they are.
SKETCH_BITS = 14
WINDOWS = (7, 30, 90, 365)
SUMMARIES = "daily_group_users"


def add_daily_summaries(store: TableStore, events: DataFrame) -> None:
    """Summarise events by group and day, and append the summaries; late events add one more to their day."""
    timed = events.where("event_datetime IS NOT NULL").select("group_id", F.to_date("event_datetime").alias("day"), "user_id")
    sketches = timed.groupBy("group_id", "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    store.append(SUMMARIES, sketches.repartitionByRange("day", "group_id").sortWithinPartitions("day", "group_id"))


def active_users(store: TableStore, as_of: dt.date, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Estimated distinct active users per group in the last days before ``as_of``, for each window with any."""
    first = F.date_sub(F.lit(as_of), F.col("window_days"))
    recent = store.read(SUMMARIES).where((F.col("day") < F.lit(as_of)) & (F.col("day") >= F.lit(as_of - dt.timedelta(days=max(windows)))))
    rows = recent.withColumn("window_days", F.explode(F.array(*map(F.lit, windows)))).where(F.col("day") >= first)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double")
    return rows.groupBy("window_days", "group_id").agg(estimate.alias("approx_active_users"))


def group_active_users_job(spark: SparkSession, folder: str, ctx: RunContext = DEFAULT_CONTEXT) -> DataFrame:
    """Summarise the event log of known users and groups by day, then answer all windows from the summaries."""
    store = TableStore(spark, run_dir(spark, "activity"))
    add_daily_summaries(store, known_events(Staging.read(spark, folder)))
    return active_users(store, ctx.as_of.date())
