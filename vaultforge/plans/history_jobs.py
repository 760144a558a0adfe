"""Marts and loads that keep time: membership periods, member versions, join cohorts and admins' work."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import run_dir
from vaultforge.functions import exact_ratio
from vaultforge.operators.aggregates import dealt
from vaultforge.operators.joins import broadcast_if_small
from vaultforge.operators.maintenance import changed
from vaultforge.operators.tables import TableStore
from vaultforge.plans.maintenance_jobs import MEMBER_COLUMNS
from vaultforge.plans.marts import known_events, known_group_keys, known_user_keys
from vaultforge.sources.staging import Staging, read_table


def conversion_by_cohort(st: Staging) -> DataFrame:
    """Joiners, those of them who wrote, and the ratio, per group and month of joining.

    A user joins a group with the first timed add there; users without a timed
    add share a NULL month.  Writers are NULL in a group without messages.
    """
    pair = ["group_id", "user_id"]
    joiners = known_events(st, ("add",)).groupBy(*pair).agg(F.min("event_datetime").alias("joined_at"))
    messages = st.dialogs.where(F.col("message_id").isNotNull() & F.col("message_group").isNotNull())
    senders = messages.select(F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id")).distinct()
    cohorts = joiners.join(senders.withColumn("wrote", F.lit(True)), pair, "left").groupBy(
        "group_id", F.trunc("joined_at", "month").alias("join_month")
    ).agg(F.count(F.lit(1)).alias("cnt_added_users"), F.count("wrote").alias("writers"))
    written_in = senders.select("group_id", F.lit(True).alias("has_messages")).distinct()
    return cohorts.join(written_in, "group_id", "left").withColumn("writers", F.when(F.col("has_messages"), F.col("writers"))).select(
        "group_id",
        "join_month",
        "cnt_added_users",
        F.col("writers").alias("cnt_users_in_group_with_messages"),
        exact_ratio("writers", "cnt_added_users").alias("group_conversion"),
    )


def membership_periods(st: Staging) -> DataFrame:
    """When each user belonged to each group: ``joined_at`` and ``left_at``, NULL for a current member.

    Events count by time, leaves before adds at the same moment.  Only those
    that change the membership matter: an add after a leave or after nothing,
    and a leave after an add.  Repeats sort next to each other and so change
    nothing.  Users are looked up for the periods, which are fewer than the events.
    """
    pair = ["group_id", "user_id"]
    events = st.group_log.where("event IN ('add', 'leave') AND event_datetime IS NOT NULL AND user_id IS NOT NULL")
    events = events.join(known_group_keys(st), "group_id", "left_semi").select(*pair, "event_datetime", (F.col("event") == "add").alias("joins"))
    events = dealt(events, st.group_log.count(), *pair)
    in_time = Window.partitionBy(*pair).orderBy("event_datetime", "joins")
    turns = events.withColumn("member", F.lag("joins", 1, False).over(in_time)).where("joins != member")
    periods = turns.withColumn("left_at", F.lead("event_datetime").over(in_time)).where("joins")
    return periods.join(known_user_keys(st), "user_id", "left_semi").select(
        *pair,
        F.col("event_datetime").cast("timestamp_ntz").alias("joined_at"),
        F.col("left_at").cast("timestamp_ntz").alias("left_at"),
    )


def admin_activity(st: Staging, admin_dialogs: DataFrame, admin_log: DataFrame) -> DataFrame:
    """Messages that known admins wrote and users they added in their own groups, over both clients' tables."""
    admins = st.groups.select(F.col("id").alias("group_id"), "admin_id").join(known_user_keys(st, "admin_id"), "admin_id", "left_semi")
    own = broadcast_if_small(admins)
    key = ["group_id", "admin_id"]

    def both(ours: DataFrame, theirs: DataFrame, *columns: str) -> DataFrame:
        return ours.select(*columns).unionByName(theirs.select(*columns))

    messages = both(st.dialogs, admin_dialogs, "message_group", "message_from", "message_id").toDF(*key, "message_id")
    written = messages.where("message_id IS NOT NULL").join(own, key, "left_semi").distinct()
    events = both(st.group_log, admin_log, "group_id", "user_id_from", "user_id", "event").where("event = 'add' AND user_id != user_id_from")
    added = events.select("group_id", F.col("user_id_from").alias("admin_id"), "user_id").join(own, key, "left_semi").distinct()
    added = added.join(known_user_keys(st), "user_id", "left_semi")
    counts = [rows.groupBy(*key).agg(F.count(F.lit(1)).alias(name)) for rows, name in ((written, "messages_written"), (added, "users_added"))]
    return admins.join(counts[0], key, "left").join(counts[1], key, "left").fillna(0, ["messages_written", "users_added"]).select(*key, "messages_written", "users_added")


def new_versions(current: DataFrame, delta: DataFrame, key: str, attributes: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The delta rows that are new or differ from the current version, and those in conflict.

    Exact repeats count once.  Different delta rows for one key are a conflict,
    and none of them becomes a version.  NULL is a value like any other.
    """
    rows = delta.select(key, *attributes).distinct()
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*attributes)).alias("row"))
    single = per_key.where("n = 1").select(key, "row.*")
    conflicts = rows.join(per_key.where("n > 1"), key, "left_semi")
    old = current.select(key, *[F.col(a).alias(f"old_{a}") for a in attributes], F.lit(True).alias("known"))
    differs = changed([F.col(f"old_{a}") for a in attributes], [F.col(a) for a in attributes], null_safe=True)
    return single.join(old, key, "left").where(F.col("known").isNull() | differs).select(key, *attributes), conflicts


def latest_versions(versions: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """The version of each key with the highest ``load_no``."""
    return versions.groupBy(key).agg(F.max_by(F.struct(*attributes), "load_no").alias("row")).select(key, "row.*")


def load_versions(store: TableStore, name: str, delta: DataFrame, load_no: int, key: str, attributes: Sequence[str]) -> None:
    """Append a load's new versions to a history table and its conflicts to ``<name>_conflicts``.

    Stored versions are never rewritten, and loading the same delta again adds nothing.
    """
    current = latest_versions(store.read(name), key, attributes)
    for table, rows in zip((name, f"{name}_conflicts"), new_versions(current, delta, key, attributes), strict=True):
        store.append(table, rows.withColumn("load_no", F.lit(load_no)))


def member_history(store: TableStore) -> DataFrame:
    """All versions of the members, with a flag for the current one."""
    versions = store.read("member_history")
    last = versions.groupBy("id").agg(F.max("load_no").alias("last"))
    return versions.join(last, "id").select("id", "load_no", *MEMBER_COLUMNS, (F.col("load_no") == F.col("last")).alias("is_current"))


def conversion_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_by_cohort(Staging.read(spark, folder))


def group_membership_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    return membership_periods(Staging.read(spark, folder))


def admin_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return admin_activity(Staging.read(spark, folder), read_table(spark, folder, model.ADMIN_DIALOGS), read_table(spark, folder, model.ADMIN_GROUP_LOG))


def member_history_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the member snapshot as first versions, then append what the delta changed."""
    store = TableStore(spark, run_dir(spark, "member_history"))
    snapshot = read_table(spark, folder, model.MEMBERS).select("id", *MEMBER_COLUMNS, F.lit(1).alias("load_no"))
    store.append("member_history", snapshot)
    load_versions(store, "member_history", read_table(spark, folder, model.MEMBERS_INC), 2, "id", MEMBER_COLUMNS)
    return member_history(store)
