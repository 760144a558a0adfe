"""Marts over the social-network warehouse.

The central question: for the ten oldest groups that people joined, how many
of the users who joined a group wrote in it, per joined user.  The other
marts profile groups and users, rank inviters and break messages down by
sender demographics.  All of them are row-level definitions over the staging
tables, with the vault's hash key carried for joining back to hubs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import DEFAULT_CONTEXT, RunContext
from vaultforge.functions import exact_ratio, hash_key, minus_years, trunc_day
from vaultforge.operators.aggregates import distinct_counts
from vaultforge.operators.joins import broadcast_if_small, key_lookup
from vaultforge.sources.staging import Staging

TOP_K = 10


def known_user_keys(st: Staging, name: str = "user_id") -> DataFrame:
    """Distinct chat_users ids to look rows up in."""
    keys = st.users.select(F.col("id").alias(name)).where(F.col(name).isNotNull()).distinct()
    return key_lookup(keys)


def known_group_keys(st: Staging, name: str = "group_id") -> DataFrame:
    keys = st.groups.select(F.col("id").alias(name)).where(F.col(name).isNotNull()).distinct()
    return key_lookup(keys)


def known_events(st: Staging, events: tuple[str, ...] | None = None, groups_known: bool = True) -> DataFrame:
    """group_log rows (event text exact) whose user and, optionally, group are known."""
    gl = st.group_log
    if events is not None:
        gl = gl.where(F.col("event").isin(*events))
    gl = gl.join(known_user_keys(st), "user_id", "left_semi")
    if groups_known:
        gl = gl.join(known_group_keys(st), "group_id", "left_semi")
    return gl


def joiner_counts(st: Staging) -> DataFrame:
    """Per group with an add: distinct users who joined (``cnt_added_users``)."""
    adds = known_events(st, ("add",)).select("group_id", "user_id").distinct()
    return adds.groupBy("group_id").agg(F.count(F.lit(1)).alias("cnt_added_users"))


def settle(top: DataFrame) -> DataFrame:
    """Compute a limited result once and keep it as a small local frame.

    Only frames bounded by a ``limit`` (the ten oldest groups) go through
    here, so the rows passing the driver are bounded too.
    """
    return top.sparkSession.createDataFrame(top.collect(), top.schema)


def ids_of(top: DataFrame) -> list:
    return [r["group_id"] for r in top.select("group_id").collect()]


def oldest_groups(st: Staging, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` candidate groups registered first (NULL last, ties by id)."""
    groups = st.groups.select(F.col("id").alias("group_id"), "registration_dt")
    ranked = candidates.join(groups, "group_id")
    return ranked.orderBy(F.col("registration_dt").asc_nulls_last(), F.col("group_id")).limit(k)


def writer_counts(st: Staging, group_ids: list | None = None) -> DataFrame:
    """Per group with a message: distinct senders that are known users.

    Only dialogs rows with a message id count.  ``group_ids`` (a short
    list, e.g. the ten oldest groups) becomes an ``IN`` filter that Parquet
    applies in the scan.  A group whose messages all have unknown senders
    gets 0.
    """
    msgs = st.dialogs.where(F.col("message_id").isNotNull() & F.col("message_group").isNotNull())
    if group_ids is not None:
        msgs = msgs.where(F.col("message_group").isin(*group_ids))
    msgs = msgs.select(F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"))
    pairs = msgs.distinct()
    users = known_user_keys(st).withColumn("_known", F.lit(True))
    flagged = pairs.join(users, "user_id", "left")
    return flagged.groupBy("group_id").agg(
        F.count_if(F.col("_known").isNotNull()).alias("cnt_users_in_group_with_messages")
    )


def group_joiners(st: Staging, k: int = TOP_K) -> DataFrame:
    """Distinct joiners of the ``k`` oldest groups with adds, fewest first."""
    counts = joiner_counts(st)
    top = oldest_groups(st, counts, k)
    return top.select(
        hash_key("group_id").alias("hk_group_id"),
        "group_id",
        F.col("registration_dt").cast("timestamp_ntz").alias("registration_dt"),
        "cnt_added_users",
    ).orderBy("cnt_added_users", "group_id")


def group_writers(st: Staging) -> DataFrame:
    """Distinct known writers per known group that has messages."""
    w = writer_counts(st).join(known_group_keys(st), "group_id", "left_semi")
    return w.select(hash_key("group_id").alias("hk_group_id"), "group_id", "cnt_users_in_group_with_messages")


def _conversion(joined: DataFrame) -> DataFrame:
    return joined.withColumn(
        "group_conversion", exact_ratio("cnt_users_in_group_with_messages", "cnt_added_users")
    )


def group_conversion(st: Staging, k: int = TOP_K) -> DataFrame:
    """Joiners, writers and writers per joiner for the ``k`` oldest groups.

    Groups without an add are excluded before the limit; a leaver still
    counts as joined; writers need not have joined, so the ratio can exceed
    1; a group without messages has NULL writers and a NULL ratio.
    The ten groups are picked first, so the message side only reads their
    messages.
    """
    top = settle(oldest_groups(st, joiner_counts(st), k))
    writers = writer_counts(st, ids_of(top))
    out = _conversion(top.join(writers, "group_id", "left"))
    return out.select(
        hash_key("group_id").alias("hk_group_id"),
        "group_id",
        "cnt_added_users",
        "cnt_users_in_group_with_messages",
        "group_conversion",
    ).orderBy(F.col("group_conversion").desc_nulls_last(), "group_id")


def group_conversion_all(st: Staging) -> DataFrame:
    """The conversion of every group with an add, not only the oldest."""
    counts = joiner_counts(st)
    groups = st.groups.select(F.col("id").alias("group_id"), "registration_dt")
    out = _conversion(counts.join(groups, "group_id").join(writer_counts(st), "group_id", "left"))
    return out.select(
        hash_key("group_id").alias("hk_group_id"),
        "group_id",
        F.col("registration_dt").cast("timestamp_ntz").alias("registration_dt"),
        "cnt_added_users",
        "cnt_users_in_group_with_messages",
        "group_conversion",
    )


def adder_counts(st: Staging, event: str = "add", name: str = "cnt_added_users") -> DataFrame:
    """Per group: distinct non-NULL ``user_id_from`` over known events of a type."""
    ev = known_events(st, (event,)).select("group_id", "user_id_from")
    pairs = ev.where(F.col("user_id_from").isNotNull()).distinct()
    return pairs.groupBy("group_id").agg(F.count(F.lit(1)).alias(name))


def _oldest_with_adds(st: Staging, k: int) -> DataFrame:
    with_adds = known_events(st, ("add",)).select("group_id").distinct()
    return oldest_groups(st, with_adds, k)


def group_adders(st: Staging, k: int = TOP_K) -> DataFrame:
    """Distinct adders of the ``k`` oldest groups with adds, most first."""
    top = _oldest_with_adds(st, k)
    out = top.join(adder_counts(st), "group_id", "left").fillna(0, ["cnt_added_users"])
    return out.select(hash_key("group_id").alias("hk_group_id"), "group_id", "cnt_added_users").orderBy(
        F.col("cnt_added_users").desc(), "group_id"
    )


def event_conversion(st: Staging, k: int = TOP_K) -> DataFrame:
    """Logged writers per adder for the ``k`` oldest groups, from the log alone.

    Writers are distinct ``user_id_from`` on message events, adders the same
    on add events; no messages gives 0 and no adders a NULL ratio.
    """
    top = _oldest_with_adds(st, k)
    adders = adder_counts(st)
    writers = adder_counts(st, "message", "cnt_users_in_group_with_messages")
    out = top.join(adders, "group_id", "left").join(writers, "group_id", "left")
    out = out.fillna(0, ["cnt_added_users", "cnt_users_in_group_with_messages"])
    out = _conversion(out)
    return out.select(
        hash_key("group_id").alias("hk_group_id"),
        "group_id",
        "cnt_added_users",
        "cnt_users_in_group_with_messages",
        "group_conversion",
    ).orderBy(F.col("group_conversion").desc_nulls_last(), "group_id")


# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5%
# error is five standard deviations away.
APPROX_RSD = 0.01


def group_conversion_approx(st: Staging, k: int = TOP_K) -> DataFrame:
    """The flagship conversion with sketch-based distinct counts.

    The ten groups are chosen exactly; joiners and writers are
    HyperLogLog++ estimates, which aggregate map-side without a distinct
    shuffle, so a hot group costs one sketch instead of one task's worth of
    user ids.
    """
    top = settle(_oldest_with_adds(st, k))
    ids = ids_of(top)
    adds = known_events(st, ("add",)).where(F.col("group_id").isin(*ids))
    joiners = adds.groupBy("group_id").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_added_users")
    )
    msgs = st.dialogs.where(F.col("message_id").isNotNull()).select(
        F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id")
    )
    msgs = msgs.where(F.col("group_id").isin(*ids))
    users = known_user_keys(st).withColumn("_known", F.lit(True))
    flagged = msgs.join(users, "user_id", "left")
    writers = flagged.groupBy("group_id").agg(
        F.approx_count_distinct(F.when(F.col("_known").isNotNull(), F.col("user_id")), APPROX_RSD)
        .cast("double")
        .alias("approx_writers")
    )
    out = top.join(joiners, "group_id", "left").join(writers, "group_id", "left")
    out = out.withColumn(
        "approx_conversion", F.try_divide(F.col("approx_writers"), F.col("approx_added_users"))
    )
    return out.select("group_id", "approx_added_users", "approx_writers", "approx_conversion").orderBy(
        F.col("approx_conversion").desc_nulls_last(), "group_id"
    )


def group_joiners_approx(st: Staging) -> DataFrame:
    """Estimated distinct joiners of every group with an add."""
    adds = known_events(st, ("add",))
    return adds.groupBy("group_id").agg(
        F.approx_count_distinct("user_id", APPROX_RSD).cast("double").alias("approx_added_users")
    )


def group_activity_summary(st: Staging) -> DataFrame:
    """One profile row per group: joiners, leavers, adders, events, span, writers, messages."""
    ev = known_events(st, None, groups_known=False)
    is_add, is_leave = F.col("event") == "add", F.col("event") == "leave"
    people = distinct_counts(
        ev,
        ["group_id"],
        {
            "joiners": (is_add, F.col("user_id")),
            "leavers": (is_leave, F.col("user_id")),
            "adders": (is_add, F.col("user_id_from")),
        },
    )
    span = ev.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_datetime").alias("first_event"),
        F.max("event_datetime").alias("last_event"),
    )
    msgs = st.dialogs.where(F.col("message_id").isNotNull() & F.col("message_group").isNotNull())
    users = known_user_keys(st, "message_from").withColumn("_known", F.lit(True))
    msgs = msgs.select(F.col("message_group").alias("group_id"), "message_id", "message_from").join(
        users, "message_from", "left"
    )
    talk = distinct_counts(
        msgs,
        ["group_id"],
        {
            "writers": (F.col("_known").isNotNull(), F.col("message_from")),
            "messages": (F.lit(True), F.col("message_id")),
        },
    )
    groups = st.groups.select(F.col("id").alias("group_id"), "admin_id")
    out = groups.join(people, "group_id", "left").join(span, "group_id", "left").join(talk, "group_id", "left")
    out = out.fillna(0, ["joiners", "leavers", "adders", "events", "writers", "messages"])
    return out.select(
        "group_id", "admin_id", "joiners", "leavers", "adders", "events",
        F.col("first_event").cast("timestamp_ntz").alias("first_event"),
        F.col("last_event").cast("timestamp_ntz").alias("last_event"),
        "writers", "messages",
    )


def user_activity_summary(st: Staging) -> DataFrame:
    """One profile row per user: groups joined, messages sent and received, span sent."""
    users = st.users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    adds = st.group_log.where(F.col("event") == "add").join(known_group_keys(st), "group_id", "left_semi")
    joined = adds.select("user_id", "group_id").distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("groups_joined")
    )
    d = st.dialogs.where(F.col("message_id").isNotNull())
    both = d.select(
        F.explode(
            F.array(
                F.struct(F.col("message_from").alias("user_id"), F.lit(0).alias("m")),
                F.struct(F.col("message_to").alias("user_id"), F.lit(1).alias("m")),
            )
        ).alias("t"),
        "message_id",
    ).select("t.user_id", "t.m", "message_id")
    tuples = both.where(F.col("user_id").isNotNull()).distinct()
    counts = tuples.groupBy("user_id").agg(
        F.count_if(F.col("m") == 0).alias("sent"), F.count_if(F.col("m") == 1).alias("received")
    )
    span = d.groupBy(F.col("message_from").alias("user_id")).agg(
        F.min("message_ts").alias("first_sent"), F.max("message_ts").alias("last_sent")
    )
    out = users.join(joined, "user_id", "left").join(counts, "user_id", "left").join(span, "user_id", "left")
    out = out.fillna(0, ["groups_joined", "sent", "received"])
    return out.select(
        "user_id", "groups_joined", "sent", "received",
        F.col("first_sent").cast("timestamp_ntz").alias("first_sent"),
        F.col("last_sent").cast("timestamp_ntz").alias("last_sent"),
    )


LEADERBOARD_SIZE = 100


def inviter_leaderboard(st: Staging, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """The ``k`` users who added the most distinct other users, with their groups."""
    adds = st.group_log.where(
        (F.col("event") == "add")
        & F.col("user_id_from").isNotNull()
        & F.col("user_id").isNotNull()
        & (F.col("user_id_from") != F.col("user_id"))
    )
    adds = adds.join(known_user_keys(st), "user_id", "left_semi").join(
        known_user_keys(st, "user_id_from"), "user_id_from", "left_semi"
    )
    counts = distinct_counts(
        adds,
        ["user_id_from"],
        {"added_users": (F.lit(True), F.col("user_id")), "n_groups": (F.lit(True), F.col("group_id"))},
    )
    top = counts.orderBy(F.col("added_users").desc(), F.col("user_id_from")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("added_users").desc(), F.col("user_id_from")))
    return top.select(
        rank.cast("int").alias("leader_rank"),
        F.col("user_id_from").alias("user_id"),
        "added_users",
        "n_groups",
    )


def sent_by_country(st: Staging) -> DataFrame:
    """Distinct messages and senders per sender country (every country a user has)."""
    sent = st.dialogs.where(F.col("message_id").isNotNull() & F.col("message_from").isNotNull())
    sent = sent.select("message_from", "message_id").distinct()
    countries = st.users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("message_from"), "country"
    ).distinct()
    joined = sent.join(broadcast_if_small(countries), "message_from")
    return distinct_counts(
        joined,
        ["country"],
        {"messages": (F.lit(True), F.col("message_id")), "senders": (F.lit(True), F.col("message_from"))},
    ).select("country", "messages", "senders")


def sent_by_demographics(st: Staging, ctx: RunContext = DEFAULT_CONTEXT, years: int = 3) -> DataFrame:
    """Messages sent since midnight ``years`` years before the clock, by gender and age.

    Messages are counted per sender before the join with members, so the
    join sees one row per sender however many messages a bot sends.  A message
    without an id adds its sender's pair but counts as none.
    """
    day = dt.datetime.combine(ctx.as_of.date(), dt.time())
    since = minus_years(day, years)
    recent = st.dialogs.where(F.col("message_ts") >= F.lit(since).cast("timestamp_ntz"))
    per_sender = recent.groupBy(F.col("message_from").alias("id")).agg(F.count("message_id").alias("n"))
    joined = st.members.select("id", "gender", "age").join(per_sender, "id")
    return joined.groupBy("gender", "age").agg(F.sum("n").cast("bigint").alias("sent"))


# Query entry points: (spark, folder) -> DataFrame.

def group_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_conversion(Staging.read(spark, folder))


def group_joiners_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_joiners(Staging.read(spark, folder))


def group_writers_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_writers(Staging.read(spark, folder))


def group_adders_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_adders(Staging.read(spark, folder))


def event_conversion_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_conversion(Staging.read(spark, folder))


def group_conversion_all_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_conversion_all(Staging.read(spark, folder))


def group_conversion_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_conversion_approx(Staging.read(spark, folder))


def group_joiners_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_joiners_approx(Staging.read(spark, folder))


def group_activity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_activity_summary(Staging.read(spark, folder))


def user_activity_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_summary(Staging.read(spark, folder))


def inviter_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    return inviter_leaderboard(Staging.read(spark, folder))


def sent_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    return sent_by_country(Staging.read(spark, folder))


def sent_by_demographics_job(spark: SparkSession, folder: str) -> DataFrame:
    return sent_by_demographics(Staging.read(spark, folder, with_members=True))


def invite_edges(st: Staging) -> DataFrame:
    """Adds between two different known users: (group_id, src = adder, dst = added)."""
    adds = st.group_log.where(
        (F.col("event") == "add") & F.col("user_id_from").isNotNull() & (F.col("user_id_from") != F.col("user_id"))
    )
    adds = adds.join(known_user_keys(st), "user_id", "left_semi")
    return adds.select("group_id", F.col("user_id_from").alias("src"), F.col("user_id").alias("dst"))


def invite_cascade_components(st: Staging) -> DataFrame:
    """Users grouped into invitation cascades, across all groups."""
    from vaultforge.operators.graph import connected_components

    e = invite_edges(st).join(known_user_keys(st, "src"), "src", "left_semi").select("src", "dst").distinct()
    comp = connected_components(e)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def invite_depth_from_admin(st: Staging) -> DataFrame:
    """Invitation hops from each group's admin to the members the admin's invitations reached."""
    from vaultforge.operators.graph import bfs_depths

    edges = invite_edges(st).join(known_group_keys(st), "group_id", "left_semi")
    admins = st.groups.where(F.col("admin_id").isNotNull()).select(
        F.col("id").alias("group_id"), F.col("admin_id").alias("node")
    ).join(known_user_keys(st, "node"), "node", "left_semi")
    d = bfs_depths(edges, admins)
    return d.select("group_id", F.col("node").alias("user_id"), F.col("depth").cast("int").alias("depth"))


def invite_cascade_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return invite_cascade_components(Staging.read(spark, folder))


def invite_depth_from_admin_job(spark: SparkSession, folder: str) -> DataFrame:
    return invite_depth_from_admin(Staging.read(spark, folder))


# Windows, in days after joining, for counting early leavers.
RETENTION_WINDOWS = (30, 90, 365)


def group_retention(st: Staging, windows: tuple[int, ...] = RETENTION_WINDOWS) -> DataFrame:
    """How many of a group's joiners left again within each window after joining.

    A joiner is a known user with an add in a known group; the join time is
    the user's first add there, and a leave counts when it is the user's
    first leave at or after that time; without a known join time the user counts
    as a joiner who did not leave.  Pairs are aggregated before the join
    of adds and leaves, so a hot group costs one row per member.
    """
    adds = known_events(st, ("add",))
    first_add = adds.groupBy("group_id", "user_id").agg(F.min("event_datetime").alias("joined_at"))
    leaves = known_events(st, ("leave",)).where(F.col("event_datetime").isNotNull())
    leaves = leaves.select("group_id", "user_id", F.col("event_datetime").alias("left_at"))
    after = first_add.join(leaves, ["group_id", "user_id"]).where(F.col("left_at") >= F.col("joined_at"))
    first_leave = after.groupBy("group_id", "user_id").agg(F.min("left_at").alias("left_at"))
    stay = F.col("left_at") - F.col("joined_at")
    per_group = first_add.join(first_leave, ["group_id", "user_id"], "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("joiners"),
        *[F.count_if(stay <= F.make_dt_interval(F.lit(d))).alias(f"left_within_{d}d") for d in windows],
    )
    return per_group.select(
        hash_key("group_id").alias("hk_group_id"),
        "group_id",
        "joiners",
        *[F.col(f"left_within_{d}d") for d in windows],
    )


def group_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return group_retention(Staging.read(spark, folder))
