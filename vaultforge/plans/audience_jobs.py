"""Marts about audiences: who stays, who writes where, and which groups reach or suit which users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.functions import exact_ratio, month_diff
from vaultforge.operators.aggregates import cube_counts, dealt, distinct_counts
from vaultforge.operators.joins import broadcast_if_small
from vaultforge.plans.history_jobs import membership_periods
from vaultforge.plans.marts import known_events, known_group_keys, known_user_keys
from vaultforge.sources.staging import Staging

NEIGHBOURS = 20
RECOMMENDED = 5
AD_GROUPS = 10


def month_of(ts: str) -> Column:
    return F.trunc(ts, "month")


def retention_by_month(st: Staging) -> DataFrame:
    """Of the users who registered in a month, how many were active in it and in each later month.

    A user registers at the earliest known time, and is active in a month with
    a message sent or any logged event.  Users without a registration time
    belong to no cohort.
    """
    registered = st.users.groupBy(F.col("id").alias("user_id")).agg(month_of(F.min("registration_dt")).alias("cohort_month"))
    registered = registered.where("user_id IS NOT NULL AND cohort_month IS NOT NULL")
    sent = st.dialogs.where("message_id IS NOT NULL").select(F.col("message_from").alias("user_id"), month_of("message_ts").alias("month"))
    logged = st.group_log.select("user_id", month_of("event_datetime").alias("month"))
    active = sent.unionByName(logged).where("user_id IS NOT NULL AND month IS NOT NULL").distinct()
    months = active.join(registered, "user_id").withColumn("month_no", month_diff("cohort_month", "month").cast("int")).where("month_no >= 0")
    counts = months.groupBy("cohort_month", "month_no").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = registered.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_no", "cohort_users", "active_users", exact_ratio("active_users", "cohort_users").alias("retention")
    )


def group_messages(st: Staging) -> DataFrame:
    """Messages with an id that a known user wrote in a known group, as ``group_id, user_id, message_id, message_ts``."""
    messages = st.dialogs.where("message_id IS NOT NULL").select(
        F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"), "message_id", "message_ts"
    )
    return messages.join(known_user_keys(st), "user_id", "left_semi").join(known_group_keys(st), "group_id", "left_semi")


def engagement_cube(st: Staging) -> DataFrame:
    """Distinct messages and writers by month, sender country and group privacy, with all subtotals.

    A sender with several countries counts under each.  ``level`` tells a
    subtotal's NULL from a NULL in the data.
    """
    countries = broadcast_if_small(st.users.select(F.col("id").alias("user_id"), "country").where("user_id IS NOT NULL").distinct())
    privacy = broadcast_if_small(st.groups.select(F.col("id").alias("group_id"), "is_private").where("group_id IS NOT NULL").distinct())
    messages = st.dialogs.where("message_id IS NOT NULL").select(
        F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id"), "message_id", month_of("message_ts").alias("month")
    )
    rows = messages.join(countries, "user_id").join(privacy, "group_id")
    by = {"month": "month", "country": "country", "privacy": "is_private"}
    return cube_counts(rows, by, {"messages": "message_id", "writers": "user_id"})


def messages_by_membership(st: Staging) -> DataFrame:
    """Messages and writers per group by whether the writer was a member at that time.

    One row of periods per user and group is joined to the messages, so a busy
    writer's messages can be split over tasks.
    """
    pair = ["group_id", "user_id"]
    periods = membership_periods(st).groupBy(*pair).agg(F.collect_list(F.struct("joined_at", "left_at")).alias("periods"))
    messages = group_messages(st).where("message_ts IS NOT NULL").withColumn("at", F.col("message_ts").cast("timestamp_ntz"))

    def any_period(test) -> Column:
        return F.exists("periods", test)

    at = F.col("at")
    membership = (
        F.when(F.col("periods").isNull(), "never")
        .when(any_period(lambda p: (p.joined_at <= at) & (p.left_at.isNull() | (at < p.left_at))), "member")
        .when(any_period(lambda p: p.left_at.isNotNull() & (p.left_at <= at)), "former")
        .otherwise("future")
    )
    rows = messages.join(periods, pair, "left").select("group_id", membership.alias("membership"), "user_id", "message_id")
    by = ["group_id", "membership"]
    counts = {"messages": (F.lit(True), F.col("message_id")), "writers": (F.lit(True), F.col("user_id"))}
    return distinct_counts(rows, by, counts).select(*by, "messages", "writers")


def joined_groups(st: Staging) -> DataFrame:
    """``user_id, groups``: the known groups that each known user was ever added to."""
    return known_events(st, ("add",)).groupBy("user_id").agg(F.sort_array(F.collect_set("group_id")).alias("groups"))


def similar_groups(baskets: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``group_id, other, similarity``: the groups most like each group by the users they share.

    Similarity is users of both over users of either.  Users with the same
    groups are counted as one basket, and pairs are summed before they are
    shuffled, so what moves is bounded by the pairs of groups.
    """
    same = baskets.groupBy("groups").agg(F.count(F.lit(1)).alias("n"))
    sizes = same.select("n", F.explode("groups").alias("group_id")).groupBy("group_id").agg(F.sum("n").alias("size"))
    first = same.select("n", "groups", F.explode("groups").alias("a"))
    pairs = first.select("n", "a", F.explode(F.filter("groups", lambda g: g > F.col("a"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("n").alias("shared"))
    of_a, of_b = (sizes.toDF(k, f"size_{k}") for k in ("a", "b"))
    scored = shared.join(of_a, "a").join(of_b, "b").withColumn("similarity", exact_ratio("shared", F.expr("size_a + size_b - shared")))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("group_id"), F.col("b").alias("other")), F.struct(F.col("b").alias("group_id"), F.col("a").alias("other"))))
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy(F.col("similarity").desc(), "other"))
    near = scored.select(both_ways.alias("pair"), "similarity").select("pair.*", "similarity")
    return near.withColumn("place", rank).where(F.col("place") <= neighbours).drop("place")


def recommend_groups(baskets: DataFrame, similar: DataFrame, most: int = RECOMMENDED) -> DataFrame:
    """The groups that suit each user best and that the user hasn't joined.

    A group scores the sum of its similarities to those of the user's groups
    that have it as a neighbour.  Each joined group also votes for itself, with
    no similarity, which marks it as joined without another join.  Users are dealt
    to tasks before they vote, so votes, far more than joins, are never shuffled.
    """
    votes_expected = (baskets.agg(F.sum(F.size("groups"))).first()[0] or 0) * NEIGHBOURS
    joined = dealt(baskets, votes_expected, "user_id").select("user_id", F.explode("groups").alias("group_id"))
    themselves = similar.select("group_id").distinct().select("group_id", F.col("group_id").alias("other"), F.lit(None).cast("decimal(38,18)").alias("similarity"))
    votes = joined.join(broadcast_if_small(similar.unionByName(themselves)), "group_id")
    scores = votes.groupBy("user_id", "other").agg(F.sum("similarity").alias("score"), F.bool_or(F.col("similarity").isNull()).alias("joined"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "other"))
    best = scores.where("NOT joined").withColumn("place", place.cast("int")).where(F.col("place") <= most)
    return best.select("user_id", "place", F.col("other").alias("group_id"), F.col("score").cast("decimal(38,18)").alias("score"))


def widest_reach(audiences: DataFrame, picks: int = AD_GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Pick groups one by one, each with the most members whom no earlier pick reaches.

    ``audiences`` has ``groups`` and ``n``, the users who are in exactly those
    groups.  Each pick reads it once and brings one row back.
    """
    chosen: list[int] = []
    rows, total = [], 0
    for pick in range(1, picks + 1):
        reached = F.arrays_overlap("groups", F.array(*map(F.lit, chosen)).cast("array<long>"))
        members = audiences.select("n", reached.alias("reached"), F.explode("groups").alias("group_id"))
        counts = members.groupBy("group_id").agg(F.sum("n").alias("members"), F.sum(F.when(~F.col("reached"), F.col("n"))).alias("new_users"))
        best = counts.where("new_users > 0").orderBy(F.col("new_users").desc(), "group_id").first()
        if best is None:
            break
        chosen.append(best["group_id"])
        total += best["new_users"]
        rows.append((pick, best["group_id"], best["members"], best["new_users"], total))
    return rows


def user_retention_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return retention_by_month(Staging.read(spark, folder))


def engagement_cube_job(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_cube(Staging.read(spark, folder))


def messages_by_membership_job(spark: SparkSession, folder: str) -> DataFrame:
    return messages_by_membership(Staging.read(spark, folder))


def group_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store each user's groups and the similar groups, then recommend from both."""
    path = run_dir(spark, "recommendations")
    joined_groups(Staging.read(spark, folder)).write.parquet(f"{path}/baskets")
    baskets = spark.read.parquet(f"{path}/baskets")
    similar_groups(baskets).write.parquet(f"{path}/similar")
    return recommend_groups(baskets, spark.read.parquet(f"{path}/similar"))


def ad_group_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store how many current members are in the same groups, then pick the groups with the widest reach."""
    path = run_dir(spark, "audiences")
    current = membership_periods(Staging.read(spark, folder)).where("left_at IS NULL")
    groups = current.groupBy("user_id").agg(F.sort_array(F.collect_set("group_id")).alias("groups"))
    groups.groupBy("groups").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    picks = widest_reach(spark.read.parquet(path))
    return spark.createDataFrame(picks, "pick_no int, group_id long, members long, new_users long, total_reached long")
