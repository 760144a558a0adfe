"""Work is dealt to tasks so that none grows with the tables.  All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.operators import aggregates, joins
from vaultforge.plans import audience_jobs, history_jobs, marts, quality_jobs, vault_jobs
from vaultforge.sources.staging import Staging


@pytest.fixture
def staging(spark):
    ids = spark.range(1, 101)
    log = spark.range(1000).selectExpr(
        "id % 7 AS group_id", "id % 120 AS user_id", "CAST(NULL AS long) AS user_id_from",
        "IF(id % 3 = 0, 'leave', 'add') AS event", "timestamp_seconds(1600000000 + id) AS event_datetime",
    )
    return Staging(users=ids, groups=ids, dialogs=ids, group_log=log)


@pytest.fixture
def plain_shuffles(spark):
    """Shuffles as large tables have them: not merged into one task, and no side broadcast by its size."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_without_a_reference_are_spread(spark, plain_shuffles):
    rows = spark.range(8000).select("id", F.when(F.col("id") < 10, F.col("id")).alias("parent"))
    flagged = quality_jobs.flag_known(rows, "parent", spark.range(5).hint("shuffle_hash"), "known")
    assert flagged.where("known").count() == 5 and flagged.count() == 8000
    largest = flagged.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 2000


def test_repeated_events_are_not_grouped(staging, plain_shuffles):
    plan = plan_of(history_jobs.membership_periods(staging))
    assert not [line for line in plan.splitlines() if "HashAggregate" in line and "event_datetime" in line]


def test_more_events_mean_more_tasks(staging, plain_shuffles, monkeypatch):
    monkeypatch.setattr(aggregates, "TASK_ROWS", 100)
    assert history_jobs.membership_periods(staging).rdd.getNumPartitions() >= staging.group_log.count() / 100


def test_votes_for_groups_are_not_shuffled(spark, plain_shuffles):
    baskets = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [1])], "user_id long, groups array<long>")
    similar = spark.createDataFrame([(1, 2, "0.5"), (2, 1, "0.5")], "group_id long, other long, similarity string")
    best = audience_jobs.recommend_groups(baskets, similar.withColumn("similarity", F.col("similarity").cast("decimal(38,18)")))
    assert [(r.user_id, r.group_id) for r in best.collect()] == [(3, 2)]
    assert "hashpartitioning(user_id#" in plan_of(best) and ", other#" not in "".join(line for line in plan_of(best).splitlines() if "Exchange hashpartitioning" in line)


def test_distinct_numbers_stay_numbers(spark):
    rows = spark.createDataFrame([(1, 5, 7), (1, 5, 8), (1, None, 8)], "g long, a long, b long")
    counts = aggregates.distinct_counts(rows, ["g"], {"a": (F.lit(True), F.col("a")), "b": (F.lit(True), F.col("b"))})
    assert [tuple(r) for r in counts.collect()] == [(1, 1, 2)]
    assert "as string" not in plan_of(counts)


def test_events_are_not_sorted_to_look_users_up(staging, plain_shuffles, monkeypatch):
    monkeypatch.setattr(joins, "broadcast_if_small", lambda keys: keys)
    plan = plan_of(marts.known_events(staging))
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan


@pytest.mark.parametrize("small", [True, False])
def test_events_on_known_pairs_are_found_without_shuffling_events(spark, staging, plain_shuffles, monkeypatch, small):
    monkeypatch.setattr(vault_jobs.Vault, "hub_is_small", lambda vault, hub: small)
    vault = vault_jobs.new_vault(spark, "events", keep_batches=False, keep_pairs=True)
    registered = staging.users.selectExpr("id", "timestamp_ntz '2020-01-01 00:00:00' AS registration_dt")
    for hub in (model.H_USERS, model.H_GROUPS):
        vault.load_hub(registered, hub)
    link, orphans = vault.load_link(staging.group_log, model.L_USER_GROUP_ACTIVITY)
    known = staging.group_log.where("user_id BETWEEN 1 AND 100 AND group_id BETWEEN 1 AND 100")
    pairs = staging.group_log.select("user_id", "group_id").distinct().count()
    assert link.count() == known.select("user_id", "group_id").distinct().count() == pairs - orphans.count()
    history = vault_jobs.auth_history_rows(vault, staging)
    assert history.count() == known.count()
    assert "SortMergeJoin" not in plan_of(history)
