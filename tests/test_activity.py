"""Daily summaries against exact counts, and joins of clustered vault tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import RunContext, run_dir
from vaultforge.operators.tables import TableStore
from vaultforge.plans import activity_jobs, vault_jobs
from vaultforge.plans.marts import known_events
from vaultforge.sources.staging import Staging

AS_OF = dt.date(2022, 3, 1)


def exact(events):
    users = defaultdict(set)
    for r in events.where("event_datetime IS NOT NULL").select("group_id", "user_id", F.to_date("event_datetime").alias("day")).distinct().collect():
        for days in activity_jobs.WINDOWS:
            if AS_OF - dt.timedelta(days=days) <= r.day < AS_OF:
                users[days, r.group_id].add(r.user_id)
    return {key: len(found) for key, found in users.items()}


def test_windows_are_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    want = exact(known_events(Staging.read(spark, folder)))
    got = {(r.window_days, r.group_id): r.approx_active_users for r in activity_jobs.group_active_users_job(spark, folder).collect()}
    assert got.keys() == want.keys() and max(want.values()) > 500
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_new_and_late_events_add_to_what_is_stored(spark, odd):
    events = known_events(Staging.read(spark, odd))
    store = TableStore(spark, run_dir(spark, "activity-loads"))
    late = F.xxhash64("user_id", "event_datetime") % 2 == 0
    for part in (events.where(~late), events.where(late), events.where(late)):
        activity_jobs.add_daily_summaries(store, part)
    assert {(r.window_days, r.group_id): r.approx_active_users for r in activity_jobs.active_users(store, AS_OF).collect()} == exact(events)


def test_clustered_links_join_their_hub_without_a_shuffle(spark, odd):
    vault = vault_jobs.new_vault(spark, "clustered", RunContext())
    staging = Staging.read(spark, odd)
    vault_jobs.build_hubs(vault, staging)
    vault_jobs.build_links(vault, staging)
    database, base = f"clustered_{vault.ctx.run_id}", f"{vault.store.base}/clustered"
    halves = [{t: vault.table(t).where(F.pmod(F.xxhash64(k), F.lit(2)) == half) for t, k in (("h_users", "hk_user_id"), ("l_user_message", "hk_l_user_message"))} for half in (0, 1)]
    for half in halves:
        vault_jobs.append_clustered(vault, database, base, 4, half)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        joined = spark.table(f"{database}.l_user_message").join(spark.table(f"{database}.h_users"), "hk_user_id").select("hk_message_id", "user_id")
        found = sorted(map(tuple, joined.collect()))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    want = vault.table("l_user_message").join(vault.table("h_users"), "hk_user_id").select("hk_message_id", "user_id")
    assert found == sorted(map(tuple, want.collect())) and found
    assert model.H_USERS.hk == "hk_user_id"
