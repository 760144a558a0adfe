"""Properties of loads and upkeep: reruns, swaps, merges, NULL logic, graphs."""

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from vaultforge.context import DEFAULT_CONTEXT, run_dir
from vaultforge.operators.joins import not_in
from vaultforge.operators.maintenance import ConflictingDeltaError, compact_by_tier, swap_range, upsert, write_by_day
from vaultforge.plans import marts, vault_jobs
from vaultforge.sources.staging import Staging, read_table


def test_hub_and_link_reload_add_nothing(spark, odd):
    st = Staging.read(spark, odd)
    vault = vault_jobs.new_vault(spark, "laws")
    first = vault_jobs.build_hubs(vault, st)
    assert first["h_users"].count() > 0
    again = vault_jobs.build_hubs(vault, st)
    assert all(df.count() == 0 for df in again.values())
    vault_jobs.build_links(vault, st)
    again = vault_jobs.build_links(vault, st)
    assert all(rows.count() == 0 for rows, _ in again.values())


def test_incremental_adds_up_to_full_build(spark, odd):
    inc = {r["table_name"]: r for r in vault_jobs.vault_incremental_load_job(spark, odd).collect()}
    full = {r["table_name"]: r["row_count"] for r in vault_jobs.vault_build_job(spark, odd).collect()}
    for name, r in inc.items():
        assert r["rerun_rows"] == 0
        assert r["first_rows"] + r["added_rows"] == full[name]


def test_quarantine_plus_satellite_is_whole_log(spark, odd):
    q = vault_jobs.orphan_events_quarantine_job(spark, odd).count()
    s = vault_jobs.sat_auth_history_job(spark, odd).count()
    assert q + s == read_table(spark, odd, "group_log").count()


def test_duplicate_report_law(spark, odd):
    log = read_table(spark, odd, "group_log")
    rep = vault_jobs.duplicate_events_report_job(spark, odd)
    extra = rep.agg(F.sum(F.col("copies") - 1)).first()[0]
    assert extra == log.count() - log.distinct().count()


def test_not_in_three_valued(spark):
    probe = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    assert sorted(r["k"] for r in not_in(probe, "k", spark.createDataFrame([(1,)], "id bigint"), "id").collect()) == [2]
    assert not_in(probe, "k", spark.createDataFrame([(1,), (None,)], "id bigint"), "id").count() == 0
    assert not_in(probe, "k", spark.createDataFrame([], "id bigint"), "id").count() == 3


def test_swap_twice_restores(spark, odd):
    base = run_dir(spark, "swap_law")
    d = read_table(spark, odd, "dialogs")
    write_by_day(d, f"{base}/a", "message_ts")
    write_by_day(d.withColumn("message_type", F.coalesce("message_type", F.lit("0"))), f"{base}/b", "message_ts")

    def snap(side):
        t = spark.read.parquet(f"{base}/{side}")
        agg = t.groupBy("part_day").agg(F.count(F.lit(1)), F.count_if(F.col("message_type").isNull()))
        return sorted((str(r[0]), r[1], r[2]) for r in agg.collect())

    before = (snap("a"), snap("b"))
    lo, hi = dt.date(2022, 1, 1), dt.date(2022, 1, 31)
    swap_range(spark, f"{base}/a", f"{base}/b", "part_day", lo, hi, f"{base}/s1")
    assert (snap("a"), snap("b")) != before
    swap_range(spark, f"{base}/a", f"{base}/b", "part_day", lo, hi, f"{base}/s2")
    assert (snap("a"), snap("b")) == before


def test_compaction_keeps_rows_and_is_stable(spark, odd):
    base = run_dir(spark, "tier_law")
    d = read_table(spark, odd, "dialogs")
    compact_by_tier(d, "message_ts", f"{base}/t1", DEFAULT_CONTEXT.as_of.date())
    t1 = spark.read.parquet(f"{base}/t1")
    assert t1.count() == d.count()
    compact_by_tier(t1, "message_ts", f"{base}/t2", DEFAULT_CONTEXT.as_of.date())
    t2 = spark.read.parquet(f"{base}/t2")
    cols = d.columns + ["tier_date", "tier_kind"]
    assert t1.select(cols).exceptAll(t2.select(cols)).count() == 0


def test_upsert_idempotent_and_conflicts(spark, small, odd):
    m, inc = read_table(spark, small, "members"), read_table(spark, small, "members_inc")
    once = upsert(m, inc, ["id"], ["age", "gender", "email"], null_safe=True)
    path = f"{run_dir(spark, 'upsert_law')}/m"
    once.write.parquet(path)
    once = spark.read.parquet(path)
    twice = upsert(once, inc, ["id"], ["age", "gender", "email"], null_safe=True)
    assert once.exceptAll(twice.select(*once.columns)).count() == 0 and twice.count() == once.count()
    with pytest.raises(ConflictingDeltaError):
        upsert(read_table(spark, odd, "members"), read_table(spark, odd, "members_inc"), ["id"], ["age", "gender", "email"])


def _graph_inputs(folder):
    con = duckdb.connect()
    users = {r[0] for r in con.execute(f"select id from '{os.path.join(folder, 'chat_users.parquet')}' where id is not null").fetchall()}
    groups = dict(con.execute(f"select id, admin_id from '{os.path.join(folder, 'chat_groups.parquet')}'").fetchall())
    log = con.execute(f"select group_id, user_id, user_id_from, event from '{os.path.join(folder, 'group_log.parquet')}'").fetchall()
    return users, groups, log


def test_components_match_union_find(spark, odd):
    users, _, log = _graph_inputs(odd)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, u, uf, ev in log:
        if ev == "add" and u in users and uf in users and u != uf:
            a, b = find(u), find(uf)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for x in list(parent):
        comp[find(x)].append(x)
    want = {(x, min(c), len(c)) for c in comp.values() for x in c}
    got = {tuple(r) for r in marts.invite_cascade_components_job(spark, odd).collect()}
    assert got == want


def test_depths_match_breadth_first_search(spark, odd):
    users, groups, log = _graph_inputs(odd)
    adj = collections.defaultdict(set)
    for g, u, uf, ev in log:
        if ev == "add" and u in users and g in groups and uf is not None and uf != u:
            adj[(g, uf)].add(u)
    want = set()
    for g, a in groups.items():
        if a is None or a not in users:
            continue
        dist, q = {a: 0}, collections.deque([a])
        while q:
            x = q.popleft()
            for y in adj[(g, x)]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        want |= {(g, y, d) for y, d in dist.items() if d >= 1}
    got = {tuple(r) for r in marts.invite_depth_from_admin_job(spark, odd).collect()}
    assert got == want


def test_approx_within_five_percent(spark, odd):
    exact = {r["group_id"]: r for r in marts.group_conversion_job(spark, odd).collect()}
    for r in marts.group_conversion_approx_job(spark, odd).collect():
        e = exact[r["group_id"]]
        assert abs(r["approx_added_users"] - e["cnt_added_users"]) <= 0.05 * e["cnt_added_users"]
        if e["cnt_users_in_group_with_messages"] is None:
            assert r["approx_writers"] is None
        else:
            assert abs(r["approx_writers"] - e["cnt_users_in_group_with_messages"]) <= 0.05 * max(e["cnt_users_in_group_with_messages"], 1)
