"""Membership periods and member versions against plain Python."""

from collections import defaultdict

from vaultforge.operators.tables import TableStore
from vaultforge.plans import history_jobs
from vaultforge.sources.staging import Staging, read_table


def periods_by_replay(st):
    users, groups = ({r.id for r in t.select("id").collect()} for t in (st.users, st.groups))
    events = defaultdict(list)
    for r in st.group_log.where("event IN ('add', 'leave') AND event_datetime IS NOT NULL").collect():
        if r.user_id in users and r.group_id in groups:
            events[r.group_id, r.user_id].append((r.event_datetime, r.event == "add"))
    periods = []
    for pair, found in events.items():
        since = None
        for at, joins in sorted(found):
            if joins and since is None:
                since = at
            elif not joins and since is not None:
                periods.append((*pair, since, at))
                since = None
        if since is not None:
            periods.append((*pair, since, None))
    return periods


def test_periods_equal_a_replay_of_the_log(spark, odd, small):
    for folder in (odd, small):
        got = [tuple(r) for r in history_jobs.group_membership_periods_job(spark, folder).collect()]
        want = periods_by_replay(Staging.read(spark, folder))
        assert len(got) == len(want) and set(got) == set(want)
        assert any(left for *_, left in got)


def test_member_versions_are_appended_once(spark, tmp_path):
    schema, columns = "id long, age long, gender string, email string", ["age", "gender", "email"]
    store = TableStore(spark, str(tmp_path))
    store.append("member_history", spark.createDataFrame([(1, 5, "male", None, 1), (2, None, "x", "a", 1), (3, 1, "x", "a", 1)], f"{schema}, load_no int"))
    # Made-up delta: a value to NULL, an exact repeat of an unchanged row, a conflict and a new id.
    delta = spark.createDataFrame([(1, None, "male", None), (2, None, "x", "a"), (2, None, "x", "a"), (3, 2, "x", "a"), (3, 3, "x", "a"), (4, None, None, None)], schema)
    for load_no in (2, 3):
        history_jobs.load_versions(store, "member_history", delta, load_no, "id", columns)
    got = sorted((r.id, r.load_no, r.age, r.is_current) for r in history_jobs.member_history(store).collect())
    assert got == [(1, 1, 5, False), (1, 2, None, True), (2, 1, None, True), (3, 1, 1, True), (4, 2, None, True)]
    assert {(r.id, r.age) for r in store.read("member_history_conflicts").collect()} == {(3, 2), (3, 3)}


def test_current_versions_equal_the_null_safe_merge(spark, small):
    from vaultforge.plans.maintenance_jobs import members_upsert_null_safe_job

    current = history_jobs.member_history_load_job(spark, small).where("is_current").drop("load_no", "is_current")
    merged = members_upsert_null_safe_job(spark, small).select(*current.columns)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()
    assert current.count() >= read_table(spark, small, "members").count()
