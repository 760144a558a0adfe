"""The vault rebuilt from rows that keep every constraint, against plain Python."""

import pytest
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import run_dir
from vaultforge.operators.tables import TableStore
from vaultforge.plans import rebuild_jobs, vault_jobs
from vaultforge.sources.staging import Staging


def settled(rows, key, checks, references):
    """Distinct rows with a key of their own, fitting values and known references."""
    rows = set(rows)
    count = {}
    for r in rows:
        count[r[key]] = count.get(r[key], 0) + 1
    known = lambda r: all(r[c] is None or r[c] in ids for c, ids in references.items())
    fits = lambda r: all(r[c] is None or ok(r[c]) for c, ok in checks.items())
    return [r for r in rows if r[key] is not None and count[r[key]] == 1 and fits(r) and known(r)]


def plain_counts(st):
    users, groups, dialogs, log = ([tuple(r) for r in df.collect()] for df in (st.users, st.groups, st.dialogs, st.group_log))
    short = lambda n: lambda v: len(v) <= n
    users = settled(users, 0, {1: short(200), 3: short(200), 4: lambda age: age >= 0}, {})
    people = {r[0] for r in users}
    groups = settled(groups, 0, {2: short(100)}, {1: people})
    places = {r[0] for r in groups}
    dialogs = settled(dialogs, 0, {4: short(1000)}, {2: people, 3: people, 5: places})
    log = [r for r in log if (r[0] is None or r[0] in places) and all(u is None or u in people for u in r[1:3])]
    events = [r for r in log if None not in r[:2]]
    admins = sum(r[1] is not None for r in groups)
    return {
        "h_users": len(users), "h_groups": len(groups), "h_dialogs": len(dialogs),
        "l_user_message": sum(r[2] is not None for r in dialogs), "l_groups_dialogs": sum(r[5] is not None for r in dialogs),
        "l_admins": admins, "l_user_group_activity": len({r[:2] for r in events}), "s_admins": admins,
        "s_group_name": len(groups), "s_group_private_status": len(groups), "s_dialog_info": len(dialogs),
        "s_user_socdem": len(users), "s_user_chatinfo": len(users), "s_auth_history": len(events),
    }


def test_only_rows_that_keep_all_constraints_are_loaded(spark, odd):
    st = Staging.read(spark, odd)
    vault = vault_jobs.new_vault(spark, "rebuild", keep_batches=False, keep_pairs=True)
    vault_jobs.build_vault(vault, st)
    old = {r.table_name: r.row_count for r in vault_jobs.row_counts(vault).collect()}
    store = TableStore(spark, run_dir(spark, "rebuild-staging"))
    kept = rebuild_jobs.enforce_constraints(store, st)
    want = plain_counts(st)
    for before in (old, want):  # a second rebuild changes nothing
        got = {r.table_name: (r.old_rows, r.new_rows) for r in rebuild_jobs.rebuild_vault(vault, kept).collect()}
        assert got == {name: (before[name], n) for name, n in want.items()}
    assert all(want[name] <= old[name] for name in want) and want != old
    aside = store.read("dialogs_aside")
    assert aside.where(F.col("broken").isNull()).count() == 0
    assert aside.count() + kept.dialogs.count() == st.dialogs.distinct().count()
    for name, columns in model.vault_columns().items():
        assert set(vault.store.read(name).columns) == {c.split()[0] for c in columns.split(", ")}


def test_a_store_drops_only_its_own_tables(spark):
    base = run_dir(spark, "drops")
    TableStore(spark, base).append("t", spark.range(3))
    other = TableStore(spark, base)
    other.append("t", spark.range(3))
    with pytest.raises(ValueError):
        other.drop("t")
    assert other.read("t").count() == 6
    other.drop("none")
