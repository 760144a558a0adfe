"""The conversion read from a refreshed vault, against plain Python, and deliveries in any order."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

import brute_csv
from vaultforge import model
from vaultforge.plans import refresh_jobs, vault_jobs
from vaultforge.sources.staging import read_table


def plain_conversion(users, groups, messages, events):
    """``group: (joiners, writers, ratio)`` from ids, (message, sender, group) and (group, user, event) rows."""
    joined, senders, posted = defaultdict(set), defaultdict(set), defaultdict(set)
    for group, user, event in events:
        if event == "add" and user in users and group in groups:
            joined[group].add(user)
    for message, sender, group in messages:
        if message is not None:
            if sender in users:
                senders[message].add(sender)
            if group in groups:
                posted[group].add(message)
    out = {}
    for group, people in joined.items():
        writers = len(set().union(*(senders[m] for m in posted[group]))) if group in posted else None
        ratio = None if writers is None else (Decimal(writers) / len(people)).quantize(Decimal(10) ** -18, ROUND_HALF_UP, Context(prec=38))
        out[group] = (len(people), writers, ratio)
    return out


def conversion(df):
    return {r.group_id: (r.cnt_added_users, r.cnt_users_in_group_with_messages, r.group_conversion) for r in df.collect()}


def test_refreshed_vault_answers_like_plain_python(spark, odd):
    rows = {t: [tuple(r) for r in read_table(spark, odd, s.table).select(*s.names).collect()] for t, s in model.FILE_SPECS.items() if t != "members"}
    for r in read_table(spark, odd, model.LANDING).collect():
        if r.target in rows:
            rows[r.target] += brute_csv.parse(r.target, r.body)[0]
    messages = [(r[0], r[2], r[5]) for r in rows["dialogs"]]
    want = plain_conversion({r[0] for r in rows["users"]}, {r[0] for r in rows["groups"]}, messages, [(r[0], r[1], r[3]) for r in rows["group_log"]])
    assert conversion(refresh_jobs.warehouse_refresh_job(spark, odd)) == want


# Made-up deliveries: two users, one group, messages and events, one of each that stays unknown.
BODIES = {
    "users": "id,chat_name,registration_dt,country,age\n1,a,,,\n2,b,,,\n",
    "groups": "id,admin_id,group_name,registration_dt,is_private\n7,2,g,,\n",
    "dialogs": "message_id,message_ts,message_from,message_to,message,message_group\n5,,2,,x,7\n6,,9,,x,8\n",
    "group_log": "group_id,user_id,user_id_from,event,event_datetime\n7,1,,add,\n7,2,,add,\n7,1,,leave,\n8,1,,add,\n7,9,,add,\n",
}


@pytest.mark.parametrize("order", [("group_log", "dialogs", "groups", "users"), ("users", "groups", "dialogs", "group_log")])
def test_what_precedes_its_user_counts_once_the_user_is_known(spark, order):
    vault = vault_jobs.new_vault(spark, "order", keep_batches=False, keep_pairs=True)
    row = lambda target, name="1.csv": (name, target, dt.datetime(2022, 1, 1), BODIES[target])
    for target in order:
        # The second row repeats the first; a later refresh brings it again.
        refresh_jobs.load_deliveries(vault, spark.createDataFrame([row(target), row(target)], "file_name string, target string, delivered_at timestamp_ntz, body string"))
    refresh_jobs.load_deliveries(vault, spark.createDataFrame([row(order[0]), row(order[1])], "file_name string, target string, delivered_at timestamp_ntz, body string"))
    assert conversion(refresh_jobs.vault_conversion(vault)) == {7: (2, 1, Decimal("0.5"))}
    counts = {r.table_name: r.row_count for r in vault_jobs.row_counts(vault).collect()}
    assert counts == {
        "h_users": 2, "h_groups": 1, "h_dialogs": 2, "l_user_message": 1, "l_groups_dialogs": 1, "l_admins": 1, "l_user_group_activity": 2,
        "s_admins": 1, "s_group_name": 1, "s_group_private_status": 1, "s_dialog_info": 2, "s_user_socdem": 2, "s_user_chatinfo": 2, "s_auth_history": 3,
    }
    assert refresh_jobs.Waiting(vault.store, "events").with_new(vault.table("s_auth_history").limit(0).selectExpr("user_id_from AS group_id", "user_id_from AS user_id", "user_id_from", "event", "event_dt AS event_datetime")).count() == 2
