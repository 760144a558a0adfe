"""Small deliveries are compared with large vault tables without moving those tables, and are parsed once."""

import datetime as dt

import pytest

from vaultforge import model
from vaultforge.context import DEFAULT_CONTEXT
from vaultforge.plans.vault_jobs import Vault
from vaultforge.streaming import feeds

LINK = model.L_USER_GROUP_ACTIVITY


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small by its own estimate."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def people(spark):
    day = dt.datetime(2022, 1, 1)
    users = spark.createDataFrame([(i, day) for i in range(1, 6)], "id long, registration_dt timestamp_ntz")
    groups = spark.createDataFrame([(i, day) for i in (10, 20)], "id long, registration_dt timestamp_ntz")
    return users, groups


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "user_id long, group_id long")


def found(df):
    return sorted((r.user_id, r.group_id) for r in df.collect())


def test_a_delivery_does_not_shuffle_the_link_table(spark, tmp_path, no_small_tables, monkeypatch):
    vault = Vault(spark, str(tmp_path), keep_pairs=True)
    for rows, hub in zip(people(spark), (model.H_USERS, model.H_GROUPS)):
        vault.load_hub(rows, hub)
    vault.load_link(pairs(spark, (1, 10), (2, 10), (3, 20)), LINK)
    plans = []
    append = vault._append_batch
    monkeypatch.setattr(vault, "_append_batch", lambda name, batch, keys: plans.append(batch._jdf.queryExecution().toString()) or append(name, batch, keys))
    new, orphan = vault.load_link(pairs(spark, (1, 10), (4, 10), (4, 10), (9, 10), (None, 20)), LINK)
    assert found(new) == [(4, 10)] and orphan.count() == 2
    assert "SortMergeJoin" not in plans[0]
    assert vault.table(LINK.table).count() == 4


def test_a_stream_looks_each_pair_up_once(spark, tmp_path, no_small_tables):
    tables = feeds.BatchTables(spark, str(tmp_path))
    feeds.seed_activity_vault(tables, *people(spark), pairs(spark, (1, 10), (2, 20)), DEFAULT_CONTEXT)
    known = feeds._append_links(tables, pairs(spark, (1, 10), (3, 20), (9, 20)), LINK, 0, DEFAULT_CONTEXT)
    assert found(known) == [(1, 10), (3, 20)]
    assert all("/_pairs/" in f for f in known.inputFiles())
    assert found(tables.all(LINK.table).where("batch_id = 0")) == [(3, 20)]


def test_a_stream_parses_each_delivery_once(spark, tmp_path):
    tables = feeds.BatchTables(spark, str(tmp_path))
    body = "group_id,user_id,user_id_from,event,event_datetime\n10,1,,add,2022-01-01 00:00:00\n10,x,,add,2022-01-01 00:00:00\n"  # made up for the test
    delivery = spark.createDataFrame([("a.csv", "group_log", dt.datetime(2022, 1, 2), body)], feeds.LANDING_SCHEMA)
    parsed = feeds._parsed(delivery, model.GROUP_LOG_FILE, tables)
    assert all("/_parsed/" in f for f in parsed.inputFiles())
    assert feeds.good_rows(parsed, model.GROUP_LOG_FILE).count() == feeds.rejects(parsed).count() == 1
