"""Deliveries and tables at their edges: quoted and odd fields, files in a folder, tables without rows."""

import datetime as dt

from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import run_dir
from vaultforge.operators.maintenance import clone_empty, swap_range, write_by_day
from vaultforge.operators.tables import TableStore
from vaultforge.operators.vault import link_pairs
from vaultforge.plans.maintenance_jobs import repair_recent
from vaultforge.plans.marts import group_retention, sent_by_demographics
from vaultforge.sources.landing import files_in, good_rows, join_lines, parse_records, rejects, stored_lines
from vaultforge.sources.staging import Staging

HEADER = "id,chat_name,registration_dt,country,age\n"


def test_files_in_a_folder_keep_quoted_and_odd_fields(spark, tmp_path):
    # Made-up deliveries: empty quoted fields, quotes inside a field, an integer with a line break.
    (tmp_path / "users_1.csv").write_text(HEADER + '1,"",2020-01-01 00:00:00,"",""\n2,ab"c,d"e,2020-01-01 00:00:00,"x ""y""",5\n')
    (tmp_path / "users_2.csv").write_text(HEADER + '3,x,"2020-01-01 00:00:00",y,"5\n"\n')
    spec = model.USERS_FILE
    files = files_in(spark, str(tmp_path)).selectExpr("name", "name AS file_name", "'users' AS target", "modified_at AS delivered_at")
    parsed = parse_records(join_lines(stored_lines(spark, str(tmp_path), files), spec.header), spec)
    at = dt.datetime(2020, 1, 1)
    assert sorted(tuple(r) for r in good_rows(parsed, spec).collect()) == [(1, None, at, None, None), (2, 'ab"c,d"e', at, 'x "y"', 5)]
    assert [r.reason for r in rejects(parsed).collect()] == ["age is not a 64-bit integer"]


def test_an_empty_partitioned_table_can_be_read(spark):
    store = TableStore(spark, run_dir(spark, "edges"))
    empty = spark.range(0).selectExpr("id", "current_date() AS day")
    store.append("t", empty, ["day"])
    assert store.read("t").count() == 0
    store.append("t", spark.range(3).selectExpr("id", "DATE'2020-01-01' AS day"), ["day"])
    assert store.read("t").count() == 3


def test_pairs_and_joiners_without_ids_or_times_count(spark, tmp_path):
    at = dt.datetime(2022, 1, 1)
    tables = {
        "chat_users": ([(1, None, at, None, None), (2, None, at, None, None)], "id long, chat_name string, registration_dt timestamp_ntz, country string, age long"),
        "chat_groups": ([(7, 1, "g", at, None)], "id long, admin_id long, group_name string, registration_dt timestamp_ntz, is_private boolean"),
        "dialogs": ([(None, at, 1, 2, "", None, None)], "message_id long, message_ts timestamp_ntz, message_from long, message_to long, message string, message_group long, message_type string"),
        "group_log": ([(7, 1, None, "add", None), (7, 2, None, "add", at), (7, 2, None, "leave", at)], "group_id long, user_id long, user_id_from long, event string, event_datetime timestamp_ntz"),
        "members": ([(1, 30, "female", None)], "id long, age long, gender string, email string"),
    }
    tables["members_inc"] = ([], tables["members"][1])
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    staging = Staging.read(spark, str(tmp_path), with_members=True)
    assert [tuple(r) for r in sent_by_demographics(staging).collect()] == [("female", 30, 0)]
    assert [(r.joiners, r.left_within_30d) for r in group_retention(staging).collect()] == [(2, 1)]


MESSAGES = "message_id long, message_ts timestamp_ntz, message_from long, message_to long, message string, message_group long, message_type string"


def messages(spark, *times):
    return spark.createDataFrame([(i, t, 1, 2, "", None, None) for i, t in enumerate(times)], MESSAGES)


def test_all_days_of_a_table_can_move_to_its_empty_clone_and_back(spark):
    base = run_dir(spark, "edges-swap")
    days = (dt.date(2022, 1, 1), dt.date(2022, 1, 31))
    write_by_day(messages(spark, dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 4)), f"{base}/a", "message_ts")
    clone_empty(spark, f"{base}/a", f"{base}/b", "part_day")
    counts = lambda: [spark.read.parquet(f"{base}/{side}").count() for side in "ab"]
    assert counts() == [2, 0]
    assert spark.read.parquet(f"{base}/b").columns == spark.read.parquet(f"{base}/a").columns
    for turn, expected in enumerate(([0, 2], [2, 0])):
        swap_range(spark, f"{base}/a", f"{base}/b", "part_day", *days, f"{base}/stage-{turn}")
        assert counts() == expected


def test_repair_fills_recent_types_only_and_can_be_repeated(spark):
    base = run_dir(spark, "edges-repair")

    def repaired(name, turn):
        return {r.message_id: r.message_type for r in repair_recent(spark, f"{base}/{name}", f"{base}/{name}-{turn}").collect()}

    write_by_day(messages(spark, dt.datetime(2021, 11, 30, 23), None), f"{base}/old", "message_ts")
    assert repaired("old", 1) == {0: None, 1: None}
    mixed = messages(spark, dt.datetime(2021, 11, 30, 23), dt.datetime(2021, 12, 1), dt.datetime(2030, 1, 1), None)
    write_by_day(mixed, f"{base}/mixed", "message_ts")
    assert repaired("mixed", 1) == {0: None, 1: "0", 2: "0", 3: None}
    later = messages(spark, dt.datetime(2021, 12, 1, 5)).withColumns({"message_id": F.lit(9).cast("long"), "part_day": F.to_date("message_ts")})
    later.write.mode("append").partitionBy("part_day").parquet(f"{base}/mixed")
    assert repaired("mixed", 2) == {0: None, 1: "0", 2: "0", 3: None, 9: "0"}


def test_message_links_need_no_message_hub(spark):
    rows = [(1, 10), (1, 10), (2, 99), (None, 10), (3, None)]
    dialogs = spark.createDataFrame(rows, "message_id long, message_from long")
    users = spark.createDataFrame([(10,)], "user_id long")
    known, orphans = link_pairs(dialogs, model.L_USER_MESSAGE, {"h_users": users})
    assert [(r.message_id, r.user_id) for r in known.collect()] == [(1, 10)]
    assert {(r.message_id, r.user_id, r.missing) for r in orphans.collect()} == {(2, 99, "user_id"), (None, 10, "message_id"), (3, None, "user_id")}
