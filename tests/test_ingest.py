"""The delivered-file parser against a plain-Python reading of the same bodies."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_csv
from vaultforge import model


def key(row):
    return tuple((v is None, str(v)) for v in row)


def deliveries(spark, *rows):
    return spark.createDataFrame(list(rows), "file_name string, target string, delivered_at timestamp_ntz, body string")


def test_quoted_multiline_and_crlf(spark):
    import datetime as dt

    # Made-up delivery for the test: a quoted text with a comma, a doubled
    # quote and a CRLF line break inside it, CRLF record ends and a blank line.
    body = (
        "message_id,message_ts,message_from,message_to,message,message_group\r\n"
        '1,2021-01-02 03:04:05,7,8,"hi, ""you""\r\nthere",\r\n'
        "\r\n"
        "2,bad time,7,8,x,\r\n"
        ",2021-01-02 03:04:05,7,8,x,\r\n"
    )
    d = deliveries(spark, ("d.csv", "dialogs", dt.datetime(2022, 1, 1), body))
    from vaultforge.sources.landing import parse_records, split_records

    p = parse_records(split_records(d, True), model.DIALOGS_FILE).orderBy("record_no").collect()
    assert [r["record_no"] for r in p] == [1, 2, 3]
    assert p[0]["reason"] is None and p[0]["message"] == 'hi, "you"\r\nthere' and p[0]["message_group"] is None
    assert p[1]["reason"] is not None and p[1]["raw"] == "2,bad time,7,8,x,"
    assert p[2]["reason"] is not None


def test_width_cut_and_member_width_reject(spark):
    import datetime as dt

    # Made-up deliveries for the test.
    users = "id,chat_name,registration_dt,country,age\n1," + "ж" * 150 + ",2021-01-01 00:00:00,X,5\n2,a,,Y,-1\n"
    members = "3;20;female;" + "x" * 300 + "\n4;;male;a@b\n"
    d = deliveries(
        spark,
        ("u.csv", "users", dt.datetime(2022, 1, 1), users),
        ("m.csv", "members", dt.datetime(2022, 1, 1), members),
    )
    from vaultforge.sources.landing import parse_records, split_records

    u = parse_records(split_records(d.where(F.col("target") == "users"), True), model.USERS_FILE).orderBy("record_no").collect()
    assert u[0]["chat_name"] == "ж" * 100 and u[0]["reason"] is None
    assert u[1]["reason"] is not None
    m = parse_records(split_records(d.where(F.col("target") == "members"), False), model.MEMBERS_FILE).orderBy("record_no").collect()
    assert m[0]["reason"] is not None and m[1]["reason"] is None and m[1]["age"] is None
