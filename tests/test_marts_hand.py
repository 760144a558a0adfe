"""The conversion mart on a hand-built case with a known answer."""

import datetime as dt
from decimal import Decimal

from vaultforge.plans import marts
from vaultforge.sources.staging import Staging


def hand_case(spark):
    users = spark.createDataFrame(
        [(i, f"u{i}", dt.datetime(2020, 1, i), "c", 30) for i in (1, 2, 3, 4)],
        "id bigint, chat_name string, registration_dt timestamp_ntz, country string, age bigint",
    )
    groups = spark.createDataFrame(
        [
            (40, 4, "g40", dt.datetime(2019, 1, 1), False),
            (10, 1, "g10", dt.datetime(2019, 2, 1), False),
            (20, 2, "g20", dt.datetime(2019, 3, 1), True),
            (30, 3, "g30", dt.datetime(2019, 4, 1), None),
        ],
        "id bigint, admin_id bigint, group_name string, registration_dt timestamp_ntz, is_private boolean",
    )
    t = dt.datetime(2021, 5, 5)
    log = spark.createDataFrame(
        [
            (10, 1, None, "add", t), (10, 2, None, "add", t), (10, 2, None, "add", t), (10, 3, None, "add", t),
            (10, 3, None, "leave", t), (20, 2, None, "add", t), (30, 3, None, "add", t), (40, 4, None, "leave", t),
        ],
        "group_id bigint, user_id bigint, user_id_from bigint, event string, event_datetime timestamp_ntz",
    )
    dialogs = spark.createDataFrame(
        [(1, t, 1, 2, "a", 10), (2, t, 1, 2, "b", 10), (3, t, 2, 1, "c", 20), (4, t, 4, 1, "d", 20), (5, t, 3, 1, "e", None)],
        "message_id bigint, message_ts timestamp_ntz, message_from bigint, message_to bigint, message string, message_group bigint",
    )
    return Staging(users, groups, dialogs, log)


def test_conversion_hand_case(spark):
    rows = marts.group_conversion(hand_case(spark)).collect()
    got = [(r["group_id"], r["cnt_added_users"], r["cnt_users_in_group_with_messages"], r["group_conversion"]) for r in rows]
    assert got == [
        (20, 1, 2, Decimal("2.000000000000000000")),
        (10, 3, 1, Decimal("0.333333333333333333")),
        (30, 1, None, None),
    ]


def test_conversion_limit_one(spark):
    rows = marts.group_conversion(hand_case(spark), k=1).collect()
    assert [r["group_id"] for r in rows] == [10]


def test_joiners_hand_case(spark):
    rows = marts.group_joiners(hand_case(spark)).collect()
    assert [(r["group_id"], r["cnt_added_users"]) for r in rows] == [(20, 1), (30, 1), (10, 3)]
