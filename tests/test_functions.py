import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultforge.functions import cut_utf8, exact_ratio, hash_key, is_int_text, is_ts_text, month_diff, parse_bool, shift_months


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_hash_key_known_values(spark):
    df = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    r = df.select(hash_key("a").alias("h1"), hash_key(hash_key("a"), hash_key("b")).alias("h12")).first()
    assert r["h1"] == 4956847150856741762
    assert 0 <= r["h12"] < 2**63


def test_hash_key_pair_string_form(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string")
    assert df.select(hash_key("a", "b").alias("h")).first()["h"] == 3628035004747003632


def test_hash_key_null_order_matters(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a bigint, b bigint")
    hs = [r["h"] for r in df.select(hash_key("a", "b").alias("h")).collect()]
    assert hs[0] != hs[1]


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 31, 23), dt.datetime(2021, 2, 1, 0))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(month_diff("a", "b").alias("m")).first()["m"] == 1


def test_shift_months_clamps_and_keeps_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 6, 30, 10, 11, 12),), (dt.datetime(2020, 2, 29, 1, 2, 3),)], "t timestamp_ntz"
    )
    got = [r["s"] for r in df.select(shift_months("t", 8).alias("s")).collect()]
    assert got == [dt.datetime(2022, 2, 28, 10, 11, 12), dt.datetime(2020, 10, 29, 1, 2, 3)]


def test_exact_ratio_rounds_half_up_once(spark):
    pairs = [(1925, 4311, "0.446532127116678265"), (646, 1914, "0.337513061650992685"), (880, 2505, "0.351297405189620758")]
    df = spark.createDataFrame([(w, j) for w, j, _ in pairs], "w bigint, j bigint")
    got = [r["r"] for r in df.select(exact_ratio("w", "j").alias("r")).collect()]
    assert got == [Decimal(v) for _, _, v in pairs]


def test_exact_ratio_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(1, 0)], "w bigint, j bigint")
    assert df.select(exact_ratio("w", "j").alias("r")).first()["r"] is None


def test_cut_utf8_keeps_whole_characters(spark):
    df = spark.createDataFrame([("ab" + "ж" * 5,), ("abc",), ("жжж",)], "s string")
    got = [r["c"] for r in df.select(cut_utf8("s", 5).alias("c")).collect()]
    assert got == ["abж", "abc", "жж"]


def test_cut_utf8_four_byte_characters(spark):
    df = spark.createDataFrame([("a" + "\U0001F600" * 2,)], "s string")
    assert df.select(cut_utf8("s", 6).alias("c")).first()["c"] == "a\U0001F600"


def test_field_rules(spark):
    df = spark.createDataFrame(
        [("12",), ("-3",), (" 4",), ("99999999999999999999",), ("1e3",), ("2021-02-03 04:05:06.123456",), ("2021-02-30 00:00:00",), ("2021-2-3 1:02:03",)],
        "v string",
    )
    rows = df.select("v", is_int_text("v").alias("i"), is_ts_text("v").alias("t")).collect()
    assert [r["i"] for r in rows] == [True, True, False, False, False, False, False, False]
    assert [r["t"] for r in rows] == [False, False, False, False, False, True, False, False]
    b = spark.createDataFrame([("T",), ("no",), ("maybe",)], "v string").select(parse_bool("v").alias("b")).collect()
    assert [r["b"] for r in b] == [True, False, None]
