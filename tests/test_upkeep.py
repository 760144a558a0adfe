"""Partition swaps that are stopped and resumed, and tiers that move with the clock."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.operators import maintenance
from vaultforge.operators.maintenance import advance_tiers, compact_by_tier, read_by_day, swap_range, write_by_day


def messages(spark, days, text):
    """Made-up messages, two on each day."""
    rows = [(i, dt.datetime.combine(d, dt.time(h)), text) for i, d in enumerate(days) for h in (1, 23)]
    return spark.createDataFrame(rows, "message_id long, message_ts timestamp_ntz, message string")


def contents(spark, path, part="part_day"):
    return sorted((r[part], r.message_ts, r.message) for r in read_by_day(spark, path, part).collect())


@pytest.mark.parametrize("stops_after", [1, 2])
def test_a_stopped_swap_is_finished_by_the_next_call(spark, monkeypatch, stops_after):
    base = run_dir(spark, "swap-resumed")
    day = lambda n: dt.date(2022, 1, n)
    write_by_day(messages(spark, map(day, range(1, 8)), "a"), f"{base}/a", "message_ts")
    write_by_day(messages(spark, map(day, range(5, 12)), "b"), f"{base}/b", "message_ts")
    before = {side: contents(spark, f"{base}/{side}") for side in "ab"}
    inside = lambda rows: [r for r in rows if day(3) <= r[0] <= day(9)]
    want = {s: sorted([r for r in before[s] if r not in inside(before[s])] + inside(before[o])) for s, o in ("ab", "ba")}

    drop, calls = maintenance.drop_partitions, []

    def stop(*args):
        calls.append(args)
        if len(calls) == stops_after:
            raise KeyboardInterrupt
        drop(*args)

    swap = lambda stage: swap_range(spark, f"{base}/a", f"{base}/b", "part_day", day(3), day(9), f"{base}/{stage}")
    monkeypatch.setattr(maintenance, "drop_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        swap("first")
    monkeypatch.setattr(maintenance, "drop_partitions", drop)
    for _ in range(2):  # the second call finds nothing left to do
        swap("first")
        assert {side: contents(spark, f"{base}/{side}") for side in "ab"} == want
    swap("again")
    assert {side: contents(spark, f"{base}/{side}") for side in "ab"} == before


def files(spark, path):
    found = read_by_day(spark, path, "tier_date").select("tier_date", F.col("_metadata.file_name").alias("name")).distinct().collect()
    return {(r.tier_date, r.name) for r in found}


def test_only_tiers_that_aged_are_rewritten(spark):
    base = run_dir(spark, "tiers")
    days = [dt.date(2020, 11, 1) + dt.timedelta(days=17 * i) for i in range(32)] + [dt.date(2021, 12, 1)]
    rows = messages(spark, days, "x").unionByName(messages(spark, days[:1], "y").withColumn("message_ts", F.lit(None).cast("timestamp_ntz")))
    compact_by_tier(rows, "message_ts", f"{base}/t", dt.date(2022, 2, 10))
    for month in ((2022, 3), (2022, 4), (2023, 1)):
        clock, old = dt.date(*month, 5), files(spark, f"{base}/t")
        moved = advance_tiers(spark, f"{base}/t", "message_ts", clock, f"{base}/stage-{clock}")
        assert {f for f in old if f[0] not in moved} <= files(spark, f"{base}/t")
        compact_by_tier(rows, "message_ts", f"{base}/{clock}", clock)
        tiers = lambda p: sorted(map(str, read_by_day(spark, p, "tier_date").select("tier_date", "tier_kind", "message_ts", "message").collect()))
        assert moved and tiers(f"{base}/t") == tiers(f"{base}/{clock}")
    assert advance_tiers(spark, f"{base}/t", "message_ts", clock, f"{base}/stage-none") == []
