"""Files read in parts, and loads from storage with declared and inferred types, against a plain-Python reading."""

import datetime as dt
import random

import pytest

import brute_csv
from vaultforge.sources.landing import body_lines, files_in, join_lines, stored_lines

HEADER = "message_id,message_ts,message_from,message_to,message,message_group\n"


def made_up_body(seed: int, records: int = 300) -> str:
    """A made-up dialogs delivery: texts with commas, quotes, line breaks and blank lines, some of them long."""
    draw = random.Random(seed)
    texts = ["hi", '"a, b"', '"two\nlines"', '"said ""no""\r\n\r\nand left"', '"' + "\n,\n" * 40 + '"', "", "é" * 30]
    rows = [f"{i},2021-01-02 03:04:05,7,8,{draw.choice(texts)},{draw.choice(['', '5'])}" for i in range(records)]
    return HEADER + "".join(row + draw.choice(["\n", "\r\n", "\n\n"]) for row in rows)


@pytest.fixture
def listed(spark):
    def files(folder, target):
        return files_in(spark, str(folder)).selectExpr("name", "name AS file_name", f"'{target}' AS target", "modified_at AS delivered_at")

    return files


def test_a_file_read_in_parts_gives_the_same_records(spark, tmp_path, listed):
    bodies = {f"{i}.csv": made_up_body(i) for i in range(3)}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    found = {}
    try:
        for parts in (1, 7):
            spark.conf.set(size, str(-(-max(len(b.encode()) for b in bodies.values()) // parts)))
            lines = stored_lines(spark, str(tmp_path), listed(tmp_path, "dialogs"))
            assert lines.where("file_name = '0.csv'").select("part").distinct().count() >= parts
            found[parts] = sorted((r.file_name, r.record_no, r.raw) for r in join_lines(lines, True).where("NOT is_header").collect())
    finally:
        spark.conf.set(size, before)
    want = sorted((name, i, raw) for name, body in bodies.items() for i, raw in enumerate(brute_csv.records(body)) if i)
    assert found[1] == found[7] == want


@pytest.mark.parametrize("part_lines", [1, 2, 3, 10, 1000])
def test_bodies_in_parts_give_the_same_records(spark, part_lines):
    bodies = [made_up_body(9, 60), "", "\n\r\n", '"open\n1\n', 'a\n"b\n\n"\n\n"c', HEADER]
    rows = spark.createDataFrame([(str(i), "dialogs", dt.datetime(2022, 1, 1), b) for i, b in enumerate(bodies)], "file_name string, target string, delivered_at timestamp_ntz, body string")
    got = join_lines(body_lines(rows, part_lines), False).collect()
    want = sorted((str(i), k, raw) for i, b in enumerate(bodies) for k, raw in enumerate(brute_csv.records(b), 1))
    assert sorted((r.file_name, r.record_no, r.raw) for r in got) == want
