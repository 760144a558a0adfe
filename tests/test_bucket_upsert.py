"""A table kept in key buckets, on member rows made up for the test."""

from pathlib import Path

import pytest

from vaultforge.operators import maintenance
from vaultforge.operators.maintenance import ConflictingDeltaError, read_buckets, upsert, upsert_buckets, write_buckets
from vaultforge.plans import maintenance_jobs

SCHEMA = "id long, age long, email string"


def files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "age", "email").fillna(-1).fillna("").collect())


@pytest.fixture
def members(spark, tmp_path):
    df = spark.createDataFrame([(i, i % 80 if i % 7 else None, f"m{i}@example.org") for i in range(500)], SCHEMA)
    write_buckets(df, f"{tmp_path}/members", ["id"], 16)
    return df


@pytest.mark.parametrize("null_safe", [False, True])
def test_only_changed_buckets_are_rewritten(spark, tmp_path, members, null_safe):
    path = f"{tmp_path}/members"
    # One changed row, one new row twice, one unchanged row and one change from NULL.
    delta = spark.createDataFrame([(3, 99, "m3@example.org"), (900, 1, None), (900, 1, None), (5, 5, "m5@example.org"), (7, 1, "m7@example.org")], SCHEMA)
    before = files(path)
    touched = upsert_buckets(spark, path, delta, ["id"], ["age", "email"], f"{tmp_path}/stage", null_safe)
    after = files(path)
    assert 1 <= len(touched) <= (3 if null_safe else 2)
    kept = {f: t for f, t in before.items() if int(f.split("/")[0].split("=")[1]) not in touched}
    assert kept and kept.items() <= after.items() and len(before) > len(kept)
    assert rows(read_buckets(spark, path)) == rows(upsert(members, delta, ["id"], ["age", "email"], null_safe))
    assert upsert_buckets(spark, path, delta, ["id"], ["age", "email"], f"{tmp_path}/again", null_safe) == []
    assert files(path) == after


def test_a_stopped_merge_is_finished(spark, tmp_path, members, monkeypatch):
    path, delta = f"{tmp_path}/members", spark.createDataFrame([(3, 99, "x"), (900, 1, None)], SCHEMA)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(maintenance, "replace_parts", stop)
        with pytest.raises(RuntimeError):
            upsert_buckets(spark, path, delta, ["id"], ["age", "email"], f"{tmp_path}/stage")
    assert rows(read_buckets(spark, path)) == rows(members)
    upsert_buckets(spark, path, delta, ["id"], ["age", "email"], f"{tmp_path}/stage")
    assert rows(read_buckets(spark, path)) == rows(upsert(members, delta, ["id"], ["age", "email"]))


def test_conflicts_and_empty_tables(spark, tmp_path, members):
    path, empty = f"{tmp_path}/members", f"{tmp_path}/empty"
    with pytest.raises(ConflictingDeltaError):
        upsert_buckets(spark, path, spark.createDataFrame([(1, 1, "a"), (1, 2, "a")], SCHEMA), ["id"], ["age", "email"], f"{tmp_path}/s1")
    assert upsert_buckets(spark, path, members.limit(0), ["id"], ["age", "email"], f"{tmp_path}/s2") == []
    write_buckets(members.limit(0), empty, ["id"], 4)
    assert read_buckets(spark, empty).count() == 0
    assert upsert_buckets(spark, empty, members, ["id"], ["age", "email"], f"{tmp_path}/s3") == [0, 1, 2, 3]
    assert rows(read_buckets(spark, empty)) == rows(members)


def test_the_job_returns_what_the_plain_merge_returns(spark, small):
    bucketed, plain = (job(spark, small) for job in (maintenance_jobs.members_bucket_upsert_job, maintenance_jobs.members_upsert_job))
    assert bucketed.columns == plain.columns
    assert bucketed.exceptAll(plain).isEmpty() and plain.exceptAll(bucketed).isEmpty() and not plain.isEmpty()
