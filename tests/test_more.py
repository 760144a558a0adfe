"""Jobs without reference SQL, checked against laws or plain-Python readings."""

import calendar
import os

import duckdb
from pyspark.sql import functions as F

import brute_csv
from vaultforge.plans import marts, quality_jobs, vault_jobs
from vaultforge.sources.staging import read_table


def landing_rows(folder, target=None):
    q = f"SELECT file_name, target, delivered_at, body FROM '{os.path.join(folder, 'landing_files.parquet')}'"
    if target:
        q += f" WHERE target = '{target}'"
    return duckdb.connect().execute(q + " ORDER BY delivered_at, file_name").fetchall()


def test_clustered_layout_law(spark, odd):
    full = {r["table_name"]: r["row_count"] for r in vault_jobs.vault_build_job(spark, odd).collect()}
    for r in vault_jobs.vault_clustered_layout_job(spark, odd).collect():
        assert r["n_rows"] == r["distinct_keys"] == full[r["table_name"]]


def shift(t):
    if t is None or t.year < 2020:
        return t
    m = t.month - 1 + 8
    y, m = t.year + m // 12, m % 12 + 1
    return t.replace(year=y, month=m, day=min(t.day, calendar.monthrange(y, m)[1]))


def row_key(r):
    return tuple((v is None, str(v)) for v in r)


def test_approx_keys_within_five_percent(spark, odd):
    exact = {r["dataset"]: r["distinct_keys"] for r in quality_jobs.staging_key_profile_job(spark, odd).collect()}
    log = read_table(spark, odd, "group_log").where(F.col("user_id").isNotNull() & F.col("group_id").isNotNull())
    exact["group_log"] = log.select("user_id", "group_id").distinct().count()
    for r in quality_jobs.staging_key_profile_approx_job(spark, odd).collect():
        assert abs(r["approx_keys"] - exact[r["dataset"]]) <= 0.05 * exact[r["dataset"]]


def test_approx_joiners_within_five_percent(spark, odd):
    from vaultforge.sources.staging import Staging

    exact = {r["group_id"]: r["cnt_added_users"] for r in marts.joiner_counts(Staging.read(spark, odd)).collect()}
    got = {r["group_id"]: r["approx_added_users"] for r in marts.group_joiners_approx_job(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)


def test_date_bounds_shape(spark, odd):
    rows = {r["dataset"]: r for r in quality_jobs.staging_date_bounds_job(spark, odd).collect()}
    assert set(rows) == {"users", "groups", "dialogs"}
    assert rows["dialogs"]["no_future_dates"] is False
