"""Data-quality jobs over the staging tables: keys, references, checks, bounds."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import DEFAULT_CONTEXT
from vaultforge.operators.joins import broadcast_if_small, key_lookup, not_in
from vaultforge.operators.quality import (
    check_violations,
    date_bounds,
    fk_violations,
    key_profile,
    null_violations,
    pk_violations,
    row_counts,
    union_all,
)
from vaultforge.sources.staging import Staging

# Service launch: no staging time should be earlier.
LAUNCH = dt.datetime(2020, 9, 3)

# Declared widths of the checked text columns, in characters.
CHAT_NAME_WIDTH = 200
COUNTRY_WIDTH = 200
GROUP_NAME_WIDTH = 100
MESSAGE_WIDTH = 1000

REQUIRED_DIALOG_COLUMNS = ("message_id", "message_ts", "message_from", "message_to")


def primary_keys(st: Staging) -> dict[str, tuple[DataFrame, str]]:
    return {
        model.USERS: (st.users, "id"),
        model.GROUPS: (st.groups, "id"),
        model.DIALOGS: (st.dialogs, "message_id"),
        model.MEMBERS: (st.members, "id"),
    }


def foreign_keys(st: Staging) -> list[tuple[str, str, DataFrame, str, DataFrame, str]]:
    """(fk name, child table, child frame, child column, parent frame, parent column)."""
    return [
        ("dialogs.message_from", model.DIALOGS, st.dialogs, "message_from", st.users, "id"),
        ("dialogs.message_to", model.DIALOGS, st.dialogs, "message_to", st.users, "id"),
        ("chat_groups.admin_id", model.GROUPS, st.groups, "admin_id", st.users, "id"),
        ("group_log.user_id", model.GROUP_LOG, st.group_log, "user_id", st.users, "id"),
        ("group_log.user_id_from", model.GROUP_LOG, st.group_log, "user_id_from", st.users, "id"),
        ("dialogs.message_group", model.DIALOGS, st.dialogs, "message_group", st.groups, "id"),
        ("group_log.group_id", model.GROUP_LOG, st.group_log, "group_id", st.groups, "id"),
    ]


def check_rules(st: Staging) -> list[tuple[str, DataFrame, str, dict]]:
    """(table, frame, key column, {rule name: condition}); lengths in characters."""
    return [
        (model.USERS, st.users, "id", {
            "users.age": F.col("age") >= 0,
            "users.chat_name": F.char_length("chat_name") <= CHAT_NAME_WIDTH,
            "users.country": F.char_length("country") <= COUNTRY_WIDTH,
        }),
        (model.GROUPS, st.groups, "id", {
            "groups.group_name": F.char_length("group_name") <= GROUP_NAME_WIDTH,
        }),
        (model.DIALOGS, st.dialogs, "message_id", {
            "dialogs.message": F.char_length("message") <= MESSAGE_WIDTH,
        }),
    ]


def staging_key_profile(st: Staging) -> DataFrame:
    return key_profile({
        "users": (st.users, ["id"]),
        "groups": (st.groups, ["id"]),
        "dialogs": (st.dialogs, ["message_id"]),
    })


def staging_key_profile_approx(st: Staging, rsd: float = 0.01) -> DataFrame:
    return key_profile({
        "users": (st.users, ["id"]),
        "groups": (st.groups, ["id"]),
        "dialogs": (st.dialogs, ["message_id"]),
        "group_log": (st.group_log, ["user_id", "group_id"]),
    }, approx_rsd=rsd)


def staging_date_bounds(st: Staging, ctx=DEFAULT_CONTEXT) -> DataFrame:
    return date_bounds({
        "users": (st.users, "registration_dt"),
        "groups": (st.groups, "registration_dt"),
        "dialogs": (st.dialogs, "message_ts"),
    }, LAUNCH, ctx.as_of)


def missing_admins(st: Staging) -> DataFrame:
    """Groups whose admin is NULL or no known user (a left join and IS NULL)."""
    users = st.users.select(F.col("id").alias("admin_id")).where(F.col("admin_id").isNotNull()).distinct()
    orphan = st.groups.join(broadcast_if_small(users), "admin_id", "left_anti")
    return orphan.agg(F.count(F.lit(1)).alias("missing_admins_count"))


def integrity_report(st: Staging) -> DataFrame:
    """NULL admins, unknown senders, unknown receivers and known receivers.

    Unknown means ``NOT IN`` the user ids, with its NULL logic; known
    means ``IN``.  Repeated rows count each time.
    """
    users = st.users.select("id")
    null_admins = st.groups.where(F.col("admin_id").isNull())
    bad_from = not_in(st.dialogs.select("message_from"), "message_from", users, "id")
    bad_to = not_in(st.dialogs.select("message_to"), "message_to", users, "id")
    good_to = st.dialogs.select("message_to").join(
        broadcast_if_small(users.select(F.col("id").alias("message_to")).where(F.col("message_to").isNotNull()).distinct()),
        "message_to",
        "left_semi",
    )

    def n(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("missing_info_count")).select(F.lit(label).alias("info"), "missing_info_count")

    return union_all([
        n(null_admins, "missing group admin info"),
        n(bad_from, "missing sender info"),
        n(bad_to, "missing receiver info"),
        n(good_to, "norm receiver info"),
    ])


def staging_row_counts(st: Staging) -> DataFrame:
    return row_counts(st.by_name())


def primary_key_violations(st: Staging) -> DataFrame:
    return union_all([
        pk_violations(df, key).select(F.lit(name).alias("table_name"), "key_value", "n_rows")
        for name, (df, key) in primary_keys(st).items()
    ])


def foreign_key_violations(st: Staging) -> DataFrame:
    return union_all([
        fk_violations(child, col, parent, pcol).select(F.lit(name).alias("fk"), "missing_value", "n_rows")
        for name, _, child, col, parent, pcol in foreign_keys(st)
    ])


def all_check_violations(st: Staging) -> DataFrame:
    return union_all([check_violations(df, key, rules) for _, df, key, rules in check_rules(st)])


def dialog_null_violations(st: Staging) -> DataFrame:
    return null_violations(st.dialogs, REQUIRED_DIALOG_COLUMNS)


def any_of(conditions: list[Column]) -> Column:
    """True where one of the conditions is true, false where none is."""
    return reduce(or_, (F.coalesce(c, F.lit(False)) for c in conditions), F.lit(False))


def flag_known(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Rows with ``flag``, true where ``ids`` holds the value of ``column`` and NULL elsewhere.

    Rows without a value match nothing.  They are spread by their other columns,
    so that a mostly empty column doesn't send them all to one task.
    """
    spread = F.coalesce(column, F.xxhash64(*(c for c in rows.columns if c != column)))
    known = ids.select(F.col("id").alias(column), F.col("id").alias("_spread"), F.lit(True).alias(flag))
    return rows.withColumn("_spread", spread).join(known, [column, "_spread"], "left").drop("_spread")


def table_violations(name: str, df: DataFrame, key: str | None, parents: list[tuple[str, DataFrame]], rules: dict, required: tuple) -> DataFrame:
    """Rows of one table that break its constraints, counted by kind in one scan.

    Each row is narrowed to its key, its references and whether it breaks a
    check or lacks a required value.  References are looked up row by row, and
    only a table with a key is grouped, once, by that key.
    """
    columns = list(dict.fromkeys([*([key] if key else []), *(column for column, _ in parents)]))
    broken = any_of([~rule for rule in rules.values()]), any_of([F.col(c).isNull() for c in required])
    rows = df.select(*columns, *(b.alias(f"broken_{i}") for i, b in enumerate(broken)))
    orphan = []
    for i, (column, ids) in enumerate(parents):
        rows = flag_known(rows, column, ids, f"known_{i}")
        orphan.append(F.col(column).isNotNull() & F.col(f"known_{i}").isNull())
    counts = {"n_rows": F.count(F.lit(1)), "check": F.count_if("broken_0"), "not_null": F.count_if("broken_1"), "foreign_key": F.count_if(any_of(orphan))}
    kinds = [kind for kind, declared in (("primary_key", key), ("foreign_key", parents), ("check", rules), ("not_null", required)) if declared]
    if key:
        counted = rows.groupBy(key).agg(*(c.alias(kind) for kind, c in counts.items()))
        counted = counted.withColumn("primary_key", F.when(F.col(key).isNull() | (F.col("n_rows") > 1), F.col("n_rows")).otherwise(0))
        totals = counted.agg(*(F.coalesce(F.sum(kind), F.lit(0)).alias(kind) for kind in kinds))
    else:
        totals = rows.agg(*(counts[kind].alias(kind) for kind in kinds))
    return totals.unpivot([], kinds, "kind", "violating_rows").select("kind", F.lit(name).alias("table_name"), "violating_rows")


def staging_quality_report(st: Staging) -> DataFrame:
    """One scorecard row per check kind and table: rows violating it, 0 included.

    Each table is scanned once for all its constraints.  The ids of users and
    groups are gathered once for all references to them.
    """
    keys = primary_keys(st)
    rules = {table: found for table, _, _, found in check_rules(st)}
    ids = {id(parent): key_lookup(parent.select("id").where("id IS NOT NULL").distinct()) for parent in (st.users, st.groups)}
    parents: dict[str, list] = {}
    for _, table, _, column, parent, _ in foreign_keys(st):
        parents.setdefault(table, []).append((column, ids[id(parent)]))
    required = {model.DIALOGS: REQUIRED_DIALOG_COLUMNS}
    tables = {name: df for name, df in st.by_name().items() if name in keys or name in parents}
    return union_all([
        table_violations(name, df, keys[name][1] if name in keys else None, parents.get(name, []), rules.get(name, {}), required.get(name, ()))
        for name, df in tables.items()
    ])


# Query entry points: (spark, folder) -> DataFrame.

def staging_key_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_key_profile(Staging.read(spark, folder))


def staging_key_profile_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_key_profile_approx(Staging.read(spark, folder))


def staging_date_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_date_bounds(Staging.read(spark, folder))


def missing_admins_job(spark: SparkSession, folder: str) -> DataFrame:
    return missing_admins(Staging.read(spark, folder))


def integrity_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_report(Staging.read(spark, folder))


def staging_row_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_row_counts(Staging.read(spark, folder, with_members=True))


def primary_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return primary_key_violations(Staging.read(spark, folder, with_members=True))


def foreign_key_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return foreign_key_violations(Staging.read(spark, folder))


def check_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return all_check_violations(Staging.read(spark, folder))


def not_null_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    return dialog_null_violations(Staging.read(spark, folder))


def staging_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return staging_quality_report(Staging.read(spark, folder, with_members=True))
