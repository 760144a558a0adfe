"""Enforce the declared constraints on staging rows, then build the vault anew from the rows that keep them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import run_dir
from vaultforge.operators.joins import broadcast_if_small, unknown_keys
from vaultforge.operators.tables import TableStore
from vaultforge.plans.quality_jobs import check_rules, foreign_keys
from vaultforge.plans.vault_jobs import PARTITION, Vault, build_vault, new_vault, row_counts
from vaultforge.sources.staging import Staging


def judge_rows(df: DataFrame, key: str | None, repeated: DataFrame | None, unknown: dict[str, DataFrame], rules: dict[str, Column]) -> DataFrame:
    """The rows with ``broken``, a constraint that each breaks, NULL for those that keep all.

    With a ``key``, exact repeats become one row.  Of different rows with one
    key, all break it.  Only rows whose key is among the ``repeated`` ones are
    compared.  ``unknown`` has, for each column that must name a known id, the
    ids that are none; a NULL reference or checked value breaks nothing.
    """
    rows = df
    broken = [F.when(~rule, F.lit(name)) for name, rule in rules.items()]
    if key is not None:
        marked = df.join(broadcast_if_small(repeated.select(key, F.lit(True).alias("again"))), key, "left")
        compared = F.col("again").isNotNull() | F.col(key).isNull()
        several = marked.where(compared).distinct()
        differing = several.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key, F.lit(True).alias("differs"))
        rows = several.join(differing, key, "left").unionByName(marked.where(~compared).withColumn("differs", F.lit(None).cast("boolean")))
        broken.insert(0, F.when(F.col(key).isNull() | F.col("differs"), F.lit(key)))
    for column, ids in unknown.items():
        rows = rows.join(broadcast_if_small(ids.select(F.col("id").alias(column), F.lit(True).alias(f"unknown_{column}"))), column, "left")
        broken.append(F.when(F.col(f"unknown_{column}"), F.lit(column)))
    return rows.select(*df.columns, F.coalesce(*broken, F.lit(None).cast("string")).alias("broken"))


def enforce_constraints(store: TableStore, st: Staging) -> Staging:
    """Write kept rows to ``<table>`` and the others to ``<table>_aside``; return the kept ones.

    Users are settled first, then groups, then what refers to them, so a row
    that refers to a row set aside is set aside too.  The keys that repeat and
    the ids that are unknown are found first.  They are few, so the rows need
    no shuffle.
    """
    keys = {model.USERS: "id", model.GROUPS: "id", model.DIALOGS: "message_id"}
    rules = {table: found for table, _, _, found in check_rules(st)}
    kept: dict[str, DataFrame] = {}

    def found(name: str, df: DataFrame) -> DataFrame:
        store.overwrite(name, df)
        return store.read(name)

    for field, table in (("users", model.USERS), ("groups", model.GROUPS), ("dialogs", model.DIALOGS), ("group_log", model.GROUP_LOG)):
        rows, key = getattr(st, field), keys.get(table)
        columns: dict[str, list[str]] = {}
        for _, child, _, column, parent, _ in foreign_keys(st):
            if child == table:
                columns.setdefault("users" if parent is st.users else "groups", []).append(column)
        unknown = {}
        for parent, referring in columns.items():
            ids = found(f"_unknown/{table}/{parent}", unknown_keys(rows, referring, kept[parent], "id"))
            unknown |= dict.fromkeys(referring, ids)
        repeated = None if key is None else found(f"_repeated/{table}", rows.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key))
        judged = judge_rows(rows, key, repeated, unknown, rules.get(table, {}))
        store.overwrite(f"{table}_aside", judged.where("broken IS NOT NULL"))
        store.overwrite(table, judged.where("broken IS NULL").drop("broken"))
        kept[field] = store.read(table)
    return replace(st, **kept)


def rebuild_vault(vault: Vault, st: Staging) -> DataFrame:
    """Drop all vault tables, create them empty and load them from staging; report rows before and after."""
    before = {r.table_name: r.row_count for r in row_counts(vault).collect()}  # one row a table
    for name, columns in model.vault_columns().items():
        vault.store.drop(name)
        vault.store.recreate(name, columns, PARTITION)
    vault.forget_sizes()
    build_vault(vault, st)
    old = vault.spark.createDataFrame(list(before.items()), "table_name string, old_rows long")
    return old.join(row_counts(vault).withColumnRenamed("row_count", "new_rows"), "table_name")


def vault_clean_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vault from all staging rows, then again from those that keep every constraint."""
    st = Staging.read(spark, folder)
    vault = new_vault(spark, "clean_rebuild", keep_batches=False, keep_pairs=True)
    build_vault(vault, st)
    return rebuild_vault(vault, enforce_constraints(TableStore(spark, run_dir(spark, "clean_staging")), st))
