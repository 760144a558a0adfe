"""Bring delivered files into a vault that already has rows, and answer the conversion from the vault alone.

Deliveries come in any order.  An event, message or group whose user or group
is not known yet waits, and is judged again with every later refresh, so the
vault ends up the same whichever file came first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.functions import exact_ratio
from vaultforge.operators.tables import TableStore, with_load_date
from vaultforge.operators.vault import load_event_satellite, load_satellite, quarantine_events
from vaultforge.plans.ingest_jobs import landing, load_target, parse_target
from vaultforge.plans.vault_jobs import PARTITION, Vault, build_hubs, new_vault, sat_admins_rows
from vaultforge.sources.landing import good_rows
from vaultforge.sources.staging import Staging

EVENT_COLUMNS = ("group_id", "user_id", "user_id_from", "event", "event_datetime")


class Waiting:
    """Rows set aside until a later refresh, as numbered tables of which only the last complete one counts."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, f"_waiting/{name}"

    def last(self) -> int:
        n = 0
        while self.store.exists(f"{self.name}/{n + 1}/_SUCCESS"):
            n += 1
        return n

    def with_new(self, rows: DataFrame) -> DataFrame:
        """The rows given and those that wait."""
        n = self.last()
        return rows.unionByName(self.store.read(f"{self.name}/{n}")) if n else rows

    def replace(self, rows: DataFrame) -> None:
        self.store.overwrite(f"{self.name}/{self.last() + 1}", rows)


def refresh_links(vault: Vault, source: DataFrame, spec) -> None:
    """Append the link pairs of new and waiting rows whose hub keys are all known; the others wait."""
    sides = {r.source_col: r.hub.bk for r in spec.refs}
    waiting = Waiting(vault.store, spec.table)
    pairs = waiting.with_new(source.select(*sides).distinct())
    _, orphans = vault.load_link(pairs, spec)
    waiting.replace(orphans.select(*(F.col(key).alias(column) for column, key in sides.items())))


def refresh_events(vault: Vault, events: DataFrame) -> None:
    """Append new and waiting events of known users and groups, with their activity links; the others wait."""
    spec = model.L_USER_GROUP_ACTIVITY
    waiting = Waiting(vault.store, "events")
    rows = waiting.with_new(events.select(*EVENT_COLUMNS))
    _, orphans = vault.load_link(rows, spec)
    pairs = vault.store.read(f"_pairs/{spec.table}").where("missing IS NULL")
    history = load_event_satellite(rows, pairs, spec, vault.ctx).drop("user_id", "group_id")
    vault.store.append("s_auth_history", with_load_date(history), PARTITION)
    waiting.replace(quarantine_events(rows, orphans, spec, {"user_id": "user", "group_id": "group"}).drop("reason"))


def refresh_vault(vault: Vault, new: Staging) -> None:
    """Add staging rows to all vault tables; nothing that is there changes, and an empty vault is filled.

    The vault must keep its pairs (``keep_pairs``).  Attributes are added
    beside earlier ones, with the time of this load.
    """
    sources = new.by_name()
    build_hubs(vault, new)
    for spec in (model.L_USER_MESSAGE, model.L_GROUPS_DIALOGS, model.L_ADMINS):
        refresh_links(vault, sources[spec.source], spec)
    refresh_events(vault, new.group_log)
    for spec in model.HUB_SATELLITES:
        rows = load_satellite(sources[spec.source], spec, vault.ctx).drop(spec.hub.bk)
        vault.store.append(spec.table, with_load_date(rows), PARTITION)
    vault.overwrite_satellite("s_admins", sat_admins_rows(vault), ("group_id", "user_id"))


def new_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """The deliveries that no earlier refresh has loaded, one of each that comes repeatedly.

    A delivery is known by its target, file name and contents, so a corrected
    file under an old name is loaded.
    """
    key = ["target", "file_name", "digest"]
    fresh = deliveries.withColumn("digest", F.sha2("body", 256)).dropDuplicates(key)
    if store.exists("loaded_files"):
        fresh = fresh.join(store.read("loaded_files"), key, "left_anti")
    return fresh


def load_deliveries(vault: Vault, deliveries: DataFrame) -> None:
    """Parse delivered files, set bad records aside and refresh the vault with the good ones."""
    store = TableStore(vault.spark, f"{vault.store.base}/staging/{Waiting(vault.store, 'events').last()}")
    fresh = new_deliveries(vault.store, deliveries)
    good = {}
    for target in model.STAGING_TARGETS:
        spec = model.FILE_SPECS[target]
        good[target] = good_rows(load_target(store, parse_target(fresh, spec), spec, "load_rejects"), spec)
    refresh_vault(vault, Staging(**good))
    vault.store.append("loaded_files", fresh.select("target", "file_name", "digest"))


def vault_conversion(vault: Vault) -> DataFrame:
    """Joiners, writers and writers per joiner of every group with a joiner, from hubs, links and satellites.

    A message id with conflicting rows counts all its senders in all its
    groups, since links do not tell its rows apart.
    """
    added = vault.table("s_auth_history").where("event = 'add'").select("hk_l_user_group_activity").distinct()
    pairs = vault.table("l_user_group_activity").select("hk_l_user_group_activity", "hk_group_id")  # one for each user
    joiners = pairs.join(added, "hk_l_user_group_activity", "left_semi").groupBy("hk_group_id").agg(F.count(F.lit(1)).alias("cnt_added_users"))
    posted = vault.table("l_groups_dialogs").select("hk_message_id", "hk_group_id")
    senders = posted.join(vault.table("l_user_message").select("hk_message_id", "hk_user_id"), "hk_message_id", "left").select("hk_group_id", "hk_user_id").distinct()
    writers = senders.groupBy("hk_group_id").agg(F.count("hk_user_id").alias("cnt_users_in_group_with_messages"))
    groups = vault.table("h_groups").select("hk_group_id", "group_id")
    counts = joiners.join(groups, "hk_group_id").join(writers, "hk_group_id", "left")
    return counts.select("group_id", "cnt_added_users", "cnt_users_in_group_with_messages", exact_ratio("cnt_users_in_group_with_messages", "cnt_added_users").alias("group_conversion"))


def warehouse_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a vault from the staging tables, add all deliveries and compute every group's conversion from it."""
    vault = new_vault(spark, "warehouse", keep_batches=False, keep_pairs=True)
    refresh_vault(vault, Staging.read(spark, folder))
    load_deliveries(vault, landing(spark, folder))
    return vault_conversion(vault)
