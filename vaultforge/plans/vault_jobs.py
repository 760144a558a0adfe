"""Vault loads: hubs, links, satellites, the whole build and incremental runs.

Hubs and links are append-only: each load computes the rows the target
lacks, writes them once as the run's batch (which also cuts the lineage),
appends the batch to the table and returns the batch as read back.
Satellites are snapshots and are overwritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge import model
from vaultforge.context import DEFAULT_CONTEXT, RunContext, run_dir
from vaultforge.functions import hash_key
from vaultforge.operators.joins import BROADCAST_KEYS, BROADCAST_ROWS, unknown_keys
from vaultforge.operators.quality import union_all
from vaultforge.operators.tables import TableStore, with_load_date
from vaultforge.operators.vault import (
    HubSpec,
    LinkRef,
    LinkSpec,
    SatSpec,
    audit,
    hub_rows,
    hubs_asked_for,
    judged_pairs,
    known_link_events,
    link_pairs,
    link_rows,
    load_event_satellite,
    load_hub,
    load_satellite,
    quarantine_events,
    split_pairs,
    without_known,
)
from vaultforge.sources.staging import Staging

PARTITION = ("load_date",)


class Vault:
    """The vault tables of one warehouse, stored under one folder."""

    def __init__(
        self, spark: SparkSession, base: str, ctx: RunContext = DEFAULT_CONTEXT,
        keep_batches: bool = True, keep_pairs: bool = False,
    ):
        self.store = TableStore(spark, base)
        self.ctx = ctx
        self.spark = spark
        self.keep_batches = keep_batches
        self.keep_pairs = keep_pairs
        self._lookups: dict[str, bool] = {}

    def table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        return df.drop("load_date") if "load_date" in df.columns else df

    def has(self, name: str) -> bool:
        return self.store.exists(name)

    def hub_is_small(self, spec: HubSpec) -> bool:
        """Whether a written hub is small enough to broadcast, counted once per link load."""
        if spec.table not in self._lookups:
            self._lookups[spec.table] = self.table(spec.table).count() <= BROADCAST_ROWS
        return self._lookups[spec.table]

    def forget_sizes(self) -> None:
        """Count hubs anew before the next lookup."""
        self._lookups.clear()

    def _append_batch(self, name: str, batch: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Write the batch, append it without business keys, return it read back.

        Without ``keep_batches`` the rows go straight into the table and the
        table itself is returned.
        """
        if not self.keep_batches:
            self.store.append(name, with_load_date(batch.drop(*keys)), PARTITION)
            return self.table(name)
        bname = f"_batch/{name}/{self.ctx.run_id}-{uuid.uuid4().hex[:12]}"
        self.store.overwrite(bname, batch)
        written = self.store.read(bname)
        self.store.append(name, with_load_date(written.drop(*keys)), PARTITION)
        return written

    def load_hub(self, source: DataFrame, spec: HubSpec) -> DataFrame:
        """Append the hub keys the table lacks; return them."""
        existing = self.table(spec.table) if self.has(spec.table) else None
        new = load_hub(source, spec, self.ctx, existing)
        self._lookups.pop(spec.table, None)
        return self._append_batch(spec.table, new, ())

    def load_link(self, source: DataFrame, spec: LinkSpec) -> tuple[DataFrame, DataFrame]:
        """Append the link pairs the table lacks; return them and the orphan pairs.

        Few rows, such as a delivery's, are looked up without shuffling the
        hubs or the link.
        """
        few = self.has(spec.table) and source.count() <= BROADCAST_KEYS
        looked_up = [r.hub for r in spec.refs if not spec.defines(r)]
        hubs = {hub.table: self.table(hub.table) for hub in looked_up}
        if few:
            hubs = hubs_asked_for(source, spec, hubs)
        small = {hub.table: few or self.hub_is_small(hub) for hub in looked_up}
        unknown = {r.hub.table: self._unknown(source, spec, r) for r in spec.refs if not small.get(r.hub.table, True)}
        pairs = judged_pairs(source, spec, hubs, small, unknown)
        if self.keep_pairs:
            # The pair lookups run once: known and orphan pairs are written
            # together and read back by the link rows, the orphan table and
            # the event satellite.
            self.store.overwrite(f"_pairs/{spec.table}", pairs)
            pairs = self.store.read(f"_pairs/{spec.table}")
        known, orphan = split_pairs(pairs)
        new = link_rows(known, spec, self.ctx)
        if self.has(spec.table):
            new = without_known(new, self.table(spec.table), spec.hk, few)
        keys = tuple(r.hub.bk for r in spec.refs)
        return self._append_batch(spec.table, new, keys), orphan

    def _unknown(self, source: DataFrame, spec: LinkSpec, ref: LinkRef) -> DataFrame:
        """The keys of one side of a link that its hub lacks, found once."""
        name = f"_unknown/{spec.table}/{ref.hub.table}"
        self.store.overwrite(name, unknown_keys(source, [ref.source_col], self.table(ref.hub.table), ref.hub.bk))
        return self.store.read(name)

    def write_orphans(self, name: str, orphan: DataFrame) -> DataFrame:
        self.store.overwrite(name, orphan)
        return self.store.read(name)

    def overwrite_satellite(self, name: str, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Replace a satellite with a snapshot; return the snapshot with its keys."""
        if not self.keep_batches:
            self.store.overwrite(name, with_load_date(rows.drop(*keys)), PARTITION)
            return self.table(name)
        bname = f"_batch/{name}/{self.ctx.run_id}-{uuid.uuid4().hex[:12]}"
        self.store.overwrite(bname, rows)
        written = self.store.read(bname)
        self.store.overwrite(name, with_load_date(written.drop(*keys)), PARTITION)
        return written


def new_vault(
    spark: SparkSession, name: str, ctx: RunContext = DEFAULT_CONTEXT,
    keep_batches: bool = True, keep_pairs: bool = False,
) -> Vault:
    return Vault(spark, run_dir(spark, name), ctx, keep_batches, keep_pairs)


def build_hubs(vault: Vault, st: Staging, hubs=model.HUBS) -> dict[str, DataFrame]:
    src = st.by_name()
    return {h.table: vault.load_hub(src[h.source], h) for h in hubs}


def build_links(vault: Vault, st: Staging, links=model.LINKS) -> dict[str, tuple[DataFrame, DataFrame]]:
    src = st.by_name()
    return {l.table: vault.load_link(src[l.source], l) for l in links}


def sat_admins_rows(vault: Vault) -> DataFrame:
    """Admin satellite: each admin link, admin since the group's registration."""
    link = vault.table("l_admins").select("hk_l_admin_id", "hk_group_id", "hk_user_id")
    groups = vault.table("h_groups").select("hk_group_id", "group_id", "registration_dt")
    users = vault.table("h_users").select("hk_user_id", "user_id")
    joined = link.join(groups, "hk_group_id").join(users, "hk_user_id")
    return joined.select(
        F.col("hk_l_admin_id").alias("hk_admin_id"),
        "group_id",
        "user_id",
        F.lit(True).alias("is_admin"),
        F.col("registration_dt").cast("timestamp_ntz").alias("admin_from"),
        *audit(vault.ctx),
    )


def auth_history_rows(vault: Vault, st: Staging, distinct: bool = False) -> DataFrame:
    """Event satellite rows: each logged event on a known user-group pair."""
    spec = model.L_USER_GROUP_ACTIVITY
    if vault.has(f"_pairs/{spec.table}"):
        pairs = vault.store.read(f"_pairs/{spec.table}")
        events = known_link_events(st.group_log, pairs.where(F.col("missing").isNotNull()), spec)
        return load_event_satellite(events, None, spec, vault.ctx, distinct=distinct)
    hubs = {r.hub.table: vault.table(r.hub.table) for r in spec.refs}
    known, _ = link_pairs(st.group_log, spec, hubs)
    return load_event_satellite(st.group_log, known, spec, vault.ctx, distinct=distinct)


def build_satellites(vault: Vault, st: Staging) -> dict[str, DataFrame]:
    src = st.by_name()
    out = {"s_admins": vault.overwrite_satellite("s_admins", sat_admins_rows(vault), ("group_id", "user_id"))}
    for s in model.HUB_SATELLITES:
        out[s.table] = vault.overwrite_satellite(
            s.table, load_satellite(src[s.source], s, vault.ctx), (s.hub.bk,)
        )
    out["s_auth_history"] = vault.overwrite_satellite(
        "s_auth_history", auth_history_rows(vault, st), ("user_id", "group_id")
    )
    return out


def build_vault(vault: Vault, st: Staging) -> None:
    """Hubs, then links (looking up the written hubs), then satellites."""
    build_hubs(vault, st)
    links = build_links(vault, st)
    for name, (_, orphan) in links.items():
        vault.write_orphans(f"_orphans/{name}", orphan)
    build_satellites(vault, st)


def row_counts(vault: Vault, names=model.VAULT_TABLES) -> DataFrame:
    """One row per vault table with its row count, read back from storage."""
    parts = [
        vault.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Query entry points: (spark, folder) -> DataFrame.

def _hub_job(spec: HubSpec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        st = Staging.read(spark, folder)
        vault = new_vault(spark, spec.table)
        return vault.load_hub(st.by_name()[spec.source], spec)

    job.__name__ = f"{spec.table}_job"
    job.__doc__ = f"Load the {spec.table} hub from staging into an empty table; return the rows appended."
    return job


hub_users_job = _hub_job(model.H_USERS)
hub_groups_job = _hub_job(model.H_GROUPS)
hub_dialogs_job = _hub_job(model.H_DIALOGS)
hub_dialogs_valid_keys_job = _hub_job(model.H_DIALOGS_VALID)


def _link_job(spec: LinkSpec, orphans_name: str | None = None):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        st = Staging.read(spark, folder)
        vault = new_vault(spark, spec.table)
        build_hubs(vault, st, tuple(r.hub for r in spec.refs))
        rows, orphan = vault.load_link(st.by_name()[spec.source], spec)
        if orphans_name:
            vault.write_orphans(orphans_name, orphan)
        a, b = spec.refs
        return rows.select(spec.hk, a.hub.hk, b.hub.hk, a.hub.bk, b.hub.bk, "load_dt", "load_src")

    job.__name__ = f"{spec.table}_job"
    job.__doc__ = f"Load hubs, then the {spec.table} link into an empty table; return the rows appended."
    return job


link_user_message_job = _link_job(model.L_USER_MESSAGE)
link_groups_dialogs_job = _link_job(model.L_GROUPS_DIALOGS)
link_admins_job = _link_job(model.L_ADMINS, "l_admins_orphans")


def link_user_group_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Activity link of every known user-group pair; orphan events are quarantined."""
    st = Staging.read(spark, folder)
    spec = model.L_USER_GROUP_ACTIVITY
    vault = new_vault(spark, spec.table)
    build_hubs(vault, st, (model.H_USERS, model.H_GROUPS))
    rows, orphan = vault.load_link(st.group_log, spec)
    q = quarantine_events(st.group_log, orphan, spec, {"user_id": "user", "group_id": "group"})
    vault.store.overwrite("group_log_quarantine", q)
    return rows.select(spec.hk, "hk_user_id", "hk_group_id", "user_id", "group_id", "load_dt", "load_src")


def _hub_sat_job(spec: SatSpec):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        st = Staging.read(spark, folder)
        vault = new_vault(spark, spec.table)
        rows = load_satellite(st.by_name()[spec.source], spec, vault.ctx)
        return vault.overwrite_satellite(spec.table, rows, (spec.hub.bk,))

    job.__name__ = f"{spec.table}_job"
    job.__doc__ = f"Rebuild the {spec.table} satellite; return its rows with the business key."
    return job


sat_group_name_job = _hub_sat_job(model.S_GROUP_NAME)
sat_group_private_status_job = _hub_sat_job(model.S_GROUP_PRIVATE_STATUS)
sat_dialog_info_job = _hub_sat_job(model.S_DIALOG_INFO)
sat_user_socdem_job = _hub_sat_job(model.S_USER_SOCDEM)
sat_user_chatinfo_job = _hub_sat_job(model.S_USER_CHATINFO)


def sat_admins_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the admin satellite from the admin link and the group hub."""
    st = Staging.read(spark, folder)
    vault = new_vault(spark, "s_admins")
    build_hubs(vault, st, (model.H_USERS, model.H_GROUPS))
    vault.load_link(st.groups, model.L_ADMINS)
    out = vault.overwrite_satellite("s_admins", sat_admins_rows(vault), ("group_id", "user_id"))
    return out.select("hk_admin_id", "group_id", "user_id", "is_admin", "admin_from", "load_dt", "load_src")


def _auth_job(distinct: bool):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        st = Staging.read(spark, folder)
        vault = new_vault(spark, "s_auth_history")
        build_hubs(vault, st, (model.H_USERS, model.H_GROUPS))
        vault.load_link(st.group_log, model.L_USER_GROUP_ACTIVITY)
        rows = auth_history_rows(vault, st, distinct)
        return vault.overwrite_satellite("s_auth_history", rows, ("user_id", "group_id"))

    return job


sat_auth_history_job = _auth_job(False)
sat_auth_history_job.__doc__ = "Rebuild the event satellite, one row per event on a known pair."
sat_auth_history_distinct_job = _auth_job(True)
sat_auth_history_distinct_job.__doc__ = "Rebuild the event satellite with exact duplicate events collapsed."


def vault_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build all fourteen vault tables from staging; return their row counts."""
    st = Staging.read(spark, folder)
    vault = new_vault(spark, "vault", keep_batches=False, keep_pairs=True)
    build_vault(vault, st)
    return row_counts(vault)


# Staging time column per source, for splitting the incremental batches.
TIME_COLUMNS = {
    model.USERS: "registration_dt",
    model.GROUPS: "registration_dt",
    model.DIALOGS: "message_ts",
    model.GROUP_LOG: "event_datetime",
}

HUB_AND_LINK_TABLES = ("h_users", "h_groups", "h_dialogs") + tuple(l.table for l in model.LINKS)


def vault_incremental_load_job(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2021, 1, 1)) -> DataFrame:
    """Load hubs and links from early rows, then twice from all rows.

    The first load sees staging rows timed before ``cutoff``; the second
    the whole tables against that vault, appending only missing keys; the
    third repeats the second and must append nothing.
    """
    st = Staging.read(spark, folder)
    early = Staging(
        **{
            attr: getattr(st, attr).where(F.col(TIME_COLUMNS[name]) < F.lit(cutoff).cast("timestamp_ntz"))
            for attr, name in (
                ("users", model.USERS),
                ("groups", model.GROUPS),
                ("dialogs", model.DIALOGS),
                ("group_log", model.GROUP_LOG),
            )
        }
    )
    vault = new_vault(spark, "vault_incremental")
    counts: dict[str, list[DataFrame]] = {t: [] for t in HUB_AND_LINK_TABLES}
    for batch in (early, st, st):
        for name, rows in build_hubs(vault, batch).items():
            counts[name].append(rows)
        for name, (rows, _) in build_links(vault, batch).items():
            counts[name].append(rows)
    parts = []
    for name in HUB_AND_LINK_TABLES:
        first, added, rerun = (df.agg(F.count(F.lit(1)).alias("n")) for df in counts[name])
        tag = F.lit(name).alias("table_name")
        parts.append(
            first.select(tag, F.col("n").alias("first_rows"))
            .join(added.select(tag, F.col("n").alias("added_rows")), "table_name")
            .join(rerun.select(tag, F.col("n").alias("rerun_rows")), "table_name")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def colliding(keys: DataFrame) -> DataFrame:
    """Hash values that occur more than once; ``keys`` has a row for each business key, so only hashes are shuffled."""
    return keys.groupBy("table_name", "hk").agg(F.count(F.lit(1)).alias("n_keys")).where(F.col("n_keys") > 1)


def hash_key_collisions(st: Staging) -> DataFrame:
    """Hash values of hubs and links that stand for two or more business keys."""
    src = st.by_name()
    parts = []
    for h in model.HUBS:
        keys = src[h.source].select(F.col(h.source_key).alias("k")).where(F.col("k").isNotNull()).distinct()
        parts.append(keys.select(F.lit(h.table).alias("table_name"), hash_key("k").alias("hk")))
    for l in model.LINKS:
        a, b = l.refs
        pairs = src[l.source].select(F.col(a.source_col).alias("a"), F.col(b.source_col).alias("b"))
        pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
        parts.append(pairs.select(F.lit(l.table).alias("table_name"), hash_key(hash_key("a"), hash_key("b")).alias("hk")))
    return colliding(union_all(parts))


def hash_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return hash_key_collisions(Staging.read(spark, folder))


def orphan_events_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the logged events whose user or group is unknown."""
    st = Staging.read(spark, folder)
    spec = model.L_USER_GROUP_ACTIVITY
    vault = new_vault(spark, "quarantine")
    hubs = {
        "h_users": hub_rows(st.users, model.H_USERS, vault.ctx),
        "h_groups": hub_rows(st.groups, model.H_GROUPS, vault.ctx),
    }
    _, orphan = link_pairs(st.group_log, spec, hubs)
    q = quarantine_events(st.group_log, orphan, spec, {"user_id": "user", "group_id": "group"})
    vault.store.overwrite("group_log_quarantine", q)
    return vault.store.read("group_log_quarantine").select(
        "group_id", "user_id", "user_id_from", "event", "event_datetime", "reason"
    )


def duplicate_events(group_log: DataFrame) -> DataFrame:
    """Logged events present more than once with identical fields."""
    cols = ["group_id", "user_id", "user_id_from", "event", "event_datetime"]
    return group_log.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_events_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_events(Staging.read(spark, folder).group_log)


DEFAULT_BUCKETS = 16


def append_clustered(vault: Vault, database: str, base: str, buckets: int = DEFAULT_BUCKETS, tables: Mapping[str, DataFrame] | None = None) -> None:
    """Append hub and link rows to tables bucketed by hash key and sorted by load time.

    Tables bucketed alike on the join key are joined without shuffling
    either side.  Links are bucketed on their first hub key, so a link joins
    its first hub bucket to bucket.  Hubs also keep the day partitions.
    ``tables`` holds the rows to add, by default all rows of the vault.
    """
    vault.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}'")
    keys = {h.table: h.hk for h in model.HUBS} | {l.table: l.refs[0].hub.hk for l in model.LINKS}
    rows = tables or {name: vault.table(name) for name in keys}
    hubs = {h.table for h in model.HUBS}
    for name, df in rows.items():
        writer = (with_load_date(df) if name in hubs else df).write.mode("append")
        writer = writer.partitionBy("load_date") if name in hubs else writer
        writer.bucketBy(buckets, keys[name]).sortBy("load_dt").option("path", f"{base}/{name}").saveAsTable(f"{database}.{name}")


def vault_clustered_layout_job(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store hubs and links clustered; report rows and distinct keys of each table."""
    st = Staging.read(spark, folder)
    vault = new_vault(spark, "vault_layout")
    build_hubs(vault, st)
    build_links(vault, st)
    database = f"vaultforge_{vault.ctx.run_id}_{uuid.uuid4().hex[:6]}"
    append_clustered(vault, database, f"{vault.store.base}/clustered", buckets)
    counts = [
        spark.table(f"{database}.{spec.table}").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(spec.hk).alias("distinct_keys"))
        .select(F.lit(spec.table).alias("table_name"), "n_rows", "distinct_keys")
        for spec in (*model.HUBS, *model.LINKS)
    ]
    return union_all(counts)
