"""Streaming jobs over a feed folder of delivered landing rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultforge import model
from vaultforge.context import DEFAULT_CONTEXT, RunContext
from vaultforge.operators.joins import BROADCAST_KEYS
from vaultforge.operators.maintenance import partition_dirs
from vaultforge.operators.quality import union_all
from vaultforge.operators.tables import TableStore
from vaultforge.operators.vault import (
    hub_rows,
    hubs_asked_for,
    judged_pairs,
    link_pairs,
    link_rows,
    load_event_satellite,
    split_pairs,
    without_known,
)
from vaultforge.sources.landing import LANDING_SCHEMA, good_rows, parse_records, rejects, split_records

BATCH = "batch_id"
#: The batch that holds a table's schema and no rows.
NO_BATCH = -2
# A scheduled stream wakes every 30 minutes, as the deliveries do.
REFRESH_PERIOD = "30 minutes"
# By default Spark keeps all state in the executors' heap, about 200 bytes a row.
# On disk, counting the rows would cost one more look-up for each row written.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchTables:
    """Tables written by a stream, one partition per micro-batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.store = TableStore(spark, base)
        self.spark = spark

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.store.path(name))
        )
        if not partition_dirs(self.spark, self.store.path(name), BATCH):  # so that a table can be read before it has rows
            df.limit(0).write.mode("append").parquet(f"{self.store.path(name)}/{BATCH}={NO_BATCH}")

    def seed(self, name: str, df: DataFrame) -> None:
        """Start state, stored as batch -1."""
        self.write(name, df, -1)

    def before(self, name: str, batch_id: int) -> DataFrame | None:
        """Rows written by earlier batches only, so a replay sees what it saw first."""
        if not self.store.exists(name):
            return None
        return self.store.read(name).where(F.col(BATCH) < batch_id).drop(BATCH)

    def all(self, name: str) -> DataFrame:
        return self.store.read(name)

    def scratch(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` computed once and read back; the next batch replaces it."""
        self.store.overwrite(name, df)
        return self.store.read(name)


def landing_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landing rows as a stream, oldest feed files first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def first_deliveries(batch: DataFrame, tables: BatchTables, batch_id: int) -> DataFrame:
    """The batch's deliveries that no earlier batch processed, known by target and file name.

    What is delivered twice within the batch keeps its first delivery.  The
    names are recorded in ``processed_files``.  The bodies are compared and
    sorted once, not again for every table that is written from them.
    """
    key = ["target", "file_name"]
    seen = tables.before("processed_files", batch_id)
    fresh = batch if seen is None else batch.join(seen.select(*key), key, "left_anti")
    first = fresh.groupBy(*key).agg(F.min("delivered_at").alias("delivered_at"))
    keep = tables.scratch("_deliveries", fresh.join(first, [*key, "delivered_at"], "left_semi").dropDuplicates(key))
    tables.write("processed_files", keep.select("file_name", "target", "delivered_at"), batch_id)
    return keep


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def _parsed(deliveries: DataFrame, spec, tables: BatchTables) -> DataFrame:
    """The records of one target's deliveries, parsed once for all that is written from them."""
    mine = deliveries.where(F.col("target") == spec.target)
    return tables.scratch(f"_parsed/{spec.target}", parse_records(split_records(mine, spec.header), spec))


def seed_activity_vault(tables: BatchTables, users: DataFrame, groups: DataFrame, group_log: DataFrame | None, ctx: RunContext) -> None:
    """Start state for the log streams: user and group hubs, and the activity link."""
    spec = model.L_USER_GROUP_ACTIVITY
    tables.seed("h_users", hub_rows(users, model.H_USERS, ctx))
    tables.seed("h_groups", hub_rows(groups, model.H_GROUPS, ctx))
    hubs = {"h_users": tables.all("h_users").drop(BATCH), "h_groups": tables.all("h_groups").drop(BATCH)}
    if group_log is not None:
        known, _ = link_pairs(group_log, spec, hubs)
        tables.seed(spec.table, link_rows(known, spec, ctx))


def _append_links(tables: BatchTables, staged: DataFrame, spec, batch_id: int, ctx: RunContext) -> DataFrame:
    """Append the batch's new links and its orphan pairs; return its known pairs, which are looked up once."""
    few = staged.count() <= BROADCAST_KEYS
    hubs = {r.hub.table: tables.before(r.hub.table, batch_id + 1) for r in spec.refs if not spec.defines(r)}
    if few:
        hubs = hubs_asked_for(staged, spec, hubs)
    pairs = judged_pairs(staged, spec, hubs, dict.fromkeys(hubs, True) if few else None)
    known, orphan = split_pairs(tables.scratch(f"_pairs/{spec.table}", pairs))
    new = link_rows(known, spec, ctx)
    old = tables.before(spec.table, batch_id)
    if old is not None:
        new = without_known(new, old, spec.hk, few)
    tables.write(spec.table, new, batch_id)
    tables.write(f"{spec.table}_orphans", orphan, batch_id)
    return known


def start_group_log_links(
    spark: SparkSession, feed_dir: str, tables: BatchTables, checkpoint: str,
    trigger: str | None = None, ctx: RunContext = DEFAULT_CONTEXT, files_per_batch: int = 1,
) -> StreamingQuery:
    """Append new activity links as group_log deliveries arrive.

    Each batch parses its deliveries as the staging load does, writes the
    rejects, and appends the known user-group pairs the link lacks;
    unknown pairs are set aside.  ``trigger=None`` runs until caught up;
    ``REFRESH_PERIOD`` wakes every 30 minutes.
    """
    spec = model.GROUP_LOG_FILE

    def batch(df: DataFrame, batch_id: int) -> None:
        p = _parsed(df, spec, tables)
        tables.write("group_log_rejects", rejects(p), batch_id)
        _append_links(tables, good_rows(p, spec), model.L_USER_GROUP_ACTIVITY, batch_id, ctx)

    return _start(landing_stream(spark, feed_dir, files_per_batch), batch, checkpoint, trigger)


def start_group_log_auth_history(
    spark: SparkSession, feed_dir: str, tables: BatchTables, checkpoint: str,
    trigger: str | None = None, ctx: RunContext = DEFAULT_CONTEXT, files_per_batch: int = 1,
) -> StreamingQuery:
    """Append each first delivery's good, known events to the event satellite.

    New activity links are appended first, then one satellite row per
    event on a known pair, repeats kept.  Rejects and orphan pairs are set
    aside.
    """
    spec = model.GROUP_LOG_FILE
    link = model.L_USER_GROUP_ACTIVITY

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df.where(F.col("target") == "group_log"), tables, batch_id)
        p = _parsed(fresh, spec, tables)
        tables.write("group_log_rejects", rejects(p), batch_id)
        events = good_rows(p, spec)
        known = _append_links(tables, events, link, batch_id, ctx)
        tables.write("s_auth_history", load_event_satellite(events, known, link, ctx), batch_id)

    return _start(landing_stream(spark, feed_dir, files_per_batch), batch, checkpoint, trigger)


def start_dialogs_vault(
    spark: SparkSession, feed_dir: str, tables: BatchTables, checkpoint: str,
    trigger: str | None = None, ctx: RunContext = DEFAULT_CONTEXT, files_per_batch: int = 1,
) -> StreamingQuery:
    """Append new message hub keys and sender and group links per delivery.

    Hub rows never change, so each batch also stores the earliest time of its
    messages; ``streamed_messages`` takes the earliest of all batches.
    """
    spec = model.DIALOGS_FILE
    hub = model.H_DIALOGS

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df.where(F.col("target") == "dialogs"), tables, batch_id)
        p = _parsed(fresh, spec, tables)
        tables.write("dialogs_rejects", rejects(p), batch_id)
        rows = good_rows(p, spec)
        new = hub_rows(rows, hub, ctx)
        old = tables.before(hub.table, batch_id)
        if old is not None:
            new = without_known(new, old, hub.hk, rows.count() <= BROADCAST_KEYS)
        tables.write(hub.table, new, batch_id)
        tables.write("message_times", new_times(rows), batch_id)
        for link in (model.L_USER_MESSAGE, model.L_GROUPS_DIALOGS):
            _append_links(tables, rows, link, batch_id, ctx)

    return _start(landing_stream(spark, feed_dir, files_per_batch), batch, checkpoint, trigger)


def new_times(messages: DataFrame) -> DataFrame:
    """``message_id, message_ts``: the earliest time of each message that has one."""
    return messages.where("message_id IS NOT NULL AND message_ts IS NOT NULL").groupBy("message_id").agg(F.min("message_ts").alias("message_ts"))


def streamed_messages(tables: BatchTables) -> DataFrame:
    """The hub rows that the stream appended, each with the earliest time of its message in any batch."""
    hub = tables.all("h_dialogs").where(F.col(BATCH) >= 0).drop("message_ts", BATCH)
    return hub.join(new_times(tables.all("message_times")), "message_id", "left").select("hk_message_id", "message_id", "message_ts", "load_dt", "load_src")


def start_landing_staging(
    spark: SparkSession, feed_dir: str, tables: BatchTables, checkpoint: str, trigger: str | None = None,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Load every first delivery into its staging table, rejects aside."""

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = first_deliveries(df, tables, batch_id)
        present = {r["target"] for r in fresh.select("target").distinct().collect()}
        set_aside = []
        for spec in model.FILE_SPECS.values():
            if spec.target not in present:
                continue
            p = _parsed(fresh, spec, tables)
            tables.write(spec.table, good_rows(p, spec), batch_id)
            set_aside.append(rejects(p))
        if set_aside:
            out = set_aside[0]
            for r in set_aside[1:]:
                out = out.unionByName(r)
            tables.write("load_rejects", out, batch_id)

    return _start(landing_stream(spark, feed_dir, files_per_batch), batch, checkpoint, trigger)


def landing_counts(tables: BatchTables) -> DataFrame:
    """Per target with a processed file: files, rows loaded and records rejected."""
    loaded = [tables.spark.createDataFrame([], "target string, loaded long")]
    for spec in model.FILE_SPECS.values():
        if tables.store.exists(spec.table):
            loaded.append(tables.all(spec.table).agg(F.count(F.lit(1)).alias("loaded")).select(F.lit(spec.target).alias("target"), "loaded"))
    known = "processed_files", "load_rejects"
    files, refused = (tables.all(name) if tables.store.exists(name) else tables.spark.createDataFrame([], "target string, file_name string") for name in known)
    counts = files.groupBy("target").agg(F.count_distinct("file_name").alias("files"))
    rejected = refused.groupBy("target").agg(F.count(F.lit(1)).alias("rejected"))
    return counts.join(union_all(loaded), "target", "left").join(rejected, "target", "left").fillna(0, ["loaded", "rejected"]).select("target", "files", "loaded", "rejected")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk, unless the session has other settings for it.

    A stream takes the session's settings when it starts.  One that resumes from
    a checkpoint stays with the state store it began with.
    """
    added = [k for k in STATE_ON_DISK if spark.conf.get(k, None) is None]
    for k in added:
        spark.conf.set(k, STATE_ON_DISK[k])
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def start_group_joiners(
    spark: SparkSession, log_stream: DataFrame, users: DataFrame, groups: DataFrame,
    tables: BatchTables, checkpoint: str, trigger: str | None = None,
) -> StreamingQuery:
    """Running distinct joiners per group while the log streams in.

    Adds are joined to the static user and group keys, deduplicated per
    (group, user) in the state store with no watermark (late events always
    count), and counted per group.  That state grows with the log, so it is kept
    on disk.  The complete counts replace the result table on every batch.
    """
    ukeys = users.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    gkeys = groups.select(F.col("id").alias("group_id")).where(F.col("group_id").isNotNull()).distinct()
    adds = log_stream.where(F.col("event") == "add").join(ukeys, "user_id", "left_semi").join(gkeys, "group_id", "left_semi")
    counts = adds.select("group_id", "user_id").dropDuplicates(["group_id", "user_id"]).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("cnt_added_users")
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(tables.store.path("group_joiners"))

    w = counts.writeStream.outputMode("complete").foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    with state_on_disk(log_stream.sparkSession):
        return w.start()
