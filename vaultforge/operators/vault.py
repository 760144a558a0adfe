"""Generic Data Vault loaders: hubs, links and satellites from staging frames.

Specs are plain frozen objects (see ``vaultforge.model``), so a new model is
configuration.  Hub and link loaders return only rows the target lacks, so a
second run returns nothing; they never update.  Satellite loaders return the
whole snapshot, which the caller overwrites.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.context import RunContext
from vaultforge.functions import hash_key
from vaultforge.operators.joins import BROADCAST_KEYS, BROADCAST_ROWS, broadcast_if_small, rows_asked_for


@dataclass(frozen=True)
class HubSpec:
    """A hub: one row per business key, keyed by its hash."""

    table: str
    hk: str
    bk: str
    source: str
    source_key: str
    ts: str
    source_ts: str
    invalid: tuple = ()


@dataclass(frozen=True)
class LinkRef:
    """One side of a link: which hub, and which staging column holds its key."""

    hub: HubSpec
    source_col: str


@dataclass(frozen=True)
class LinkSpec:
    """A link between hubs, hashed from the hub keys in the stated order."""

    table: str
    hk: str
    source: str
    refs: tuple

    def defines(self, ref: LinkRef) -> bool:
        """Whether the link's own rows are those that the hub's keys come from."""
        return ref.hub.source == self.source and ref.hub.source_key == ref.source_col


@dataclass(frozen=True)
class SatSpec:
    """A satellite of a hub: attributes copied verbatim from staging rows."""

    table: str
    hub: HubSpec
    source: str
    attrs: tuple
    renames: Mapping = field(default_factory=dict)


def audit(ctx: RunContext) -> list[Column]:
    """The two audit columns every vault row carries."""
    return [
        F.lit(ctx.load_dt).cast("timestamp_ntz").alias("load_dt"),
        F.lit(ctx.load_src).alias("load_src"),
    ]


def hub_rows(source: DataFrame, spec: HubSpec, ctx: RunContext) -> DataFrame:
    """All hub rows a staging frame implies, new or not.

    NULL keys and the spec's invalid keys are skipped; repeated and
    conflicting rows collapse to one row per key with the earliest non-NULL
    time (a plain ``min``, which ignores NULLs).
    """
    key = F.col(spec.source_key)
    rows = source.where(key.isNotNull())
    if spec.invalid:
        rows = rows.where(~key.isin(*spec.invalid))
    per_key = rows.groupBy(key.alias(spec.bk)).agg(F.min(spec.source_ts).alias(spec.ts))
    return per_key.select(
        hash_key(spec.bk).alias(spec.hk),
        F.col(spec.bk),
        F.col(spec.ts).cast("timestamp_ntz").alias(spec.ts),
        *audit(ctx),
    )


def load_hub(
    source: DataFrame,
    spec: HubSpec,
    ctx: RunContext,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Hub rows whose key ``existing`` lacks (all of them without a target).

    The anti join is on the hash key only, so the existing hub is read one
    column wide.
    """
    rows = hub_rows(source, spec, ctx)
    if existing is None:
        return rows
    return rows.join(existing.select(spec.hk), spec.hk, "left_anti")


def judged_pairs(
    source: DataFrame,
    spec: LinkSpec,
    hubs: Mapping[str, DataFrame],
    small: Mapping[str, bool] | None = None,
    unknown: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Distinct business-key pairs of a link, with what each lacks.

    Pairs are deduplicated before any lookup, so a hot key (a bot sender, a
    busy group) reaches the lookups once per partner rather than once per
    row.  A pair is known when both keys are in their hubs; the hub key sets
    are broadcast when counted small and shuffle-joined otherwise.  A hub whose
    keys come from the link's own source is not read at all: it is loaded from
    a delivery before the links are, so it has every valid key of these rows.
    ``unknown`` may hold the keys of the source that a large hub lacks, which
    are looked up instead of the hub.  ``missing`` names the sides of an orphan
    that failed and is NULL for a known pair.
    """
    a, b = spec.refs
    pairs = source.select(
        F.col(a.source_col).alias(a.hub.bk), F.col(b.source_col).alias(b.hub.bk)
    ).distinct()
    flagged = pairs
    for ref in (a, b):
        if spec.defines(ref):
            key = F.col(ref.hub.bk)
            valid = key.isNotNull() & ~key.isin(*ref.hub.invalid) if ref.hub.invalid else key.isNotNull()
            flagged = flagged.withColumn(f"_in_{ref.hub.bk}", F.when(valid, F.lit(True)))
            continue
        if unknown and ref.hub.table in unknown:
            lacking = broadcast_if_small(unknown[ref.hub.table].withColumn("_out", F.lit(True)))
            valid = F.col(ref.hub.bk).isNotNull() & F.col("_out").isNull()
            flagged = flagged.join(lacking, ref.hub.bk, "left").withColumn(f"_in_{ref.hub.bk}", F.when(valid, F.lit(True))).drop("_out")
            continue
        keys = hubs[ref.hub.table].select(ref.hub.bk).withColumn(f"_in_{ref.hub.bk}", F.lit(True))
        if small is None:
            keys = broadcast_if_small(keys, BROADCAST_ROWS)
        elif small[ref.hub.table]:
            keys = F.broadcast(keys)
        flagged = flagged.join(keys, ref.hub.bk, "left")
    ka, kb = F.col(f"_in_{a.hub.bk}").isNotNull(), F.col(f"_in_{b.hub.bk}").isNotNull()
    missing = F.concat_ws(
        ",",
        F.when(~ka, F.lit(a.hub.bk)),
        F.when(~kb, F.lit(b.hub.bk)),
    )
    if a.hub.bk == b.hub.bk:
        raise ValueError("a link needs two distinct hub key names")
    return flagged.select(a.hub.bk, b.hub.bk, F.when(~(ka & kb), missing).alias("missing"))


def split_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged pairs as known ones and orphans."""
    return pairs.where(F.col("missing").isNull()).drop("missing"), pairs.where(F.col("missing").isNotNull())


def link_pairs(
    source: DataFrame,
    spec: LinkSpec,
    hubs: Mapping[str, DataFrame],
    small: Mapping[str, bool] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The known pairs of a link and its orphans, as ``judged_pairs`` tells them apart."""
    return split_pairs(judged_pairs(source, spec, hubs, small))


def known_link_events(events: DataFrame, orphans: DataFrame, spec: LinkSpec) -> DataFrame:
    """The events on known pairs, told by the few keys that orphan pairs lack, so that no event is shuffled."""
    for ref in spec.refs:
        lacking = orphans.where(F.col("missing").contains(ref.hub.bk) & F.col(ref.hub.bk).isNotNull())
        keys = broadcast_if_small(lacking.select(F.col(ref.hub.bk).alias(ref.source_col)).distinct(), BROADCAST_KEYS)
        events = events.where(F.col(ref.source_col).isNotNull()).join(keys, ref.source_col, "left_anti")
    return events


def hubs_asked_for(source: DataFrame, spec: LinkSpec, hubs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The hub rows that a small source of links refers to."""
    asked = {r.hub.table: (source.select(F.col(r.source_col).alias(r.hub.bk)), r.hub.bk) for r in spec.refs if r.hub.table in hubs}
    return {table: rows_asked_for(hubs[table].select(bk), keys, bk) for table, (keys, bk) in asked.items()}


def without_known(rows: DataFrame, existing: DataFrame, hk: str, few: bool) -> DataFrame:
    """The link rows whose key ``existing`` lacks; with ``few`` rows, the existing table is not shuffled."""
    known = existing.select(hk)
    if few:
        known = F.broadcast(rows_asked_for(known, rows, hk))
    return rows.join(known, hk, "left_anti")


def link_rows(known_pairs: DataFrame, spec: LinkSpec, ctx: RunContext, with_keys: bool = True) -> DataFrame:
    """Link rows for known pairs: hub hashes, the pair hash, audit columns."""
    a, b = spec.refs
    hka = hash_key(a.hub.bk)
    hkb = hash_key(b.hub.bk)
    cols = [
        hash_key(hka, hkb).alias(spec.hk),
        hka.alias(a.hub.hk),
        hkb.alias(b.hub.hk),
    ]
    if with_keys:
        cols += [F.col(a.hub.bk), F.col(b.hub.bk)]
    return known_pairs.select(*cols, *audit(ctx))


def load_link(
    source: DataFrame,
    spec: LinkSpec,
    hubs: Mapping[str, DataFrame],
    ctx: RunContext,
    existing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """New link rows (with business keys) and the orphan pairs set aside."""
    known, orphan = link_pairs(source, spec, hubs)
    rows = link_rows(known, spec, ctx)
    if existing is not None:
        rows = rows.join(existing.select(spec.hk), spec.hk, "left_anti")
    return rows, orphan


def load_satellite(source: DataFrame, spec: SatSpec, ctx: RunContext) -> DataFrame:
    """Satellite snapshot: one row per staging row with a non-NULL key.

    The hub key is a function of the business key, so no join with the hub
    is needed; repeated and conflicting rows are kept, values verbatim.
    """
    key = spec.hub.source_key
    rows = source.where(F.col(key).isNotNull())
    attrs = [F.col(c).alias(spec.renames.get(c, c)) for c in spec.attrs]
    return rows.select(
        hash_key(key).alias(spec.hub.hk),
        F.col(key).alias(spec.hub.bk),
        *attrs,
        *audit(ctx),
    )


def load_event_satellite(
    events: DataFrame,
    known_pairs: DataFrame | None,
    spec: LinkSpec,
    ctx: RunContext,
    user_from: str = "user_id_from",
    event: str = "event",
    event_ts: str = "event_datetime",
    distinct: bool = False,
) -> DataFrame:
    """One satellite row per event whose pair is a known link; repeats kept.

    The events are joined to the distinct known pairs, not to the two hubs
    separately, so each event row takes part in a single shuffle join.  Without
    pairs, all events are on known ones.  With ``distinct`` exact duplicate
    events collapse to one row.
    """
    a, b = spec.refs
    rows = events.select(a.source_col, b.source_col, user_from, event, event_ts)
    if distinct:
        rows = rows.distinct()
    on = [a.hub.bk, b.hub.bk]
    rows = rows.withColumnsRenamed({a.source_col: a.hub.bk, b.source_col: b.hub.bk})
    joined = rows if known_pairs is None else rows.join(known_pairs.select(*on), on, "inner")
    hk = hash_key(hash_key(a.hub.bk), hash_key(b.hub.bk))
    return joined.select(
        hk.alias(spec.hk),
        F.col(a.hub.bk),
        F.col(b.hub.bk),
        F.col(user_from),
        F.col(event),
        F.col(event_ts).cast("timestamp_ntz").alias("event_dt"),
        *audit(ctx),
    )


def quarantine_events(
    events: DataFrame,
    orphan_pairs: DataFrame,
    spec: LinkSpec,
    names: Mapping[str, str],
) -> DataFrame:
    """Events whose pair is an orphan, with a reason naming the failed side(s).

    The join is NULL-safe on both keys, because a NULL key is an orphan too.
    ``names`` maps each hub key column to its reason word.
    """
    a, b = spec.refs
    o = orphan_pairs.select(
        F.col(a.hub.bk).alias("_a"), F.col(b.hub.bk).alias("_b"), F.col("missing")
    )
    cond = F.col(a.source_col).eqNullSafe(F.col("_a")) & F.col(b.source_col).eqNullSafe(F.col("_b"))
    joined = events.join(o, cond, "inner")
    fa, fb = F.col("missing").contains(a.hub.bk), F.col("missing").contains(b.hub.bk)
    reason = F.when(fa & fb, F.lit("both")).when(fa, F.lit(names[a.hub.bk])).otherwise(F.lit(names[b.hub.bk]))
    return joined.withColumn("reason", reason).drop("_a", "_b", "missing")
