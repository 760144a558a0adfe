"""Find documents with alike word shingles by prefix filters under several token orders.

Two sets with Jaccard similarity t or more share one of their first
``n - ceil(t * n) + 1`` tokens, whatever order all tokens are put in.  Each
order here puts tokens that nobody else has first, so a document whose whole
prefix is its own has no partner and leaves:

1. over all texts, ordered by one keyed hash of a token;
2. over what is left, ordered by another hash, after near copies have been
   merged into components, so that a token counts as shared only between
   different components;
3. over the few that passed both, ordered by how many documents have a token.

Under the last order, each prefix token first pairs one set with the others
that have it, and the links found merge components, in two turns.  Then all
pairs of different components that still share a prefix token are compared.
Of those, only pairs that share a prefix token under each of two more orders
have their whole sets compared.  So a large group of near copies never becomes
all its pairs, and nothing is sampled: the filters lose no link between
components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.text_bytes import LOWER_VALUES, blocks, hashes, mix, spread, words
from vaultforge.operators.graph import connected_components
from vaultforge.operators.joins import broadcast_if_small

#: Share of the hash range whose tokens an order looks at; above the prefix's share of a set.
LOOK = 0.3
FIRST_ORDER, SECOND_ORDER = 0x51ED270B, 0x2545F491
#: Orders under which a pair must share prefix tokens too before its whole sets are compared.
PAIR_ORDERS = (0x1B873593, 0x38495AB5)
#: Orders whose first token brings near copies together.
STAR_ORDERS = tuple(range(1, 9))
#: Turns of merging before the full comparison, which finds whatever they leave.
TURNS = 2


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its n-word runs, of all its words if they are fewer."""
    for _, _, data, offsets in blocks(column):
        starts, ends, firsts = words(data, offsets)
        word = np.append(hashes(data, starts, ends, LOWER_VALUES), np.zeros(n, np.uint64))
        count = np.diff(firsts)
        runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
        at, end = spread(firsts[:-1], runs), np.repeat(firsts[1:], runs)
        key = np.zeros(len(at), np.uint64)
        for j in range(n):
            key = mix(key + np.where(at + j < end, word[at + j], np.uint64(1)))
        cuts = np.concatenate([[0], np.cumsum(runs)])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield np.unique(key[a:b])


def set_id(shingles: np.ndarray) -> int:
    """One signed 64-bit id for a whole set."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def arrays(values: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.int64), *(x.view(np.int64) for x in values)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(flat))


def prefix_length(size, percent: int):
    """How many first tokens a set of ``size`` must share one of with any set so similar."""
    return size - F.ceil(size * percent / F.lit(100)) + 1


def profiles(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_id(s)) for s in shingle_sets(batch["text"], n)]
            sizes, ids = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


def own_tokens(docs: DataFrame, n: int) -> DataFrame:
    """``set_id, own``: of the tokens that the first order looks at, how many no other set has."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(LOOK * 2**64)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                sets = list(shingle_sets(batch["text"].slice(i, 500), n))
                seen = [s[mix(s ^ np.uint64(FIRST_ORDER)) < limit] for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), arrays(seen)], ["set_id", "tokens"])

    tokens = docs.select("text").mapInArrow(look, "set_id long, tokens array<long>").select("set_id", F.explode("tokens").alias("token"))
    owners = tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    return owners.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("own"))


def whole_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The whole sets of the ``wanted`` ones, with the first token of each star order."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                rows = [(s, k) for s, k in zip(shingle_sets(part["text"], n), part["set_id"].to_pylist(), strict=True) if set_id(s) == k]
                sets = [s for s, _ in rows]
                firsts = [np.array([mix(s ^ mix(np.array([o], np.uint64))).min() for o in STAR_ORDERS], np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array([k for _, k in rows], pa.int64()), arrays(sets), arrays(firsts)], ["set_id", "tokens", "firsts"])

    named = broadcast_if_small(wanted.withColumnRenamed("doc_id", "named"))
    texts = docs.select("doc_id", "text").join(named, F.col("doc_id").eqNullSafe(F.col("named"))).select("text", "set_id")
    return texts.mapInArrow(collect, "set_id long, tokens array<long>, firsts array<long>").dropDuplicates(["set_id"]).withColumn("size", F.size("tokens"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tb"))
    both = F.size(F.array_intersect("ta", "tb"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("ta") + F.size("tb") - both)).select("a", "b")


def star_pairs(sets: DataFrame) -> DataFrame:
    """Each set with one that shares its first token under at least half of the star orders."""
    firsts = sets.select("set_id", F.posexplode("firsts").alias("order", "token"))
    leaders = firsts.groupBy("order", "token").agg(F.min("set_id").alias("b"))
    met = firsts.join(leaders, ["order", "token"]).where("set_id != b").groupBy(F.col("set_id").alias("a"), "b").agg(F.count("*").alias("n"))
    return met.where(F.col("n") >= len(STAR_ORDERS) // 2).select("a", "b")


def with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    known = components.withColumnRenamed("node", "set_id")
    return sets.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def spanning_links(components: DataFrame) -> DataFrame:
    """One link from each set to its component, in place of all links that made it."""
    return components.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))


def shared_tokens(sets: DataFrame, look: float) -> DataFrame:
    """Tokens, with their sets, that more than one component has; ``holders`` counts the sets that have one."""
    tokens = sets.select("set_id", "component", "size", F.explode("tokens").alias("token"))
    if look < 1:
        tokens = tokens.where(F.pmod(F.xxhash64("token", F.lit(SECOND_ORDER)), F.lit(1000)) < int(1000 * look))
    held = tokens.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("holders"))
    return tokens.join(held.where("lo != hi").select("token", "holders"), "token")


def second_order(sets: DataFrame, percent: int) -> DataFrame:
    """The sets whose prefix under the second order is not all their component's own."""
    seen = F.size(F.filter("tokens", lambda t: F.pmod(F.xxhash64(t, F.lit(SECOND_ORDER)), F.lit(1000)) < int(1000 * LOOK)))
    shared = shared_tokens(sets, LOOK).groupBy("set_id").agg(F.count("*").alias("shared"))
    own = F.col("seen") - F.coalesce("shared", F.lit(0))
    return sets.withColumn("seen", seen).join(shared, "set_id", "left").where(own < prefix_length(F.col("size"), percent)).drop("seen", "shared")


def third_order(sets: DataFrame, percent: int) -> DataFrame:
    """Prefix tokens, with their place in the set, that other components have; the rarest tokens come first."""
    one = Window.partitionBy("set_id")
    placed = shared_tokens(sets, 1).withColumn("place", F.col("size") - F.count("*").over(one) + F.row_number().over(one.orderBy("holders", "token")) - 1)
    return placed.where(F.col("place") < prefix_length(F.col("size"), percent)).select("token", "set_id", "component", "size", "place")


def leader_pairs(prefix: DataFrame, turn: int) -> DataFrame:
    """For each prefix token one set, paired with those of other components.

    The first turn takes the set with the smallest share of rarer tokens, which
    is the nearest to most others of its group; later turns draw by a hash.
    """
    drawn = F.struct(F.col("place") / F.col("size"), "set_id") if turn == 0 else F.xxhash64("set_id", "token", F.lit(turn))
    leaders = prefix.groupBy("token").agg(F.min(F.struct(drawn, F.col("set_id").alias("b"), F.col("component").alias("other"))).alias("leader"))
    return prefix.join(leaders.select("token", "leader.b", "leader.other"), "token").where("component != other").select(F.col("set_id").alias("a"), "b").distinct()


def all_pairs(prefix: DataFrame, percent: int) -> DataFrame:
    """Every pair from different components that shares a prefix token.

    A token's place in both sets bounds what they can share from there on;
    the smaller set must meet that bound against a set of its own size.
    """
    small = prefix.where((F.col("size") - F.col("place")) * (100 + percent) >= 2 * percent * F.col("size"))
    large, small = (x.select("token", *(F.col(c).alias(f"{c}_{k}") for c in ("set_id", "component", "size", "place"))) for x, k in ((prefix, "a"), (small, "b")))
    common = F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b"))
    near = (F.col("size_b") <= F.col("size_a")) & (common * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b")))
    return large.join(small, "token").where(near & F.expr("component_a != component_b")).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and, for each of the pair orders, the tokens of its prefix."""

    def prefix(order: int) -> Column:
        drawn = F.array_sort(F.transform("tokens", lambda t: F.struct(F.xxhash64(t, F.lit(order)).alias("draw"), t.alias("token"))))
        return F.slice(drawn, F.lit(1), prefix_length(F.col("size"), percent).cast("int"))["token"]

    return sets.select("set_id", *(prefix(order).alias(f"prefix_{i}") for i, order in enumerate(PAIR_ORDERS)))


def sharing_prefixes(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that share a prefix token under every pair order."""
    names = [c for c in prefixes.columns if c != "set_id"]
    of_a, of_b = (prefixes.select(F.col("set_id").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in names)) for k in ("a", "b"))
    shared = [F.arrays_overlap(f"{c}_a", f"{c}_b") for c in names]
    return pairs.join(of_a, "a").join(of_b, "b").where(reduce(Column.__and__, shared)).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id`` for every row, the component
    being the smallest ``doc_id`` reachable by links.  Words are runs of
    anything but ASCII white space, with A-Z lower-cased.  A text with fewer
    than n words is one shingle; NULL, empty and blank texts link with
    nothing.  Rows that share a ``doc_id`` are judged by their own texts; a
    component of rows without ids has the id NULL.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "ngram-join")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    measured = stored("profiles", profiles(docs, n))
    full = measured.where("n_shingles > 0")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    own = F.coalesce("own", F.lit(0))
    left = classes.join(own_tokens(docs, n), "set_id", "left").where(own < prefix_length(F.col("size"), percent))
    sets = stored("sets", whole_sets(docs, stored("left", left.select("doc_id", "set_id")), n))

    links = stored("star_links", verified(star_pairs(sets), sets, percent))
    merged = connected_components(links, "a", "b")
    rest = stored("rest", second_order(with_component(sets.drop("firsts"), merged), percent))
    prefix = stored("prefix", third_order(rest, percent))
    for turn in range(TURNS):
        links = spanning_links(merged).unionByName(verified(leader_pairs(prefix, turn), rest, percent))
        merged = connected_components(links, "a", "b")
        prefix = with_component(prefix.drop("component"), merged)
    candidates = sharing_prefixes(all_pairs(prefix, percent), stored("prefixes", with_prefixes(rest, percent)))
    links = spanning_links(merged).unionByName(verified(candidates, rest, percent))

    components = with_component(classes.select("set_id", "doc_id"), connected_components(links, "a", "b"))
    smallest = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = components.join(smallest, "component").select("set_id", "component_id")
    empty = measured.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return full.join(named, "set_id").unionByName(empty).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near copies: of each component the one with the smallest ``doc_id`` stays.

    A document without a ``doc_id`` stays.  Rows that share one stay together,
    but for repeated texts, so that no text without a copy is lost.
    """
    named = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(named, "doc_id", "left_semi")
    if not docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
