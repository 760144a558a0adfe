"""Compare how often the sources of each language use its words.

Every source gives each common word a share of its words, smoothed so that
none is zero.  The distance of two sources sums (p - q)**2 / (p + q) over all
words.  Most words are missing from most sources, so the sum is taken as if
all counts were zero and then corrected: for each source by how many words
have which count, and for each pair of sources by a tree of word rows.

A row holds the sources that have a word, in order, with its share in each.
Rows that start alike share a path of the tree.  At each node, the pairs with
the nodes above it are corrected once for all words below.  All sums are
exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.text_bytes import blocks
from vaultforge.operators.joins import broadcast_if_small

#: ASCII characters that are no letters; every other character belongs to a word.
BREAKS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents of a language that a word stands in at least.
LEAST_DOCUMENTS = 10
#: Words reported for each source.
TOP = 10
WHOLE = 1_000_000_000
#: Text bytes that are counted together.
LOT = 4 << 20


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents``, counted over lots of texts, so a word comes up once for each lot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in blocks(batch["text"], LOT):
                lot = batch.slice(first, last - first)
                terms = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(lot["text"], "")), BREAKS)
                coded = pc.list_flatten(terms).dictionary_encode()
                langs, sources = lot["lang"].dictionary_encode(), lot["source"].dictionary_encode()
                group = np.asarray(langs.indices, np.int64) * len(sources.dictionary) + np.asarray(sources.indices)
                width = max(len(coded.dictionary), 1)
                text, n = np.unique(np.asarray(pc.list_parent_indices(terms), np.int64) * width + np.asarray(coded.indices), return_counts=True)
                found, at, documents = np.unique(group[text // width] * width + text % width, return_inverse=True, return_counts=True)
                times = np.zeros(len(found), np.int64)
                np.add.at(times, at, n)
                names = langs.dictionary.take(pa.array(found // width // len(sources.dictionary))), sources.dictionary.take(pa.array(found // width % len(sources.dictionary)))
                out = pa.RecordBatch.from_arrays([*names, coded.dictionary.take(pa.array(found % width)), pa.array(times), pa.array(documents)], ["lang", "source", "term", "count", "documents"])
                yield out.filter(pc.not_equal(out["term"], ""))

    return docs.mapInArrow(count, "lang string, source string, term string, count long, documents long")


def share(count: Column | str, total: str = "n") -> Column:
    """The smoothed share of a word, in parts of ``WHOLE``; NULL for a language without words."""
    parts = F.col(count) if isinstance(count, str) else count
    return F.call_function("div", WHOLE * (parts + 2).cast("decimal(28,0)"), F.nullif(F.col(total) + 2 * F.col("v"), F.lit(0)).cast("decimal(28,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_corrections(offsets: np.ndarray, place: np.ndarray, share: np.ndarray, bare: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Insert rows into a tree and correct every pair of a node and a node above it.

    Row i has the items ``offsets[i]`` to ``offsets[i + 1]`` and stands for
    ``words[i]`` words; rows should come sorted.  An item has a source's
    ``place``, the word's ``share`` there and the share of a ``bare`` word, one
    that the source lacks.  Returns pairs of places and their corrections.
    """
    lengths = np.diff(offsets)
    left, right, value = [], [], []
    new = np.zeros(len(lengths), bool)  # whether a row has left the path of the row before it
    for level in range(int(lengths.max(initial=0))):
        item = np.minimum(offsets[:-1] + level, max(len(place) - 1, 0))
        here = lengths > level
        same = here[1:] & here[:-1] & (place[item[1:]] == place[item[:-1]]) & (share[item[1:]] == share[item[:-1]])
        new[1:] |= ~same
        rows = np.flatnonzero(here)
        nodes = np.flatnonzero(new[rows] | (np.arange(len(rows)) == 0))
        below = np.add.reduceat(words[rows], nodes)
        if level:
            node = item[rows[nodes]][:, None]
            above = offsets[rows[nodes]][:, None] + np.arange(level)
            p, q, p0, q0 = share[above], share[node], bare[above], bare[node]
            change = apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)
            left.append(place[above].ravel())
            right.append(np.repeat(place[node], level))
            value.append((change * below[:, None]).ravel())
    if not value:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = int(place.max()) + 1
    pairs, at = np.unique(np.concatenate(left) * width + np.concatenate(right), return_inverse=True)
    sums = np.zeros(len(pairs), np.int64)
    np.add.at(sums, at, np.concatenate(value))
    return pairs // width, pairs % width, sums


def pair_corrections(rows: DataFrame) -> DataFrame:
    """``lang, a, b, value`` from ``lang, items, words``; each batch of rows makes a tree for each language."""

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                own = batch.filter(pc.equal(batch["lang"], lang))
                items = own["items"]
                fields = [np.asarray(items.flatten().field(name), np.int64) for name in ("place", "share", "bare")]
                offsets = np.concatenate([[0], np.cumsum(np.asarray(pc.list_value_length(items), np.int64))])
                a, b, value = (pa.array(x) for x in tree_corrections(offsets, *fields, np.asarray(own["words"])))
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(a), pa.string()), a, b, value], ["lang", "a", "b", "value"])

    ordered = rows.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
    return ordered.mapInArrow(correct, "lang string, a long, b long, value long")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """How far each source of a language is from the others, and which words it uses more than the language does.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every
    other source of the language, the farthest first.  Part ``term`` has the
    ``top`` words whose share in the source exceeds their share in the language
    by most.  Words of fewer than ``least`` documents of the language are left
    out.  NULL texts, languages and sources count as empty strings; a source
    without words is compared like any other.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "source-divergence")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    plain = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = word_counts(plain).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    word = Window.partitionBy("lang", "term")
    common = found.withColumn("in_all", F.sum("documents").over(word)).withColumn("total", F.sum("count").over(word)).where(F.col("in_all") >= least)
    counts = stored("counts", common.select("lang", "term", "source", "count", "total"))

    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    langs = counts.groupBy("lang", "term").agg(F.max("total").alias("total")).groupBy("lang").agg(F.count("*").alias("v"), F.sum("total").alias("n_lang"))
    known = plain.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["n", "v", "n_lang"])
    placed = known.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long"))
    groups = stored("groups", placed.withColumn("bare", share(F.lit(0))))
    items = counts.join(broadcast_if_small(groups), ["lang", "source"]).withColumn("share", share("count"))

    usual = items.withColumn("usual", share("total", "n_lang")).where("share > usual")
    terms = usual.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("share"), F.col("usual")).alias("value"))

    rows = items.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "share", "bare"))).alias("items"))
    both = pair_corrections(stored("rows", rows.groupBy("lang", "items").agg(F.count("*").alias("words"))))
    others = groups.select("lang", F.col("place").alias("b"), F.col("bare").alias("bare_b"))
    alone = items.groupBy("lang", F.col("place").alias("a"), "bare", "share").agg(F.count("*").alias("words")).join(broadcast_if_small(others), "lang").where("a != b")
    change = F.col("words") * (distance(F.col("share"), F.col("bare_b")) - distance(F.col("bare"), F.col("bare_b")))
    changes = both.unionByName(alone.select("lang", "a", "b", change.alias("value")))
    turned = changes.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    none = groups.select("lang", "source", "v", "bare", F.col("place").alias("a")).join(groups.select("lang", F.col("source").alias("item"), F.col("bare").alias("bare_b"), F.col("place").alias("b")), "lang").where("a != b")
    summed = changes.unionByName(turned).groupBy("lang", "a", "b").agg(F.sum("value").alias("change"))
    value = F.col("v") * distance(F.col("bare"), F.col("bare_b")) + F.coalesce("change", F.lit(0))
    pairs = none.join(summed, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce(value, F.lit(0)).alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", best).unionByName(terms.select("*", best).where(F.col("rank") <= top))


def documents_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of all documents compared."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
