"""Find near-duplicate embeddings with one small-world graph per shard.

Vectors of one label are dealt into shards of bounded size.  A shard's graph is
built once and stored with a beam that finds links made for the purpose.  Every
shard's vectors search every shard of their label.  Each search is audited again
against a full comparison of some of its queries, and its beam is widened until
the audit passes.  Pairs found are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from vaultforge.context import run_dir
from vaultforge.llm.graph_index import GraphIndex
from vaultforge.operators.graph import connected_components

#: Vectors in a shard at most, by expectation.
SHARD = 4096
#: Queries of each search that are compared with the whole shard, and the share of their links to be found.
AUDITED, RECALL = 64, 0.99


def spread_rows(vectors: np.ndarray) -> np.ndarray:
    """Up to ``AUDITED`` vectors from all over the given ones."""
    return vectors[np.unique(np.linspace(0, len(vectors) - 1, min(AUDITED, len(vectors))).astype(int))]


def wide_beam(index: GraphIndex, queries: np.ndarray, least: float, beam: int) -> int:
    """``beam``, doubled until the queries find enough of the vectors that a full comparison finds."""
    expected = int((queries @ index.vectors.T >= least).sum())
    while 8 * beam < len(index.vectors) and len(index.within(queries, least, beam)[0]) < RECALL * expected:
        beam *= 2
    return beam


def probes(vectors: np.ndarray, least: float) -> np.ndarray:
    """Queries that each have a link with a product of just ``least``, in a random direction from some vector."""
    near = spread_rows(vectors)
    aside = np.random.default_rng(len(vectors)).normal(size=near.shape)
    aside -= (aside * near).sum(1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return (least * near + np.sqrt(1 - least**2) * aside).astype(np.float32)


def audited_pairs(index: GraphIndex, queries: np.ndarray, least: float, beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a product of ``least`` or more, searched with a beam that passes the audit."""
    loose = least - 1e-5
    return index.within(queries, loose, wide_beam(index, spread_rows(queries), loose, beam))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors in double precision, each of length 1."""
    exact = vectors.astype(np.float64)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that links connect it with."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def linked(pairs: pd.DataFrame, least: float) -> pd.DataFrame:
    """Link counts of the vectors of two shards with each other, and one member of each group that links join."""
    ids, other_ids = (np.array(pairs[c].iloc[0], np.int64) for c in ("ids", "other_ids"))
    unit, other_unit = (unit_rows(np.stack(pairs[c].iloc[0])) for c in ("vectors", "other_vectors"))
    index = GraphIndex.restored(other_unit.astype(np.float32), pairs["graph"].iloc[0])
    q, v = audited_pairs(index, unit.astype(np.float32), least, int(pairs["beam"].iloc[0]))
    same = pairs["shard"].iloc[0] == pairs["other_shard"].iloc[0]
    right = np.zeros(len(q), bool)
    for i in range(0, len(q), 1 << 16):
        part = slice(i, i + (1 << 16))
        right[part] = np.einsum("ij,ij->i", unit[q[part]], other_unit[v[part]]) >= least
    right &= ids[q] != other_ids[v]
    q, v = q[right], v[right]
    if same:  # a link found from either end counts for both
        codes = np.unique(np.minimum(q, v) * len(ids) + np.maximum(q, v))
        q, v = codes // len(ids), codes % len(ids)
        every = ids
    else:
        v, every = v + len(ids), np.concatenate([ids, other_ids])
    counts = np.bincount(np.concatenate([q, v]), minlength=len(every))
    group = smallest_linked(len(every), q, v)
    rows = counts > 0
    return pd.DataFrame({"vec_id": every[rows], "n_links": counts[rows], "joined": every[group[rows]]})


def embedding_copies(vectors: DataFrame, percent: int = 98) -> DataFrame:
    """Link vectors of one label whose cosine is ``percent`` / 100 or more.

    Returns ``vec_id, n_links, component_id, kept`` for every row.  Vectors
    without an id or a label, and those that are NULL, zero, or hold NULL or
    non-finite numbers, link with nothing; so do vectors of other lengths.
    Rows that repeat an id count as one vector, the least by label, length and numbers.
    """
    spark, least = vectors.sparkSession, percent / 100
    path = run_dir(spark, "embedding-copies")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    kind = F.struct("label", F.size("embedding").alias("length")).alias("kind")
    sound = sound.groupBy("vec_id").agg(F.min(F.struct(kind, "embedding")).alias("row")).select("vec_id", "row.*")
    shards = sound.groupBy("kind").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = sound.join(F.broadcast(shards), "kind").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))
    sharded = dealt.groupBy("kind", "shard").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))  # of bounded size
    sharded = sharded.select("kind", "shard", F.col("rows.vec_id").alias("ids"), F.col("rows.embedding").alias("vectors"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1)
                rows = shard["vectors"].flatten()
                unit = unit_rows(rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)).astype(np.float32)
                graph = GraphIndex(unit)
                beam = wide_beam(graph, probes(unit, least), least - 1e-5, 32)
                yield shard.append_column("graph", pa.array([graph.packed()], pa.binary())).append_column("beam", pa.array([beam], pa.int32()))

    indexed = StructType([*sharded.schema, StructField("graph", BinaryType()), StructField("beam", IntegerType())])
    sharded.mapInArrow(index, indexed).write.parquet(f"{path}/shards")
    stored = spark.read.parquet(f"{path}/shards")
    own = stored.drop("graph", "beam")
    other = stored.withColumnsRenamed({"shard": "other_shard", "ids": "other_ids", "vectors": "other_vectors"})
    met = own.join(other, "kind").where("shard <= other_shard").repartition("kind", "shard", "other_shard")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(len(frame)):
                yield linked(frame.iloc[i : i + 1], least)

    met.drop("kind").mapInPandas(search, "vec_id long, n_links long, joined long").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    components = connected_components(links, "vec_id", "joined").withColumnRenamed("node", "vec_id")
    found = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")).join(components, "vec_id")
    component = F.coalesce("component", "vec_id")
    joined = vectors.select("vec_id").join(found, "vec_id", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def all_embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return embedding_copies(spark.read.parquet(f"{folder}/embeddings.parquet"))
