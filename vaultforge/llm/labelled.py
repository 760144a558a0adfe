"""Which labelled documents a model may learn from, and how many at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model learns from at most; a hash of the id picks them.
MOST_LABELS = 10_000


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def learning_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELS) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents outside the held-out third."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)  # bounded, so it can be broadcast
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id").select("text", "label")
