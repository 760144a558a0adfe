"""Token-id files: Simple-8b words in Parquet rows, one row per block of documents.

Each 64-bit word holds a 4-bit selector and up to 60 equally wide ids; the
selector says how many.  An id too wide for any selector is written as an
escape: its word holds a place in the block's list of raw values.  A block
keeps the ids of whole documents with their sizes and its own place in the
stream, so any block decodes alone and in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.token_ids import id_bytes, token_ids

#: Ids per word for selectors 1 to 14; each id gets 60 // count bits.  Selector 0 is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
FILE_SCHEMA = "shard int, start long, doc_ids array<long>, sizes array<long>, words binary, escapes binary"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned 64-bit ids, and the values they escape to."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    need = np.concatenate([np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), ids, "right"), np.zeros(64, int)]).astype(np.uint8)
    widest = {1: need}  # by window: the widest class among the ids from each place on
    for w in (2, 4, 8, 16, 32):
        widest[w] = need.copy()
        np.maximum(widest[w // 2][: -w // 2], widest[w // 2][w // 2 :], out=widest[w][: -w // 2])
    choice = np.where(need[:n] < len(COUNTS), len(COUNTS) - 1, len(COUNTS)).astype(np.uint8)
    for k in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[k])
        w = 1 << (count.bit_length() - 1)
        fits = np.maximum(widest[w][:n], widest[w][count - w : count - w + n]) <= k
        choice[fits] = k
    steps, places, at = np.append(COUNTS, 1)[choice].tolist(), [], 0
    while at < n:
        places.append(at)
        at += steps[at]
    starts = np.array(places, np.int64)
    chosen = choice[starts]
    padded = np.concatenate([ids, np.zeros(64, np.uint64)])
    words = np.zeros(len(starts), np.uint64)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        if k == len(COUNTS):
            words[rows] = np.arange(len(rows), dtype=np.uint64)
            continue
        word = np.full(len(rows), (int(k) + 1) << 60, np.uint64)
        for j in range(COUNTS[k]):
            word |= padded[starts[rows] + j] << np.uint64(j * WIDTHS[k])
        words[rows] = word
    return words, ids[starts[chosen == len(COUNTS)]]


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` made the words from."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = np.concatenate([[1], COUNTS])[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(n + 64, np.uint64)
    for k in np.unique(selectors):
        rows = np.flatnonzero(selectors == k)
        payload = words[rows] & np.uint64((1 << 60) - 1)
        if k == 0:
            out[starts[rows]] = escapes[payload.astype(np.int64)]
            continue
        width = int(WIDTHS[k - 1])
        for j in range(COUNTS[k - 1]):
            out[starts[rows] + j] = (payload >> np.uint64(j * width)) & np.uint64((1 << width) - 1)
    return out[:n]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document, add ``end_id``, and write the ids in ascending ``doc_id`` order.

    NULL texts count as empty and give the end id alone; a NULL ``doc_id``
    comes first; documents that share an id stand in the order of their texts.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, ids, offsets in token_ids(tokenizer).encode(batch["text"], end_id):
                words, escapes = pack(ids)
                row = {"shard": shard, "start": start, "doc_ids": batch["doc_id"][first:last].to_pylist(), "sizes": np.diff(offsets)}
                yield pa.RecordBatch.from_pylist([row | {"words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u8").tobytes()}], batch_schema)
                start += len(ids)

    batch_schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (little-endian uint32)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                ids = unpack(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escapes"], "<u8"), int(sizes.sum()))
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["start"] + offsets[:-1]), pa.array(sizes), id_bytes(ids, offsets).cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    ends = files.select("shard", (F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("end"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written shard
    bases = ends.groupBy("shard").agg(F.max("end").alias("size")).select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold for each: place, size and checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
