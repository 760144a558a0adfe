"""Pack tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.context import run_dir
from vaultforge.llm.text_bytes import spread
from vaultforge.llm.token_ids import id_bytes, token_ids

#: Pieces packed together by one task.  A lot leaves about one sequence part-filled, of some thousands.
LOT = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds at most, and how much each measure weighs in choosing one.

    ``attention`` bounds the sum of squared piece lengths, the cost of
    attention within documents.  ``choose`` is "residual" (least weighted
    norm of what stays free) or "dot" (greatest weighted product of the
    piece's demands and what is free).
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.001, 0.01)
    choose: str = "residual"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece, longest pieces first."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    free = np.empty((len(lengths), 3))
    sequences, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        demand = np.array([lengths[i], 1, lengths[i] ** 2]) / limits
        open_ = free[:opened]
        fits = np.flatnonzero((open_ >= demand - 1e-12).all(axis=1))
        if len(fits):
            if capacity.choose == "dot":
                best = fits[np.argmax(open_[fits] @ (weights * demand))]
            else:
                best = fits[np.argmin(((open_[fits] - demand) ** 2) @ weights)]
        else:
            best, opened = opened, opened + 1
            free[best] = 1.0
        sequences[i], offsets[i] = best, round((1 - free[best, 0]) * capacity.tokens)
        free[best] -= demand
    return sequences, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut only where longer than a sequence.

    Returns ``doc_id, piece, start, length, ids``; NULL texts count as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ids, offsets in token_ids(tokenizer).encode(batch["text"], end_id):
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity.tokens)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = spread(np.zeros(len(sizes), np.int64), pieces)
                start = piece * capacity.tokens
                length = np.minimum(sizes[row] - start, capacity.tokens)
                columns = [batch["doc_id"].slice(first, last - first).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length)]
                yield pa.RecordBatch.from_arrays([*columns, id_bytes(ids, np.append(offsets[:-1][row] + start, len(ids))).cast(pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_sequences(pieces: DataFrame, n_pieces: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` within the token capacity.

    Pieces are dealt evenly into lots whatever their keys, and each lot is
    packed on its own, so memory is bounded and no key can make a lot large.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lot = pd.concat([pd.DataFrame({"length": []}), *frames])
        if len(lot):
            sequences, offsets = best_fit(lot["length"].to_numpy(np.int64), capacity)
            yield lot.assign(sequence_id=(TaskContext.get().partitionId() << 32) + sequences, offset=offsets)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(math.ceil(max(n_pieces, 1) / LOT)).mapInPandas(pack, f"{columns}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Pack all documents; one row per piece with its checksum, sequence and place in it."""
    path = run_dir(spark, "token-pieces")
    token_pieces(docs, tokenizer, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    pieces = spark.read.parquet(path)
    return pack_sequences(pieces, pieces.count())


def packed_documents(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """Pack the documents table into sequences of at most 4096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
