"""Count greedy longest-match word pieces without building them.

The vocabulary is a trie whose nodes know where to go on when no child fits
(the failure link) and how many pieces are complete by then.  One pass over a
word adds up those counts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from vaultforge.llm.text_bytes import ChunkCache, blocks, words

WORD_START = "▁"


class PieceCounter:
    """Longest-match piece counts of words over a vocabulary.

    A character that is no piece itself counts one piece for each UTF-8 byte.
    """

    def __init__(self, vocabulary: list[str]):
        sizes = {c: len(c.encode()) for piece in vocabulary for c in piece} | dict.fromkeys(vocabulary, 1)
        self.children: list[dict[str, int]] = [{}]
        size, parent, letter = [0], [0], [""]
        for piece, pieces in sizes.items():
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(size)
                    self.children.append({})
                    size.append(0)
                    parent.append(node)
                    letter.append(c)
                node = self.children[node][c]
            size[node] = pieces
        self.failure, self.popped = [-1] * len(size), [0] * len(size)
        queue = list(self.children[0].values())
        for node in queue:  # grows: breadth first, so that shorter prefixes are linked before longer ones
            queue.extend(self.children[node].values())
            if size[node]:
                self.failure[node], self.popped[node] = 0, size[node]
                continue
            at, count = self.failure[parent[node]], self.popped[parent[node]]
            while letter[node] not in self.children[at]:
                at, count = self.failure[at], count + self.popped[at]
            self.failure[node], self.popped[node] = self.children[at][letter[node]], count

    def count(self, word: str) -> int:
        node = total = 0
        children, failure, popped = self.children, self.failure, self.popped
        for c in word:
            while c not in children[node]:
                if not node:
                    total += len(c.encode())
                    break
                total += popped[node]
                node = failure[node]
            else:
                node = children[node][c]
        while node:
            total += popped[node]
            node = failure[node]
        return total


def vocabulary(path: str) -> list[str]:
    """The pieces of a SentencePiece model that stand for text."""
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


@functools.cache
def word_counts(path: str) -> ChunkCache:
    """Counts of distinct words, kept by each process for later tasks."""
    counter = PieceCounter(vocabulary(path))
    return ChunkCache(lambda found: (np.array([counter.count(WORD_START + w.decode()) for w in found], np.uint32), np.ones(len(found), np.int64)))


def piece_counts(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_words, n_pieces`` of every text; NULL and blank texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                starts, ends, firsts = words(data, offsets)
                counts, _ = word_counts(model).gather(data, starts, ends)
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array(np.diff(firsts)), pa.array(np.diff(sums[firsts]))], ["doc_id", "n_words", "n_pieces"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def documents_piece_counts(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Piece counts of all documents."""
    return piece_counts(spark.read.parquet(f"{folder}/documents.parquet"), model)
