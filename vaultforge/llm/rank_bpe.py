"""Encode texts into byte-level BPE ids by a file of ranks, and decode them to the very bytes.

The tiktoken library splits a text by a pattern and merges each match.  Long
texts are cut first, where no match can run across: before white space that
follows something else.  So the ids are those of the whole text, while the
pattern never has to look through more than a part of it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultforge.llm.text_bytes import blocks

#: The pattern that public byte-level rank files of 50k entries are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that the pattern's \s matches.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters after which a text is cut at the next safe place.
LONG = 50_000


class RankEncoder:
    """Ids of texts under a rank file, and the bytes of ids."""

    def __init__(self, path: str, pattern: str = PATTERN, long: int = LONG):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.long = long
        self.cut = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")
        self.blank = re.compile(f"[{WHITE}]{{{long},}}")

    def parts(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        """Parts whose ids, one after the other, are those of the text, each with its encoding.

        A long run of white space is one match of its own, but for its last
        character if something follows, which belongs to the next match.
        """
        start = 0
        while len(text) - start > self.long:
            blank = self.blank.match(text, start)
            if blank:
                end = blank.end() - (blank.end() < len(text))
                yield self.whole, text[start:end]
            else:
                run = self.blank.search(text, start + 1, start + 2 * self.long)
                near = self.cut.search(text, start + self.long)
                end = min(run.start() if run else len(text), near.start() if near else len(text))
                yield self.split, text[start:end]
            start = end
        yield self.split, text[start:]

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.long:
            return self.split.encode_to_numpy(text, disallowed_special=())
        return np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for encoding, part in self.parts(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.split.decode_bytes(ids.tolist())


@functools.cache
def rank_encoder(path: str) -> RankEncoder:
    """One encoder per process and file."""
    return RankEncoder(path)


def encode_ranks(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every text, the ids as little-endian unsigned 32-bit integers.

    Strings that look like special tokens are ordinary text.  NULL and empty
    texts have no ids.  Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            for first, last, _, _ in blocks(batch["text"]):
                ids = [encoder.encode(text or "").astype("<u4") for text in batch["text"].slice(first, last - first).to_pylist()]
                columns = [batch["doc_id"].slice(first, last - first), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ranks(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` as given, with the bytes that the ids stand for as ``decoded``.

    The bytes are not read as text, so ids that end within a character decode too.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(ranks)
        for batch in batches:
            decoded = [encoder.decode(np.frombuffer(ids or b"", "<u4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")


def documents_ranks(spark: SparkSession, folder: str, ranks: str) -> DataFrame:
    """Encode all documents and decode them again: token counts, and checksums of the ids and of the decoded bytes."""
    decoded = decode_ranks(encode_ranks(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
