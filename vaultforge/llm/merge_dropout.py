"""Encode texts into SentencePiece ids with merge dropout, and decode them without loss.

Neighbouring symbols of a word merge into pieces, the best piece first.  A
keyed hash skips some candidate merges, anew for every occurrence of a word, so
a word is split in many ways; the same seed always gives the same splits.  What
no piece covers becomes byte pieces.

Words of one length stand in a matrix, and each step makes one merge in every
row.  Only very long words have an agenda each.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vaultforge.llm.text_bytes import blocks, chunks, mix, spread
from vaultforge.llm.token_ids import id_bytes

SPACE = "▁"
#: Characters of the longest word that is merged in a matrix.
MATRIX = 64
#: Texts decoded together.
TOGETHER = 256
#: The rank of no piece.
NONE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Dropout:
    """The share of candidate merges to skip, and the key of the hash."""

    rate: float = 0.1
    seed: int = 1


class PairTable:
    """Looks up what two symbols merge into, for many pairs at once."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(len(pairs), 1).bit_length() + 2
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int32)
        left = np.array([(a << 32 | b, merged) for (a, b), merged in pairs.items()], np.int64).reshape(-1, 2)
        slots = self.slots(left[:, 0])
        while len(left):  # each round settles those that are first at a free slot; the others try the next one
            free = np.flatnonzero(self.keys[slots] < 0)
            first = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[first]], self.merged[slots[first]] = left[first].T
            left, slots = np.delete(left, first, 0), (np.delete(slots, first) + 1) % len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged pieces, -1 where there is none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys)
        merged = np.where(self.keys[slots] == keys, self.merged[slots], -1)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            merged[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        return merged


def kept(keys: np.ndarray, at: np.ndarray, pieces: np.ndarray, rate: float) -> np.ndarray:
    """Whether each candidate merge is made: by its word's key, the place of its first character and its piece."""
    draws = mix(keys + mix((at.astype(np.uint64) << np.uint64(32)) + pieces.astype(np.uint64) + np.uint64(1)))
    return (draws >> np.uint64(11)) >= np.uint64(rate * 2**53)


class MergeEncoder:
    """Ids of words by merging the pieces of a SentencePiece model.

    A symbol is a piece's id, or a number beyond all ids for a character that
    is no piece.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.size = len(pieces)
        self.bytes = np.array([i for i in range(self.size) if model.is_byte(i)], np.uint32)
        ids = {p: i for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.symbols = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")], self.symbols[ord(SPACE)] = self.symbols[ord(SPACE)], self.size + ord(SPACE)
        symbol = lambda part: ids.get(part, int(self.symbols[ord(" " if part == SPACE else part)]) if len(part) == 1 else None)
        pairs = {(symbol(p[:k]), symbol(p[k:])): i for p, i in ids.items() for k in range(1, len(p))}
        self.merge = PairTable({pair: i for pair, i in pairs.items() if None not in pair})
        scores = np.array([-model.get_score(i) for i in range(self.size)])
        self.ranks = np.append(np.unique(scores, return_inverse=True)[1], NONE).astype(np.int32)  # the last is that of piece -1
        spelled = [p.replace(SPACE, " ").encode() if p in ids else b"" for p in pieces]
        for value, i in enumerate(self.bytes):
            spelled[i] = bytes([value])
        self.lengths = np.array([len(x) for x in spelled])
        self.starts, self.spelled = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(spelled), np.uint8)

    def candidates(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, keys: np.ndarray, rate: float) -> np.ndarray:
        """What neighbours merge into, -1 for nothing or a merge to skip."""
        pieces = self.merge(left, right)
        if rate > 0:
            some = np.flatnonzero(pieces >= 0)
            pieces[some[~kept(keys[some], at[some], pieces[some], rate)]] = -1
        return pieces

    def merge_equals(self, symbols: np.ndarray, keys: np.ndarray, rate: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Merge words of one length, a row each: finished rows, their symbols and the places of those in the word."""
        rows, n = np.arange(len(symbols)), symbols.shape[1]
        at = np.broadcast_to(np.arange(n, dtype=np.int32), symbols.shape)
        into = self.candidates(symbols[:, :-1].ravel(), symbols[:, 1:].ravel(), at[:, :-1].ravel(), np.repeat(keys, n - 1), rate).reshape(len(rows), n - 1)
        while n > 1:
            ranks = self.ranks[into]
            best = ranks.argmin(1)
            going = ranks[np.arange(len(rows)), best] < NONE
            if not going.all():
                yield rows[~going], symbols[~going], at[~going]
                rows, symbols, at, into, best = rows[going], symbols[going], at[going], into[going], best[going]
            if not len(rows):
                return
            row = np.arange(len(rows))
            symbols[row, best] = into[row, best]
            stay = np.ones(symbols.shape, bool)
            stay[row, best + 1] = False
            n -= 1
            symbols, at = symbols[stay].reshape(-1, n), at[stay].reshape(-1, n)
            stay = np.ones(into.shape, bool)
            stay[row, best] = False
            into = into[stay].reshape(len(rows), n - 1)
            before, after = row[best > 0], row[best < n - 1]  # rows whose new piece has a neighbour there
            row, left = np.concatenate([before, after]), np.concatenate([best[before] - 1, best[after]])
            into[row, left] = self.candidates(symbols[row, left], symbols[row, left + 1], at[row, left], keys[rows[row]], rate)
        yield rows, symbols, at

    def merge_long(self, symbols: np.ndarray, key: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge one word of any length from an agenda: its symbols and their places."""
        n = len(symbols)
        symbol, after, before = symbols.tolist(), [*range(1, n), -1], list(range(-1, n - 1))
        first = self.candidates(symbols[:-1], symbols[1:], np.arange(n - 1), np.repeat(key, n - 1), rate)
        agenda = [(int(self.ranks[piece]), left, left + 1, piece) for left, piece in enumerate(first.tolist()) if piece >= 0]
        heapq.heapify(agenda)
        while agenda:
            _, left, middle, piece = heapq.heappop(agenda)
            right = after[left]
            if symbol[left] < 0 or right != middle or self.merge(np.array([symbol[left]]), np.array([symbol[right]]))[0] != piece:
                continue
            symbol[left], symbol[right], after[left] = piece, -1, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            near = [(a, after[a]) for a in (before[left], left) if a >= 0 and after[a] >= 0]
            if near:
                a, b = np.array(near).T
                found = self.candidates(np.array([symbol[i] for i in a]), np.array([symbol[i] for i in b]), a, np.repeat(key, len(a)), rate)
                for (x, y), piece in zip(near, found.tolist(), strict=True):
                    if piece >= 0:
                        heapq.heappush(agenda, (int(self.ranks[piece]), x, y, piece))
        at = np.flatnonzero(np.array(symbol) >= 0)
        return np.array(symbol)[at], at

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, in order, and how many belong to each; ``keys`` holds a random number for each.

        The words ``starts`` to ``ends`` follow each other and cover ``data``.
        """
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        places = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(places, starts)
        size = np.diff(np.append(first, len(codes)))
        symbols = self.symbols[codes]
        found = [(np.zeros(0, np.int64), np.zeros((0, 1), np.int32), np.zeros((0, 1), np.int32))]
        for n in np.unique(size[size <= MATRIX]).tolist():
            same = np.flatnonzero(size == n)
            found.extend((same[rows], own, at) for rows, own, at in self.merge_equals(symbols[first[same][:, None] + np.arange(n)], keys[same], rate))
        for i in np.flatnonzero(size > MATRIX).tolist():
            own, at = self.merge_long(symbols[first[i] : first[i] + size[i]], keys[i], rate)
            found.append((np.array([i]), own[None], at[None]))
        count = np.zeros(len(starts), np.int64)
        for words, own, _ in found:
            count[words] = own.shape[1]
        begin = np.cumsum(count) - count
        flat, place = np.zeros(int(count.sum()), np.int64), np.zeros(int(count.sum()), np.int64)
        for words, own, at in found:
            to = begin[words][:, None] + np.arange(own.shape[1])
            flat[to], place[to] = own, first[words][:, None] + at
        other = flat >= self.size  # characters without a piece: one id for each byte
        width = np.where(other, places[np.minimum(place + 1, len(places) - 1)] - places[place], 1)
        ids = np.repeat(flat, width)
        ids[np.repeat(other, width)] = self.bytes[data[spread(places[place[other]], width[other])]]
        totals = np.concatenate([[0], np.cumsum(width)])
        return ids.astype(np.uint32), totals[begin + count] - totals[begin]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of runs of ids, and where each run starts."""
        lengths = self.lengths[ids]
        return self.spelled[spread(self.starts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[offsets]


def occurrence_keys(doc_ids: pa.Array, firsts: np.ndarray, seed: int) -> np.ndarray:
    """A random number for every chunk, from the seed, the text's id and the chunk's place in the text."""
    texts = mix(np.asarray(doc_ids.fill_null(-1)).astype(np.uint64) + mix(np.array([seed + 1])))
    counts = np.diff(firsts)
    return mix(np.repeat(texts, counts) + spread(np.zeros(len(counts), np.int64), counts).astype(np.uint64))


@functools.cache
def merge_encoder(path: str) -> MergeEncoder:
    return MergeEncoder(path)


def encode_pieces(docs: DataFrame, model: str, dropout: Dropout = Dropout()) -> DataFrame:
    """``doc_id, n_pieces, ids`` of every text, the ids as little-endian unsigned 32-bit integers.

    Every word of every text has its own merges to skip.  NULL texts count as
    empty and have no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(model)
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                own = batch["doc_id"].slice(first, last - first)
                starts, ends, firsts = chunks(data, offsets, marks=False)
                ids, lengths = encoder.encode(data, starts, ends, occurrence_keys(own, firsts, dropout.seed), dropout.rate)
                at = np.concatenate([[0], np.cumsum(lengths)])[firsts]
                yield pa.RecordBatch.from_arrays([own, pa.array(np.diff(at)), id_bytes(ids, at).cast(pa.binary())], ["doc_id", "n_pieces", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The columns given, with ``text`` decoded from ``ids``; a column of that name gives way to it."""
    encoded = encoded.drop("text")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_encoder(model)
        for batch in batches:
            texts: list[str] = []
            for i in range(0, batch.num_rows, TOGETHER):
                runs = [np.frombuffer(x or b"", "<u4") for x in batch["ids"].slice(i, TOGETHER).to_pylist()]
                data, at = encoder.decode(np.concatenate([np.zeros(0, np.uint32), *runs]), np.cumsum([0, *map(len, runs)]))
                raw = data.tobytes()
                texts.extend(raw[a:b].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, f"{columns}, text string")


def documents_pieces(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Encode all documents and decode them again: piece counts and checksums of the ids and of the decoded texts."""
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", "n_pieces", F.crc32("ids").alias("ids_crc32"), F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
