"""Judge texts by how much of them repeats, from a suffix array over their words.

The suffixes of a text are sorted by doubling the compared length; where two
neighbours share a prefix, those words stand in the text more than once.  The
longest such prefix at every word gives the maximal repeats, whose spans are
joined into the share of the text that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultforge.llm.text_bytes import IS_SPACE, blocks, hashes, mix, words

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
SCHEMA = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, covered double, longest_repeat long"


@dataclass(frozen=True)
class Limits:
    """Repeats of ``least`` words or more may cover a share ``covered`` of a text, and the longest may be a share ``longest`` of it.

    Any text may say a sentence twice: ``spared`` words may be covered, half of
    them by one repeat.  No repeat may be longer than ``most`` words.
    """

    least: int = 8
    covered: float = 0.1
    longest: float = 0.03
    spared: int = 30
    most: int = 200


def repeats(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word the length of the longest run that starts there and also stands elsewhere in its text.

    ``word`` and ``text`` hold a number for each word and for the text it is in.
    """
    n = len(word)
    if not n:
        return np.zeros(0, np.int64)
    end = np.searchsorted(text, text, "right")
    places = np.arange(n)
    ranks = [np.unique(mix(word ^ mix(text.astype(np.uint64) + np.uint64(1))), return_inverse=True)[1] + 1]
    while ranks[-1].max() < n and 1 << len(ranks) <= (end - places).max():
        step = 1 << (len(ranks) - 1)
        beyond = np.where(places + step < end, ranks[-1][np.minimum(places + step, n - 1)], 0)
        ranks.append(np.unique(ranks[-1] * (n + 1) + beyond, return_inverse=True)[1] + 1)
    order = np.argsort(ranks[-1], kind="stable")
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
        same &= (order[:-1] + common < end[order[:-1]]) & (order[1:] + common < end[order[1:]])
        step = same * (1 << level)
        common, a, b = common + step, a + step, b + step
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """True for each of ``n`` words that one of the runs covers."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    ends = np.union1d(np.flatnonzero(data == 10), offsets[1:][np.diff(offsets) > 0])
    starts = np.concatenate([[0], ends[:-1] + (data[np.minimum(ends[:-1], len(data) - 1)] == 10)])[: len(ends)]
    starts = np.where(np.isin(ends, offsets) & (starts > ends), ends, starts)
    with_word = np.diff(np.concatenate([[0], np.cumsum(~IS_SPACE[data])])[np.stack([starts, ends], 1)], axis=1)[:, 0] > 0
    starts, ends = starts[with_word], ends[with_word]
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.unique(np.stack([text.astype(np.uint64), hashes(data, starts, ends)], 1), axis=0, return_index=True)[1] if len(starts) else []
    again = np.ones(len(starts), bool)
    again[first] = False
    return np.bincount(text[again], minlength=len(offsets) - 1)


def measure(data: np.ndarray, offsets: np.ndarray, limits: Limits) -> list[np.ndarray]:
    """The columns of the result after ``doc_id``, for one block of texts."""
    starts, ends, firsts = words(data, offsets)
    n_words = np.diff(firsts)
    text = np.repeat(np.arange(len(n_words)), n_words)
    longest = repeats(hashes(data, starts, ends), text)
    window = np.flatnonzero(longest >= 5)
    repeated = per_text(covered_words(window, np.full(len(window), 5), len(text)), firsts)
    long = np.flatnonzero(longest >= limits.least)
    covered = per_text(covered_words(long, longest[long], len(text)), firsts)
    most = np.zeros(len(n_words), np.int64)
    np.maximum.at(most, text, longest)
    failed = (n_words < 10) | (100 * repeated > 20 * n_words)
    chars = per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data], offsets)
    kept = ~failed & (covered <= np.maximum(limits.covered * n_words, limits.spared)) & (most <= np.clip(limits.longest * n_words, limits.spared // 2, limits.most))
    return [n_words, chars, per_text(IS_SYMBOL[data], offsets), repeated_lines(data, offsets), repeated, failed, kept, covered / np.maximum(n_words, 1), most]


def repetition_rules(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Word, symbol, line and repeat counts of every text, and whether the text is kept.

    NULL texts count as empty; a text of fewer than ten words is not kept.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                columns = [pa.array(c) for c in measure(data, offsets, limits)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def documents_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules over all documents."""
    return repetition_rules(spark.read.parquet(f"{folder}/documents.parquet"))
