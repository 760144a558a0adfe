"""Find stretches of words that repeat with a fixed period, and keep one period of each.

The suffixes of a text are sorted, and neighbours that share a prefix form
nested intervals, one for each shared prefix and its length.  Where suffix i
and suffix i + length lie in one interval but go on differently, two equal
runs of words stand side by side, and nothing longer does.  Moved to the left
for as long as it stays one, such a square gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultforge.llm.text_bytes import blocks, hashes, mix, spread, words

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words that stand twice in every text with such a run; a power of two.
SEED = 16


def sorted_suffixes(word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, each one's place, and the words that each shares with the one before it (0 for the first)."""
    n = len(word)
    ranks = [np.unique(word, return_inverse=True)[1].astype(np.int64)]
    while ranks[-1].max() < n - 1:  # ranks[k] orders the first 2**k words of each suffix
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
    place = ranks[-1]
    order = np.argsort(place)
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        a, b = order[:-1] + shared[1:], order[1:] + shared[1:]
        whole = np.maximum(a, b) + (1 << level) <= n
        same = whole & (ranks[level][np.where(whole, a, 0)] == ranks[level][np.where(whole, b, 0)])
        shared[1:] += same << level
    return order, place, shared


def small_children(shared: np.ndarray, most: int) -> np.ndarray:
    """Rows ``length, first, end, from, to``: an interval of shared prefixes and one of the parts it falls into.

    The largest part of each interval is left out, so each suffix comes up in
    few rows.  Intervals of prefixes longer than ``most`` are skipped.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    stack: list[tuple[int, int, list[int]]] = [(0, 0, [])]
    for k, length in enumerate([*shared.tolist()[1:], 0], 1):
        first = k - 1
        while stack[-1][0] > length:
            depth, first, cuts = stack.pop()
            if depth <= most:
                parts = sorted(zip([first, *cuts], [*cuts, k], strict=True), key=lambda part: part[0] - part[1])
                rows.extend((depth, first, k, a, b) for a, b in parts[1:])
        if stack[-1][0] < length:
            stack.append((length, first, []))
        if length:
            stack[-1][2].append(k)
    return np.array(rows, np.int64).reshape(-1, 5)


def squares(word: np.ndarray, most: int) -> np.ndarray:
    """Rows ``end, period`` of each place where two equal neighbours, at most ``most`` words long each, stop repeating."""
    n = len(word)
    order, place, shared = sorted_suffixes(word)
    rows = small_children(shared, most)
    count = rows[:, 4] - rows[:, 3]
    suffix = order[spread(rows[:, 3], count)]
    length, first, end = np.repeat(rows[:, :3], count, axis=0).T
    found = []
    for left, partner in ((suffix, suffix + length), (suffix - length, suffix - length)):
        real = (partner >= 0) & (partner < n)
        at = place[np.where(real, partner, 0)]
        left, period = (x[real & (first <= at) & (at < end)] for x in (left, length))
        stop = left + 2 * period
        ends = (stop == n) | (word[np.minimum(stop, n - 1)] != word[left + period])
        found.append(np.stack([stop[ends], period[ends]], 1))
    return np.unique(np.concatenate(found), axis=0)


def reach_back(word: np.ndarray, at: int, period: int) -> int:
    """The first place from which every word up to ``at`` equals the one a period later."""
    size = 64
    while at > 0:
        start = max(at - size, 0)
        differ = np.flatnonzero(word[start:at] != word[start + period : at + period])
        if len(differ):
            return start + int(differ[-1]) + 1
        at, size = start, 2 * size
    return 0


def runs(word: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period.

    ``word`` holds a number for each word.  A run has its smallest period, is
    ``least`` words and ``periods`` periods long, and cannot be made longer.
    """
    if len(word) < least:
        return []
    found, last_end, start = [], -1, 0
    for end, period in squares(word, len(word) // periods).tolist():
        if end == last_end and end - 2 * period >= start:
            continue  # two periods within the run just found: a multiple of its own
        last_end, start = end, reach_back(word, end - 2 * period, period)
        if end - start >= max(least, periods * period):
            found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def may_repeat(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which some ``SEED`` words stand twice; no other text has a run."""
    window, size = mix(word ^ mix(text.astype(np.uint64) + np.uint64(1))), 1
    while size < SEED:
        window = mix(window[:-size] + mix(window[size:]))
        size *= 2
    inside = text[: len(window)] == text[SEED - 1 :] if len(window) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    order = at[np.argsort(window[at], kind="stable")]
    return np.unique(text[order[1:][window[order[1:]] == window[order[:-1]]]])


def collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """For each text its kept words, joined by one space."""
    lengths = np.where(kept, ends - starts + 1, 0)
    sizes = np.concatenate([[0], np.cumsum(lengths)])[firsts]
    source = spread(starts[kept], lengths[kept])
    joined = data[np.minimum(source, max(len(data) - 1, 0))] if len(source) else np.zeros(0, np.uint8)
    joined[np.cumsum(lengths[kept]) - 1] = 32
    last = sizes[1:][np.diff(sizes) > 0] - 1  # the space after each text's last word
    joined = np.delete(joined, last)
    offsets = sizes - np.concatenate([[0], np.cumsum(np.diff(sizes) > 0)])
    return pa.Array.from_buffers(pa.large_string(), len(firsts) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(joined))])


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` of every text.

    ``runs`` has the number of the first word, the length in words and the
    period of every run, by start and period.  ``collapsed`` has the words
    that are left when each run keeps its first period, joined by one space.
    Words are runs of anything but ASCII white space.  NULL, empty and blank
    texts have no runs and collapse to the empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                starts, ends, firsts = words(data, offsets)
                word, kept = hashes(data, starts, ends), np.ones(len(starts), bool)
                found: list[list[dict[str, int]]] = [[] for _ in range(last - first)]
                for i in may_repeat(word, np.repeat(np.arange(last - first), np.diff(firsts))).tolist():
                    for start, length, period in runs(word[firsts[i] : firsts[i + 1]]):
                        found[i].append({"start": start, "length": length, "period": period})
                        kept[firsts[i] + start + period : firsts[i] + start + length] = False
                columns = [batch["doc_id"].slice(first, last - first), pa.array(found, RUNS), collapse(data, starts, ends, firsts, kept).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest(found: Column) -> Column:
    """The run with the most periods, compared exactly; the first one of equals, NULL without runs."""
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    return F.reduce(found, F.get(found, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per text: number of runs, the strongest run, and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
