"""Words and chunks of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow text column is one byte buffer with offsets, so splitting and
hashing run over a whole block of texts without a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b"\t\n\v\f\r ")] = True
IS_ALNUM = np.array([chr(c).isalnum() and c < 128 for c in range(256)])
IS_MARK = np.array([33 <= c < 127 and not IS_ALNUM[c] for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all of them."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: The same, with A-Z valued as a-z.
LOWER_VALUES = BYTE_VALUES[[c + 32 if 65 <= c <= 90 else c for c in range(256)]]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table made is kept."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(1 << max(n - 1, 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, last row + 1, bytes, offsets."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than ASCII white space: starts, ends, and each text's first word."""
    word = ~IS_SPACE[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = word[inner]
    closes[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def chunks(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces that cover the texts: a word with the white space before it, and the ``marks`` after it apart."""
    space = IS_SPACE[data]
    opens = np.zeros(len(data), bool)
    opens[1:] = space[1:] & ~space[:-1]
    if marks:
        opens[1:] |= IS_MARK[data[1:]] & IS_ALNUM[data[:-1]]
    opens[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(opens)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data) + 1)[starts])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class ChunkCache:
    """Values computed once per distinct chunk and looked up for every other occurrence.

    ``build`` takes distinct chunks and returns their values, one after the
    other, and how many belong to each.  Chunks may come with a row of numbers
    each, which ``build`` then takes too; equal chunks with other numbers have
    their own values.  Memory is bounded: a newer chunk takes the slot of an
    older one, and the values are dropped when full.
    """

    SLOTS = 1 << 22
    VALUES = 1 << 24

    def __init__(self, build: Callable[..., tuple[np.ndarray, np.ndarray]], slots: int = SLOTS):
        self.build, self.slots = build, slots  # a power of two
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(self.slots, np.uint64), np.full(self.slots, -1, np.int64)
        self.values, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.lengths, self.count = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0

    def _room(self, name: str, need: int) -> np.ndarray:
        have = getattr(self, name)
        if need > len(have):
            setattr(self, name, np.concatenate([have, np.zeros(max(need, 2 * len(have)) - len(have), have.dtype)]))
        return getattr(self, name)

    def gather(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The values of all chunks, in order, and how many belong to each chunk."""
        if self.used > self.VALUES or self.count > self.slots:
            self.clear()
        keys = hashes(data, starts, ends)
        for column in () if numbers is None else numbers.T:
            keys = mix(keys + column.astype(np.uint64) + np.uint64(1))
        slots = (keys >> np.uint64(65 - self.slots.bit_length())).astype(np.int64)
        rows = np.where(self.keys[slots] == keys, self.rows[slots], -1)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            _, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw, new = data.tobytes(), missing[first]
            found = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
            values, lengths = self.build(found) if numbers is None else self.build(found, numbers[new])
            rows[missing] = self.count + inverse
            self._room("values", self.used + len(values))[self.used : self.used + len(values)] = values
            self._room("starts", self.count + len(new))[self.count : self.count + len(new)] = self.used + np.cumsum(lengths) - lengths
            self._room("lengths", self.count + len(new))[self.count : self.count + len(new)] = lengths
            self.used, self.count = self.used + len(values), self.count + len(new)
            self.keys[slots[missing]], self.rows[slots[missing]] = keys[missing], rows[missing]
        lengths = self.lengths[rows]
        return self.values[spread(self.starts[rows], lengths)], lengths
