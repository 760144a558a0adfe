"""Token ids of whole text columns with a public tokenizer file."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vaultforge.llm.text_bytes import ChunkCache, blocks, chunks, spread

#: White space outside ASCII's six; a cut beside it could change how a text is split.
RARE_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: For each kind of file: what can stand between chunks, and which chunks keep their ids beside it.
SEPARATORS = {"byte": ("\n", re.compile(rb" ?[^\s]+")), "word": (" \x01 ", re.compile(rb"[^\x01]*[^\s\x01][^\x01]*"))}
JOINED = 100


class TokenIds:
    """Encodes text columns, each distinct chunk once per process.

    Both kinds of file split a text into words before they merge symbols, and
    a chunk begins where such a word does, so the ids of a text are those of
    its chunks.  Texts with rare white space are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        kind = "word" if self.tokenizer.normalizer else "byte"
        self.separator, self.joinable = SEPARATORS[kind]
        (self.mark,) = self.whole(self.separator)
        self.cache = ChunkCache(self.encode_chunks)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_chunks(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joinable = np.fromiter((self.joinable.fullmatch(x) is not None for x in found), bool, len(found))
        texts = [x.decode() for x in found]
        plain = [texts[i] for i in np.flatnonzero(joinable)]
        lots = [self.separator.join(plain[i : i + JOINED]) + self.separator for i in range(0, len(plain), JOINED)]
        ids = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(lots, add_special_tokens=False)]
        flat = np.concatenate([np.zeros(0, np.uint32), *ids])
        marks = np.flatnonzero(flat == self.mark)
        lengths = np.zeros(len(found), np.int64)
        lengths[joinable] = np.diff(marks, prepend=-1) - 1
        rest = self.tokenizer.encode_batch_fast([texts[i] for i in np.flatnonzero(~joinable)], add_special_tokens=False)
        others = [np.array(x.ids, np.uint32) for x in rest]
        lengths[~joinable] = [len(x) for x in others]
        out = np.zeros(int(lengths.sum()), np.uint32)
        starts = np.cumsum(lengths) - lengths
        out[spread(starts[joinable], lengths[joinable])] = flat[flat != self.mark]
        out[spread(starts[~joinable], lengths[~joinable])] = np.concatenate([np.zeros(0, np.uint32), *others])
        return out, lengths

    def encode(self, column: pa.Array, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Blocks of rows: first row, last row + 1, ids with ``end_id`` after each text, and offsets."""
        column = column.cast(pa.large_string())
        rare = np.asarray(pc.fill_null(pc.match_substring_regex(column, RARE_SPACE), False))
        for first, last, data, offsets in blocks(column):
            starts, ends, firsts = chunks(data, offsets)
            ids, lengths = self.cache.gather(data, starts, ends)
            at = np.concatenate([[0], np.cumsum(lengths)])[firsts]
            if rare[first:last].any():
                texts = [ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                for i in np.flatnonzero(rare[first:last]):
                    texts[i] = np.array(self.whole(column[first + int(i)].as_py()), np.uint32)
                ids, at = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
            yield first, last, np.insert(ids, at[1:], end_id), at + np.arange(len(at))


@functools.cache
def token_ids(path: str) -> TokenIds:
    """One encoder per process and file, so that later tasks use what earlier ones cached."""
    return TokenIds(path)


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as a binary column of little-endian unsigned 32-bit integers."""
    data = np.ascontiguousarray(ids, "<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets * 4, np.int64)), pa.py_buffer(data)])
