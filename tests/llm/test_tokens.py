import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultforge.llm import jobs, token_files
from vaultforge.llm.packing import Capacity, best_fit

# Made-up texts with rare white space, control characters, long words and special-token strings.
TEXTS = ["", None, " ", "  ", "a  b", "a \n b\n\n", "don't can't I'll 'tis x'", "naïve  café　x", "\x01 \x01a b\x01", "tab\tab\r\nc", "<|endoftext|> hi", "日本語 テスト", "a" * 5000, "12,345.67%% --- (the) ''s", " lead", "x\x1c y", "word " * 9000, "a  b", "a  b"]


def ids_of(file, end_id):
    t = Tokenizer.from_file(jobs.tokenizer_file(file))
    t.encode_special_tokens = True
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, end_id], "<u4") for x in TEXTS]


def crc(ids):
    return zlib.crc32(ids.tobytes())


@pytest.mark.parametrize("values", [[], [0], [1] * 200, [50256] * 7, [2**60, 5, 2**63, 2**60 - 1], list(range(3000)), [1 << (i % 62) for i in range(500)]])
def test_words_decode_to_what_was_packed(values):
    ids = np.array(values, np.uint64)
    words, escapes = token_files.pack(ids)
    assert token_files.unpack(words, escapes, len(ids)).tolist() == values


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(600, np.uint64))[0]) == 10


def test_files_hold_every_document_in_order(spark, documents, folder_of):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)]
    got = jobs.token_files_job(spark, folder_of(documents=documents(rows))).orderBy("doc_id").collect()
    want, start = [], 0
    for (i, _), ids in reversed(list(zip(rows, ids_of("byte_bpe_50k.json", 0), strict=True))):
        want.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_empty_table(spark, documents, folder_of):
    folder = folder_of(documents=documents([]))
    assert jobs.token_files_job(spark, folder).count() == 0
    assert jobs.packing_job(spark, folder).count() == 0


@pytest.mark.parametrize("choose", ["residual", "dot"])
def test_every_capacity_holds(choose):
    lengths = np.random.default_rng(1).integers(1, 101, 400)
    capacity = Capacity(tokens=100, documents=3, attention=5000 * 2, choose=choose)
    sequences, offsets = best_fit(lengths, capacity)
    for s in set(sequences.tolist()):
        own = lengths[sequences == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000
        assert sorted(offsets[sequences == s].tolist()) == sorted(np.cumsum(own[np.argsort(offsets[sequences == s])]) - own[np.argsort(offsets[sequences == s])])
    assert len(set(sequences.tolist())) <= 1.25 * max(lengths.sum() / 100, len(lengths) / 3)
