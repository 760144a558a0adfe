import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from vaultforge.llm import jobs
from vaultforge.llm.rank_bpe import RankEncoder, decode_ranks, encode_ranks

# Made-up texts with rare white space, control characters, long words and special-token strings.
TEXTS = ["", None, " ", "a  b \n\n c", "don't 'll I'Ve", "naïve　café ​x", "<|endoftext|> hi", "tab\tab\r\nc", "日本語 テスト", "x\x1c y\x85", "a" * 60_000, " " * 1_200_000 + "end", "word  " * 20_000 + "\n" * 70_000]


@pytest.fixture(scope="module")
def ranks():
    return jobs.tokenizer_file("byte_bpe_50k.tiktoken")


def test_cut_texts_have_the_ids_of_whole_ones(ranks):
    whole, cut = RankEncoder(ranks), RankEncoder(ranks, long=5)
    draw = random.Random(1)
    bits = ["a", "b'", "'s", " ", "\n", "\t", "\x85", "　", "\x1c", "1", "!", "é", "日", "'ll", "\r\n"]
    for _ in range(2000):
        text = "".join(draw.choice(bits) * draw.choice([1, 1, 2, 7, 12]) for _ in range(draw.randint(0, 25)))
        assert cut.encode(text).tolist() == whole.split.encode_ordinary(text)


def test_long_blank_runs_equal_the_library_on_ones_that_it_takes(ranks):
    encoder = RankEncoder(ranks)
    for text in (" " * 100_000, "a" + "\n" * 100_000 + "b", "\t" * 60_000 + " b"):
        assert encoder.encode(text).tolist() == encoder.split.encode_ordinary(text)


def test_texts_decode_to_their_bytes(spark, documents, ranks, folder_of):
    folder = folder_of(documents=documents(enumerate(TEXTS)))
    got = {r.doc_id: r for r in jobs.rank_bpe_job(spark, folder).collect()}
    encoder = RankEncoder(ranks)
    for i, text in enumerate(TEXTS):
        ids = encoder.encode(text or "").astype("<u4")
        assert got[i].n_tokens == len(ids) and got[i].ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_ids_that_end_within_a_character_decode(spark, documents, ranks):
    rows = encode_ranks(documents([(1, "日")]).withColumnRenamed("lang", "ids"), ranks).collect()
    ids = np.frombuffer(rows[0].ids, "<u4")
    cut = spark.createDataFrame([(1, 1, ids[:1].tobytes()), (2, 0, None)], "doc_id long, n_tokens long, ids binary")
    decoded = [bytes(r.decoded) for r in decode_ranks(cut, ranks).orderBy("doc_id").collect()]
    assert "日".encode().startswith(decoded[0]) and 0 < len(decoded[0]) < 3 and decoded[1] == b""


def test_empty_table(spark, documents, folder_of):
    assert jobs.rank_bpe_job(spark, folder_of(documents=documents([]))).collect() == []


def test_ranks_are_those_of_the_same_vocabulary_elsewhere(ranks):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    text = "The same vocabulary, in another library's file: 1,234 naïve cafés."
    assert other.encode(text, add_special_tokens=False).ids == RankEncoder(ranks).encode(text).tolist()
    assert isinstance(RankEncoder(ranks).split, tiktoken.Encoding)
