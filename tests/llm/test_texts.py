import random
import re
import zlib
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from vaultforge.llm import jobs
from vaultforge.llm.merge_dropout import Dropout, decode_pieces, encode_pieces, kept, merge_encoder
from vaultforge.llm.piece_counts import PieceCounter, piece_counts, vocabulary
from vaultforge.llm.repetition import repetition_rules

WORD = r"[^\x20\x09-\x0D]+"
R = random.Random(5)
# Made-up texts: odd white space, repeated lines and passages, literal word-start signs, a very long word.
TEXTS = ["", None, " \n", "one", "a b c d e f g h i j k", "naïve▁ café ▁▁x  日本語\t\r\nüber  end ", "\0 \x01 😀", "x" * 3000, "the same line\nthe same line\n\n\nthe same line \nthe same line"]
TEXTS += ["\n".join(R.choice(["a b c", "d # e|f", "g h i j k l m n o p q r", " ", "", "s t"]) for _ in range(R.randrange(40))) for _ in range(40)]
TEXTS += [" ".join(f"w{R.randrange(30)}" for _ in range(R.randrange(200))) for _ in range(20)]
TEXTS += [" ".join(f"w{i}" for i in range(500)), " ".join(f"w{i % 90}" for i in range(400))]


def brute_force(text, least=8):
    text = text or ""
    words = re.findall(WORD, text)
    n = len(words)

    def cover(size):
        seen = Counter(tuple(words[i : i + size]) for i in range(n - size + 1))
        return {i + j for i in range(n - size + 1) if seen[tuple(words[i : i + size])] > 1 for j in range(size)}

    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    longest = next((k for k in range(n, 0, -1) if cover(k)), 0)
    repeated, covered = len(cover(5)), len(cover(least))
    failed = n < 10 or 100 * repeated > 20 * n
    kept = not failed and covered <= max(0.1 * n, 30) and longest <= min(max(0.03 * n, 15), 200)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed, kept, covered / max(n, 1), longest)


def test_repetition_equals_brute_force(documents, spark, folder_of):
    got = jobs.repetition_job(spark, folder_of(documents=documents(enumerate(TEXTS)))).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: brute_force(t) for i, t in enumerate(TEXTS)}


def test_repeats_below_the_share_of_the_base_rule_are_judged(documents):
    # Made-up texts: distinct words, then passages of them again.
    words = [f"w{i}" for i in range(1000)]
    texts = {
        "one sentence twice": words[:120] + words[20:29],
        "a long passage twice": words[:600] + words[100:140],
        "many sentences twice": words[:400] + [w for i in range(0, 360, 90) for w in [*words[i : i + 9], f"x{i}"]],
        "a short passage in a long text": words + words[100:125],
    }
    got = repetition_rules(documents(enumerate(map(" ".join, texts.values())))).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in got)
    assert dict(zip(texts, [r.kept for r in got], strict=True)) == {"one sentence twice": True, "a long passage twice": False, "many sentences twice": False, "a short passage in a long text": True}


def longest_match(word, pieces):
    total = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        total, word = total + (1 if size else len(word[0].encode())), word[size or 1 :]
    return total


def test_piece_counts_equal_longest_match(documents):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    pieces = set(vocabulary(model))
    want = {i: (len(w := re.findall(WORD, t or "")), sum(longest_match("▁" + x, pieces) for x in w)) for i, t in enumerate(TEXTS)}
    assert {r[0]: tuple(r[1:]) for r in piece_counts(documents(enumerate(TEXTS)), model).collect()} == want


def test_piece_counts_follow_failure_links():
    pieces = ["a", "ab", "abcde", "b", "bc", "cd", "d"]
    counter = PieceCounter(pieces)
    for _ in range(500):
        word = "".join(R.choice("abcdeé") for _ in range(R.randrange(12)))
        assert counter.count(word) == longest_match(word, set(pieces))


def vocabulary_by_id(path):
    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.vocab_size())]


def encode_words(encoder, words, keys, rate):
    """The ids of each word, encoded together."""
    ends = np.cumsum([len(w.encode()) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ids, lengths = encoder.encode(data, np.append(0, ends[:-1]), ends, np.array(keys, np.uint64), rate)
    return [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]


def plain_merges(path, word, keep):
    """Merge neighbours one by one, best piece first, then leftmost; ``keep(place, piece)`` allows a merge."""
    model = SentencePieceProcessor(model_file=path)
    normal = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    parts = [(i, "▁" if c == " " else "\0" if c == "▁" else c) for i, c in enumerate(word)]
    while True:
        pairs = [(-model.get_score(normal[a + b]), i) for i, ((at, a), (_, b)) in enumerate(zip(parts, parts[1:])) if a + b in normal and keep(at, normal[a + b])]
        if not pairs:
            break
        i = min(pairs)[1]
        parts[i : i + 2] = [(parts[i][0], parts[i][1] + parts[i + 1][1])]
    return [i for at, p in parts for i in ([normal[p]] if p in normal else [model.piece_to_id(f"<0x{b:02X}>") for b in word[at].encode()])]


def test_without_dropout_the_ids_are_those_of_the_library():
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    words = ["hello", "international", "über", "naïve", "日本語", "w123", "x" * 50, "counterrevolutionary" * 9, "a", "é"]
    model = SentencePieceProcessor(model_file=path)
    assert encode_words(merge_encoder(path), [" " + w for w in words], range(len(words)), 0.0) == [model.encode(w) for w in words]


def test_merges_with_dropout_equal_plain_ones():
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    words = [w for t in TEXTS[:9] + [" internationally renowned" * 30, " counterrevolutionary" * 9 + "y" * 70] for w in re.findall(r"\s*\S+|\s+", t or "")]
    words += ["".join(R.choice("abcdeé▁ 日") for _ in range(R.randrange(1, 90))) for _ in range(60)]
    keys = [R.randrange(1 << 63) for _ in words]
    for rate in (0.0, 0.1, 0.5, 1.0):
        for word, key, got in zip(words, keys, encode_words(merge_encoder(path), words, keys, rate), strict=True):
            if len(word) < 300:
                keep = lambda at, piece: rate == 0 or bool(kept(*(np.array([x], np.uint64) for x in (key, at, piece)), rate)[0])
                assert got == plain_merges(path, word, keep), word


def test_dropout_varies_and_loses_nothing(documents):
    path, docs = jobs.tokenizer_file("piece_bpe_32k.model"), documents(enumerate(TEXTS))
    ids = []
    for seed in (1, 2, 2):
        encoded = encode_pieces(docs, path, Dropout(rate=0.3, seed=seed))
        assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
        ids.append({r.doc_id: r.ids for r in encoded.collect()})
    assert ids[0] != ids[1] == ids[2]


def test_each_occurrence_of_a_word_has_its_own_split(documents):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    rows = encode_pieces(documents((i, " international" * 200) for i in range(3)), path, Dropout(rate=0.3)).collect()
    assert len({r.ids for r in rows}) == 3
    pieces, splits = vocabulary_by_id(path), set()
    for r in rows:
        spelled = " ".join(pieces[i] for i in memoryview(r.ids).cast("I"))
        splits |= set(spelled.split("▁")[1:])
    assert len(splits) > 10


def test_the_share_of_skipped_merges_is_the_rate():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 20000).astype(np.uint64)
    for at, piece in ((0, 5), (1, 5), (0, 31000)):
        skipped = ~kept(keys, np.full(20000, at), np.full(20000, piece), 0.1)
        assert abs(skipped.mean() - 0.1) < 0.01
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    splits = Counter(map(tuple, encode_words(merge_encoder(path), [" th"] * 20000, keys, 0.1)))
    assert len(splits) > 2 and 0.75 < splits.most_common(1)[0][1] / 20000 < 0.95


def test_digests_and_empty_tables(documents, spark, folder_of):
    folder = folder_of(documents=documents([(1, None), (2, "a b")]))
    assert {r.doc_id: r.text_crc32 for r in jobs.merge_dropout_job(spark, folder).collect()} == {1: 0, 2: zlib.crc32(b"a b")}
    empty = folder_of(**{"none/documents": documents([])}) + "/none"
    assert [job(spark, empty).count() for job in (jobs.repetition_job, jobs.piece_counts_job, jobs.merge_dropout_job)] == [0, 0, 0]
