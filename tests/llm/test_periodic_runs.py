import hashlib
import random

import numpy as np
import pytest

from vaultforge.llm.periodic_runs import periodic_runs, run_digests, runs


def plain_runs(word, least, periods):
    """Every run, found by trying all periods from every place."""
    n, found = len(word), set()
    for period in range(1, n // periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and word[end] == word[end + period]:
                end += 1
            stop = end + period
            smaller = any(all(word[i] == word[i + q] for i in range(start, stop - q)) for q in range(1, period))
            if end > start and stop - start >= max(least, periods * period) and not smaller:
                found.add((start, stop - start, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize(("least", "periods"), [(24, 3), (4, 2), (6, 3)])
def test_runs_equal_brute_force(least, periods):
    draw = random.Random(least)
    for _ in range(400):
        letters, word = draw.choice([1, 2, 3, 5, 50]), []
        while len(word) < draw.randint(0, 70):
            word += [draw.randrange(letters) for _ in range(draw.randint(1, 8))] * draw.choice([1, 1, 2, 3, 5, 9])
        assert runs(np.array(word, np.int64), least, periods) == plain_runs(word, least, periods)


def made_up(i):
    """Made-up texts with a passage that goes round and round."""
    draw = random.Random(i)
    head, turn = ([f"w{draw.randrange(40)}" for _ in range(draw.randint(a, 30))] for a in (0, 1))
    return draw.choice([" ", "\n", " \t "]).join(head + turn * draw.randint(1, 9) + turn[: draw.randint(0, len(turn))] + head)


TEXTS = ["", None, " \n\t", "one", "a " * 24, "a " * 23, "é" + " é" * 30, "x\x1cy " * 40, *map(made_up, range(150)), "a b c " * 40_000, " ".join(str(i) for i in range(60_000))]


def test_digests_equal_plain_python(spark, documents):
    got = {r.doc_id: r for r in run_digests(documents(enumerate(TEXTS)).repartition(3)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        words = [w.decode() for w in (text or "").encode().split()]
        found = runs(np.unique(words, return_inverse=True)[1]) if len(words) > 5000 else plain_runs(words, 24, 3)
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in found)
        dropped = {j for a, n, p in found for j in range(a + p, a + n)}
        best = max(found, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        r = got[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(found), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if found else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for j, w in enumerate(words) if j not in dropped).encode()).hexdigest()


def test_odd_rows_and_empty_table(spark, documents):
    rows = documents([(None, "b a " * 20), (7, "b a " * 20), (7, "b a " * 20)]).withColumnRenamed("source", "runs")
    assert [(len(r.runs), r.collapsed) for r in periodic_runs(rows).collect()] == [(1, "b a")] * 3
    assert run_digests(documents([])).collect() == []
