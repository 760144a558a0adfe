import random
import re
from itertools import combinations

import pytest

from vaultforge.llm.ngram_join import near_duplicates, one_of_each_group, sharing_prefixes, with_prefixes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return sorted((i, len(sets[k]), min(rows[m][0] for m in range(len(rows)) if group[m] == group[k])) for k, (i, _) in enumerate(rows))


def made_up_corpus(seed):
    """Made-up texts: near copies at many distances, chains, boilerplate shared by all, short and odd ones."""
    r = random.Random(seed)
    word = lambda: f"w{r.randrange(400)}"
    common = [word() for _ in range(40)]
    texts = ["", None, " \n", "One two", "one TWO", "one two three", "a b c d e", "A b c d E", "x" * 20_000, "É t é", "é t é"]
    for _ in range(25):
        base = [word() for _ in range(r.randrange(5, 150))]
        for _ in range(r.randrange(1, 6)):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(r.randrange(1, 4)):
                base[r.randrange(len(base))] = word()
    for _ in range(40):
        texts.append(" ".join(common + [word() for _ in range(r.randrange(12))]))
    r.shuffle(texts)
    return [(1000 - i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_finds_exactly_the_links_of_brute_force(spark, documents, seed):
    rows = made_up_corpus(seed)
    assert sorted(tuple(r) for r in near_duplicates(documents(rows)).collect()) == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_one_of_each_group_stays(documents):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (None, long), (8, ""), (9, None), (7, "other words"), (7, "quite another text")]
    kept = one_of_each_group(documents(rows))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 7, 8, 9]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_pairs_must_share_prefixes_under_every_order(spark):
    """Similar sets always do; each order takes more of the others away."""
    r = random.Random(5)
    sets, alike, unlike = [], [], []
    for i in range(0, 400, 2):
        size, common = r.randrange(20, 200), 0.9 if i % 4 else 0.1
        a = r.sample(range(10**9), size)
        b = a[: round(size * common)] + r.sample(range(10**9, 2 * 10**9), size - round(size * common))
        sets += [(i, a, size), (i + 1, b, size)]
        similar = len(set(a) & set(b)) >= 0.8 * len(set(a) | set(b))
        (alike if similar else unlike).append((i, i + 1))
    prefixes = with_prefixes(spark.createDataFrame(sets, "set_id long, tokens array<long>, size int"), 80)
    pairs = spark.createDataFrame(alike + unlike, "a long, b long")
    one, both = ({tuple(p) for p in sharing_prefixes(pairs, x).collect()} for x in (prefixes.drop("prefix_1"), prefixes))
    assert alike and set(alike) <= both < one < set(alike + unlike)
