import numpy as np

from vaultforge.llm import embedding_copies
from vaultforge.llm.graph_index import GraphIndex

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def made_up_vectors(n, seed):
    """Made-up unit-like vectors: lone ones, pairs, chains and one large group of near copies."""
    r = np.random.default_rng(seed)
    base = r.normal(size=(n, 32))
    for i in range(n // 3):
        base[i] = base[i // 7 * 7] + r.normal(size=32) * r.choice([0.02, 0.1, 0.16])
    base[n // 3 : n // 2] = base[n // 3] + r.normal(size=(n // 2 - n // 3, 32)) * 0.08
    return base.astype(np.float32)


def brute_force(vectors, labels, least=0.98):
    v = vectors.astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    links = (v @ v.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    group = embedding_copies.smallest_linked(len(v), *np.nonzero(links))
    return links, group


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "SHARD", 300)
    vectors, labels = made_up_vectors(1500, 1), np.arange(1500) % 2
    rows = [(i, v.tolist(), int(k), "clash") for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: r for r in embedding_copies.embedding_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    links, group = brute_force(vectors, labels)
    assert sum(r.n_links for r in got.values()) >= 0.99 * links.sum()
    assert all(got[i].n_links <= links[i].sum() for i in got)
    assert np.mean([got[i].component_id == group[i] for i in got]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_a_search_of_the_graph_finds_its_neighbours():
    vectors = made_up_vectors(6000, 2)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    q, v = embedding_copies.audited_pairs(GraphIndex(vectors), vectors, 0.98)
    links, _ = brute_force(vectors, np.zeros(6000))
    assert len({(a, b) for a, b in zip(q.tolist(), v.tolist(), strict=True) if links[a, b]}) >= 0.98 * links.sum()


def test_a_stored_graph_searches_like_the_built_one():
    vectors = made_up_vectors(3000, 3)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    built = GraphIndex(vectors)
    stored = GraphIndex.restored(vectors, built.packed())
    assert all((a == b).all() for a, b in zip(built.layers, stored.layers, strict=True))
    assert all((a == b).all() for a, b in zip(built.within(vectors, 0.98, 32), stored.within(vectors, 0.98, 32), strict=True))


def test_every_probe_has_a_link_to_find():
    lone = np.random.default_rng(4).normal(size=(5000, 64)).astype(np.float32)
    lone /= np.linalg.norm(lone, axis=1, keepdims=True)
    queries = embedding_copies.probes(lone, 0.98)
    links = queries @ lone.T >= 0.98 - 1e-5
    assert len(queries) == embedding_copies.AUDITED and links.any(1).all()
    index = GraphIndex(lone)
    beam = embedding_copies.wide_beam(index, queries, 0.98 - 1e-5, 1)
    assert len(index.within(queries, 0.98 - 1e-5, beam)[0]) >= 0.99 * links.sum()


def test_rows_that_repeat_an_id_count_as_the_least(spark):
    rows = [(1, [1.0, 0.0], 1, ""), (2, [1.0, 0.0], 1, ""), (2, [0.0, 1.0], 1, ""), (3, [0.0, 1.0], 1, "")]
    got = {(r.vec_id, r.component_id) for r in embedding_copies.embedding_copies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 1), (2, 2), (3, 2)}


def test_odd_vectors_link_with_nothing(spark):
    one, nan, inf = [1.0, 0.0], [float("nan"), 1.0], [float("inf"), 1.0]
    rows = [(1, one, 1), (2, one, 1), (3, one, None), (4, None, 1), (5, [0.0, 0.0], 1), (6, [None, 1.0], 1), (7, nan, 1), (8, inf, 1), (9, one, 2), (2, one, 1), (None, one, 1), (10, [], 1), (11, [1.0], 1)]
    df = spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_copies.embedding_copies(df).collect()}
    assert got == {(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), *((i, 0, i, True) for i in range(3, 12))}
    assert embedding_copies.embedding_copies(df.limit(0)).count() == 0
