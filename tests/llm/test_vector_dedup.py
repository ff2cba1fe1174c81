"""Vector links against brute force. All vectors are made up for the tests."""

import os

import numpy as np

from gridiron.llm import vector_dedup as vd


def brute(rows):
    usable = [(i, np.array(v, float), g) for i, v, g in rows if v and g is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in usable])
    labels = np.array([g for _, _, g in usable])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    return {(usable[a][0], usable[b][0]) for a, b in zip(*np.nonzero(close))}


def found(spark, rows):
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, label int, n_links int").repartition(3)
    return {r.vec_id: r for r in vd.near_duplicate_vectors(df).collect()}


def test_links_groups_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows, n = [], 0
    for _ in range(150):
        base = rng.normal(size=64)
        for _ in range(rng.integers(1, 6)):
            rows.append((n := n + 1, (base + rng.normal(size=64) * rng.choice([0.02, 0.1, 0.14])).astype(np.float32).tolist(), int(rng.integers(2))))
    hot = rng.normal(size=64)
    rows += [(10_000 + i, (hot + rng.normal(size=64) * 0.05).astype(np.float32).tolist(), 1) for i in range(300)]
    odd = [(1, None), (2, [0.0] * 64), (3, [float("nan")] * 64), (4, [float("inf")] + [1.0] * 63), (5, [None] + [1.0] * 63)]
    rows += [(20_000 + i, v, 1) for i, v in odd] + [(20_010, rows[0][1], None)]
    pairs, got = brute(rows), found(spark, rows)
    assert got.keys() == {r[0] for r in rows}
    links = {i: sum(a == i for a, _ in pairs) for i in got}
    assert sum(r.n_links for r in got.values()) >= 0.97 * len(pairs)
    assert all(r.n_links <= links[i] for i, r in got.items())
    assert all(got[i].n_links == 0 and got[i].kept for i in (20_001, 20_002, 20_003, 20_004, 20_005, 20_000 + 10))
    assert {got[10_000 + i].component_id for i in range(300)} == {10_000}


def test_recall_on_the_tables(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    pairs = brute([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()])
    got = sum(r.n_links for r in vd.near_duplicate_vectors(vectors).collect())
    assert 0.97 * len(pairs) <= got <= len(pairs)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_recall_of_planted_copies_beyond_the_sample(spark, monkeypatch):
    monkeypatch.setattr(vd, "SAMPLE", 1000)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(4000, 256))
    close = rows[:300] + 0.1 * rng.normal(size=(300, 256))
    vectors = [(i, v.tolist(), "x") for i, v in enumerate([*rows, *rows[300:600], *close])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label string").repartition(8)
    got = {r.vec_id: r.component_id for r in vd.near_duplicate_vectors(df).collect()}
    assert all(got[4000 + i] == 300 + i for i in range(300))
    assert np.mean([got[4300 + i] == i for i in range(300)]) > 0.95


def test_both_ends_of_a_link_count_it_when_few_lists_are_visited(spark, monkeypatch):
    monkeypatch.setattr(vd, "PROBES", 2)
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(3000, 64))
    close = rows + 0.18 * rng.normal(size=rows.shape)
    got = found(spark, [(i, v.tolist(), 1) for i, v in enumerate([*rows, *close])])
    ends = [(got[i].n_links, got[3000 + i].n_links) for i in range(3000)]
    assert all(a == b for a, b in ends) and sum(a for a, _ in ends) > 1000


def test_repeated_ids_do_not_link_with_each_other(spark):
    rng = np.random.default_rng(9)
    a, b = rng.normal(size=(2, 64)).tolist()
    df = spark.createDataFrame([(1, a, 0), (1, a, 0), (2, a, 0), (3, b, 0)], "vec_id bigint, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vd.near_duplicate_vectors(df).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
