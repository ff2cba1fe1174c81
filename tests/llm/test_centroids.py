"""Clusters against plain k-means in Python integers. All vectors are made up for the tests."""

import hashlib
import math
from collections import Counter

import numpy as np

from gridiron.llm import centroids

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def brute(rows, k, dimensions, passes):
    fits = lambda v: v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    points = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if fits(v)]
    digest = lambda i: (i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [p for _, p in sorted(points, key=lambda r: (digest(r[0]), r[1]))[:k]]
    away = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    place = lambda p: min((away(p, c), n) for n, c in enumerate(centres))
    for _ in range(passes):
        homes = [place(p)[1] for _, p in points]
        members = [[p for (_, p), h in zip(points, homes) if h == n] for n in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    found = [(i, *place(p)[::-1]) for i, p in points]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    name = lambda c: hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest()
    return Counter((i, c, d, inertia[c], sum(inertia.values()), name(c)) for i, c, d in found)


def test_matches_plain_k_means(spark):
    rng = np.random.default_rng(3)
    for dimensions, k, passes, spread in ((64, 8, 10, 0.3), (3, 8, 4, 0.01), (2, 20, 3, 50.0), (5, 1, 2, 1.0)):
        rows = [(i, (rng.normal(size=dimensions) * spread + rng.integers(3)).tolist()) for i in range(300)]
        rows += [(1000 + i, rows[0][1]) for i in range(200)] + [rows[1], rows[1], (None, rows[2][1])]
        odd = [None, [], [0.5] * (dimensions + 1), [float("nan")] * dimensions, [float("inf")] * dimensions, [None] * dimensions]
        rows += [(2000 + i, v) for i, v in enumerate(odd)]
        df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
        got = centroids.clusters(df, k=k, dimensions=dimensions, passes=passes)
        assert Counter(map(tuple, got.collect())) == brute(rows, k, dimensions, passes)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [-0.0001, 7.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert Counter(map(tuple, centroids.clusters(df, dimensions=2).collect())) == brute(rows, 8, 2, 10)
    assert centroids.clusters(df.where("vec_id > 9"), dimensions=2).collect() == []


def test_walk_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(8)
    for k, dimensions, values in ((9, 2, 4), (30, 6, 3), (5, 1, 9)):
        points, centres = rng.integers(values, size=(500, dimensions)), rng.integers(values, size=(k, dimensions))
        away = ((points[:, None] - centres) ** 2).sum(axis=2)
        home, distance = centroids.nearest(points, centres)
        assert (home == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()
