"""SimHash groups against a brute-force comparison. All texts are made up for the tests."""

import random
import re

import pytest
import xxhash

from gridiron.llm import simhash_dedup as sd
from gridiron.llm.components import connected_components


def brute_print(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def brute_groups(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("tile", [2048, 3])
def test_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(sd, "TILE", tile)
    rnd = random.Random(2)
    texts = []
    for _ in range(25):
        words = [rnd.choice(["Kat", "été", "dog", "x", "9", "mouse"]) + str(rnd.randrange(40)) for _ in range(rnd.choice([2, 3, 300, 700]))]
        texts.append(" ".join(words))
        for _ in range(4):
            near = list(words)
            near[rnd.randrange(len(near))] = "new"
            texts.append("\n".join(near))
    texts += [None, "", " \t", "A b", "a B", "one", "no break"] + ["copy of a text"] * 40
    ids = rnd.sample(range(10_000), len(texts))
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id bigint, text string, bits string").repartition(4)
    prints = {i: brute_print(t) for i, t in zip(ids, texts)}
    close = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = brute_groups(close, ids)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in sd.near_duplicates(df).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in ids}
    assert len(set(groups.values())) < len(set(prints.values()))  # some different fingerprints are linked


def test_components_of_chains_stars_and_loops(spark):
    rnd = random.Random(4)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    links = chain + star + [(7, 7), (3, 900), (900, 800), (800, 3)] + [(rnd.randrange(1000, 1100), rnd.randrange(1000, 1100)) for _ in range(60)]
    df = spark.createDataFrame([*links, (None, 4)], "x bigint, y bigint").repartition(3)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in connected_components(df).collect()} == brute_groups([x for x in links if x[0] != x[1]], nodes)


def test_empty_table(spark):
    assert sd.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
