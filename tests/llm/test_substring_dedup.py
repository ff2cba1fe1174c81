"""Passage removal against a brute-force search. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from gridiron.llm import substring_dedup as sd
from gridiron.llm.suffixes import sort_suffixes


def brute(docs, length=200):
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = True
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(d) else 0
        out[i] = (len(d), int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("block,sort,together", [(4 << 20, 2 << 20, 20_000), (700, 500, 20_000), (700, 500, 5), (4 << 20, 500, 1)])
def test_matches_brute_force(spark, monkeypatch, block, sort, together):
    monkeypatch.setattr(sd, "BLOCK_BYTES", block)
    monkeypatch.setattr(sd, "SORT_BYTES", sort)
    rnd = random.Random(6)
    make = lambda n: "".join(rnd.choice("abcdefgh é\n") for _ in range(n))
    shared = [make(n) for n in (150, 190, 199, 200, 201, 260, 500, 900)]
    texts = [make(rnd.randrange(300)) + rnd.choice(shared) + make(rnd.randrange(200)) + rnd.choice(shared)[rnd.randrange(60) :] + make(9) for _ in range(60)]
    texts += ["ab" * 400, "ab" * 150, "x" * 199, "x" * 200, "y" * 201, "", None, make(3000)] + [make(700)] * 20 + [shared[3]] * 2
    docs = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, start int").repartition(4)
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in sd.without_repeated_passages(df, sorted_together=together).collect()} == brute(docs)


def test_suffixes_are_sorted_by_their_first_bytes():
    for seed in range(60):
        rnd = random.Random(seed)
        letters = rnd.choice([b"ab", b"abc\xff\x00", b"a"])
        base = bytes(rnd.choice(letters) for _ in range(300))
        text = b"".join(base[(i := rnd.randrange(300)) : i + rnd.randrange(200)] for _ in range(rnd.randrange(12)))
        depth = rnd.choice([14, 64, 200])
        places = np.array(rnd.sample(range(len(text)), len(text)), np.int64)
        padded = text + bytes(depth + 16)
        order, same = sort_suffixes(np.frombuffer(padded, np.uint8), places, depth)
        prefixes = [padded[p : p + depth] for p in places[order]]
        assert prefixes == sorted(prefixes)
        assert list(same) == [i > 0 and prefixes[i] == prefixes[i - 1] for i in range(len(places))]


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id bigint, text string"
    assert sd.without_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "z" * 300), (None, "z" * 300), (1, None)]
    assert {r.n_removed for r in sd.without_repeated_passages(spark.createDataFrame(rows, schema)).collect()} == {0}


def test_only_texts_with_a_shared_anchor_go_on(spark, monkeypatch):
    kept, rows_with = {}, sd.rows_with

    def counted(rows, keys, column):
        kept[column] = (found := rows_with(rows, keys, column)).count()
        return found

    monkeypatch.setattr(sd, "rows_with", counted)
    rnd = random.Random(2)
    make = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    shared = make(400)
    docs = [(i, make(600)) for i in range(200)] + [(200, make(90) + shared), (201, shared + make(90))]
    found = sd.without_repeated_passages(spark.createDataFrame(docs, "doc_id bigint, text string")).where("n_removed > 0").collect()
    assert {r.doc_id: r.n_removed for r in found} == {200: 400, 201: 400}
    assert kept["doc_id"] < 20 and kept["gram"] < 60
