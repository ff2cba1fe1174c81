"""Phrase search against a brute-force scan. All texts here are made up for the tests."""

import hashlib
import random
import re

import pytest

from gridiron.llm import decontamination as dc

DOCS = "doc_id bigint, text string, item_id string"  # item_id: a clashing extra column
ITEMS = "item_id bigint, text string, doc_id string"


def brute_words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute(docs, items):
    out = {}
    for doc_id, text in docs:
        w, hit, found = brute_words(text), set(), set()
        for item_id, item in items:
            v = brute_words(item)
            for x in [v[i : i + 13] for i in range(max(1, len(v) - 12))] if v else []:
                for s in range(len(w) - len(x) + 1):
                    if w[s : s + len(x)] == x:
                        hit.update(range(s, s + len(x)))
                        found.add(item_id)
        names = ",".join(sorted(map(str, found)))
        out[doc_id] = (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
                       bool(hit) and 20 * len(hit) >= len(w))
    return out


def rows(n_docs=60):
    rnd = random.Random(5)
    vocabulary = ["the", "of", "Été", "a", "x1", "42", "zug", "not"]
    text = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 13, 12, 5, 2, 20, 40, 13])] + [(20, ""), (21, None), (22, "?!"), (9, "rare WORD")]
    docs = [(i, text(rnd.randrange(80)) + " " + (rnd.choice(items)[1] or "") + ", " + text(5)) for i in range(n_docs)]
    docs += [(100, None), (101, ""), (102, "?? --"), (103, items[0][1]), (104, items[0][1]), (105, "RARE, word"), (106, "word rare"), (107, text(5000))]
    return docs, items


@pytest.mark.parametrize("segment_bytes,block_words", [(16 << 20, 1_000_000), (500, 40)])
def test_matches_brute_force(spark, monkeypatch, segment_bytes, block_words):
    monkeypatch.setattr(dc, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(dc, "BLOCK_WORDS", block_words)
    docs, items = rows()
    df = dc.benchmark_contamination(
        spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "y") for i in items], ITEMS),
    )
    assert {r[0]: tuple(r[1:]) for r in df.collect()} == brute(docs, items)


def test_words_may_stand_a_few_places_off(spark):
    docs = [(1, "alpha beta gamma"), (2, "beta alpha x gamma"), (3, "alpha x y z beta gamma"), (4, "alpha beta"), (5, "gamma")]
    index = dc.build_index(spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1))
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id bigint, text string")
    hit = lambda slop: {r.doc_id for r in dc.find_phrases(index, items, slop=slop).collect() if r.item_ids}
    assert hit(0) == {1}
    assert hit(1) == {1, 2}
    assert hit(2) == {1, 2, 3}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert dc.benchmark_contamination(none, items).collect() == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    (row,) = dc.benchmark_contamination(docs, items).collect()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)


def test_large_benchmarks_keep_every_row_apart(spark, monkeypatch):
    phrase = " ".join(f"w{i}" for i in range(13))
    docs = [(7, phrase), (7, phrase), (7, "other " * 13), (None, phrase), (None, "other " * 13), (8, None)]
    df = spark.createDataFrame([(*d, "x") for d in docs], DOCS).coalesce(1)
    items = spark.createDataFrame([(1, phrase, "x"), (2, "no match here", "x"), (3, phrase + " w13", "x")], ITEMS)
    want = sorted(map(str, dc.benchmark_contamination(df, items).collect()))
    monkeypatch.setattr(dc, "BLOCK_WORDS", 1)
    assert sorted(map(str, dc.benchmark_contamination(df, items).collect())) == want
    assert len(want) == len(docs) and sum("contaminated=True" in r for r in want) == 3
