"""Line removal against a brute-force comparison. All texts are made up for the tests."""

import random

import numpy as np

from gridiron.llm import line_dedup as ld


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(docs):
    seen, out = [], {}
    for doc_id, text in sorted((d for d in docs if d[0] is not None), key=lambda d: d[0]):
        if text is None:
            out[doc_id] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = line.lower().split()
            near = lambda w: w == words or min(len(w), len(words)) >= 5 and distance(w, words) <= max(1, min(len(w), len(words)) // 10)
            if not words or not any(near(w) for w in seen):
                kept.append(line)
            if words:
                seen.append(words)
        out[doc_id] = "\n".join(kept)
    return out


def test_matches_brute_force(spark):
    rnd = random.Random(8)
    make = lambda n: [rnd.choice(["Élan", "the", "a", "zwei", "x"]) for _ in range(n)]
    base = [make(n) for n in (1, 3, 4, 5, 9, 10, 11, 12, 15, 19, 20, 21, 40)]
    docs = []
    for i in range(80):
        lines = []
        for _ in range(rnd.randrange(5)):
            words = list(rnd.choice(base))
            for _ in range(rnd.randrange(3)):
                at, how = rnd.randrange(len(words)), rnd.randrange(3)
                words[at : at + (how > 0)] = [rnd.choice(["neu", "the"])] if how < 2 else []
                words = words or ["x"]
            lines.append("  ".join(words).upper() if rnd.random() < 0.3 else " ".join(words))
        docs.append((i * 3, "\n".join(lines + [""] * rnd.randrange(2))))
    docs += [(1000, None), (1001, ""), (1002, "\n \n"), (1003, "long " * 30_000)]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, line string").repartition(4)
    got = ld.without_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "line", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == brute(docs)


def test_longer_lines_may_differ_in_more_words(spark, monkeypatch):
    for name, value in {"TILE": 3, "TRIED": 1, "MORE": 2, "PAIRS": 5}.items():
        monkeypatch.setattr(ld, name, value)
    rnd = random.Random(3)
    docs = []
    for n in (*range(19, 33), 44, 57, 60, 99, 110):
        base = [f"w{rnd.randrange(3000)}" for _ in range(n)]
        for edits in (0, n // 10 - 1, n // 10, n // 10, n // 10 + 1, n // 10 + 1):
            words = list(base)
            for i in reversed(range(edits)):  # evenly spread, so that unchanged runs are as short as can be
                at, how = (i + 1) * (n + 1) // (edits + 1) - 1, rnd.choice([0, 1, 1, 1, 2])
                words[at : at + (how > 0)] = [f"new{rnd.randrange(3000)}"] if how < 2 else []
            docs.append((len(docs), " ".join(words)))
    got = ld.without_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4))
    want = brute(docs)
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert sum(not text for text in want.values()) > 40


def test_documents_without_an_id_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    rows = [(None, "same line"), (None, "same line"), (1, "same line"), (2, "same line\nother")]
    got = ld.without_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "same line"), (0, "same line"), (1, "same line"), (2, "other")]
    assert ld.without_repeated_lines(spark.createDataFrame([], schema)).collect() == []


def test_repeated_ids_count_as_one_document(spark):
    rows = [(1, "one\ntwo"), (1, "one\ntwo"), (2, "two\nthree"), (2, "other\nlast")]
    got = ld.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(tuple(r)[:2] for r in got) == [(1, "one\ntwo"), (1, "one\ntwo"), (2, "last"), (2, "three")]


def test_order_of_rows_does_not_matter(spark):
    words = [f"w{i}" for i in range(30)]
    rows = [(9, " ".join(words)), (5, " ".join(["new", *words])), (3, " ".join(words)), (4, "x " + " ".join(words[1:]))]
    got = ld.repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.first.doc_id) for r in got) == [(4, 3), (5, 3), (9, 3)]


def test_lines_are_hashed_by_their_words():
    texts = ["Ein  Wort\n\n a\tb\x1c c\u2003d ", "", "a B c D\nein wort x", " "]
    lines = ld.Lines(texts)
    assert list(zip(lines.text, lines.number, lines.n)) == [(0, 0, 2), (0, 2, 4), (2, 0, 4), (2, 1, 3)]
    hashes = lines.hashes()
    assert hashes[1] == hashes[2] and len(set(hashes)) == 3
    assert lines.without_each_word()[-1] == hashes[0]


def test_common_anchors_are_compared_only_as_far_as_needed():
    n = 3000
    own, other = ld.likely_pairs(np.zeros(n, np.int64), np.full(n, 30), np.zeros((n, 8), np.uint64), np.ones(n, bool), 3)
    assert len(own) < 20 * n  # all pairs would be 1500 for each line
    assert {(i, j) for i in range(n) for j in range(min(i, 3))} <= set(zip(own.tolist(), other.tolist()))


def test_lines_that_repeat_different_words_are_no_candidates():
    lines = ld.Lines(["the " * 136, "and " * 136, "the " * 130])
    own, other = ld.likely_pairs(np.zeros(3, np.int64), lines.n, lines.counts(), np.ones(3, bool), 3)
    assert list(zip(own, other)) == [(2, 0)]


def test_later_rounds_read_only_lines_of_open_anchors(spark):
    shared = spark.createDataFrame([(1, 0, 7, 1, True), (2, 0, 7, 1, True), (2, 0, 8, 1, True), (3, 0, 8, 1, True), (4, 0, 9, 1, True), (5, 0, 9, 1, True)], "doc_id bigint, line int, anchor bigint, tiles bigint, asked boolean")
    distinct = spark.range(1, 4000).selectExpr("struct(id AS doc_id, 0 AS line) AS first", "30 AS n")
    left = spark.createDataFrame([(3, 0)], "doc_id bigint, line int")
    opened, lines = ld._still_open(shared, distinct, left)
    assert sorted((r.doc_id, r.anchor, r.asked) for r in opened.collect()) == [(2, 8, False), (3, 8, True)]
    found = {r.first.doc_id for r in lines.collect()}
    assert {2, 3} <= found and len(found) < 100


def test_few_edits_are_found_without_counting_words(monkeypatch):
    monkeypatch.setattr(ld, "Counter", None)
    words = [f"w{i}" for i in range(70)]
    assert ld.near_copies(words, ["new", *words[2:]]) and not ld.near_copies(words, words[::-1])
