"""The filter audit against filters applied one after the other. All texts are made up for the tests."""

import random
import re
from itertools import permutations

import numpy as np

from gridiron.llm import filter_audit as fa

DOCS = "doc_id bigint, source string, text string, part string, n int"
LABELS = "doc_id bigint, quality int, toxic int"


def brute(rows, labels):
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t, *_ in rows),
        }

    docs = [(s or "", fails(i, t or ""), (i, 1) in {(a, q) for a, q, _ in labels}, (i, 1) in {(a, x) for a, _, x in labels}) for i, s, t, *_ in rows]
    out, total = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left, gone = [d for d in docs if d[0] == part], []
            for step, name in enumerate(order, 1):
                lost = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                only = sum(d[0] == part and [k for k, v in d[1].items() if v] == [name] for d in docs)
                out[part, "".join(order), step] = [len(left), len(lost), sum(d[1][name] for d in gone), only, sum(d[2] for d in lost), sum(d[3] for d in lost)]
                total[part, name] = total.get((part, name), 0) + len(lost)
                gone += lost
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_matches_filters_applied_in_turn(spark, monkeypatch):
    rnd = random.Random(7)
    texts = [None, "", " \t\n", "x\x1fy " * 60, "one\x0btwo\x0c" * 30, "Ü" * 90, "LOUD " * 3, "a" * 200_000]
    for _ in range(25):
        words = [rnd.choice(["Alpha", "beta", "g|h", "ÉÉ", "z z"]) if rnd.random() < 0.1 else f"w{rnd.randrange(400)}" for _ in range(rnd.choice([20, 49, 50, 51, 90]))]
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    rows = [(i, rnd.choice([None, "", "a", "b"]), rnd.choice(texts), "x", 0) for i in range(150)]
    rows += [(3, "a", rows[3][2], "x", 0), (3, "a", "another text", "x", 0), (None, "b", texts[9], "x", 0), (None, "b", texts[9], "x", 0)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 200, 2)] + [(None, 1, 1), (4, 1, 0), (4, 0, 1)]
    docs, marks = spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, LABELS)
    want = brute(rows, [x for x in labels if x[0] is not None])
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in fa.filter_audit(docs, marks).collect()} == want
    monkeypatch.setattr(fa, "possible_repeat", lambda *_: fa.F.lit(True))  # a full sketch only has more texts compared
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in fa.filter_audit(docs, marks).collect()} == want


def test_sketch_clears_unique_texts_and_no_repeated_one(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id % 15000) AS key", "id % 15000 < 5000 AS repeated")
    marked = keys.withColumn("possible", fa.possible_repeat(fa.counting_sketch(keys))).toPandas()
    assert marked.possible[marked.repeated].all()
    assert np.mean(marked.possible[~marked.repeated]) < 0.02


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert fa.filter_audit(docs, labels).collect() == []
    assert fa.filter_audit(spark.createDataFrame([(1, "a", "b", "", 0)], DOCS), labels).count() == 600
