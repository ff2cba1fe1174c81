"""Exact duplicates against a dictionary of texts. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import duckdb

from gridiron.llm import exact_dedup as ed

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id bigint, text string, digest string, winner int"


def fold(text):
    return (text or "").translate(ASCII_LOWER)


def brute(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[fold(text)].append(doc_id)
    found, kept = [], Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept[keep, text] += 1
        found += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return Counter(found), kept


def test_matches_brute_force(spark):
    rnd = random.Random(2)
    texts = ["", None, "Äb", "äb", "AB", "ab", " ab", "ab ", "é" * 70_000, *("t%d" % i for i in range(300))]
    rows = [(i, rnd.choice(texts), "x", 1) for i in range(900)]
    rows += [(2000 + i, "Hot" if i % 2 else "hOT", "x", 1) for i in range(700)]
    rows += [(5, "same id"), (5, "same id"), (5, "other text"), (None, "no id"), (None, "no id"), (None, "t1"), (None, None)]
    rows = [(*r, "x", 1)[:4] for r in rows]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want, kept_texts = brute(rows)
    for frequent in (1, 5, 1000):
        got = ed.exact_duplicates(df, frequent).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        kept = [r for r in got if r.kept]
        assert len(kept) == len({r.text_sha256 for r in kept}) == len(kept_texts)
        assert all(r.doc_id == r.keep_id for r in kept)
        left = ed.without_exact_duplicates(df, frequent)
        assert left.columns == df.columns
        assert Counter((r.doc_id, fold(r.text)) for r in left.collect()) == kept_texts


def test_sketch_finds_every_frequent_item():
    rnd = random.Random(4)
    batches = [Counter(rnd.choice([b"a", b"b", rnd.randbytes(4), rnd.randbytes(4)]) for _ in range(500)) for _ in range(20)]
    exact, held = sum(batches, Counter()), ed.misra_gries(batches, 9)
    assert len(held) <= 9
    assert all(exact[k] - 10_000 / 10 <= n <= exact[k] for k, n in held.items())
    assert {b"a", b"b"} <= held.keys()


def test_matches_sql_on_the_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert sorted(map(tuple, ed.run_exact_duplicates(spark, folder).collect())) == sorted(con.execute(ed.EXACT_DUPLICATES_SQL).fetchall())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert ed.exact_duplicates(empty).collect() == []
    assert ed.without_exact_duplicates(empty).collect() == []
