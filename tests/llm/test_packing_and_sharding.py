"""Packing and sharding by what they guarantee. All texts are made up for the tests."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridiron.llm import packing, sharding


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeéß ,.1") for _ in range(rnd.randrange(1, 9)))
    texts = [" ".join(word() for _ in range(rnd.randrange(200))) for _ in range(150)]
    texts += ["the same text"] * 120 + [None, "", "  \t\n x\x1f!  y  z<|endoftext|>", "long text, " * 4000]
    rows = list(enumerate(texts))
    return rows, spark.createDataFrame([(i, t, 7, 0) for i, t in rows], "doc_id bigint, text string, length int, shard int").repartition(5)


def test_packed_pieces_rebuild_the_documents(docs):
    from tokenizers import Tokenizer

    rows, df = docs
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(packing.token_pieces(df, packing.default_tokenizer(), 100), 100).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert b"".join(p.ids for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert all(p.length == 100 for p in own[1:]) and [p.piece for p in own] == list(range(len(own)))
    for spans in by_sequence.values():
        spans.sort()
        assert [o for o, _ in spans] == [0, *np.cumsum([n for _, n in spans])[:-1]] and sum(n for _, n in spans) <= 100
    # first-fit by falling length needs no fewer sequences
    room = []
    for n in sorted((p.length for p in pieces), reverse=True):
        i = next((i for i, r in enumerate(room) if r >= n), None)
        room.append(100) if i is None else None
        room[-1 if i is None else i] -= n
    assert len(by_sequence) <= len(room)


def test_fullest_combination_is_the_best_subset():
    rnd = random.Random(1)
    for _ in range(200):
        counts = Counter(rnd.choices(range(1, 20), k=rnd.randrange(1, 9)))
        room, sums = rnd.randrange(40), {0}
        for n in counts.elements():
            sums |= {s + n for s in sums}
        chosen = Counter(packing.fullest(counts, room))
        assert sum(chosen.elements()) == max(s for s in sums if s <= room)
        assert all(counts[n] >= k for n, k in chosen.items())


def test_shards_are_even_and_keep_texts_together(docs):
    rows, df = docs
    out = sharding.sharded_documents(df).collect()
    texts, slots, homes = dict(rows), defaultdict(list), defaultdict(set)
    assert sorted(r.doc_id for r in out) == sorted(texts)
    for r in out:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[r.shard].append(r.slot)
        homes[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 24
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(h) > 1 for h in homes.values()) <= 24


def test_one_more_shard_moves_few_rows():
    counts = {cell: 3 for cell in range(0, 1 << 14, 5)}
    home = lambda n: {(cell, r): s for cell, a, b, s, _ in sharding.walk(counts, n) for r in range(a, b + 1)}
    old, new = home(24), home(25)
    moved = sum(old[k] != new[k] for k in old) / len(old)
    assert moved < 0.5  # dealing all rows anew would move 24 of 25


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert sharding.sharded_documents(none).collect() == []
    assert packing.packed_documents(none, packing.default_tokenizer()).collect() == []
