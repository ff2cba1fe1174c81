"""The stages of the corpus pipeline on made-up rows and on the tables."""

import os

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, line int, votes int"


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name,stage", cp.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, name, stage):
    rows = [(1, None), (2, ""), (3, "One clean sentence, with words."), (3, "One clean sentence, with words."), (None, "No id here, but text."), (None, None), (4, "long " * 40_000)]
    for given in (rows, []):
        docs = spark.createDataFrame([(*r, None, 5, 0, 0) for r in given], SCHEMA)
        out = stage(spark, docs, folder)
        assert len(out.collect()) <= len(given) or stage is cp.pack_sequences
        assert stage is cp.pack_sequences or out.columns == docs.columns


def test_groups_keep_their_first_document(spark, folder):
    text = " ".join(f"word{i % 97}" for i in range(400))
    rows = [(5, text), (3, text), (9, text.upper()), (7, "something else entirely, and short"), (7, "something else entirely, and short"), (None, text)]
    docs = spark.createDataFrame([(*r, "en", 5, 0, 0) for r in rows], SCHEMA)
    assert sorted(r.doc_id or 0 for r in cp.keep_one_of_each_group(spark, docs, folder).collect()) == [0, 3, 7]


def test_whole_run(spark, folder):
    packed = cp.run(spark, folder).collect()
    filled = {}
    for p in packed:
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert packed and max(filled.values()) <= 1024
