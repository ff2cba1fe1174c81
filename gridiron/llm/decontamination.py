"""Benchmark decontamination with a positional inverted index.

``build_index`` stores, for each block of documents (a segment), where every
word occurs. ``find_phrases`` looks benchmark windows up in it: per segment it
starts from the window's rarest word and intersects the offset-adjusted
position lists of the others, rarest first, so that common words are only
probed at the few places still possible. The index keeps all words, so another
benchmark can be checked against it without reading the documents again.

Postings stay in the segment of their document. A word in every document
therefore spreads over all segments, and no task holds more than one segment's
lists.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: Words in a benchmark window.
WINDOW = 13
#: A document is contaminated when at least one in this many of its words is hit.
HIT_SHARE = 20
#: Text bytes after which a segment is closed; a longer document has a segment of its own.
SEGMENT_BYTES = 16 << 20
#: Benchmark words looked up in one pass; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000

INDEX_SCHEMA = "segment bigint, term string, positions array<int>, doc_ids array<bigint>"
FOUND_SCHEMA = "segment bigint, place int, doc_id bigint, n_words bigint, spans array<struct<from:int,to:int>>, item_ids array<bigint>"

# Lower-cases A-Z, keeps a-z, 0-9 and everything beyond ASCII, and blanks the rest.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters a-z (lower-cased), digits and non-ASCII characters."""
    return text.encode().translate(_FOLD).split() if text else []


def windows(item: list[bytes], size: int = WINDOW) -> list[list[bytes]]:
    """All runs of ``size`` words; a shorter item is one window, an empty one none."""
    return [item[i : i + size] for i in range(max(1, len(item) - size + 1))] if item else []


# --- building -------------------------------------------------------------


def _segment(number: int, doc_ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """Position lists of one segment. The row of the empty term lists its documents
    and where each starts; its last position is the end of the segment."""
    vocabulary: defaultdict[bytes, int] = defaultdict(count().__next__)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    terms = np.fromiter((vocabulary[w] for t in texts for w in t), np.int32, int(starts[-1]))
    order = np.argsort(terms, kind="stable").astype(np.int32)
    ends = np.cumsum(np.bincount(terms, minlength=len(vocabulary)))
    n = len(vocabulary)
    positions = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], [len(starts)], len(starts) + ends]).astype(np.int32)),
        pa.array(np.concatenate([starts.astype(np.int32), order])),
    )
    documents = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.full(n + 1, len(doc_ids))]).astype(np.int32)), pa.array(doc_ids, pa.int64())
    )
    names = pa.array([b"", *vocabulary], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n + 1, number)), names, positions, documents], ["segment", "term", "positions", "doc_ids"]
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Positional inverted index of ``docs`` (``doc_id``, ``text``), stored in the shared folder.

    Other columns are ignored. Null and empty texts are listed without words.
    """

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 24, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                ids.append(doc_id)
                texts.append(words(text))
                size += len(text or "")
                if size >= SEGMENT_BYTES:
                    yield _segment(number, ids, texts)
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield _segment(number, ids, texts)

    return store(docs.select("doc_id", "text").mapInArrow(segments, INDEX_SCHEMA), "positional-index")


# --- searching ------------------------------------------------------------


def _starts(window: list[bytes], postings: dict[bytes, np.ndarray], bounds: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
    """Where ``window`` begins in a segment, each word at most ``slop`` places off, and its document's range.

    The words of an occurrence all lie in the document of its rarest word;
    ``bounds`` has where each document starts.
    """
    if any(w not in postings for w in window):
        return (np.empty(0, np.int64),) * 3
    order = sorted(range(len(window)), key=lambda i: len(postings[window[i]]))
    rarest = postings[window[order[0]]]
    doc = np.searchsorted(bounds, rarest, "right")
    shifts = np.arange(-slop, slop + 1)
    starts = (rarest[:, None] - order[0] + shifts).ravel()
    low, high = np.repeat(bounds[doc - 1], len(shifts)), np.repeat(bounds[doc], len(shifts))
    for i in order[1:]:
        if not len(starts):
            break
        places = postings[window[i]]
        nearest = np.searchsorted(places, np.maximum(starts + (i - slop), low))
        found = nearest < len(places)
        found[found] = places[nearest[found]] <= np.minimum(starts + (i + slop), high - 1)[found]
        starts, low, high = starts[found], low[found], high[found]
    return starts, low, high


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Benchmark items with words, in blocks of at most BLOCK_WORDS words (or one longer item)."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        item = words(text)
        if not item or item_id is None:
            continue
        if block and size + len(item) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, item))
        size += len(item)
    yield block


def _search(index: DataFrame, block: list[tuple[int, list[bytes]]], size: int, slop: int) -> DataFrame:
    def look_up(segment: pa.Table) -> pa.Table:
        postings, doc_ids, bounds = {}, None, None
        for term, places, ids in zip(segment["term"], segment["positions"], segment["doc_ids"]):
            places = places.values.to_numpy(zero_copy_only=False).astype(np.int64)
            if term.as_py():
                postings[term.as_py().encode()] = places
            else:
                doc_ids, bounds = ids.values, places
        n = len(doc_ids)
        edges = np.zeros(bounds[-1] + 1, np.int32)  # +1 where a hit begins, -1 behind its end
        items: list[set[int]] = [set() for _ in range(n)]
        for item_id, item in block:
            for window in windows(item, size):
                starts, low, high = _starts(window, postings, bounds, slop)
                for doc in np.unique(low):
                    items[np.searchsorted(bounds, doc, "right") - 1].add(item_id)
                np.add.at(edges, np.clip(starts - slop, low, high), 1)
                np.add.at(edges, np.clip(starts + len(window) + slop, low, high), -1)
        covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
        spans: list[list[dict]] = [[] for _ in range(n)]
        for begin, end in np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2):
            doc = int(np.searchsorted(bounds, begin, "right")) - 1
            while begin < end:  # hits of neighbouring documents can touch
                stop = min(end, bounds[doc + 1])
                if begin < stop:
                    spans[doc].append({"from": int(begin - bounds[doc]), "to": int(stop - bounds[doc])})
                begin, doc = stop, doc + 1
        return pa.table(
            {
                "segment": pa.array(np.full(n, segment["segment"][0].as_py())),
                "place": pa.array(np.arange(n, dtype=np.int32)),
                "doc_id": doc_ids,
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))),
                "item_ids": pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
            }
        )

    spark = index.sparkSession
    terms = sorted({w.decode() for _, item in block for w in item} | {""})
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")  # at most BLOCK_WORDS words
    return index.join(F.broadcast(wanted), "term", "left_semi").groupBy("segment").applyInArrow(look_up, FOUND_SCHEMA)


def find_phrases(index: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = 0) -> DataFrame:
    """Where windows of ``items`` (``item_id``, ``text``) occur in the indexed documents.

    One row per document: ``doc_id``, ``n_words``, ``spans`` (merged word ranges
    inside an occurrence, end exclusive) and ``item_ids`` (items with an
    occurring window, ascending). With ``slop`` 0 occurrences are exact phrases;
    a larger one also finds stretches in which every word of the window stands at
    most that many places from where the phrase has it. Items without words or id match
    nothing; an empty benchmark leaves all documents without spans.
    """
    found = [_search(index, block, size, slop) for block in _blocks(items)]
    if len(found) == 1:
        return found[0].drop("segment", "place")
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    merged = merged.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"),
    )
    join_spans = """aggregate(spans, cast(array() as array<struct<from:int,to:int>>), (done, s) ->
        case when size(done) > 0 and s.from <= element_at(done, -1).to
             then concat(slice(done, 1, size(done) - 1), array(named_struct(
                  'from', element_at(done, -1).from, 'to', greatest(s.to, element_at(done, -1).to))))
             else concat(done, array(s)) end)"""
    return merged.drop("segment", "place").withColumn("spans", F.expr(join_spans)).withColumn("item_ids", F.array_sort("item_ids"))


def contamination(found: DataFrame, hit_share: int = HIT_SHARE) -> DataFrame:
    """Per document of ``find_phrases``: words, words hit, matching items and the verdict."""
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.to - s.from)")
    names = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and {hit_share} * n_hit >= n_words"))


def benchmark_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Contamination of every row of ``docs`` by the benchmark ``items``.

    Rows that repeat an id or lack one each have their own row. A null or empty
    text has no words and is not contaminated; long texts are searched whole.
    An empty table gives no rows.
    """
    return contamination(find_phrases(build_index(docs), items))


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, over all documents."""
    return benchmark_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
