"""Removing long passages that occur more than once, by suffix sorting.

A passage of ``length`` bytes is a duplicate if it starts anywhere else. All
suffixes of a large corpus cannot meet in one task, so they are dealt out by
content: the GRAM bytes with the smallest hash inside a passage are its anchor,
and equal passages have equal anchors. Anchors that occur once rule out all
passages round them. For the others, the suffixes that begin a passage with
that anchor are brought together, and each task sorts its own (``suffixes``).
Neighbours that agree over ``length`` bytes are duplicates, decided on the
bytes themselves. Passages round an anchor too common for one task are counted
by digest instead, which spreads them over the cluster and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.bitmaps import rows_with
from gridiron.llm.storage import store
from gridiron.llm.suffixes import sort_suffixes
from gridiron.sources.tables import read_table

#: Bytes in a duplicate passage.
LENGTH = 200
#: Bytes in an anchor.
GRAM = 64
#: Bytes searched for anchors at once, and bytes of candidates sorted at once.
BLOCK_BYTES = 4 << 20
SORT_BYTES = 2 << 20
#: Times that an anchor may occur for its passages to be sorted in one task.
SORTED_TOGETHER = 20_000

_PLACE_BITS = np.uint64(24)
_CANDIDATE_SCHEMA = "gram bigint, doc_id bigint, start bigint, passage binary"
_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


def _gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes (a power of two) from each place on, joined from those of its halves."""
    value, factor, width = text.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < size:
        value = value[:-width] * np.uint64(factor) + value[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32)


def anchors(text: np.ndarray, bounds: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Anchors of all passages inside the documents that ``bounds`` cuts ``text`` into.

    Returns (hash, first start, end of starts) of each run of passages that
    share an anchor. Of equal hashes in a passage the first is its anchor.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 3
    hashes = _gram_hashes(text, gram)
    best = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - gram + 1, 1
    while 2 * width <= span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if span > width:
        best = np.minimum(best[: width - span], best[span - width :])
    place = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
    new = np.concatenate([[True], place[1:] != place[:-1]])
    new[bounds[1:-1][bounds[1:-1] < len(new)]] = True
    firsts = np.flatnonzero(new)
    ends = np.append(firsts[1:], len(new))
    ends = np.minimum(ends, bounds[np.searchsorted(bounds, firsts, "right")] - length + 1)
    fits = ends > firsts
    return hashes[place[firsts[fits]]].view(np.int64), firsts[fits], ends[fits]


def _blocks(rows: Iterable[tuple], length: int) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to blocks: (rows, their start within the document, the bytes, their bounds).

    The first item of a row is its text; a longer text is cut with an overlap that keeps every passage.
    """
    held, starts, parts, size = [], [], [], 0

    def block():
        text = np.frombuffer(b"".join(parts), np.uint8)
        return held, starts, text, np.cumsum([0, *map(len, parts)])

    for row in rows:
        data = row[0]
        for start in range(0, max(1, len(data) - length + 1), BLOCK_BYTES):
            part = data[start : start + BLOCK_BYTES + length - 1]
            held.append(row)
            starts.append(start)
            parts.append(part)
            size += len(part)
            if size >= BLOCK_BYTES:
                yield block()
                held, starts, parts, size = [], [], [], 0
    if held:
        yield block()


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _grams(docs: DataFrame, length: int) -> DataFrame:
    """(``gram``, ``doc_id``) of every anchor."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((t.as_buffer().to_pybytes(), i) for b in batches for t, i in zip(b["text"], b["doc_id"].to_pylist()))
        for held, _, text, bounds in _blocks(rows, length):
            gram, first, _ = anchors(text, bounds, length)
            ids = np.array([i for _, i in held], np.int64)
            yield _batch("gram bigint, doc_id bigint", [gram, ids[np.searchsorted(bounds, first, "right") - 1]])

    return store(docs.mapInArrow(each, "gram bigint, doc_id bigint"), "anchors")


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """Passages round the anchors listed in each row's ``grams``, with the bytes that all of them take."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (t.as_buffer().to_pybytes(), i, g.values.to_numpy(zero_copy_only=False))
            for b in batches
            for t, i, g in zip(b["text"], b["doc_id"].to_pylist(), b["grams"])
        )
        for held, starts, text, bounds in _blocks(rows, length):
            gram, first, end = anchors(text, bounds, length)
            of = np.searchsorted(bounds, first, "right") - 1
            edges, data, out = np.searchsorted(of, np.arange(len(held) + 1)), text.tobytes(), []
            for n, (_, doc_id, wanted) in enumerate(held):
                own = np.arange(edges[n], edges[n + 1])
                for i in own[np.isin(gram[own], wanted)].tolist():
                    a, b = int(first[i]), int(end[i])
                    out.append((int(gram[i]), doc_id, starts[n] + a - int(bounds[n]), data[a : b + length - 1]))
            yield _batch(_CANDIDATE_SCHEMA, list(zip(*out)) or [[]] * 4)

    return docs.mapInArrow(each, _CANDIDATE_SCHEMA)


def repeated_starts(passages: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each of ``passages``, which places start ``length`` bytes that also start elsewhere in them."""
    distinct: dict[bytes, int] = {}
    number = [distinct.setdefault(p, len(distinct)) for p in passages]  # equal ones are sorted once
    copied = np.bincount(number) > 1
    sizes = np.array([len(p) for p in distinct], np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.arange(bounds[-1])
    starts = starts[starts <= np.repeat(bounds[1:], sizes) - length]
    text = np.frombuffer(b"".join(distinct) + bytes(length + 16), np.uint8)
    order, same = sort_suffixes(text, starts, length)
    found = np.zeros(len(text), bool)
    found[starts[order[same | np.append(same[1:], False)]]] = True
    found[: bounds[-1]] |= np.repeat(copied, sizes)
    return [found[bounds[n] : bounds[n + 1] - length + 1] for n in number]


def _spans(candidates: DataFrame, length: int) -> DataFrame:
    """Runs of bytes covered by duplicates, from candidates that lie together by anchor."""

    def sorted_out(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        for (_, doc_id, start, _), found in zip(rows, repeated_starts([r[3] for r in rows], length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))).reshape(-1, 2)
            out += [(doc_id, start + a, start + b - 1 + length) for a, b in edges.tolist()]
        return _batch(_SPAN_SCHEMA, list(zip(*out)) or [[]] * 3)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != last and size >= SORT_BYTES:
                    yield sorted_out(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
                last = row[0]
        if held:
            yield sorted_out(held)

    return candidates.repartition("gram").sortWithinPartitions("gram").mapInArrow(each, _SPAN_SCHEMA)


def _common_spans(candidates: DataFrame, length: int) -> DataFrame:
    """The same runs as ``_spans``, from any number of candidates with one anchor."""
    place = F.explode(F.sequence(F.lit(0), F.octet_length("passage") - length)).alias("place")
    digest = F.unhex(F.md5(F.substring("passage", F.col("place") + 1, F.lit(length)))).alias("digest")
    each = store(candidates.select("doc_id", "start", "passage", place).select("doc_id", "start", "place", digest), "common-passages")
    repeated = each.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    found = each.join(repeated, "digest", "left_semi").groupBy("doc_id", "start").agg(F.array_sort(F.collect_set("place")).alias("places"))
    first = F.filter("places", lambda x: ~F.array_contains("places", x - 1)).alias("first")
    last = F.filter("places", lambda x: ~F.array_contains("places", x + 1)).alias("last")
    runs = found.select("doc_id", "start", F.explode(F.arrays_zip(first, last)).alias("run"))
    return runs.select("doc_id", (F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.last") + length).alias("end"))


def without_repeated_passages(docs: DataFrame, length: int = LENGTH, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) without the bytes that duplicates of ``length`` cover.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (unbroken removed runs) and ``kept``, the remaining bytes. Duplicates are
    judged on the texts as given, in the same document or another; none reaches
    over the end of a document. Null texts count as empty. Ids tell documents
    apart: rows without one stay whole.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    size = F.octet_length("text").cast("long")
    long_enough = docs.where(F.col("doc_id").isNotNull() & (size >= length))
    # A text that occurs twice goes as a whole, and only one of its copies is compared with others.
    keys = store(long_enough.select("doc_id", F.xxhash64("text").alias("key"), size.alias("end")), "text-keys")
    texts = keys.groupBy("key", "end").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    copies = keys.join(texts.where("n > 1").select("key", "end"), ["key", "end"]).select("doc_id", F.lit(0).cast("long").alias("start"), "end")

    grams = _grams(long_enough, length)
    several = store(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")

    def candidates(chosen: DataFrame) -> DataFrame:
        # Only anchors and texts that are likely to be wanted are shuffled.
        wanted = rows_with(grams, chosen.select("gram"), "gram").join(chosen.select("gram"), "gram", "left_semi")
        wanted = wanted.join(texts.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
        wanted = store(wanted, "wanted-anchors")
        return _candidates(rows_with(docs, wanted, "doc_id").join(wanted, "doc_id"), length)

    spans = _spans(candidates(several.where(F.col("n") <= sorted_together)), length).union(copies)
    common = several.where(F.col("n") > sorted_together)
    if not common.isEmpty():
        spans = spans.union(_common_spans(candidates(common), length))
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"].to_pylist()):
                data, kept, at, runs = text.as_buffer().to_pybytes(), [], 0, 0
                for span in sorted(spans or [], key=lambda s: (s["start"], s["end"])):
                    if span["start"] > at or not runs:
                        kept.append(data[at : span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                kept = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(kept), runs, kept))
            yield _batch(schema, list(zip(*out)) or [[]] * 5)

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 200 bytes, with a digest of what is left."""
    found = without_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
