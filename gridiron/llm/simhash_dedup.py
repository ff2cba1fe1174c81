"""Near-duplicate documents by SimHash, compared exactly in tiles.

Equal fingerprints are one node, so copies cost nothing. The distinct ones are
put in tiles by the population counts of their four 16-bit words. Two
fingerprints differ in at least as many bits as these counts differ in sum, so
only tiles within the radius of each other are compared: with numpy's
exclusive-or and bit count, every fingerprint of one against every one of the
other. No link within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.components import connected_components, forest
from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 2
#: About how many fingerprints a tile holds.
TILE = 2048
_SEED = 42
_LANES = np.uint64(0x0101010101010101)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is set if more than half of the shingles' XXH64 have it.

    Words are lower-cased (A-Z) and separated by ASCII white space. A shorter
    text is one shingle; one without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    size = min(shingle_words, len(parts))
    ends = (starts[size:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(line[a:b], _SEED) for a, b in zip(starts.tolist(), ends)], np.uint64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    value = 0
    for bit in range(8):  # eight counters, one for each byte, are summed in one number
        sums = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        value |= sum(1 << (8 * i + bit) for i in range(8) if 2 * counts[i] > len(hashes))
    return value


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``bits``) of every row of ``docs``; ``bits`` is the fingerprint as a signed number."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id bigint, bits bigint")


def _close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs of ``a`` and ``b`` that differ in at most ``radius`` bits, a strip at a time."""
    for i in range(0, len(a), 256):
        x, y = np.nonzero(np.bitwise_count(a[i : i + 256, None] ^ b) <= radius)
        yield from zip((x + i).tolist(), y.tolist())


def links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links that connect all of ``prints`` (``node``, distinct ``bits``) within ``radius`` bits.

    Of each pair of tiles only a spanning forest of its links is returned, which
    joins the same fingerprints as all of them.
    """
    words = [F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    prints = prints.withColumn("counts", F.array(*words))
    sizes = prints.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("chunks"))  # at most 17 ** 4 rows
    tiles = store(
        prints.join(F.broadcast(sizes), "counts")
        .groupBy("counts", F.pmod(F.xxhash64("bits"), "chunks").alias("chunk"))
        .agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes")),
        "simhash-tiles",
    )
    # Each tile meets the tiles after it whose counts are near enough, and its own class.
    shifts = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    near = F.explode(F.array(*[F.array(*[F.col("counts")[i] + s[i] for i in range(4)]) for s in shifts]))
    other = tiles.select(F.col("counts").alias("near"), F.col("chunk").alias("chunk_b"), F.col("bits").alias("bits_b"), F.col("nodes").alias("nodes_b"))
    pairs = tiles.withColumn("near", near).join(other, "near").where("near != counts or chunk <= chunk_b")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda values: values.values.to_numpy(zero_copy_only=False)
        for batch in batches:
            found = []
            for row in zip(*(batch[c] for c in ("bits", "nodes", "bits_b", "nodes_b"))):
                a, nodes, b, nodes_b = map(numbers, row)
                found += forest((nodes[x], nodes_b[y]) for x, y in _close_pairs(a, b, radius) if nodes[x] != nodes_b[y])
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return pairs.select("bits", "nodes", "bits_b", "nodes_b").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    bits reach, the document's own included. Texts without words share
    fingerprint zero. Rows without an id are grouped but lend no id to their
    group. An empty table gives no rows.
    """
    marked = store(fingerprints(docs, shingle_words), "simhash")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(links(prints.where("node is not null"), radius))
    named = prints.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return marked.join(named, "bits").select("doc_id", digits.alias("fingerprint"), "component_id")


def run_simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by SimHash."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
