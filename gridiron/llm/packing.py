"""Packing tokenized documents into training sequences by minimum bin slack.

Sequences are planned over the *histogram* of piece lengths, which has at most
``capacity`` rows however many documents there are. For one sequence at a time,
a bitset of reachable sums finds the fullest combination of the lengths still
available; the combination is then taken as often as they allow. Each piece
finds its place by its length and its rank among the pieces of that length,
which Spark counts per written part, so no task gathers all pieces of a length.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: Tokens in a training sequence.
CAPACITY = 1024
#: Token that ends every document.
END_TOKEN = 2
#: Tokens after which a batch of pieces is handed on, to bound a task's memory.
BATCH_TOKENS = 4_000_000

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, rank bigint"

# How byte-level BPE splits a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space and control characters that regex engines class differently.
_UNUSUAL = r"[\x00-\x08\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]"


def encoder(tokenizer_json: str):
    """Function from a text to its token ids under the given byte-level BPE tokenizer.

    The ids are those of the ``tokenizers`` library. Ordinary text takes a
    faster encoder over the same vocabulary; texts with special tokens or rare
    control characters go to the library itself.
    """
    import tiktoken
    from tokenizers import Tokenizer, pre_tokenizers

    own = Tokenizer.from_str(tokenizer_json)
    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    # Byte-level vocabularies write each byte as one printable character: printable
    # bytes as themselves, the others in order from U+0100.
    plain = {ord(c): c for c in letters if ord(c) < 256}
    others = iter(c for c in letters if ord(c) >= 256)
    to_byte = {(plain[b] if b in plain else next(others)): b for b in range(256)}
    special = {t.content for t in own.get_added_tokens_decoder().values()}
    ranks = {bytes(to_byte[c] for c in t): i for t, i in own.get_vocab().items() if t not in special}
    unusual = re.compile("|".join([_UNUSUAL, *map(re.escape, special)]))
    fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if unusual.search(text):
            return own.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and cut what exceeds ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length``
    in tokens, ``ids`` (little-endian unsigned 32-bit token ids). A document
    ends with END_TOKEN; a null text is an empty one. Of a longer document all
    pieces but the first are full. ``part`` and ``rank`` number the pieces of a
    length within the stored part. ``tokenizer`` is the path of its JSON file.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(definition), TaskContext.get().partitionId(), Counter()
        names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for given in batches:
            for doc_id, text in zip(given["doc_id"], given["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_TOKEN], "<u4")
                start = 0
                for piece, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    rows.append((doc_id.as_py(), piece, start, end - start, ids[start:end].tobytes(), part, seen[end - start]))
                    seen[end - start] += 1
                    start = end
                size += len(ids)
                if size >= BATCH_TOKENS:
                    yield batch()
                    rows, size = [], 0
        yield batch()

    return store(docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA), "token-pieces")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from ``counts`` (length to number available) with the largest sum up to ``room``."""
    reach, steps = 1, []  # bit s of reach: the sum s can be made
    mask = (2 << room) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], room // length)):
            grown = reach | reach << length & mask
            if grown == reach:
                break
            reach = grown
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequences for the given number of pieces of each length: (lengths, how many such sequences).

    Each combination holds the longest piece left, so that long pieces do not
    pile up at the end, and the fullest fitting combination of the others.
    """
    left, out = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        lengths = [longest, *fullest({n: c for n, c in left.items() if c}, capacity - longest)]
        left[longest] += 1
        need = Counter(lengths)
        times = min(left[n] // k for n, k in need.items())
        out.append((lengths, times))
        for n, k in need.items():
            left[n] -= k * times
            if not left[n]:
                del left[n]
    return out


def _places(sequences: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, where its pieces go in order of rank: rows of first rank,
    pieces per sequence, first sequence and offset in it."""
    used, first, places = Counter(), 0, {}
    for lengths, times in sequences:
        offset = 0
        for n, k in sorted(Counter(lengths).items()):
            places.setdefault(n, []).append((used[n], k, first, offset))
            used[n] += k * times
            offset += n * k
        first += times
    return {n: np.array(rows, np.int64) for n, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``token_pieces`` its ``sequence_id`` and its ``offset`` there.

    Takes the place of ``part`` and ``rank``; all other columns stay. Sequences
    have no gaps. Pieces of one length are interchangeable, so ties go by their
    order in the stored table.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # <= capacity rows
    places = _places(plan(counts, capacity))

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for n, rows in length.groupby(length).indices.items():
            ranks, runs = rank.to_numpy()[rows], places[n]
            at, k, first, offset = runs[np.searchsorted(runs[:, 0], ranks, "right") - 1].T
            out[rows, 0] = first + (ranks - at) // k
            out[rows, 1] = offset + (ranks - at) % k * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    located = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    kept = [c for c in pieces.columns if c not in ("part", "rank")]
    return (
        pieces.join(bases, ["part", "length"])
        .withColumn("at", located("length", F.col("base") + F.col("rank")))
        .select(*kept, "at.sequence_id", "at.offset")
    )


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    An empty table gives no sequences. Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer, capacity)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "rank")
    return pack(digests, capacity)


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packed_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
