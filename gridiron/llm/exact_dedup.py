"""Exact duplicates of whole texts, with frequent texts split off.

A text that very many rows share would land in one task if rows were simply
grouped by text. A Misra-Gries sketch therefore first finds the digests that
may be frequent, which are few by construction. Their rows are counted exactly
by partial aggregates, and the row that stays is sent to all tasks, so that
copies are recognised where they lie. All other digests are shuffled; none of
them has more than a small share of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: A digest is frequent if more than one row in this many has it.
FREQUENT = 1000

#: The report on the documents table in SQL.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def text_digest(text: Column | str = "text") -> Column:
    """SHA-256 of a text with A-Z lower-cased; null counts as empty."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.unhex(F.sha2(folded, 256))


def misra_gries(counted: Iterable[dict[bytes, int]], counters: int) -> Counter:
    """At most ``counters`` items with lower bounds of their counts.

    A bound is too low by at most one in ``counters`` + 1 of all that was counted.
    """
    held: Counter = Counter()
    for more in counted:
        held.update(more)
        if len(held) > counters:
            cut = sorted(held.values(), reverse=True)[counters]
            held = Counter({item: n - cut for item, n in held.items() if n > cut})
    return held


def frequent_digests(rows: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Every digest that more than one in ``frequent`` of ``rows`` has, among at most twice ``frequent``."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (b["digest"].value_counts() for b in batches)
        held = misra_gries((dict(zip(c.field(0).to_pylist(), c.field(1).to_pylist())) for c in counts), 2 * frequent)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), pa.array(held.values(), pa.int64())], ["digest", "n"])

    least = rows.count() / (2 * frequent)
    merged = rows.select("digest").mapInArrow(sketch, "digest binary, n bigint").groupBy("digest").agg(F.sum("n").alias("n"))
    found = merged.where(F.col("n") >= max(2.0, least)).select("digest").collect()  # the bounds add up to the rows at most
    return rows.sparkSession.createDataFrame(found, "digest binary")


def _groups(rows: DataFrame, frequent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The frequent digests, their groups, and the groups of several rows among all others."""
    common = F.broadcast(frequent_digests(rows, frequent))
    summary = [F.max(F.struct("doc_id", "row")).alias("winner"), F.count("*").alias("group_size")]
    winners = rows.join(common, "digest").groupBy("digest").agg(*summary)
    others = rows.join(common, "digest", "left_anti").groupBy("digest").agg(*summary).where("group_size > 1")
    return common, winners, others


def exact_duplicates(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Group every row of ``docs`` (``doc_id``, ``text``) with those of equal text; other columns are ignored.

    Texts are equal when identical after lower-casing A-Z; null counts as empty,
    and length doesn't matter. One row per document: ``doc_id``, ``keep_id``
    (the largest id of the group), ``group_size``, ``kept`` and ``text_sha256``.
    Exactly one row of a group is kept, also where rows repeat an id; a row
    without an id only if none of its group has one. An empty table gives no rows.
    """
    rows = store(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text_digest().alias("digest")), "text-digests")
    common, winners, others = _groups(rows, frequent)
    known = rows.join(F.broadcast(winners), "digest")  # at most twice ``frequent`` groups
    rest = rows.join(common, "digest", "left_anti").join(others, "digest", "left")
    return known.unionByName(rest).select(
        "doc_id",
        F.when(F.col("winner").isNull(), F.col("doc_id")).otherwise(F.col("winner.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("winner.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """One row of ``docs`` for each text, with all columns: that with the largest id.

    Copies of frequent texts are dropped where they are read. Of rows that agree
    in id and text, any one stays.
    """
    marked = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("id"), text_digest().alias("digest"))
    rows = store(marked.select("digest", F.col("id").alias("doc_id"), F.lit(0).alias("row")), "text-digests")
    common, winners, others = _groups(rows, frequent)
    wins = F.col("id").eqNullSafe(F.col("winner.doc_id"))
    known = marked.join(F.broadcast(winners), "digest").where(wins)
    rest = marked.join(common, "digest", "left_anti").join(others, "digest", "left")
    several = known.unionByName(rest.where("group_size is not null").where(wins)).dropDuplicates(["digest"])
    return rest.where("group_size is null").unionByName(several).select("doc.*")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document of equal text stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
