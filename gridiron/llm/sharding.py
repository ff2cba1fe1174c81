"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Documents sit on the ring by a hash of their text, so equal texts are
neighbours. Each goes to the next virtual node clockwise whose shard has room.
Shard capacities add up to the number of rows, so counts differ by at most one,
and a hot text spills over as many shards as it needs.

The ring is cut into cells. The walk round it needs only the number of rows in
each cell; rows then find their shard by their rank in the cell, which comes
from a range-partitioned sort, so that a cell with a third of all rows is
spread over many tasks like any other range.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

SHARDS = 24
#: Places on the ring for each shard.
VIRTUAL_NODES = 64
#: The ring has two to this power of cells.
CELL_BITS = 14


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. More shards only add places."""

    def cell(shard: int, replica: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{replica}".encode()).digest()[:8]) >> (64 - CELL_BITS)

    return sorted((cell(s, r), s) for s in range(shards) for r in range(virtual_nodes))


def walk(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts`` rows per cell: (cell, first rank, last rank, shard, first slot), ranks from 1.

    Cells are served clockwise. Rows that find a shard full continue to the
    next virtual node; at most one run per cell and one more per shard result.
    """
    total, nodes = sum(counts.values()), ring(shards, virtual_nodes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, runs, start = [0] * shards, [], 0
    for cell in sorted(counts):
        while start < len(nodes) and nodes[start][0] < cell:
            start += 1
        placed, node = 0, start
        while placed < counts[cell]:
            shard = nodes[node % len(nodes)][1]
            if n := min(room[shard] - filled[shard], counts[cell] - placed):
                runs.append((cell, placed + 1, placed + n, shard, filled[shard]))
                filled[shard] += n
                placed += n
            node += 1
    return runs


def sharded_documents(docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    ``size`` is what the row takes in a shard: its text in UTF-8 and an 8-byte
    id. A null text counts as empty. ``law`` names what is even between shards:
    the number of rows. Slots count from 0 without gaps. Repeated rows each get
    a slot of their own, and an empty table gives no rows. ``grown_shard`` is
    null: with even counts, where a row goes in a larger ring depends on the others.
    """
    text = F.coalesce("text", F.lit(""))
    keys = store(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("place"),
        ),
        "shard-keys",
    )
    order = ["place", F.xxhash64("doc_id"), "doc_id"]
    sorted_keys = store(
        keys.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("cell", F.shiftright("place", 64 - CELL_BITS) + (1 << (CELL_BITS - 1)))
        .withColumn("part", F.shiftright("row", 33)),
        "shard-order",
    )
    # A part holds a range of cells, so this has about as many rows as parts and cells together.
    pieces = sorted_keys.groupBy("cell", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = {r.cell: r.n for r in pieces.groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        walk(counts, shards, virtual_nodes), "cell bigint, low bigint, high bigint, shard int, base bigint"
    )
    return (
        sorted_keys.join(ranks, ["cell", "part"])
        .withColumn("rank", F.col("row") - F.col("first") + F.col("before") + 1)
        .join(F.broadcast(runs), "cell")  # a row for each cell and shard at most
        .where("rank between low and high")
        .select(
            "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
            (F.col("base") + F.col("rank") - F.col("low")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def run_sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards."""
    return sharded_documents(read_table(spark, tables_dir, "documents"))
