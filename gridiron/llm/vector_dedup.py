"""Near-duplicate embeddings by inverted lists and product quantisation.

A coarse quantiser deals the vectors out to lists. Each is stored there as the
codes of its residual, one byte for each subspace. As a query, a vector visits
its nearest lists; table look-ups give approximate distances to all codes
there, and what comes near enough is settled by the exact cosine. Tables and
centroids are fitted on a bounded sample; every vector is indexed and asked.

Lists are cut into tiles and queries into blocks, so a list that holds a third
of all vectors is many small pieces of work. A piece returns only how many
links each query has and a spanning forest of them, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.components import connected_components, forest
from gridiron.llm.storage import hashed_sample, store
from gridiron.sources.tables import read_table

MIN_COSINE = 0.98
#: Vectors on which centroids and tables are fitted, at most.
SAMPLE = 8_000
#: Inverted lists, and how many of the nearest each query visits.
LISTS, PROBES = 64, 6
#: Parts of a vector that are coded apart, and codes for each (one byte).
SUBSPACES, CODES = 16, 256
#: Vectors in a tile of a list and in a block of queries.
TILE = 2048


def _nearest(rows: np.ndarray, centres: np.ndarray, n: int = 1) -> np.ndarray:
    """The ``n`` nearest centres of each row, nearest first."""
    distance = (centres**2).sum(1) - 2 * rows @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n] if n > 1 else distance.argmin(1)[:, None]


def _centres(rows: np.ndarray, n: int, passes: int = 8) -> np.ndarray:
    """k-means centres from rows in a fixed order."""
    rng = np.random.default_rng(0)
    centres = rows[rng.choice(len(rows), n, replace=len(rows) < n)].copy()
    for _ in range(passes):
        home = _nearest(rows, centres)[:, 0]
        counts = np.bincount(home, minlength=n)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def train(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coarse centroids and, for each subspace, code centres of the residuals of unit ``vectors``.

    Of near copies only the first counts. Otherwise a large group of them would
    draw many centroids and lie scattered over more lists than a query visits.
    """
    close = [np.tril(vectors[i : i + 500] @ vectors.T >= 0.9, i - 1).any(axis=1) for i in range(0, len(vectors), 500)]
    vectors = vectors[~np.concatenate(close)]
    coarse = _centres(vectors, LISTS)
    residual = vectors - coarse[_nearest(vectors, coarse)[:, 0]]
    return coarse, np.stack([_centres(part, CODES) for part in np.array_split(residual, SUBSPACES, axis=1)])


def _units(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(unit_q, ids_q, unit_t, ids_t, codes, centre, books) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of queries and tile members that are linked: codes choose, cosines decide.

    A code may lie as far from a linked query as two linked vectors from each
    other and its own vector from the code together, so the choice loses no link.
    """
    parts = np.array_split(unit_q - centre, SUBSPACES, axis=1)
    tables = [((p[:, None] - book) ** 2).sum(2) for p, book in zip(parts, books)]
    distance = np.zeros((len(unit_q), len(unit_t)), np.float32)
    for table, code in zip(tables, codes.T):
        distance += table.astype(np.float32)[:, code]
    coded = centre + np.hstack([book[code] for book, code in zip(books, codes.T)])
    most = np.sqrt(2 - 2 * MIN_COSINE) + np.linalg.norm(unit_t - coded, axis=1)
    x, y = np.nonzero(distance <= (most**2 + 1e-5).astype(np.float32))
    near = np.concatenate([np.einsum("ij,ij->i", unit_q[x[i : i + 100_000]], unit_t[y[i : i + 100_000]]) for i in range(0, len(x) + 1, 100_000)])
    keep = (near >= MIN_COSINE) & (ids_q[x] != ids_t[y])
    return x[keep], y[keep]


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links and groups of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) with equal labels.

    Two vectors are linked when their cosine, in double precision, is at least
    MIN_COSINE. One row per vector: ``vec_id``, ``n_links``, ``component_id``
    (smallest id that links reach) and ``kept`` (whether that is its own). Null
    or zero vectors, those with null or non-finite components and those without
    a label have no links. Ids tell vectors apart: rows that share one don't link
    with each other, and each shows the links of all of them. Vectors have one
    dimension. An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sample = hashed_sample(usable, "vec_id", SAMPLE).select("embedding").toPandas()
    found = "vec_id bigint, n_links bigint, other bigint"
    if sample.empty:
        links = vectors.sparkSession.createDataFrame([], found)
    else:
        links = store(_search(usable, *train(_units(pa.array(sample["embedding"]))), found), "vector-links")
    counts = links.where("n_links > 0").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.where("other is not null").select("vec_id", "other"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
    )


def _search(usable: DataFrame, coarse: np.ndarray, books: np.ndarray, found: str) -> DataFrame:
    """Visit the lists: rows with a vector's number of links in a tile, and rows with links of a spanning forest.

    A query counts the links that it finds. It also counts them for the other
    vector if that one doesn't visit the query's own list, and so can't find them.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            unit = _units(batch["embedding"])
            lists = _nearest(unit, coarse, min(PROBES, len(coarse)))
            residual = np.array_split(unit - coarse[lists[:, 0]], SUBSPACES, axis=1)
            codes = np.hstack([_nearest(part, book) for part, book in zip(residual, books)]).astype(np.uint8)
            data = [batch["vec_id"], batch["label"], pa.array([u.tobytes() for u in unit]), pa.array([c.tobytes() for c in codes]), pa.array(lists.tolist(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(data, ["vec_id", "label", "unit", "codes", "lists"])

    label = usable.schema["label"].dataType.simpleString()
    placed = store(usable.mapInArrow(place, f"vec_id bigint, label {label}, unit binary, codes binary, lists array<int>"), "vector-codes")
    visits = placed.select("label", "vec_id", "unit", F.col("lists")[0].alias("home"), F.explode("lists").alias("list"))
    members = placed.withColumn("list", F.col("lists")[0])

    def pieces(rows: DataFrame, *columns: str) -> DataFrame:
        sizes = rows.groupBy("label", "list").agg(F.ceil(F.count("*") / TILE).alias("n"))
        piece = F.pmod(F.xxhash64("vec_id"), "n")
        return rows.join(sizes, ["label", "list"]).groupBy("label", "list", piece.alias("piece")).agg(*[F.collect_list(c).alias(c) for c in columns])

    tiles = pieces(members, "vec_id", "unit", "codes", "lists").drop("piece")
    blocks = pieces(visits, "vec_id", "unit", "home").select("label", "list", F.col("vec_id").alias("query_id"), F.col("unit").alias("query"), "home")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = lambda cell, kind: np.frombuffer(b"".join(cell.as_py()), kind).reshape(len(cell), -1)
        for batch in batches:
            for number, *cells in zip(*(batch[c] for c in ("list", "query_id", "query", "home", "vec_id", "unit", "codes", "lists"))):
                ids_q, home, ids_t, visited = (np.array(cells[i].as_py(), np.int64) for i in (0, 2, 3, 6))
                unit_q, unit_t, codes = matrix(cells[1], np.float64), matrix(cells[4], np.float64), matrix(cells[5], np.uint8)
                for i in range(0, len(ids_q), 256):
                    own = ids_q[i : i + 256]
                    x, y = _links(unit_q[i : i + 256], own, unit_t, ids_t, codes, coarse[number.as_py()], books)
                    unseen = y[~(visited[y] == home[i : i + 256][x][:, None]).any(axis=1)]
                    several = np.concatenate([np.bincount(x, minlength=len(own)), np.bincount(unseen, minlength=len(ids_t))])
                    tree = list(forest(zip(own[x].tolist(), ids_t[y].tolist())))
                    ids = np.concatenate([np.concatenate([own, ids_t])[several > 0], np.array([a for a, _ in tree], np.int64)])
                    numbers = np.concatenate([several[several > 0], np.zeros(len(tree), np.int64)])
                    others = [None] * int((several > 0).sum()) + [b for _, b in tree]
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(numbers), pa.array(others, pa.int64())], ["vec_id", "n_links", "other"])

    return blocks.join(tiles, ["label", "list"]).repartition(F.xxhash64("query_id", "vec_id")).mapInArrow(compare, found)


def run_near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, over all of them."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
