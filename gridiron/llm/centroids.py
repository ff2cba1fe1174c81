"""k-means clusters with exact integer arithmetic, by the threshold algorithm.

For each dimension the centroids lie sorted by their value there. A vector walks
outward from its own value in all dimensions at once, one centroid further each
time, and measures every centroid that it meets for the first time. No centroid
that it hasn't met can be nearer than the gaps walked so far add up to, so the
walk ends when their sum exceeds the best distance found.

Vectors stay where they are. Each task returns one sum for each cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

CLUSTERS, DIMENSIONS, PASSES, SEED = 8, 64, 10, 3
#: Components are compared as whole numbers of this fraction.
SCALE = 1024
#: Components beyond this size would make squared distances too large for 64 bits.
MAX_COMPONENT = 1 << 17
_STRIP = 4096  # vectors that walk together


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the integer ``centres`` to each of ``points``, and its squared distance; of equally near ones the first."""
    order = np.argsort(centres, axis=0, kind="stable")
    values = np.take_along_axis(centres, order, axis=0)
    k, dimensions = centres.shape
    column = np.arange(dimensions)
    home, best = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    above = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in column], axis=1)
    below, met = above - 1, np.zeros((len(points), k), bool)
    open_ = np.arange(len(points))
    while len(open_):
        own, up, down = points[open_], above[open_], below[open_]
        far = np.int64(1) << 40  # past the last centroid on this side
        gap_up = np.where(up < k, values[np.minimum(up, k - 1), column] - own, far)
        gap_down = np.where(down >= 0, own - values[np.maximum(down, 0), column], far)
        turn_down = gap_down <= gap_up
        found = order[np.where(turn_down, down, up), column]
        below[open_], above[open_] = down - turn_down, up + ~turn_down
        new = np.zeros((len(open_), k), bool)
        np.put_along_axis(new, found, True, axis=1)
        new &= ~met[open_]
        met[open_] |= new
        for centre in np.flatnonzero(new.any(axis=0)).tolist():
            rows = open_[new[:, centre]]
            distance = ((points[rows] - centres[centre]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | (distance == best[rows]) & (centre < home[rows])
            home[rows[better]], best[rows[better]] = centre, distance[better]
        frontier = (np.minimum(gap_up, gap_down) ** 2).sum(axis=1)
        open_ = open_[(frontier <= best[open_]) & ~met[open_].all(axis=1)]
    return home, best


def _points(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _STRIP):
            part = batch.slice(at, _STRIP)
            yield part["vec_id"], part["point"].flatten().to_numpy().reshape(-1, dimensions)


def _moved(points: DataFrame, centres: list[list[int]], dimensions: int) -> list[list[int]]:
    """``centres`` after one pass: each at the mean of its vectors, rounded down."""
    given = np.array(centres, np.int64)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(given), np.int64), np.zeros_like(given)
        for _, own in _points(batches, dimensions):
            home, _ = nearest(own, given)
            for cluster in np.unique(home).tolist():
                members = own[home == cluster]
                counts[cluster] += len(members)
                totals[cluster] += members.sum(axis=0)
        columns = [pa.array(np.arange(len(given))), pa.array(counts), pa.array(totals.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "totals"])

    parts = points.mapInArrow(sums, "cluster bigint, n bigint, totals array<bigint>").where("n > 0")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    merged = parts.select("cluster", "n", F.posexplode("totals").alias("d", "total")).groupBy("cluster", "d").agg(exact("n"), exact("total"))
    moved = [list(c) for c in centres]
    for cluster, d, n, total in merged.collect():  # one row for each component of a centroid
        moved[cluster][d] = int(total) // int(n)
    return moved


def clusters(vectors: DataFrame, k: int = CLUSTERS, dimensions: int = DIMENSIONS, passes: int = PASSES, seed: int = SEED) -> DataFrame:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.

    Vectors with another number of components, or any that is null, not finite or
    beyond MAX_COMPONENT, are left out; repeated rows count each. Centroids start
    at the vectors whose ids, after ``seed``, have the smallest digests; fewer
    vectors than ``k`` give fewer clusters. One row per vector: ``vec_id``,
    ``cluster``, ``distance`` (squared, in units of 1 / SCALE), the sums of
    distances ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``.
    An empty table gives no rows.
    """
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(SCALE * x).cast("long"))
    points = store(given.where((F.size("embedding") == dimensions) & usable).select("vec_id", whole.alias("point")), "points")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(digest.asc_nulls_last(), "point").limit(k).select("point").collect()
    centres = [list(r.point) for r in first]
    for _ in range(passes if centres else 0):
        before, centres = centres, _moved(points, centres, dimensions)
        if centres == before:  # further passes would change nothing
            break
    final = np.array(centres, np.int64).reshape(-1, dimensions)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, own in _points(batches, dimensions):
            home, distance = nearest(own, final)
            yield pa.RecordBatch.from_arrays([ids, pa.array(home.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = store(points.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "assigned")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    facts = [(c, int(sums[c]), int(sum(sums.values())), sha256(",".join(map(str, centres[c])).encode()).hexdigest()) for c in sums]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    about = F.broadcast(vectors.sparkSession.createDataFrame(facts, schema))  # a row for each cluster
    return assigned.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return clusters(read_table(spark, tables_dir, "embeddings"))
