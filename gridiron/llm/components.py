"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (two bigint columns), where
    ``component`` is the smallest node that can be reached.

    Each pass hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it sees, until only stars are left. Passes grow with the
    logarithm of the longest chain. Links with a null end are left out.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = store(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.hash("high", "low"))).first()) != before:
        before = now
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        lower = hung.groupBy("high").agg(F.min("low").alias("least"))
        stars = hung.join(lower, "high").select(
            F.explode(F.array(F.struct("high", "least"), F.struct(F.col("low").alias("high"), "least"))).alias("x")
        )
        edges = store(stars.select("x.high", F.col("x.least").alias("low")).where("high > low").distinct(), "links")
    stars = edges.toDF("node", "component")
    return stars.union(stars.select("component", "component").distinct())


def forest(pairs: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """A spanning forest of ``pairs``: the pairs that join two parts not yet joined."""
    parent: dict[int, int] = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for a, b in pairs:
        if (ra := root(a)) != (rb := root(b)):
            parent[max(ra, rb)] = min(ra, rb)
            yield a, b
