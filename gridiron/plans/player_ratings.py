"""Each player's own effect on expected points added (EPA), told apart from that of the others on the field.

All players of both units are fitted at once by ridge regression: a play's EPA
is a mean plus the ratings of everyone on the field. The equations only need to
know how many plays each two players share, which Spark counts in one pass over
the plays. Those of thousands of players are solved by conjugate gradients. Each
step is one pass of a Spark job over the pairs, whose number is bounded by the
players however many plays there are; tasks add up what they read, Spark adds up
the tasks, and only one number per player comes back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions import is_scrimmage, player_ids
from gridiron.operators.storage import materialize
from gridiron.sources.tables import load_participation, load_plays

# Weight of the squared ratings against the squared errors.
RIDGE = 1000.0
# The solver stops when the ratings can't be off by more than about this.
PRECISION = 1e-8
UNITS = ("offense", "defense")
# Pairs of players counted at once, and different ones that a task holds before it hands them on.
COUNTED, HELD = 1 << 23, 1 << 22
RATINGS = "player_id string, unit string, n_plays bigint, rating double"


def plays_with_players(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """One row per scrimmage play with known players on both units: its mean EPA and their distinct ids."""
    key = ["old_game_id", "play_id"]
    epa = plays.where(is_scrimmage() & F.col("epa").isNotNull()).groupBy(*key).agg(F.avg("epa").alias("epa"))
    lists = participation.groupBy(*key).agg(
        *[F.array_distinct(F.flatten(F.collect_set(player_ids(f"{unit}_players")))).alias(unit) for unit in UNITS]
    )
    return epa.join(lists, key).where((F.size("offense") > 0) & (F.size("defense") > 0)).select("epa", *UNITS)


def player_adjusted_epa(plays: DataFrame, participation: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """One row per player and unit: plays and rating. For defenders a lower rating is better.

    The driver holds a few numbers for each player of the league, never plays.
    """
    spark = plays.sparkSession
    rated = materialize(plays_with_players(plays, participation), "rated-plays")
    listed = F.array(*[F.struct(F.lit(unit).alias("unit"), F.col(unit).alias("ids")) for unit in UNITS])
    each = rated.select(F.inline(listed)).select("unit", F.explode("ids").alias("player_id"))
    players = each.groupBy("player_id", "unit").agg(F.count("*").alias("n_plays")).toPandas()
    if players.empty:
        return spark.createDataFrame([], RATINGS)
    players = players.sort_values(["unit", "player_id"], ignore_index=True)
    numbered = materialize(_numbered(rated, players), "numbered-plays")
    players["rating"] = _solve(numbered, players["n_plays"].to_numpy(float), ridge)
    return spark.createDataFrame(players, RATINGS)


def _numbered(rated: DataFrame, players: pd.DataFrame) -> DataFrame:
    """Plays with one list of player numbers, the rows of ``players``."""
    first = {unit: int((players["unit"] < unit).sum()) for unit in UNITS}
    ids = {unit: pa.array(players.loc[players["unit"] == unit, "player_id"], pa.string()) for unit in UNITS}

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch["epa"]]
            for unit in UNITS:
                found = pc.add(pc.index_in(batch[unit].flatten(), ids[unit]), pa.scalar(first[unit], pa.int32()))
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch[unit]).to_numpy(zero_copy_only=False))])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found))
            yield pa.RecordBatch.from_arrays(columns, ["epa", *UNITS])

    numbers = rated.mapInArrow(number, "epa double, offense array<int>, defense array<int>")
    return numbers.select("epa", F.concat(*UNITS).alias("players"))


def _shared_plays(numbered: DataFrame, n: int) -> DataFrame:
    """For each player ``a`` the players ``b`` from their own number on, and how many ``plays`` each two share.

    Number ``n`` is the mean's, which every play has.
    """

    small = np.int32 if (n + 1) ** 2 < 2**31 else np.int64

    def counted(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs.sort()
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        return pairs[first], np.diff(first, append=len(pairs))

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, plays = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(pairs, kind="stable")
        pairs, plays = pairs[order], plays[order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        return pairs[first], np.add.reduceat(plays, first)

    def listed(pairs: np.ndarray, plays: np.ndarray) -> pa.RecordBatch:
        a, b = np.divmod(pairs, n + 1)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(plays)], ["a", "b", "plays"])

    def tables(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            sizes = pc.list_value_length(batch["players"]).to_numpy()
            who, starts = batch["players"].flatten().to_numpy(), np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():  # plays with as many players form a table
                left, right = np.triu_indices(size + 1)
                of = starts[sizes == size]
                step = max(1, COUNTED // len(left))
                for i in range(0, len(of), step):
                    on = who[of[i : i + step, None] + np.arange(size)]
                    on = np.sort(np.hstack([on, np.full((len(on), 1), n)]), axis=1).astype(small).T.copy()
                    yield (on[left] * small(n + 1) + on[right]).ravel()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, held = [], []
        for pairs in tables(batches):
            new.append(pairs)
            if sum(map(len, new)) >= COUNTED:
                held.append(counted(np.concatenate(new)))
                new = []
                if sum(len(x[0]) for x in held) >= HELD:
                    held = [merged(held)]
                    if len(held[0][0]) >= HELD // 2:
                        yield listed(*held.pop())
        if new:
            held.append(counted(np.concatenate(new)))
        if held:
            yield listed(*merged(held))

    pairs = numbered.mapInArrow(count, "a int, b int, plays bigint").repartition("a").groupBy("a", "b").agg(F.sum("plays").alias("plays"))
    lists = pairs.groupBy("a").agg(F.collect_list(F.struct("b", "plays")).alias("with"))
    return lists.select("a", F.col("with.b").alias("b"), F.col("with.plays").alias("plays"))


def _added(parts: DataFrame, n: int) -> np.ndarray:
    """The sum of ``total`` for each ``place`` up to ``n``."""
    added = parts.groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(n + 1)
    sums[added["place"].to_numpy(int)] = added["total"].to_numpy(float)
    return sums


def _listed(total: np.ndarray) -> pa.RecordBatch:
    place = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total[place])], ["place", "total"])


def _real_sums(numbered: DataFrame, n: int) -> np.ndarray:
    """Per player, the sum of the EPA of their plays; the last place is the mean's, which every play has."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 1)
        for batch in batches:
            epa, sizes = batch["epa"].to_numpy(), pc.list_value_length(batch["players"]).to_numpy()
            total[:n] += np.bincount(batch["players"].flatten().to_numpy(), np.repeat(epa, sizes), n)
            total[n] += epa.sum()
        yield _listed(total)

    return _added(numbered.mapInArrow(add, "place int, total double"), n)


def _expected_sums(shared: DataFrame, ratings: np.ndarray) -> np.ndarray:
    """Per player, the sum over their plays of the EPA that ``ratings`` expect."""
    n = len(ratings) - 1

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n + 1)
        for batch in batches:
            a = np.repeat(batch["a"].to_numpy(), pc.list_value_length(batch["b"]).to_numpy())
            b, plays = (batch[c].flatten().to_numpy() for c in ("b", "plays"))
            total += np.bincount(a, plays * ratings[b], n + 1)
            total += np.bincount(b, plays * ratings[a] * (a != b), n + 1)
        yield _listed(total)

    return _added(shared.mapInArrow(add, "place int, total double"), n)


def _solve(numbered: DataFrame, n_plays: np.ndarray, ridge: float) -> np.ndarray:
    """Ratings that minimise squared errors plus ``ridge`` times squared ratings; the mean is free."""
    n = len(n_plays)
    penalty = np.append(np.full(n, ridge), 0.0)
    scale = np.append(n_plays + ridge, numbered.count())
    solution, left = np.zeros(n + 1), _real_sums(numbered, n)
    shared = materialize(_shared_plays(numbered, n), "shared-plays")
    enough = max(PRECISION * ridge / 10, 1e-14 * np.linalg.norm(left))
    step, before = np.zeros(n + 1), 1.0
    for _ in range(10 * (n + 1)):
        if np.linalg.norm(left) <= enough:
            return solution[:n]
        now = left @ (left / scale)
        step = left / scale + now / before * step
        image = _expected_sums(shared, step) + penalty * step
        length = now / (step @ image)
        solution, left, before = solution + length * step, left - length * image, now
    raise RuntimeError("player ratings did not converge")


def run_player_adjusted_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_adjusted_epa(load_plays(spark, tables_dir), load_participation(spark, tables_dir))
