"""Grouped efficiency aggregates.

A *measure* is a filter on play rows plus an optional weight (how many joined
rows a play stands for, see :mod:`gridiron.operators.joins`). For each measure
one aggregation yields, per group:

* ``<m>_rows``: weighted rows passing the filter;
* ``<m>_n_epa``: of those, rows with non-missing EPA;
* ``<m>_epa_sum``: weighted EPA sum over them;
* ``<m>_successes`` / ``<m>_failures``: rows with ``epa > 0`` / ``epa <= 0``.

Many measures over the same rows are computed in a single ``groupBy`` with
conditional sums, so a report reads its input once, however many filters it
has. All of these are algebraic aggregates, so Spark combines them map-side
before the shuffle and a team that holds a large share of all plays costs no
more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions import rate, side_column, zero_as_null


@dataclass(frozen=True)
class Measure:
    name: str
    where: Column
    weight: Column | None = None


def measure_columns(measure: Measure, epa: str = "epa") -> list[Column]:
    w = measure.weight if measure.weight is not None else F.lit(1)
    wt = F.when(measure.where, w).otherwise(F.lit(0)).cast("long")
    e = F.col(epa)
    n = measure.name
    return [
        F.sum(wt).alias(f"{n}_rows"),
        F.sum(F.when(e.isNotNull(), wt).otherwise(F.lit(0))).alias(f"{n}_n_epa"),
        F.sum(F.when(e.isNotNull(), wt * e)).alias(f"{n}_epa_sum"),
        F.sum(F.when(e > 0, wt).otherwise(F.lit(0))).alias(f"{n}_successes"),
        F.sum(F.when(e <= 0, wt).otherwise(F.lit(0))).alias(f"{n}_failures"),
    ]


def aggregate_measures(frame: DataFrame, keys: Sequence[str], measures: Iterable[Measure]) -> DataFrame:
    cols = [c for m in measures for c in measure_columns(m)]
    return frame.groupBy(*keys).agg(*cols)


def mean_epa(name: str) -> Column:
    """Mean of non-missing EPA of a measure; null when there is none."""
    return F.try_divide(F.col(f"{name}_epa_sum"), F.col(f"{name}_n_epa").cast("double"))


def one_sided_rate(name: str) -> Column:
    """successes / (successes + failures), null when either count is zero."""
    s = zero_as_null(F.col(f"{name}_successes"))
    f = zero_as_null(F.col(f"{name}_failures"))
    return rate(s, s + f)


def share_of_successes(name: str) -> Column:
    """Share of rows with non-missing EPA that succeed; null when there are none."""
    return rate(F.col(f"{name}_successes"), F.col(f"{name}_n_epa"))


def with_side(plays: DataFrame, side: str) -> DataFrame:
    """Plays with ``side`` and ``team`` (that side's team), null teams left out."""
    col = side_column(side)
    return plays.withColumns({"side": F.lit(side), "team": F.col(col)}).where(F.col("team").isNotNull())


def with_both_sides(plays: DataFrame) -> DataFrame:
    """Each play twice, once per side of the ball, with that side's ``team``.

    A narrow operation (one ``inline`` per row), so the partial aggregate that
    follows still runs before any shuffle.
    """
    sides = F.array(
        F.struct(F.lit("offense").alias("side"), F.col("posteam").alias("team")),
        F.struct(F.lit("defense").alias("side"), F.col("defteam").alias("team")),
    )
    return plays.select("*", F.inline(sides)).where(F.col("team").isNotNull())


def first_play_of_series(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series group: its smallest ``play_id``, ties to the smallest
    ``series_success`` with nulls last.

    A ``min`` over a struct instead of a window sort: Spark combines it
    map-side, and a null key forms its own group, as required.
    """
    order = F.struct(
        F.col("play_id").alias("play_id"),
        F.coalesce(F.col("series_success"), F.lit(2**31 - 1)).alias("_order"),
        F.col("series_success").alias("series_success"),
    )
    return frame.groupBy(*keys).agg(F.min(order).alias("_first")).select(
        *keys, F.col("_first.play_id").alias("play_id"), F.col("_first.series_success").alias("series_success")
    )


def series_conversion(first_plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: number of series and mean of their non-null outcomes."""
    return first_plays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg(F.col("series_success").cast("double")).alias("conversion_rate"),
    )
