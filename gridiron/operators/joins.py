"""Joins between plays and the per-play feeds.

Row-by-row joins compare keys null-safe (``<=>``), so null keys match each
other; Spark still plans these as hash or sort-merge equi-joins.

The charting feed can hold several rows for one play (re-pulls, repeats).
Reports that need charted flags do not join row by row: they first reduce
charting to one row per play key with counts (how many rows, how many with
each flag true), then left-join that summary. The summary is unique on its key,
so the join never multiplies plays, and a report weights each play by those
counts, which gives exactly the row-by-row join's sums and means.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, pairs: Iterable[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond


def plays_with_participation(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """Every play with the participation rows of its ``(old_game_id, play_id)``.

    Left join: a play without participation appears once with null
    participation columns; a repeated key on either side multiplies.
    """
    part = participation.drop("nflverse_game_id").withColumnsRenamed(
        {"old_game_id": "_p_old_game_id", "play_id": "_p_play_id"}
    )
    cond = _null_safe(plays, part, [("old_game_id", "_p_old_game_id"), ("play_id", "_p_play_id")])
    return plays.join(part, cond, "left").drop("_p_old_game_id", "_p_play_id")


def plays_with_charting(plays: DataFrame, charting: DataFrame, keys: str = "game_play") -> DataFrame:
    """Full outer join of plays and charting.

    ``keys='game_play'`` matches ``game_id = nflverse_game_id`` and
    ``play_id = nflverse_play_id``; ``keys='game_play_week'`` also requires equal
    weeks. Keys come from whichever side is present; the plays week is
    ``play_week`` and the charting week ``charting_week``.
    """
    ch = charting.withColumnsRenamed(
        {"nflverse_game_id": "_c_game_id", "nflverse_play_id": "_c_play_id", "week": "charting_week"}
    )
    if "season" in ch.columns:
        ch = ch.withColumnRenamed("season", "charting_season")
    pl = plays.withColumnRenamed("week", "play_week")
    pairs = [("game_id", "_c_game_id"), ("play_id", "_c_play_id")]
    if keys == "game_play_week":
        pairs.append(("play_week", "charting_week"))
    elif keys != "game_play":
        raise ValueError(f"unknown key set {keys!r}")
    joined = pl.join(ch, _null_safe(pl, ch, pairs), "full")
    return joined.select(
        F.coalesce(pl["game_id"], ch["_c_game_id"]).alias("game_id"),
        F.coalesce(pl["play_id"], ch["_c_play_id"]).alias("play_id"),
        *[pl[c] for c in pl.columns if c not in ("game_id", "play_id")],
        *[ch[c] for c in ch.columns if c not in ("_c_game_id", "_c_play_id")],
    )


def charting_summary(charting: DataFrame, flags: Iterable[str], week_flags: Iterable[str] | None = None) -> DataFrame:
    """One row per charting play key: row count and, per flag, rows with it true.

    With ``week_flags`` it also carries ``chart_weeks``: per week of those rows,
    the row count and the counts of these flags, which a week-keyed join needs.
    The list is bounded by the number of weeks in a season, whatever the number
    of re-pulls; it costs a second grouping.
    """
    key, flags = ["nflverse_game_id", "nflverse_play_id"], list(flags)
    if week_flags is None:
        return charting.groupBy(*key).agg(
            F.count(F.lit(1)).alias("chart_rows"), *[F.count_if(F.col(f)).alias(f"chart_{f}") for f in flags]
        )
    week_flags = list(week_flags)
    by_week = charting.groupBy(*key, "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f)).alias(f"n_{f}") for f in dict.fromkeys([*flags, *week_flags])],
    )
    week = F.struct("week", F.col("n_rows").alias("rows"), *[F.col(f"n_{f}").alias(f) for f in week_flags])
    return by_week.groupBy(*key).agg(
        F.sum("n_rows").alias("chart_rows"),
        *[F.sum(f"n_{f}").alias(f"chart_{f}") for f in flags],
        F.collect_list(week).alias("chart_weeks"),
    )


def plays_with_charting_summary(plays: DataFrame, summary: DataFrame) -> DataFrame:
    """Plays left-joined to a charting summary; a play's key matches at most one row.

    Null keys match each other, as in the row-by-row join.
    """
    cond = _null_safe(plays, summary, [("game_id", "nflverse_game_id"), ("play_id", "nflverse_play_id")])
    return plays.join(summary, cond, "left").drop("nflverse_game_id", "nflverse_play_id")


def week_match(flag: str | None = None) -> Column:
    """From ``chart_weeks``, the rows (or rows with ``flag`` true) of the play's own week."""
    field = "rows" if flag is None else flag
    same = F.filter(F.col("chart_weeks"), lambda w: w["week"].eqNullSafe(F.col("week")))
    return F.aggregate(same, F.lit(0).cast("long"), lambda acc, w: acc + w[field])
