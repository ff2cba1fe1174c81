"""Passer analytics: volume and efficiency per season, team stints,
play-action split, rolling form and time to throw.

A passer is identified by ``passer_player_id``; names vary by spelling, so the
name shown is the one seen most often.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions import rate, success
from gridiron.operators.storage import replace_table
from gridiron.session import shared_dir
from gridiron.sources.tables import load_charting, load_participation, load_plays

# Weeks in the rolling window of passer form, the current one included.
ROLLING_WEEKS = 4


def _dropbacks(plays: DataFrame) -> DataFrame:
    return plays.where((F.col("pass") == 1) & F.col("passer_player_id").isNotNull())


def passer_names(plays: DataFrame) -> DataFrame:
    """One display name per passer id: the spelling on most of its plays, ties to the smallest.

    Outer white space doesn't count; an id without any name has a null one.
    """
    name = F.expr("nullif(trim(BOTH ' \\t\\n\\r' FROM passer_player_name), '')").alias("name")
    spellings = plays.where("passer_player_id is not null").groupBy("passer_player_id", name).agg((-F.count("*")).alias("n"))
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct("n", "name")))["name"]
    return spellings.groupBy("passer_player_id").agg(commonest.alias("display_name"))


def run_passer_names(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the display names where other reports can read them (by ``read_stored``), and return them."""
    if out_dir is None:
        out_dir = posixpath.join(shared_dir(spark), "passer-names", hashlib.sha1(tables_dir.encode()).hexdigest()[:12])
    return replace_table(passer_names(load_plays(spark, tables_dir)), out_dir, "passer-names", [])


PASSER_NAMES_SQL = """
WITH n AS (
  SELECT passer_player_id, nullif(trim(passer_player_name, ' ' || chr(9) || chr(10) || chr(13)), '') AS name, count(*) AS n
  FROM plays WHERE passer_player_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY passer_player_id ORDER BY name IS NULL, n DESC, name) AS rn FROM n)
SELECT passer_player_id, name AS display_name FROM r WHERE rn = 1
"""


def passer_efficiency_by_season(plays: DataFrame) -> DataFrame:
    """Per (season, passer id): most common name, dropbacks, EPA, success rate, teams."""
    rows = _dropbacks(plays)
    stats = rows.groupBy("season", "passer_player_id").agg(
        F.count(F.lit(1)).alias("n_dropbacks"),
        F.avg("epa").alias("epa_mean"),
        rate(F.count_if(success()), F.count("epa")).alias("success_rate"),
        F.countDistinct("posteam").alias("n_teams"),
    )
    names = (
        rows.where(F.col("passer_player_name").isNotNull())
        .groupBy("season", "passer_player_id", "passer_player_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("season", "passer_player_id")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("passer_player_name").alias("name")))["name"].alias("passer_name"))
    )
    return stats.join(names, ["season", "passer_player_id"], "left").select(
        "season", "passer_player_id", "passer_name", "n_dropbacks", "epa_mean", "success_rate", "n_teams"
    )


def passer_team_stints(plays: DataFrame) -> DataFrame:
    """Passers who threw for two or more teams in a season, one row per stint."""
    stints = (
        _dropbacks(plays).where(F.col("posteam").isNotNull())
        .groupBy("season", "passer_player_id", F.col("posteam").alias("team"))
        .agg(F.count(F.lit(1)).alias("n_dropbacks"), F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    )
    n_teams = F.count(F.lit(1)).over(Window.partitionBy("season", "passer_player_id"))
    return stints.withColumn("_n", n_teams).where(F.col("_n") >= 2).drop("_n")


def passer_play_action_split(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Each passer's EPA on play-action dropbacks against other charted dropbacks.

    Charting is reduced to per-play counts of play-action and other rows, so
    a play charted twice counts twice without a row-by-row join.
    """
    summary = charting.groupBy("nflverse_game_id", "nflverse_play_id").agg(
        F.count_if(F.col("is_play_action")).alias("_pa"), F.count_if(~F.col("is_play_action")).alias("_other")
    )
    rows = _dropbacks(plays).select("game_id", "play_id", "passer_player_id", "epa")
    cond = rows["game_id"].eqNullSafe(summary["nflverse_game_id"]) & rows["play_id"].eqNullSafe(summary["nflverse_play_id"])
    j = rows.join(summary, cond, "inner").where((F.col("_pa") + F.col("_other")) > 0)
    e = F.col("epa")

    def weighted_mean(w):
        return F.try_divide(F.sum(F.when(e.isNotNull(), w * e)), F.sum(F.when(e.isNotNull(), w)).cast("double"))

    out = j.groupBy("passer_player_id").agg(
        F.sum("_pa").alias("pa_dropbacks"),
        weighted_mean(F.col("_pa")).alias("pa_epa"),
        F.sum("_other").alias("other_dropbacks"),
        weighted_mean(F.col("_other")).alias("other_epa"),
    )
    return out.select(
        "passer_player_id", "pa_dropbacks", "pa_epa", "other_dropbacks", "other_epa",
        (F.col("pa_epa") - F.col("other_epa")).alias("epa_gap"),
    )


def rolling_passer_epa(plays: DataFrame, weeks: int = ROLLING_WEEKS) -> DataFrame:
    """Each passer's EPA per dropback over the last ``weeks`` weeks, for every
    week they played. Rows are first reduced to one per (season, passer,
    week); the window then runs over those few rows per passer."""
    weekly = (
        _dropbacks(plays).where(F.col("epa").isNotNull())
        .groupBy("season", "passer_player_id", "week")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("s"))
    )
    window = Window.partitionBy("season", "passer_player_id").orderBy("week").rangeBetween(-(weeks - 1), 0)
    n = F.sum("n").over(window)
    return weekly.select("season", "passer_player_id", "week", n.alias("n_window"), (F.sum("s").over(window) / n).alias("epa_window"))


def time_to_throw_by_passer(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """Average time to throw, pressure rate and EPA per passer and season."""
    rows = _dropbacks(plays).select("season", "old_game_id", "play_id", "passer_player_id", "epa")
    part = participation.select(
        F.col("old_game_id").alias("_g"), F.col("play_id").alias("_p"), "time_to_throw", "was_pressure"
    ).where(F.col("time_to_throw").isNotNull())
    cond = rows["old_game_id"].eqNullSafe(part["_g"]) & rows["play_id"].eqNullSafe(part["_p"])
    j = rows.join(part, cond, "inner")
    return j.groupBy("season", "passer_player_id").agg(
        F.count(F.lit(1)).alias("n_dropbacks"),
        F.avg("time_to_throw").alias("mean_time_to_throw"),
        rate(F.count_if(F.col("was_pressure")), F.count("was_pressure")).alias("pressure_rate"),
        F.avg("epa").alias("epa_mean"),
    )


def run_passer_efficiency_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passer_efficiency_by_season(load_plays(spark, tables_dir))


def run_passer_team_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passer_team_stints(load_plays(spark, tables_dir))


def run_passer_play_action_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passer_play_action_split(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_rolling_passer_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_passer_epa(load_plays(spark, tables_dir))


def run_time_to_throw_by_passer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_throw_by_passer(load_plays(spark, tables_dir), load_participation(spark, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL

PASSER_EFFICIENCY_BY_SEASON_SQL = """
WITH p AS (
  SELECT season, passer_player_id, passer_player_name, posteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE pass = 1 AND passer_player_id IS NOT NULL),
n AS (
  SELECT season, passer_player_id, passer_player_name,
         row_number() OVER (PARTITION BY season, passer_player_id
                            ORDER BY count(*) DESC, passer_player_name) AS rn
  FROM p WHERE passer_player_name IS NOT NULL GROUP BY season, passer_player_id, passer_player_name),
s AS (
  SELECT season, passer_player_id, count(*) AS n_dropbacks, avg(e) AS epa_mean,
         CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate,
         count(DISTINCT posteam) AS n_teams
  FROM p GROUP BY season, passer_player_id)
SELECT s.season, s.passer_player_id, n.passer_player_name AS passer_name, s.n_dropbacks, s.epa_mean,
       s.success_rate, s.n_teams
FROM s LEFT JOIN n ON n.season = s.season AND n.passer_player_id = s.passer_player_id AND n.rn = 1
"""

PASSER_TEAM_STINTS_SQL = """
WITH s AS (
  SELECT season, passer_player_id, posteam AS team, count(*) AS n_dropbacks,
         min(week) AS first_week, max(week) AS last_week
  FROM plays WHERE pass = 1 AND passer_player_id IS NOT NULL AND posteam IS NOT NULL
  GROUP BY season, passer_player_id, posteam)
SELECT * FROM s
WHERE (season, passer_player_id) IN (
  SELECT season, passer_player_id FROM s GROUP BY season, passer_player_id HAVING count(*) >= 2)
"""

PASSER_PLAY_ACTION_SPLIT_SQL = """
WITH j AS (
  SELECT p.passer_player_id, CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS e, c.is_play_action AS pa
  FROM plays p JOIN charting c ON p.game_id = c.nflverse_game_id AND p.play_id = c.nflverse_play_id
  WHERE p.pass = 1 AND p.passer_player_id IS NOT NULL AND c.is_play_action IS NOT NULL)
SELECT passer_player_id,
       count(*) FILTER (WHERE pa) AS pa_dropbacks, avg(e) FILTER (WHERE pa) AS pa_epa,
       count(*) FILTER (WHERE NOT pa) AS other_dropbacks, avg(e) FILTER (WHERE NOT pa) AS other_epa,
       avg(e) FILTER (WHERE pa) - avg(e) FILTER (WHERE NOT pa) AS epa_gap
FROM j GROUP BY passer_player_id
"""

ROLLING_PASSER_EPA_SQL = """
WITH p AS (
  SELECT season, passer_player_id, week, epa FROM plays
  WHERE pass = 1 AND passer_player_id IS NOT NULL AND epa IS NOT NULL AND NOT isnan(epa)),
w AS (SELECT DISTINCT season, passer_player_id, week FROM p)
SELECT w.season, w.passer_player_id, w.week, count(*) AS n_window, avg(p.epa) AS epa_window
FROM w JOIN p ON p.season = w.season AND p.passer_player_id = w.passer_player_id
             AND p.week BETWEEN w.week - 3 AND w.week
GROUP BY w.season, w.passer_player_id, w.week
"""

TIME_TO_THROW_BY_PASSER_SQL = """
SELECT p.season, p.passer_player_id, count(*) AS n_dropbacks, avg(q.time_to_throw) AS mean_time_to_throw,
       CAST(count(*) FILTER (WHERE q.was_pressure) AS DOUBLE) / nullif(count(q.was_pressure), 0) AS pressure_rate,
       avg(CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END) AS epa_mean
FROM plays p JOIN participation q ON q.old_game_id = p.old_game_id AND q.play_id = p.play_id
WHERE p.pass = 1 AND p.passer_player_id IS NOT NULL AND q.time_to_throw IS NOT NULL
GROUP BY p.season, p.passer_player_id
"""
