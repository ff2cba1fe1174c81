"""How teams play the situations of a game: its drives, their fourth downs, and when they pass.

Plays are first summed up by team and situation. Those sums stay small however
many plays there are, and league-wide figures are worked out from them.
"""

from __future__ import annotations

import posixpath

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions import is_scrimmage, rate, trimmed
from gridiron.operators.storage import materialize, replace_table
from gridiron.sources.tables import load_plays

PLAY = ["season", "game_id", "play_id"]
# A choice is worth something known in a situation if it was made there so many times.
MIN_PLAYS = 5


def _ten_yards() -> Column:
    """Which ten yards of the field a play starts in, from 0 at the opponent's goal line."""
    return F.floor((F.col("yardline_100") - 1) / 10).cast("int")


# --- drives ---------------------------------------------------------------


def plays_once(plays: DataFrame) -> DataFrame:
    """One row per play, with ``conflict``: whether its rows disagree on what happened.

    Team codes are trimmed and upper-cased first. All plays of a game are dealt
    to one task, so that putting them in order needs no second shuffle.
    """
    told = F.struct(F.upper(trimmed(F.col("posteam"))).alias("posteam"), "qtr", "down", "play_type", "yardline_100", "epa")
    rows = plays.select(*PLAY, told.alias("told")).repartition("season", "game_id")
    once = rows.groupBy(*PLAY).agg(F.min("told").alias("told"), F.max("told").alias("other"))
    return once.select(*PLAY, "told.*", (F.col("told") != F.col("other")).alias("conflict"))


def game_drives(once: DataFrame) -> DataFrame:
    """The drives of each game, from plays as ``plays_once`` gives them; those in conflict are ignored.

    A drive is a run of downs by one team. A new one starts after a kickoff and
    when the ball or the half changes. Rows without a team or down, such as
    timeouts, belong to no drive.
    """
    order = Window.partitionBy("season", "game_id").orderBy("play_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    half = F.when(F.col("qtr") <= 2, 1).when(F.col("qtr") <= 4, 2).otherwise(3)
    run = F.struct("posteam", half.alias("half"), F.count_if(F.col("play_type") == "kickoff").over(earlier).alias("kickoffs"))
    downs = once.where("not conflict").withColumn("run", run).where("posteam is not null and down is not null")
    starts = downs.withColumn("starts", ~F.col("run").eqNullSafe(F.lag("run").over(order)))
    numbered = starts.withColumn("drive", F.count_if("starts").over(order).cast("int"))
    return numbered.groupBy("season", "game_id", "drive").agg(
        F.min("posteam").alias("team"),
        F.min("play_id").alias("first_play_id"),
        F.min_by("yardline_100", "play_id").alias("start_yardline_100"),
        F.count("*").alias("n_plays"),
        F.sum("epa").alias("epa_total"),
        F.max_by("play_type", "play_id").alias("last_play_type"),
    )


def run_game_drives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every game's drives; all rows of plays in conflict are stored as ``conflicting_plays`` in ``out_dir``."""
    plays = load_plays(spark, tables_dir)
    once = materialize(plays_once(plays), "plays-once")
    aside = plays.join(once.where("conflict").select(*PLAY), PLAY, "left_semi")
    replace_table(aside, posixpath.join(out_dir, "conflicting_plays") if out_dir else None, "conflicting-plays", ["season"])
    return game_drives(once)


# --- fourth downs ---------------------------------------------------------


def fourth_down_choices(plays: DataFrame) -> DataFrame:
    """Fourth downs by season, team, situation and choice (go, punt or field_goal): how many, and their total EPA."""
    choice = F.when(is_scrimmage(), "go").when(F.col("play_type").isin("punt", "field_goal"), F.col("play_type"))
    known = "down = 4 and posteam is not null and ydstogo is not null and yardline_100 between 1 and 99 and epa is not null"
    situation = [F.least("ydstogo", F.lit(10)).alias("distance"), _ten_yards().alias("zone")]
    made = plays.where(known).select("season", F.col("posteam").alias("team"), *situation, choice.alias("choice"), "epa")
    return made.where("choice is not null").groupBy("season", "team", "distance", "zone", "choice").agg(F.count("*").alias("n"), F.sum("epa").alias("epa"))


def choice_values(choices: DataFrame, min_plays: int = MIN_PLAYS) -> DataFrame:
    """What each choice has been worth in each situation, over all teams and seasons."""
    league = choices.groupBy("distance", "zone", "choice").agg(F.sum("n").alias("n_plays"), F.sum("epa").alias("epa"))
    return league.where(F.col("n_plays") >= min_plays).select("distance", "zone", "choice", "n_plays", rate(F.col("epa"), F.col("n_plays")).alias("value"))


def fourth_down_decisions(choices: DataFrame, values: DataFrame) -> DataFrame:
    """What each team gave up per decision against the best choice known for the situation.

    Decisions are judged where their own choice and another one have a known value.
    """
    best = values.groupBy("distance", "zone").agg(F.max("value").alias("best"), F.count("*").alias("n_known"))
    own = values.select("distance", "zone", "choice", "value")
    each = choices.join(own, ["distance", "zone", "choice"], "left").join(best, ["distance", "zone"], "left")
    total = lambda rows, what="n": F.coalesce(F.sum(F.when(rows, F.expr(what))), F.lit(0))
    judged = F.col("value").isNotNull() & (F.col("n_known") > 1)
    return each.groupBy("season", "team").agg(
        F.sum("n").alias("n_decisions"),
        total(F.col("choice") == "go").alias("n_go"),
        total(judged).alias("n_judged"),
        rate(total(judged, "n * (best - value)"), total(judged)).alias("epa_given_up"),
    )


def run_fourth_down_decisions(spark: SparkSession, tables_dir: str, min_plays: int = MIN_PLAYS, out_dir: str | None = None) -> DataFrame:
    """Each team's fourth downs per season; the value of each choice is stored as ``choice_values`` in ``out_dir``."""
    choices = materialize(fourth_down_choices(load_plays(spark, tables_dir)), "fourth-downs")
    folder = posixpath.join(out_dir, "choice_values") if out_dir else None
    return fourth_down_decisions(choices, replace_table(choice_values(choices, min_plays), folder, "choice-values", []))


# --- passing --------------------------------------------------------------

SITUATION = ["down", "distance", "zone", "qtr"]


def called_plays(plays: DataFrame) -> DataFrame:
    """Passes and runs by season, team and situation: ``n``, and how many were passes."""
    is_pass, is_run = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("pass", "rush"))
    known = "posteam is not null and down is not null and ydstogo is not null and yardline_100 between 1 and 99"
    called = plays.where(known).where(is_pass != is_run)
    situation = ["down", F.least("ydstogo", F.lit(15)).alias("distance"), _ten_yards().alias("zone"), "qtr"]
    return called.groupBy("season", F.col("posteam").alias("team"), *situation).agg(F.count("*").alias("n"), F.count_if(is_pass).alias("passes"))


def fit_pass_chances(cells: pd.DataFrame) -> pd.DataFrame:
    """``cells`` of one season with ``chance``, that of a pass, by ridge logistic regression.

    Coefficients stand for down with distance, zone and quarter. A season with
    only passes or only runs has no chances to tell and gives no rows.
    """
    n, passes = cells["n"].to_numpy(float), cells["passes"].to_numpy(float)
    if passes.sum() in (0, n.sum()):
        return cells.assign(chance=0.0).iloc[:0]
    groups = [cells.groupby(g, dropna=False).ngroup().to_numpy() for g in (["down", "distance"], ["zone"], ["qtr"])]
    x = np.hstack([np.ones((len(cells), 1)), *[np.eye(g.max() + 1)[g] for g in groups]])
    ridge = np.r_[0.0, np.ones(x.shape[1] - 1)]
    loss = lambda b: n @ np.logaddexp(0, x @ b) - passes @ (x @ b) + ridge @ b**2
    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (n * p - passes) + 2 * ridge * b
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(2 * ridge), slope)
        if np.abs(step).max() < 1e-10:
            break
        size = 1.0
        while loss(b - size * step) > loss(b) and size > 1e-6:
            size /= 2
        b -= size * step
    return cells.assign(chance=1 / (1 + np.exp(-(x @ b))))


def pass_rate_over_expected(called: DataFrame) -> DataFrame:
    """Each team's share of passes beside the share that the league's habits in the same situations would give."""
    league = called.groupBy("season", *SITUATION).agg(F.sum("n").alias("n"), F.sum("passes").alias("passes"))
    schema = "season int, down int, distance int, zone int, qtr int, n bigint, passes bigint, chance double"
    chances = league.groupBy("season").applyInPandas(fit_pass_chances, schema).drop("n", "passes")
    teams = called.join(chances, ["season", *SITUATION]).groupBy("season", "team").agg(
        F.sum("n").alias("n_plays"),
        rate(F.sum("passes"), F.sum("n")).alias("pass_rate"),
        rate(F.sum(F.col("n") * F.col("chance")), F.sum("n")).alias("expected_pass_rate"),
    )
    return teams.withColumn("over_expected", F.col("pass_rate") - F.col("expected_pass_rate"))


def run_pass_rate_over_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more or less each offense passes than expected, per season."""
    return pass_rate_over_expected(materialize(called_plays(load_plays(spark, tables_dir)), "called-plays"))


# --- equivalent SQL -------------------------------------------------------

GAME_DRIVES_SQL = """
WITH told AS (
  SELECT DISTINCT season, game_id, play_id, upper(regexp_replace(posteam, '^\\s+|\\s+$', '', 'g')) AS posteam,
         qtr, down, play_type, yardline_100, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM plays),
agreed AS (SELECT * FROM told QUALIFY count(*) OVER (PARTITION BY season, game_id, play_id) = 1),
downs AS (
  SELECT d.*, CASE WHEN qtr <= 2 THEN 1 WHEN qtr <= 4 THEN 2 ELSE 3 END AS half,
         (SELECT max(k.play_id) FROM agreed k WHERE k.season = d.season AND k.game_id = d.game_id
            AND k.play_type = 'kickoff' AND k.play_id < d.play_id) AS kickoff
  FROM agreed d WHERE posteam IS NOT NULL AND down IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN posteam = lag(posteam) OVER w AND half = lag(half) OVER w
                  AND coalesce(kickoff < lag(play_id) OVER w, true) THEN 0 ELSE 1 END AS starts
  FROM downs WINDOW w AS (PARTITION BY season, game_id ORDER BY play_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY season, game_id ORDER BY play_id) AS drive FROM marked)
SELECT season, game_id, CAST(drive AS INT) AS drive, any_value(posteam) AS team, min(play_id) AS first_play_id,
       (array_agg(yardline_100 ORDER BY play_id))[1] AS start_yardline_100, count(*) AS n_plays,
       sum(epa) AS epa_total, (array_agg(play_type ORDER BY play_id DESC))[1] AS last_play_type
FROM numbered GROUP BY season, game_id, drive
"""

FOURTH_DOWN_DECISIONS_SQL = """
WITH made AS (
  SELECT season, posteam AS team, least(ydstogo, 10) AS distance, (yardline_100 - 1) // 10 AS zone, epa,
         CASE WHEN pass = 1 OR rush = 1 THEN 'go' WHEN play_type IN ('punt', 'field_goal') THEN play_type END AS choice
  FROM plays
  WHERE down = 4 AND posteam IS NOT NULL AND ydstogo IS NOT NULL AND yardline_100 BETWEEN 1 AND 99
    AND epa IS NOT NULL AND NOT isnan(epa)),
known AS (
  SELECT distance, zone, choice, avg(epa) AS value FROM made WHERE choice IS NOT NULL
  GROUP BY distance, zone, choice HAVING count(*) >= 5),
judged AS (
  SELECT m.*, (SELECT max(value) FROM known k WHERE k.distance = m.distance AND k.zone = m.zone) - own.value AS lost,
         own.value IS NOT NULL AND EXISTS (
           SELECT 1 FROM known k WHERE k.distance = m.distance AND k.zone = m.zone AND k.choice != m.choice) AS is_judged
  FROM made m LEFT JOIN known own USING (distance, zone, choice) WHERE m.choice IS NOT NULL)
SELECT season, team, count(*) AS n_decisions, count(*) FILTER (choice = 'go') AS n_go,
       count(*) FILTER (is_judged) AS n_judged, avg(lost) FILTER (is_judged) AS epa_given_up
FROM judged GROUP BY season, team
"""
