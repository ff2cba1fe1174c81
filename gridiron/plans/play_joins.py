"""Row-level joins of plays with their feeds, for users who need every pair.

Each side is projected to the columns it contributes before the join, so the
shuffle carries only those; the join keys (game and play) spread evenly over
partitions, whatever team holds the ball.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.operators import joins
from gridiron.sources.tables import load_charting, load_participation, load_plays

PARTICIPATION_COLUMNS = (
    "offense_formation", "offense_personnel", "defenders_in_box", "defense_personnel",
    "number_of_pass_rushers", "offense_players", "defense_players", "time_to_throw", "was_pressure",
    "defense_coverage_type",
)
CHARTED_COLUMNS = ("is_screen_pass", "is_trick_play", "is_motion", "is_no_huddle", "is_rpo", "is_play_action")


def plays_with_participation(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """Every play with each participation row of its key; unmatched plays once."""
    left = plays.select("game_id", "old_game_id", "play_id", "season", "posteam", "defteam", "pass", "rush", "epa")
    right = participation.select("old_game_id", "play_id", *PARTICIPATION_COLUMNS)
    return joins.plays_with_participation(left, right)


def plays_with_charting(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Full outer join of plays and charting on game and play key (weeks not compared)."""
    left = plays.select("game_id", "play_id", "week", "posteam", "defteam", "pass", "rush", "epa")
    right = charting.select("nflverse_game_id", "nflverse_play_id", "week", "ftn_play_id", *CHARTED_COLUMNS)
    j = joins.plays_with_charting(left, right, "game_play")
    return j.select(
        "game_id", "play_id", "play_week", "charting_week", "posteam", "defteam", "pass", "rush", "epa",
        "ftn_play_id", *CHARTED_COLUMNS,
    )


def play_charting_natural_join(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Full outer join on game, play and week, as the passer leaderboard matches them."""
    left = plays.select("game_id", "play_id", "week", "posteam", "pass", "epa", "passer_player_id", "passer_player_name")
    right = charting.select("nflverse_game_id", "nflverse_play_id", "week", "ftn_play_id", "is_play_action")
    j = joins.plays_with_charting(left, right, "game_play_week")
    return j.select(
        "game_id", "play_id", F.coalesce("play_week", "charting_week").alias("week"), "posteam", "pass", "epa",
        "passer_player_id", "passer_player_name", "ftn_play_id", "is_play_action",
    )


def run_plays_with_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_with_participation(load_plays(spark, tables_dir), load_participation(spark, tables_dir))


def run_plays_with_charting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_with_charting(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_play_charting_natural_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_charting_natural_join(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL

PLAYS_WITH_PARTICIPATION_SQL = """
SELECT p.game_id, p.old_game_id, p.play_id, p.season, p.posteam, p.defteam, p.pass, p.rush,
       CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS epa,
       q.offense_formation, q.offense_personnel, q.defenders_in_box, q.defense_personnel,
       q.number_of_pass_rushers, q.offense_players, q.defense_players, q.time_to_throw, q.was_pressure,
       q.defense_coverage_type
FROM plays p LEFT JOIN participation q
  ON p.old_game_id IS NOT DISTINCT FROM q.old_game_id AND p.play_id IS NOT DISTINCT FROM CAST(q.play_id AS BIGINT)
"""

PLAYS_WITH_CHARTING_SQL = """
SELECT coalesce(p.game_id, c.nflverse_game_id) AS game_id, coalesce(p.play_id, c.nflverse_play_id) AS play_id,
       p.week AS play_week, c.week AS charting_week, p.posteam, p.defteam, p.pass, p.rush,
       CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS epa, c.ftn_play_id,
       c.is_screen_pass, c.is_trick_play, c.is_motion, c.is_no_huddle, c.is_rpo, c.is_play_action
FROM plays p FULL OUTER JOIN charting c
  ON p.game_id IS NOT DISTINCT FROM c.nflverse_game_id AND p.play_id IS NOT DISTINCT FROM c.nflverse_play_id
"""

PLAY_CHARTING_NATURAL_JOIN_SQL = """
SELECT coalesce(p.game_id, c.nflverse_game_id) AS game_id, coalesce(p.play_id, c.nflverse_play_id) AS play_id,
       coalesce(p.week, c.week) AS week, p.posteam, p.pass,
       CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS epa,
       p.passer_player_id, p.passer_player_name, c.ftn_play_id, c.is_play_action
FROM plays p FULL OUTER JOIN charting c
  ON p.game_id IS NOT DISTINCT FROM c.nflverse_game_id AND p.play_id IS NOT DISTINCT FROM c.nflverse_play_id
 AND p.week IS NOT DISTINCT FROM c.week
"""
