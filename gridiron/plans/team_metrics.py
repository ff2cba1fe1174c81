"""Team metrics that the chart reports are built from.

Each function takes typed DataFrames (see :mod:`gridiron.sources.tables`) and
returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions import failure, is_scrimmage, side_column, success
from gridiron.operators.aggregates import (
    Measure,
    aggregate_measures,
    first_play_of_series,
    mean_epa,
    series_conversion,
    with_side,
)
from gridiron.operators.teams import SCATTER_REQUIRED, enrich

SCRIMMAGE = "scrimmage"


def team_side_unpivot(plays: DataFrame) -> DataFrame:
    """Each scrimmage play once per side, with that side's team; null teams left out."""
    rows = plays.where(is_scrimmage())
    sides = F.array(
        F.struct(F.lit("offense").alias("side"), F.col("posteam").alias("team")),
        F.struct(F.lit("defense").alias("side"), F.col("defteam").alias("team")),
    )
    return (
        rows.select("game_id", "play_id", "season", "epa", F.inline(sides))
        .where(F.col("team").isNotNull())
        .select("game_id", "play_id", "season", "side", "team", "epa")
    )


def play_outcome_labels(plays: DataFrame) -> DataFrame:
    """Scrimmage plays labelled 'success' (epa > 0), 'failure' (epa <= 0) or null."""
    outcome = F.when(success(), F.lit("success")).when(failure(), F.lit("failure"))
    return plays.where(is_scrimmage()).select(
        "game_id", "play_id", "posteam", "defteam", "epa", outcome.alias("outcome")
    )


def team_epa_per_play(plays: DataFrame, side: str = "offense") -> DataFrame:
    """Mean non-missing EPA of each team's scrimmage plays on one side."""
    rows = with_side(plays.where(is_scrimmage()), side)
    stats = aggregate_measures(rows, ["team"], [Measure(SCRIMMAGE, is_scrimmage())])
    return stats.select("team", mean_epa(SCRIMMAGE).alias("epa_per_play"))


def team_success_rate(plays: DataFrame, side: str = "offense") -> DataFrame:
    """Successes, failures (zero counts null) and success rate per team.

    Only scrimmage plays with non-missing EPA count; a team with none has no row.
    """
    rows = with_side(plays, side).where(is_scrimmage() & F.col("epa").isNotNull())
    counts = rows.groupBy("team").agg(
        F.count_if(success()).alias("s"), F.count_if(failure()).alias("f")
    )
    s = F.when(F.col("s") != 0, F.col("s"))
    f = F.when(F.col("f") != 0, F.col("f"))
    return counts.select(
        "team",
        s.alias("successes"),
        f.alias("failures"),
        F.try_divide(s.cast("double"), (s + f).cast("double")).alias("success_rate"),
    )


def series_first_play(plays: DataFrame, side: str = "offense", max_yards: int = 3) -> DataFrame:
    """First short-yardage scrimmage play of each ``(game_id, series, team)`` group."""
    team = side_column(side)
    rows = plays.where(is_scrimmage() & (F.col("ydstogo") <= max_yards)).withColumn("team", F.col(team))
    return first_play_of_series(rows, ["game_id", "series", "team"])


def series_conversion_rate(plays: DataFrame, side: str = "offense") -> DataFrame:
    """Share of series each team converts, each series counted once by its first scrimmage play."""
    team = side_column(side)
    rows = plays.where(is_scrimmage()).withColumn("team", F.col(team))
    first = first_play_of_series(rows, ["game_id", "series", "team"])
    return series_conversion(first.where(F.col("team").isNotNull()), ["team"])


def team_enrichment(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Offensive scrimmage play counts with team name, logo and colors attached."""
    counts = (
        plays.where(is_scrimmage() & F.col("posteam").isNotNull())
        .groupBy(F.col("posteam").alias("team"))
        .agg(F.count(F.lit(1)).alias("n_plays"))
    )
    return enrich(counts, teams, SCATTER_REQUIRED).select("team", "n_plays", "team_name", "logo", "color", "color2")


def passer_dropback_volume(plays: DataFrame, min_passes: int = 90) -> DataFrame:
    """Passers (id and name as stored) with more than ``min_passes`` dropbacks."""
    return (
        plays.where(
            (F.col("pass") == 1) & F.col("passer_player_id").isNotNull() & F.col("passer_player_name").isNotNull()
        )
        .groupBy("passer_player_id", "passer_player_name")
        .agg(F.count(F.lit(1)).alias("n_dropbacks"))
        .where(F.col("n_dropbacks") > min_passes)
    )


# --------------------------------------------------------------------------- equivalent SQL
# Plain SQL statements of the same results over tables registered under their
# own names (plays, teams ...); tests run them on DuckDB and compare.

TEAM_SIDE_UNPIVOT_SQL = """
WITH p AS (
  SELECT game_id, play_id, season, posteam, defteam,
         CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM plays WHERE pass = 1 OR rush = 1)
SELECT game_id, play_id, season, 'offense' AS side, posteam AS team, epa FROM p WHERE posteam IS NOT NULL
UNION ALL
SELECT game_id, play_id, season, 'defense' AS side, defteam AS team, epa FROM p WHERE defteam IS NOT NULL
"""

PLAY_OUTCOME_LABELS_SQL = """
WITH p AS (
  SELECT game_id, play_id, posteam, defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM plays WHERE pass = 1 OR rush = 1)
SELECT game_id, play_id, posteam, defteam, epa,
       CASE WHEN epa > 0 THEN 'success' WHEN epa <= 0 THEN 'failure' END AS outcome
FROM p
"""

TEAM_EPA_PER_PLAY_SQL = """
SELECT posteam AS team, avg(CASE WHEN isnan(epa) THEN NULL ELSE epa END) AS epa_per_play
FROM plays
WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL
GROUP BY posteam
"""

TEAM_SUCCESS_RATE_SQL = """
WITH p AS (
  SELECT posteam AS team, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL),
c AS (
  SELECT team, count(*) FILTER (WHERE e > 0) AS s, count(*) FILTER (WHERE e <= 0) AS f
  FROM p WHERE e IS NOT NULL GROUP BY team)
SELECT team, nullif(s, 0) AS successes, nullif(f, 0) AS failures,
       CAST(nullif(s, 0) AS DOUBLE) / (nullif(s, 0) + nullif(f, 0)) AS success_rate
FROM c
"""

SERIES_FIRST_PLAY_SQL = """
WITH c AS (
  SELECT game_id, series, posteam AS team, play_id, series_success,
         row_number() OVER (PARTITION BY game_id, series, posteam
                            ORDER BY play_id, series_success NULLS LAST) AS rn
  FROM plays WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3)
SELECT game_id, series, team, play_id, series_success FROM c WHERE rn = 1
"""

SERIES_CONVERSION_RATE_SQL = """
WITH c AS (
  SELECT posteam AS team, series_success,
         row_number() OVER (PARTITION BY game_id, series, posteam
                            ORDER BY play_id, series_success NULLS LAST) AS rn
  FROM plays WHERE pass = 1 OR rush = 1)
SELECT team, count(*) AS n_series, avg(series_success) AS conversion_rate
FROM c WHERE rn = 1 AND team IS NOT NULL GROUP BY team
"""

TEAM_ENRICHMENT_SQL = """
WITH c AS (
  SELECT posteam AS team, count(*) AS n_plays FROM plays
  WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL GROUP BY posteam)
SELECT c.team, c.n_plays, t.team_name, t.team_logo_espn AS logo, t.team_color AS color, t.team_color2 AS color2
FROM c JOIN teams t ON t.team_abbr = c.team
WHERE t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

PASSER_DROPBACK_VOLUME_SQL = """
SELECT passer_player_id, passer_player_name, count(*) AS n_dropbacks
FROM plays
WHERE pass = 1 AND passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL
GROUP BY passer_player_id, passer_player_name
HAVING count(*) > 90
"""
