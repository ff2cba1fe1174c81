"""Team analytics beyond the named charts: per season, week, down, game and
situation, ranks, charted-condition matrix, opponent-adjusted ratings and EPA
spread.

Conventions as in :mod:`gridiron.functions.columns`: scrimmage plays only,
EPA missing when null or NaN, repeated rows counted each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions import failure, is_scrimmage, rate, success
from gridiron.operators.aggregates import with_both_sides
from gridiron.operators.joins import charting_summary, plays_with_charting_summary
from gridiron.sources.tables import load_charting, load_plays

# Charted conditions of the condition matrix: name -> charting flag.
MATRIX_CONDITIONS = {
    "screen": "is_screen_pass",
    "trick_play": "is_trick_play",
    "motion": "is_motion",
    "no_huddle": "is_no_huddle",
    "rpo": "is_rpo",
    "play_action": "is_play_action",
}
# Ridge penalty of the opponent-adjusted ratings.
RIDGE_LAMBDA = 100.0


def _efficiency(frame: DataFrame, keys: Sequence[str], with_counts: bool) -> DataFrame:
    agg = frame.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.avg("epa").alias("epa_mean"),
        F.count_if(success()).alias("successes"),
        F.count_if(failure()).alias("failures"),
    )
    out = agg.withColumn("success_rate", rate(F.col("successes"), F.col("successes") + F.col("failures")))
    if not with_counts:
        out = out.drop("successes", "failures")
    return out


def multi_season_team_efficiency(plays: DataFrame) -> DataFrame:
    """Per (season, side, team): plays, mean EPA, successes, failures, success rate."""
    frame = with_both_sides(plays.where(is_scrimmage()))
    return _efficiency(frame, ["season", "side", "team"], True)


def weekly_team_efficiency(plays: DataFrame) -> DataFrame:
    frame = with_both_sides(plays.where(is_scrimmage()))
    return _efficiency(frame, ["season", "week", "side", "team"], True)


def team_efficiency_by_down(plays: DataFrame) -> DataFrame:
    frame = with_both_sides(plays.where(is_scrimmage() & F.col("down").between(1, 4)))
    return _efficiency(frame, ["season", "side", "team", "down"], False)


def season_type_efficiency(plays: DataFrame) -> DataFrame:
    frame = with_both_sides(plays.where(is_scrimmage()))
    return _efficiency(frame, ["season", "season_type", "side", "team"], False)


def home_away_efficiency(plays: DataFrame) -> DataFrame:
    frame = plays.where(
        is_scrimmage() & F.col("posteam").isNotNull() & F.col("posteam_type").isin("home", "away")
    ).withColumn("team", F.col("posteam"))
    return _efficiency(frame, ["season", "team", "posteam_type"], False)


# Yards from the opponent's goal line at or inside which a play is in the red zone.
RED_ZONE_YARDS = 20


def red_zone_efficiency(plays: DataFrame, yards: int = RED_ZONE_YARDS) -> DataFrame:
    """Efficiency per (season, side, team) on scrimmage plays snapped at or
    inside the opponent's ``yards`` line, where the short field changes what
    a successful play looks like."""
    frame = with_both_sides(plays.where(is_scrimmage() & (F.col("yardline_100") <= yards)))
    return _efficiency(frame, ["season", "side", "team"], False)


def shotgun_efficiency(plays: DataFrame) -> DataFrame:
    """Each offense's efficiency from shotgun against under center, by season."""
    frame = plays.where(
        is_scrimmage() & F.col("posteam").isNotNull() & F.col("shotgun").isin(0, 1)
    ).withColumn("team", F.col("posteam"))
    return _efficiency(frame, ["season", "team", "shotgun"], False)


def team_rank_by_epa(plays: DataFrame) -> DataFrame:
    """Rank of each team's EPA per play within (season, side): 1 is best
    (highest for offense, lowest for defense); ties share the lowest rank."""
    eff = multi_season_team_efficiency(plays).where(F.col("epa_mean").isNotNull())
    key = F.when(F.col("side") == "offense", -F.col("epa_mean")).otherwise(F.col("epa_mean"))
    part = Window.partitionBy("season", "side")
    return eff.select(
        "season", "side", "team", "epa_mean",
        F.rank().over(part.orderBy(key)).cast("int").alias("rank"),
        F.count(F.lit(1)).over(part).cast("int").alias("n_teams"),
    )


def game_team_summary(plays: DataFrame) -> DataFrame:
    """Per game and offense: plays, EPA total and mean, successes, and the
    opponent (most frequent defense, ties to the smallest code)."""
    rows = plays.where(is_scrimmage() & F.col("posteam").isNotNull())
    by_opp = rows.groupBy("game_id", "posteam", "defteam").agg(
        F.min("season").alias("season"),
        F.min("week").alias("week"),
        F.count(F.lit(1)).alias("n"),
        F.sum("epa").alias("epa_sum"),
        F.count("epa").alias("n_epa"),
        F.count_if(success()).alias("s"),
    )
    pick = F.when(F.col("defteam").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("defteam").alias("team")))
    return by_opp.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.min("season").alias("season"),
        F.min("week").alias("week"),
        F.min(pick)["team"].alias("opponent"),
        F.sum("n").alias("n_plays"),
        F.coalesce(F.sum("epa_sum"), F.lit(0.0)).alias("epa_total"),
        F.try_divide(F.sum("epa_sum"), F.sum("n_epa").cast("double")).alias("epa_mean"),
        F.sum("s").alias("successes"),
    )


def cumulative_team_epa_by_week(plays: DataFrame) -> DataFrame:
    """Each offense's season-to-date plays and EPA per play after every week it played."""
    weekly = (
        plays.where(is_scrimmage() & F.col("posteam").isNotNull() & F.col("epa").isNotNull())
        .groupBy("season", F.col("posteam").alias("team"), "week")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("s"))
    )
    to_date = Window.partitionBy("season", "team").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    n = F.sum("n").over(to_date)
    return weekly.select(
        "season", "team", "week", n.alias("n_to_date"), (F.sum("s").over(to_date) / n).alias("epa_to_date")
    )


def series_conversion_by_distance(plays: DataFrame, max_yards: int = 3) -> DataFrame:
    """Share of short-yardage series converted, by the yards to go on their first such play.

    One row per (side, team, yards to go), and one with a null team over all
    teams. On the defense it is what opponents converted.
    """
    short = with_both_sides(plays.where(is_scrimmage() & (F.col("ydstogo") <= max_yards)))
    first = F.min(F.struct("play_id", F.col("series_success").isNull().alias("unknown"), "series_success", "ydstogo")).alias("first")
    series = short.groupBy("side", "team", "game_id", "series").agg(first)
    per_team = series.groupBy("side", "team", F.col("first.ydstogo").alias("yards_to_go")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("first.series_success").alias("converted"), F.count("first.series_success").alias("known")
    )
    counted = per_team.withColumn("team", F.explode(F.array(F.col("team"), F.lit(None))))
    return counted.groupBy("side", "team", "yards_to_go").agg(
        F.sum("n").alias("n_series"), rate(F.sum("converted"), F.sum("known")).alias("conversion_rate")
    )


def run_series_conversion_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_conversion_by_distance(load_plays(spark, tables_dir))


SERIES_CONVERSION_BY_DISTANCE_SQL = """
WITH s AS (
  SELECT 'offense' AS side, posteam AS team, * FROM plays WHERE posteam IS NOT NULL
  UNION ALL SELECT 'defense', defteam, * FROM plays WHERE defteam IS NOT NULL),
f AS (
  SELECT side, team, ydstogo, series_success,
         row_number() OVER (PARTITION BY side, team, game_id, series
                            ORDER BY play_id, series_success NULLS LAST, ydstogo) AS rn
  FROM s WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3)
SELECT side, team, ydstogo AS yards_to_go, count(*) AS n_series, avg(series_success) AS conversion_rate
FROM f WHERE rn = 1 GROUP BY GROUPING SETS ((side, team, ydstogo), (side, ydstogo))
"""


def team_condition_matrix(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """All charted conditions for all teams and sides, per season: flagged
    volume, EPA, success rate and usage rate.

    Plays are joined to a per-play charting summary; a play matched by k
    charting rows counts k times, as in a row-by-row join.
    """
    flags = list(MATRIX_CONDITIONS.values())
    frame = plays_with_charting_summary(plays, charting_summary(charting, flags))
    frame = with_both_sides(frame)
    weight = F.coalesce(F.col("chart_rows"), F.lit(1))
    e = F.col("epa")
    aggs = [F.sum(F.when(is_scrimmage(), weight).otherwise(0)).alias("n_plays")]
    for name, flag in MATRIX_CONDITIONS.items():
        w = F.coalesce(F.col(f"chart_{flag}"), F.lit(0))
        aggs += [
            F.sum(w).alias(f"{name}__rows"),
            F.sum(F.when(e.isNotNull(), w).otherwise(0)).alias(f"{name}__n"),
            F.sum(F.when(e.isNotNull(), w * e)).alias(f"{name}__sum"),
            F.sum(F.when(e > 0, w).otherwise(0)).alias(f"{name}__s"),
        ]
    stats = frame.groupBy("season", "side", "team").agg(*aggs)
    per_condition = F.array(
        *[
            F.struct(
                F.lit(name).alias("condition"),
                F.col(f"{name}__rows").alias("rows"),
                F.col(f"{name}__n").alias("n_flagged"),
                F.col(f"{name}__sum").alias("epa_sum"),
                F.col(f"{name}__s").alias("s"),
            )
            for name in MATRIX_CONDITIONS
        ]
    )
    long = stats.select("season", "side", "team", "n_plays", F.inline(per_condition)).where(F.col("rows") > 0)
    return long.select(
        "season", "side", "team", "condition", "n_flagged",
        F.try_divide(F.col("epa_sum"), F.col("n_flagged").cast("double")).alias("epa_mean"),
        rate(F.col("s"), F.col("n_flagged")).alias("success_rate"),
        F.col("n_plays").cast("long").alias("n_plays"),
        rate(F.col("n_flagged"), F.col("n_plays")).alias("usage_rate"),
    )


def team_epa_quantiles_approx(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate EPA deciles and quartiles per (side, team); rank error at
    most n / accuracy."""
    frame = with_both_sides(plays.where(is_scrimmage() & F.col("epa").isNotNull()))
    qs = F.percentile_approx("epa", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    agg = frame.groupBy("side", "team").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return agg.select(
        "side", "team", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])],
    )


# --------------------------------------------------------------------------- opponent adjustment


def _pair_sums(plays: DataFrame, *keys: str) -> DataFrame:
    """Count and EPA sum of the scrimmage plays of each offense against each defense."""
    rated = is_scrimmage() & F.col("posteam").isNotNull() & F.col("defteam").isNotNull() & F.col("epa").isNotNull()
    return plays.where(rated).groupBy(*keys, "posteam", "defteam").agg(F.count(F.lit(1)).alias("n"), F.sum("epa").alias("s"))


def _ridge_ratings(pairs: DataFrame, keys: Sequence[str], lam: float) -> DataFrame:
    """Ratings of all teams for each value of ``keys`` (int columns), from the sums of their pairs.

    A group has at most teams squared rows. Its normal equations, of size
    1 + 2 x teams, are solved exactly in one grouped pandas call.
    """
    keys = list(keys)

    # Defined here so it is shipped to the Python workers by value: the
    # workers need numpy and pandas, not this package.
    def solve(pairs):
        import numpy
        import pandas

        teams = sorted(set(pairs["posteam"]) | set(pairs["defteam"]))
        index = {t: i for i, t in enumerate(teams)}
        t = len(teams)
        a = numpy.zeros((1 + 2 * t, 1 + 2 * t))
        b = numpy.zeros(1 + 2 * t)
        for off, dfn, n, s in pairs[["posteam", "defteam", "n", "s"]].itertuples(index=False):
            cells = (0, 1 + index[off], 1 + t + index[dfn])
            for i in cells:
                b[i] += s
                for j in cells:
                    a[i, j] += n
        a[1:, 1:] += lam * numpy.eye(2 * t)
        theta = numpy.linalg.solve(a, b)
        return pandas.DataFrame(
            {
                **{k: pairs[k].iloc[0] for k in keys},
                "team": teams,
                "off_rating": theta[1 : 1 + t],
                "def_rating": theta[1 + t :],
                "league_mean": theta[0],
            }
        )

    schema = ", ".join(f"{k} int" for k in keys) + ", team string, off_rating double, def_rating double, league_mean double"
    return pairs.groupBy(*keys).applyInPandas(solve, schema)


def opponent_adjusted_epa(plays: DataFrame, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Ridge ratings per season: epa ~ mu + offense_rating + defense_rating."""
    return _ridge_ratings(_pair_sums(plays, "season"), ["season"], lam)


def game_epa_forecast(plays: DataFrame, lam: float = RIDGE_LAMBDA) -> DataFrame:
    """Each game's difference in EPA per play, home minus away: as forecast from
    the season's earlier weeks, and as it came out.

    The ratings of ``opponent_adjusted_epa`` are fitted anew for every week, on
    earlier weeks only. A team that hasn't played yet counts as average; the
    first week has no forecast. The outcome is null if a side has no play with EPA.
    """
    game = ["game_id", "season", "week", "home_team", "away_team"]

    def mean_of(team: str):
        return F.avg(F.when(is_scrimmage() & (F.col("posteam") == F.col(team)), F.col("epa")))

    games = plays.groupBy(*game).agg((mean_of("home_team") - mean_of("away_team")).alias("actual"))
    # Plays are summed up by week first, so only these sums are repeated for later weeks.
    weekly = _pair_sums(plays, "season", "week")
    weeks = plays.select("season", F.col("week").alias("before")).distinct()
    earlier = weekly.join(F.broadcast(weeks), "season").where("week < before")  # a row per season and week
    pairs = earlier.groupBy("season", F.col("before").alias("week"), "posteam", "defteam").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    strength = F.struct("team", F.col("off_rating") - F.col("def_rating"))
    ratings = _ridge_ratings(pairs, ["season", "week"], lam).groupBy("season", "week").agg(F.map_from_entries(F.collect_list(strength)).alias("of"))

    def rating(team: str):
        return F.coalesce(F.try_element_at("of", F.col(team)), F.lit(0.0))

    forecast = F.when(F.col("of").isNotNull(), rating("home_team") - rating("away_team"))
    return games.join(ratings, ["season", "week"], "left").select(*game, forecast.alias("forecast"), "actual")


# --------------------------------------------------------------------------- jobs over a table folder


def run_multi_season_team_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_season_team_efficiency(load_plays(spark, tables_dir))


def run_weekly_team_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_team_efficiency(load_plays(spark, tables_dir))


def run_team_efficiency_by_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_efficiency_by_down(load_plays(spark, tables_dir))


def run_season_type_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_type_efficiency(load_plays(spark, tables_dir))


def run_home_away_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return home_away_efficiency(load_plays(spark, tables_dir))


def run_red_zone_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return red_zone_efficiency(load_plays(spark, tables_dir))


def run_shotgun_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shotgun_efficiency(load_plays(spark, tables_dir))


def run_team_rank_by_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_rank_by_epa(load_plays(spark, tables_dir))


def run_game_team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_team_summary(load_plays(spark, tables_dir))


def run_cumulative_team_epa_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_team_epa_by_week(load_plays(spark, tables_dir))


def run_team_condition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_condition_matrix(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_team_epa_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_epa_quantiles_approx(load_plays(spark, tables_dir))


def run_opponent_adjusted_epa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opponent_adjusted_epa(load_plays(spark, tables_dir))


def run_game_epa_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return game_epa_forecast(load_plays(spark, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL

MULTI_SEASON_TEAM_EFFICIENCY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays WHERE pass = 1 OR rush = 1),
s AS (
  SELECT season, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, side, team, count(*) AS n_plays, avg(e) AS epa_mean,
       count(*) FILTER (WHERE e > 0) AS successes, count(*) FILTER (WHERE e <= 0) AS failures,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, side, team
"""

WEEKLY_TEAM_EFFICIENCY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays WHERE pass = 1 OR rush = 1),
s AS (
  SELECT season, week, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, week, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, week, side, team, count(*) AS n_plays, avg(e) AS epa_mean,
       count(*) FILTER (WHERE e > 0) AS successes, count(*) FILTER (WHERE e <= 0) AS failures,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, week, side, team
"""

TEAM_EFFICIENCY_BY_DOWN_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays
  WHERE (pass = 1 OR rush = 1) AND down BETWEEN 1 AND 4),
s AS (
  SELECT season, down, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, down, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, side, team, down, count(*) AS n_plays, avg(e) AS epa_mean,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, side, team, down
"""

SEASON_TYPE_EFFICIENCY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays WHERE pass = 1 OR rush = 1),
s AS (
  SELECT season, season_type, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, season_type, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, season_type, side, team, count(*) AS n_plays, avg(e) AS epa_mean,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, season_type, side, team
"""

HOME_AWAY_EFFICIENCY_SQL = """
WITH p AS (
  SELECT season, posteam AS team, posteam_type, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays
  WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL AND posteam_type IN ('home', 'away'))
SELECT season, team, posteam_type, count(*) AS n_plays, avg(e) AS epa_mean,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM p GROUP BY season, team, posteam_type
"""

TEAM_RANK_BY_EPA_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays WHERE pass = 1 OR rush = 1),
s AS (
  SELECT season, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL),
m AS (SELECT season, side, team, avg(e) AS epa_mean FROM s GROUP BY season, side, team HAVING avg(e) IS NOT NULL)
SELECT season, side, team, epa_mean,
       CAST(rank() OVER (PARTITION BY season, side
                         ORDER BY CASE WHEN side = 'offense' THEN -epa_mean ELSE epa_mean END) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY season, side) AS INTEGER) AS n_teams
FROM m
"""

GAME_TEAM_SUMMARY_SQL = """
WITH p AS (
  SELECT game_id, posteam, defteam, season, week, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL),
o AS (
  SELECT game_id, posteam, defteam,
         row_number() OVER (PARTITION BY game_id, posteam ORDER BY count(*) DESC, defteam) AS rn
  FROM p WHERE defteam IS NOT NULL GROUP BY game_id, posteam, defteam),
g AS (
  SELECT game_id, posteam AS team, min(season) AS season, min(week) AS week, count(*) AS n_plays,
         coalesce(sum(e), 0) AS epa_total, avg(e) AS epa_mean, count(*) FILTER (WHERE e > 0) AS successes
  FROM p GROUP BY game_id, posteam)
SELECT g.game_id, g.team, g.season, g.week, o.defteam AS opponent, g.n_plays, g.epa_total, g.epa_mean, g.successes
FROM g LEFT JOIN o ON o.game_id = g.game_id AND o.posteam = g.team AND o.rn = 1
"""

CUMULATIVE_TEAM_EPA_BY_WEEK_SQL = """
WITH p AS (
  SELECT season, posteam AS team, week, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL),
w AS (SELECT DISTINCT season, team, week FROM p WHERE e IS NOT NULL)
SELECT w.season, w.team, w.week, count(*) AS n_to_date, avg(p.e) AS epa_to_date
FROM w JOIN p ON p.season = w.season AND p.team = w.team AND p.week <= w.week AND p.e IS NOT NULL
GROUP BY w.season, w.team, w.week
"""

TEAM_CONDITION_MATRIX_SQL = """
WITH j AS (
  SELECT p.season, p.posteam, p.defteam, p.pass, p.rush,
         CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS e,
         c.is_screen_pass, c.is_trick_play, c.is_motion, c.is_no_huddle, c.is_rpo, c.is_play_action
  FROM plays p LEFT JOIN charting c
    ON p.game_id = c.nflverse_game_id AND p.play_id = c.nflverse_play_id),
s AS (
  SELECT season, 'offense' AS side, posteam AS team, * EXCLUDE (season, posteam, defteam) FROM j WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, 'defense' AS side, defteam AS team, * EXCLUDE (season, posteam, defteam) FROM j WHERE defteam IS NOT NULL),
f AS (
  SELECT season, side, team, 'screen' AS condition, e FROM s WHERE is_screen_pass
  UNION ALL SELECT season, side, team, 'trick_play', e FROM s WHERE is_trick_play
  UNION ALL SELECT season, side, team, 'motion', e FROM s WHERE is_motion
  UNION ALL SELECT season, side, team, 'no_huddle', e FROM s WHERE is_no_huddle
  UNION ALL SELECT season, side, team, 'rpo', e FROM s WHERE is_rpo
  UNION ALL SELECT season, side, team, 'play_action', e FROM s WHERE is_play_action),
n AS (SELECT season, side, team, count(*) AS n_plays FROM s WHERE pass = 1 OR rush = 1 GROUP BY season, side, team),
a AS (SELECT season, side, team, condition, count(e) AS n_flagged, avg(e) AS epa_mean,
             CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
      FROM f GROUP BY season, side, team, condition)
SELECT a.season, a.side, a.team, a.condition, a.n_flagged, a.epa_mean, a.success_rate,
       coalesce(n.n_plays, 0) AS n_plays, CAST(a.n_flagged AS DOUBLE) / nullif(n.n_plays, 0) AS usage_rate
FROM a LEFT JOIN n ON n.season = a.season AND n.side = a.side AND n.team = a.team
"""

RED_ZONE_EFFICIENCY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays
  WHERE (pass = 1 OR rush = 1) AND yardline_100 <= 20),
s AS (
  SELECT season, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, side, team, count(*) AS n_plays, avg(e) AS epa_mean,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, side, team
"""

SHOTGUN_EFFICIENCY_SQL = """
WITH p AS (
  SELECT season, posteam AS team, shotgun, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL AND shotgun IN (0, 1))
SELECT season, team, shotgun, count(*) AS n_plays, avg(e) AS epa_mean,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM p GROUP BY season, team, shotgun
"""
