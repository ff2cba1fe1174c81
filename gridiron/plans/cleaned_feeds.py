"""All reports from cleaned feeds.

The feeds deliver at least once and repair themselves later: plays arrive
several times and get corrected, charted plays are pulled again, team codes and
passer names are spelled differently. Here each play counts once at its latest
revision and each charted play once at its latest pull, so copies, late
deliveries and their order change no report.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions import trimmed
from gridiron.operators.storage import materialize, replace_table
from gridiron.plans import corrections, passer_analytics, report_jobs
from gridiron.schemas import CHARTING_FLAGS
from gridiron.session import shared_dir
from gridiron.sources.tables import load_charting, load_play_updates, load_plays, load_teams

CHART_KEY = ("nflverse_game_id", "nflverse_play_id")


def latest_charting(charting: DataFrame) -> DataFrame:
    """One row per charted play, from its latest pull.

    If rows of that pull disagree on a flag, it is null; a missing flag doesn't
    count as disagreement.
    """
    flags = [F.when(F.min(flag) == F.max(flag), F.max(flag)).alias(flag) for flag in CHARTING_FLAGS]
    pulls = charting.groupBy(*CHART_KEY, "date_pulled").agg(F.min("week").alias("week"), *flags)
    latest = F.max(F.struct("date_pulled", "week", *CHARTING_FLAGS)).alias("latest")
    return pulls.groupBy(*CHART_KEY).agg(latest).select(*CHART_KEY, "latest.*")


def repair_team_codes(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """``plays`` with unknown team codes trimmed and upper-cased, where that makes them known."""
    codes = teams.select("team_abbr").distinct()
    for side in ("posteam", "defteam"):
        plays = (
            plays.join(codes.withColumnRenamed("team_abbr", "_known"), F.col(side) == F.col("_known"), "left")
            .join(codes.withColumnRenamed("team_abbr", "_fixed"), F.upper(trimmed(F.col(side))) == F.col("_fixed"), "left")
            .withColumn(side, F.coalesce("_known", "_fixed", side))
            .drop("_known", "_fixed")
        )
    return plays


def repair_passer_names(plays: DataFrame, names: DataFrame) -> DataFrame:
    """``plays`` with each passer under the display name of their id, if it has one."""
    named = plays.join(names, "passer_player_id", "left")
    return named.withColumn("passer_player_name", F.coalesce("display_name", "passer_player_name")).select(*plays.columns)


def run_reports_from_cleaned_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the feeds, store them, and publish all 27 reports from the stored tables.

    Under ``out_dir`` lie the tables ``plays``, ``charting`` and ``conflicts``
    (rows of plays that differ while no revision settles them, and that no
    report counts), and the published ``documents``.
    """
    if out_dir is None:
        out_dir = posixpath.join(shared_dir(spark), "cleaned-feeds", hashlib.sha1(tables_dir.encode()).hexdigest()[:12])
    place = lambda part: posixpath.join(out_dir, part)
    plays, teams = corrections.plays_as_store(load_plays(spark, tables_dir)), load_teams(spark, tables_dir)
    merged = materialize(corrections.merge_with_conflicts(plays, load_play_updates(spark, tables_dir)), "merged-plays")
    disputed = merged.where("conflict").select(*corrections.KEY)
    replace_table(plays.join(disputed, list(corrections.KEY), "left_semi"), place("conflicts"), "conflicts", ["season"])
    names = passer_analytics.run_passer_names(spark, tables_dir)
    settled = repair_passer_names(repair_team_codes(merged.where("not conflict").drop("conflict"), teams), names)
    clean = replace_table(settled, place("plays"), "plays", ["season"])
    charting = replace_table(latest_charting(load_charting(spark, tables_dir)), place("charting"), "charting", [])
    # A charted play has one row, which belongs to its play whatever week it names.
    any_week = F.lit(None).cast("int")
    points = report_jobs.publish_reports(clean.withColumn("week", any_week), charting.withColumn("week", any_week), teams, place("documents"))
    return points.select(*report_jobs.POINT_COLUMNS)


# --------------------------------------------------------------------------- equivalent SQL

_FLAGS_SQL = ", ".join(f"CASE WHEN min({f}) = max({f}) THEN max({f}) END AS {f}" for f in CHARTING_FLAGS)
_COLUMNS_SQL = ", ".join(c for c in corrections.REVISED_COLUMNS if c != "epa")

REPORTS_FROM_CLEANED_FEEDS_SQL = f"""
WITH stored AS (
  SELECT DISTINCT game_id, play_id, {_COLUMNS_SQL}, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa FROM main.plays),
revised AS (
  SELECT DISTINCT ON (game_id, play_id) game_id, play_id, {_COLUMNS_SQL}, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM play_updates ORDER BY game_id, play_id, released_at DESC, update_id DESC),
settled AS (
  SELECT * FROM revised
  UNION ALL
  SELECT * FROM stored s
  WHERE NOT EXISTS (FROM revised r WHERE r.game_id = s.game_id AND r.play_id = s.play_id)
  QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1),
names AS ({passer_analytics.PASSER_NAMES_SQL.replace("FROM plays", "FROM main.plays")}),
codes AS (
  SELECT code, coalesce((SELECT max(team_abbr) FROM teams WHERE team_abbr = code),
                        (SELECT max(team_abbr) FROM teams WHERE team_abbr = upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g'))),
                        code) AS fixed
  FROM (SELECT posteam AS code FROM settled UNION SELECT defteam FROM settled)),
plays AS (
  SELECT s.* REPLACE (o.fixed AS posteam, d.fixed AS defteam, NULL::INTEGER AS week,
                      coalesce(n.display_name, s.passer_player_name) AS passer_player_name)
  FROM settled s LEFT JOIN codes o ON o.code = s.posteam LEFT JOIN codes d ON d.code = s.defteam
  LEFT JOIN names n ON n.passer_player_id = s.passer_player_id),
charting AS (
  SELECT nflverse_game_id, nflverse_play_id, NULL::INTEGER AS week, {_FLAGS_SQL}
  FROM (FROM main.charting QUALIFY date_pulled = max(date_pulled) OVER (PARTITION BY nflverse_game_id, nflverse_play_id))
  GROUP BY nflverse_game_id, nflverse_play_id)
SELECT * FROM ({report_jobs.REFRESH_ALL_REPORTS_SQL})
"""
