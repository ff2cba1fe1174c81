"""Season ingest: replace one season of a stored feed with a landed file.

The store is a Parquet table partitioned by ``season``. Ingest reads the
landing file with the feed's fixed schema (a missing column fails the job),
types and cleans it, keeps only rows of the season being replaced, and writes
with dynamic partition overwrite, so only that season's folder is replaced and
other seasons are not touched. Rerunning with the same landing file gives the
same store. If the landing file is not there, the store is left as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from gridiron import schemas
from gridiron.functions import epa_or_null, game_key_season
from gridiron.sources.tables import typed


def landed_feed(spark: SparkSession, landing_path: str, schema: T.StructType, what: str) -> DataFrame | None:
    """The landed file read by name with ``schema``'s types, or None if absent."""
    try:
        raw = spark.read.parquet(landing_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return typed(raw, schema, what)


def ingest_season(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    season: int,
    schema: T.StructType,
    prepare: Callable[[DataFrame], DataFrame],
    what: str,
) -> bool:
    """Replace season ``season`` of the store with the landed rows of that season.

    ``prepare`` turns the typed landing rows into stored rows (with a
    ``season`` column). Returns False, leaving the store unchanged, when the
    landing file is missing.
    """
    landed = landed_feed(spark, landing_path, schema, what)
    if landed is None:
        return False
    rows = prepare(landed).where(F.col("season") == F.lit(season))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(store_path)
    )
    return True


def _prepare_plays(df: DataFrame) -> DataFrame:
    return df.withColumn("epa", epa_or_null("epa"))


def _prepare_participation(df: DataFrame) -> DataFrame:
    return df.withColumn("season", game_key_season("old_game_id"))


def _prepare_charting(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"nflverse_game_id": "game_id", "nflverse_play_id": "play_id"})


def ingest_plays_season(spark: SparkSession, landing_path: str, store_path: str, season: int) -> bool:
    """Plays: typed with the play schema, EPA NaN turned into null, text untouched."""
    return ingest_season(spark, landing_path, store_path, season, schemas.PLAYS, _prepare_plays, "plays")


def ingest_participation_season(spark: SparkSession, landing_path: str, store_path: str, season: int) -> bool:
    """Participation: ``play_id`` widened to 64 bits, season derived from the game key."""
    return ingest_season(
        spark, landing_path, store_path, season, schemas.PARTICIPATION, _prepare_participation, "participation"
    )


def ingest_charting_season(spark: SparkSession, landing_path: str, store_path: str, season: int) -> bool:
    """Charting: keys renamed to the play keys (``game_id``, ``play_id``), flags kept as stored."""
    return ingest_season(spark, landing_path, store_path, season, schemas.CHARTING, _prepare_charting, "charting")


def read_store_season(spark: SparkSession, store_path: str, season: int) -> DataFrame:
    """One season of a store, read with partition pruning."""
    return spark.read.parquet(store_path).where(F.col("season") == F.lit(season))


def load_seasons(plays: DataFrame, seasons: list[int] | None = None, recent: int = 2) -> DataFrame:
    """Plays of the listed seasons (default: the ``recent`` latest seasons present).

    On a season-partitioned store the filter prunes whole partitions. The
    default list is found with one small aggregate (distinct seasons only).
    """
    if seasons is None:
        present = plays.select("season").distinct().orderBy(F.desc("season")).limit(recent).collect()
        seasons = [r.season for r in present]
    if not seasons:
        raise ValueError("seasons must not be empty")
    return plays.where(F.col("season").isin([int(s) for s in seasons]))


SEASON_LOAD_COLUMNS = (
    "game_id", "play_id", "season", "week", "posteam", "defteam", "pass", "rush", "epa", "down", "ydstogo",
    "series", "series_success", "passer_player_id", "passer_player_name",
)


# --------------------------------------------------------------------------- jobs over a table folder


def _latest_season(df: DataFrame, season_col) -> int:
    (row,) = df.select(F.max(season_col).alias("s")).collect()
    if row.s is None:
        raise ValueError("the landing file holds no season")
    return int(row.s)


def _store_path(spark: SparkSession, name: str) -> str:
    from gridiron.session import scratch_path

    return scratch_path(spark, f"store-{name}")


def run_plays_season_ingest(spark: SparkSession, tables_dir: str, season: int | None = None, store_path: str | None = None) -> DataFrame:
    """Ingest the landed play file of ``tables_dir`` as season ``season``
    (default: its latest season) and return that season of the store."""
    from gridiron.sources.tables import table_path

    landing = table_path(tables_dir, "plays")
    season = season if season is not None else _latest_season(spark.read.parquet(landing), F.col("season"))
    store = store_path or _store_path(spark, "plays")
    ingest_plays_season(spark, landing, store, season)
    return read_store_season(spark, store, season).select(*[f.name for f in schemas.PLAYS.fields])


def run_participation_season_ingest(spark: SparkSession, tables_dir: str, season: int | None = None, store_path: str | None = None) -> DataFrame:
    from gridiron.sources.tables import table_path

    landing = table_path(tables_dir, "participation")
    season = season if season is not None else _latest_season(spark.read.parquet(landing), game_key_season("old_game_id"))
    store = store_path or _store_path(spark, "participation")
    ingest_participation_season(spark, landing, store, season)
    return read_store_season(spark, store, season).select(*[f.name for f in schemas.PARTICIPATION.fields], "season")


CHARTING_INGEST_COLUMNS = (
    "ftn_game_id", "game_id", "season", "week", "ftn_play_id", "play_id", "is_no_huddle", "is_motion",
    "is_play_action", "is_screen_pass", "is_rpo", "is_trick_play", "date_pulled",
)


def run_charting_season_ingest(spark: SparkSession, tables_dir: str, season: int | None = None, store_path: str | None = None) -> DataFrame:
    from gridiron.sources.tables import table_path

    landing = table_path(tables_dir, "charting")
    season = season if season is not None else _latest_season(spark.read.parquet(landing), F.col("season"))
    store = store_path or _store_path(spark, "charting")
    ingest_charting_season(spark, landing, store, season)
    return read_store_season(spark, store, season).select(*CHARTING_INGEST_COLUMNS)


def run_season_selected_load(spark: SparkSession, tables_dir: str, seasons: list[int] | None = None) -> DataFrame:
    from gridiron.sources.tables import load_plays

    return load_seasons(load_plays(spark, tables_dir), seasons).select(*SEASON_LOAD_COLUMNS)


PLAYS_SEASON_INGEST_SQL = """
SELECT play_id, game_id, old_game_id, home_team, away_team, season_type, week, posteam, posteam_type, defteam,
       yardline_100, game_date, qtr, down, ydstogo, play_type, yards_gained, shotgun, no_huddle, pass, rush,
       CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, series, series_success, passer_player_id,
       passer_player_name, rusher_player_id, rusher_player_name, receiver_player_id, receiver_player_name,
       "desc", season
FROM plays WHERE season = (SELECT max(season) FROM plays)
"""

PARTICIPATION_SEASON_INGEST_SQL = """
WITH q AS (
  SELECT *, CAST(substr(old_game_id, 1, 4) AS INTEGER)
              - CASE WHEN substr(old_game_id, 5, 2) IN ('01', '02') THEN 1 ELSE 0 END AS season
  FROM participation)
SELECT nflverse_game_id, old_game_id, CAST(play_id AS BIGINT) AS play_id, possession_team, offense_formation,
       offense_personnel, defenders_in_box, defense_personnel, number_of_pass_rushers, offense_players,
       defense_players, n_offense, n_defense, time_to_throw, was_pressure, defense_man_zone_type,
       defense_coverage_type, season
FROM q WHERE season = (SELECT max(season) FROM q)
"""

CHARTING_SEASON_INGEST_SQL = """
SELECT ftn_game_id, nflverse_game_id AS game_id, season, week, ftn_play_id, nflverse_play_id AS play_id,
       is_no_huddle, is_motion, is_play_action, is_screen_pass, is_rpo, is_trick_play, date_pulled
FROM charting WHERE season = (SELECT max(season) FROM charting)
"""

SEASON_SELECTED_LOAD_SQL = """
SELECT game_id, play_id, season, week, posteam, defteam, pass, rush,
       CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa, down, ydstogo, series, series_success,
       passer_player_id, passer_player_name
FROM plays WHERE season IN (SELECT DISTINCT season FROM plays ORDER BY season DESC LIMIT 2)
"""
