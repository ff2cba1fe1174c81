"""The play corrections feed: latest revisions, version history, merges into
the play table, and what the corrections change.

Delivery is at least once: a redelivered copy has the same ``update_id`` and
counts once. A play's latest revision is the one with the greatest
``released_at``, ties broken by the greatest ``update_id``, whatever order the
rows arrived in. Picking it is a ``max`` over a struct ordered by those two
fields: an algebraic aggregate combined map-side, with no sort or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.operators.storage import replace_table
from gridiron.plans import reports
from gridiron.sources.tables import load_play_updates, load_plays, load_teams

KEY = ("game_id", "play_id")
# Play columns a revision carries and the merged table keeps.
REVISED_COLUMNS = (
    "old_game_id", "season", "week", "posteam", "defteam", "play_type", "pass", "rush", "down",
    "ydstogo", "epa", "series", "series_success", "passer_player_id", "passer_player_name",
)
# Days after the game-day midnight after which a revision counts as late.
LATE_AFTER_DAYS = 7


def _latest_struct(columns: Sequence[str]):
    return F.max(F.struct(F.col("released_at"), F.col("update_id"), *[F.col(c) for c in columns])).alias("_latest")


def latest_revisions(updates: DataFrame, columns: Sequence[str] = REVISED_COLUMNS) -> DataFrame:
    """Per play key: the latest revision's values, ``update_id``, ``released_at``,
    the number of distinct revisions and the first release time."""
    agg = updates.groupBy(*KEY).agg(
        _latest_struct(columns),
        F.countDistinct("update_id").alias("n_revisions"),
        F.min("released_at").alias("first_released_at"),
    )
    return agg.select(
        *KEY,
        F.col("_latest.update_id").alias("update_id"),
        F.col("_latest.released_at").alias("released_at"),
        *[F.col(f"_latest.{c}").alias(c) for c in columns],
        "n_revisions",
        "first_released_at",
    )


def latest_play_versions(updates: DataFrame) -> DataFrame:
    latest = latest_revisions(updates, ("epa", "down", "ydstogo", "series_success", "passer_player_name"))
    return latest.select(
        *KEY, "update_id", "released_at", "epa", "down", "ydstogo", "series_success", "passer_player_name",
        "n_revisions", "first_released_at",
    )


def play_version_history(updates: DataFrame) -> DataFrame:
    """Validity interval of every revision: from its release to the next one's.

    Windows run per play key over its few revisions.
    """
    revisions = updates.dropDuplicates(["update_id"])
    order = Window.partitionBy(*KEY).orderBy("released_at", "update_id")
    nxt = F.lead("released_at").over(order)
    return revisions.select(
        "update_id", *KEY,
        F.row_number().over(order).cast("int").alias("version"),
        F.col("released_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("update_id").over(order).isNull().alias("is_current"),
        "epa",
    )


def late_correction_summary(updates: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (season, week): revisions, those released more than ``days`` days
    after the game-day midnight, and their share. Release times and game days
    are both wall-clock UTC values without a zone."""
    revisions = updates.dropDuplicates(["update_id"])
    game_day = F.to_timestamp_ntz(F.substring("old_game_id", 1, 8), F.lit("yyyyMMdd"))
    late = F.col("released_at") > game_day + F.make_interval(days=F.lit(days))
    agg = revisions.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.count_if(late).alias("n_late")
    )
    return agg.withColumn("late_share", F.col("n_late") / F.col("n_revisions"))


def merge_corrections(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the corrections feed into a play table, one row per key.

    ``store`` has the play columns plus ``revision_update_id`` and
    ``revision_released_at`` (null for rows never revised), so the merge can
    be rerun on its own output: a key keeps whichever of its stored revision
    and the feed's revisions is latest, and merging the same feed twice
    changes nothing. Keys new to the table are inserted.
    """
    return merge_with_conflicts(store, updates).drop("conflict")


def merge_with_conflicts(store: DataFrame, updates: DataFrame) -> DataFrame:
    """``merge_corrections`` with a flag ``conflict``: no revision settles which of a play's differing rows is right."""
    cols = list(REVISED_COLUMNS)
    stored = store.select(
        *KEY, *cols,
        F.col("revision_update_id").alias("update_id"),
        F.col("revision_released_at").alias("released_at"),
        F.col("revision_update_id").isNotNull().alias("_revised"),
    )
    feed = updates.select(*KEY, *cols, "update_id", "released_at", F.lit(True).alias("_revised"))
    candidates = stored.unionByName(feed)
    row = F.struct("_revised", "released_at", "update_id", *cols)
    merged = candidates.groupBy(*KEY).agg(F.max(row).alias("_row"), F.min(row).alias("_least"))
    return merged.select(
        *KEY,
        *[F.col(f"_row.{c}").alias(c) for c in cols],
        F.when(F.col("_row._revised"), F.col("_row.update_id")).alias("revision_update_id"),
        F.when(F.col("_row._revised"), F.col("_row.released_at")).alias("revision_released_at"),
        (~F.col("_row._revised") & ~F.col("_row").eqNullSafe(F.col("_least"))).alias("conflict"),
    )


def plays_as_store(plays: DataFrame) -> DataFrame:
    """Plays with empty revision columns, ready to be merged into."""
    return plays.select(
        *KEY, *REVISED_COLUMNS,
        F.lit(None).cast("long").alias("revision_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("revision_released_at"),
    )


def epa_revision_audit(plays: DataFrame, updates: DataFrame) -> DataFrame:
    """Per key in both plays and the feed: stored EPA (mean of non-missing),
    latest corrected EPA, the change and the number of revisions."""
    original = plays.groupBy(*KEY).agg(F.avg("epa").alias("original_epa"))
    latest = latest_revisions(updates, ("epa",)).select(*KEY, F.col("epa").alias("latest_epa"), "n_revisions")
    j = original.join(latest, list(KEY), "inner")
    return j.select(
        *KEY, "original_epa", "latest_epa", (F.col("latest_epa") - F.col("original_epa")).alias("epa_change"), "n_revisions"
    )


def corrected_report_diff(plays: DataFrame, updates: DataFrame, teams: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """How applying the corrections moves each team in the offensive
    EPA-against-success report."""
    before = reports.epa_success_report(plays, teams, "offense").select(
        "team", F.col("x").alias("x_before"), F.col("y").alias("y_before")
    )
    corrected = merge_corrections(plays_as_store(plays), updates)
    after = reports.epa_success_report(corrected, teams, "offense").select(
        "team", F.col("x").alias("x_after"), F.col("y").alias("y_after")
    )
    j = before.join(after, "team", "full")

    def moved(a, b):
        return F.coalesce(F.abs(F.col(a) - F.col(b)) > tolerance, F.col(a).isNull() != F.col(b).isNull())

    changed = moved("x_before", "x_after") | moved("y_before", "y_after")
    return j.select("team", "x_before", "y_before", "x_after", "y_after", changed.alias("changed"))


# --------------------------------------------------------------------------- jobs over a table folder


MERGED_COLUMNS = (*KEY, *REVISED_COLUMNS, "revision_update_id", "revision_released_at")


def run_play_corrections_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the feed into the play table and write the result partitioned by season."""
    plays = load_plays(spark, tables_dir)
    merged = merge_corrections(plays_as_store(plays), load_play_updates(spark, tables_dir))
    return replace_table(merged, out_dir, "plays-corrected", ["season"]).select(*MERGED_COLUMNS)


def run_latest_play_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_play_versions(load_play_updates(spark, tables_dir))


def run_play_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_version_history(load_play_updates(spark, tables_dir))


def run_late_correction_summary(spark: SparkSession, tables_dir: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    return late_correction_summary(load_play_updates(spark, tables_dir), days)


def run_epa_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return epa_revision_audit(load_plays(spark, tables_dir), load_play_updates(spark, tables_dir))


def run_corrected_report_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrected_report_diff(load_plays(spark, tables_dir), load_play_updates(spark, tables_dir), load_teams(spark, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL

LATEST_PLAY_VERSIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM play_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY released_at DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY game_id, play_id) AS n_revisions,
             min(released_at) OVER (PARTITION BY game_id, play_id) AS first_released_at
      FROM u)
SELECT game_id, play_id, update_id, released_at, e AS epa, down, ydstogo, series_success, passer_player_name,
       n_revisions, first_released_at
FROM r WHERE rn = 1
"""

PLAY_VERSION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM play_updates)
SELECT update_id, game_id, play_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       released_at AS valid_from,
       lead(released_at) OVER w AS valid_to,
       lead(update_id) OVER w IS NULL AS is_current,
       e AS epa
FROM u WINDOW w AS (PARTITION BY game_id, play_id ORDER BY released_at, update_id)
"""

LATE_CORRECTION_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM play_updates),
l AS (SELECT season, week,
             released_at > CAST(strptime(substr(old_game_id, 1, 8), '%Y%m%d') AS TIMESTAMP) + INTERVAL 7 DAY AS late
      FROM u)
SELECT season, week, count(*) AS n_revisions, count(*) FILTER (WHERE late) AS n_late,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM l GROUP BY season, week
"""

EPA_REVISION_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM play_updates),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY released_at DESC, update_id DESC) AS rn,
             count(*) OVER (PARTITION BY game_id, play_id) AS n_revisions
      FROM u),
o AS (SELECT game_id, play_id, avg(CASE WHEN isnan(epa) THEN NULL ELSE epa END) AS original_epa
      FROM plays GROUP BY game_id, play_id)
SELECT o.game_id, o.play_id, o.original_epa, r.e AS latest_epa, r.e - o.original_epa AS epa_change, r.n_revisions
FROM o JOIN r ON r.game_id = o.game_id AND r.play_id = o.play_id AND r.rn = 1
"""
