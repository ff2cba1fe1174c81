"""Report jobs over a table folder: compute, publish, return the rows.

Each ``run_*`` function takes a session and the folder holding the tables
(``<tables_dir>/plays.parquet`` ...), computes one report or a set of them,
publishes the JSON documents where the report defines one, and returns the
flat rows. Published documents go to ``out_dir``, by default a folder under
``<spark.checkpoint.dir>/reports`` kept apart for each table folder.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron import schemas
from gridiron.operators.storage import materialize
from gridiron.plans import publish, reports, team_metrics
from gridiron.session import shared_dir
from gridiron.sources import ingest
from gridiron.sources.tables import load_charting, load_plays, load_teams, table_path


def reports_dir(spark: SparkSession, out_dir: str | None = None, tables_dir: str | None = None) -> str:
    """Where documents go: ``out_dir``, or a folder under the shared folder
    kept apart per table folder, so documents of different inputs never mix."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1((tables_dir or "").encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "reports", tag)


def _publish_one(rows: DataFrame, name: str, kind: str, out_dir: str | None, tables_dir: str | None = None) -> DataFrame:
    """Materialise one report's rows, publish its document, return the rows."""
    rows = materialize(rows, f"report-{name}")
    if kind == "passer":
        order = reports.passer_order()
        doc = publish.single_document(rows.withColumn("name", F.col("passer_player_name")), name, order)
    else:
        doc = publish.single_document(rows, name, [F.col("team")])
    publish.write_documents(doc, reports_dir(rows.sparkSession, out_dir, tables_dir), replace_all=False)
    return rows


# --------------------------------------------------------------------------- building blocks


def run_team_side_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_metrics.team_side_unpivot(load_plays(spark, tables_dir))


def run_play_outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_metrics.play_outcome_labels(load_plays(spark, tables_dir))


def run_team_epa_per_play(spark: SparkSession, tables_dir: str, side: str = "offense") -> DataFrame:
    return team_metrics.team_epa_per_play(load_plays(spark, tables_dir), side)


def run_team_success_rate(spark: SparkSession, tables_dir: str, side: str = "offense") -> DataFrame:
    return team_metrics.team_success_rate(load_plays(spark, tables_dir), side)


def run_series_first_play(spark: SparkSession, tables_dir: str, side: str = "offense", max_yards: int = 3) -> DataFrame:
    return team_metrics.series_first_play(load_plays(spark, tables_dir), side, max_yards)


def run_series_conversion_rate(spark: SparkSession, tables_dir: str, side: str = "offense") -> DataFrame:
    return team_metrics.series_conversion_rate(load_plays(spark, tables_dir), side)


def run_team_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_metrics.team_enrichment(load_plays(spark, tables_dir), load_teams(spark, tables_dir))


def run_passer_dropback_volume(spark: SparkSession, tables_dir: str, min_passes: int = 90) -> DataFrame:
    return team_metrics.passer_dropback_volume(load_plays(spark, tables_dir), min_passes)


# --------------------------------------------------------------------------- single reports


def run_offense_defense_epa_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = reports.offense_defense_epa_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir))
    return _publish_one(rows, "epa", "scatter", out_dir, tables_dir)


def run_offense_defense_success_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = reports.offense_defense_success_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir))
    return _publish_one(rows, "succ", "scatter", out_dir, tables_dir)


def run_play_type_efficiency_report(spark: SparkSession, tables_dir: str, side: str = "offense", play_type: str = "dropback", out_dir: str | None = None) -> DataFrame:
    rows = reports.play_type_efficiency_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir), side, play_type)
    return _publish_one(rows, f"{reports.SIDE_PREFIX[side]}_{play_type}", "scatter", out_dir, tables_dir)


def run_dropback_rush_epa_report(spark: SparkSession, tables_dir: str, side: str = "offense", out_dir: str | None = None) -> DataFrame:
    rows = reports.dropback_rush_epa_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir), side)
    return _publish_one(rows, f"{reports.SIDE_PREFIX[side]}_dropback_rush", "scatter", out_dir, tables_dir)


def run_epa_success_report(spark: SparkSession, tables_dir: str, side: str = "offense", out_dir: str | None = None) -> DataFrame:
    rows = reports.epa_success_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir), side)
    return _publish_one(rows, f"{reports.SIDE_PREFIX[side]}_succ_epa", "scatter", out_dir, tables_dir)


def run_down_group_efficiency_report(spark: SparkSession, tables_dir: str, side: str = "offense", downs: Sequence[int] = (1, 2), out_dir: str | None = None) -> DataFrame:
    rows = reports.down_group_efficiency_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir), side, downs)
    groups = {tuple(v): k for k, v in reports.DOWN_GROUPS.items()}
    group = groups.get(tuple(int(d) for d in downs))
    if group is None:
        return rows
    return _publish_one(rows, f"{reports.SIDE_PREFIX[side]}_{group}", "scatter", out_dir, tables_dir)


def run_charted_condition_report(spark: SparkSession, tables_dir: str, side: str = "offense", condition: str = "motion", out_dir: str | None = None) -> DataFrame:
    rows = reports.charted_condition_report(
        load_plays(spark, tables_dir), load_charting(spark, tables_dir), load_teams(spark, tables_dir), side, condition
    )
    name = f"{reports.SIDE_PREFIX[side]}_{reports.CONDITIONS[condition][0]}"
    return _publish_one(rows.withColumn("name", F.col("team")), name, "bubble", out_dir, tables_dir).drop("name")


def run_short_yardage_offense_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = reports.short_yardage_offense_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir))
    return _publish_one(rows, "off_short", "scatter", out_dir, tables_dir)


def run_short_yardage_defense_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    rows = reports.short_yardage_defense_report(load_plays(spark, tables_dir), load_teams(spark, tables_dir))
    return _publish_one(rows, "def_short", "scatter", out_dir, tables_dir)


def run_passer_play_action_leaderboard(spark: SparkSession, tables_dir: str, min_passes: int = reports.MIN_PASSES, out_dir: str | None = None) -> DataFrame:
    rows = reports.passer_play_action_leaderboard(
        load_plays(spark, tables_dir), load_charting(spark, tables_dir), load_teams(spark, tables_dir), min_passes
    )
    return _publish_one(rows, "qb_pa", "passer", out_dir, tables_dir)


# --------------------------------------------------------------------------- all reports


POINT_COLUMNS = ("report", "position", "name", "team", "x", "y", "r")


def refresh_reports(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None, out_dir: str | None = None, by_season: bool = False) -> DataFrame:
    """Recompute and publish the named reports (all 27 by default).

    Only the documents of these names (and seasons) are replaced. Those per
    season lie in a folder of their own beside the others. Returns the
    published points with the full label columns.
    """
    folder = reports_dir(spark, out_dir, tables_dir)
    return publish_reports(
        load_plays(spark, tables_dir),
        load_charting(spark, tables_dir),
        load_teams(spark, tables_dir),
        folder.rstrip("/") + "_by_season" if by_season else folder,
        names,
        ["season"] if by_season else [],
    )


def publish_reports(plays: DataFrame, charting: DataFrame, teams: DataFrame, folder: str, names: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the named reports over ``plays``, one set for each value of
    ``keys``, publish their documents in ``folder`` and return their points.

    Charting is only read if a named report uses it. For several reports the
    joined input is kept on the executors' disks until the points are written.
    """
    spark = plays.sparkSession
    names = list(names) if names is not None else list(reports.REPORT_NAMES)
    shared = reports.report_input(plays, charting, names)
    if len(names) > 1:
        shared = shared.persist(StorageLevel.DISK_ONLY)
    try:
        points = materialize(reports.report_points(shared, None, teams, names, keys), "report-points")
        if keys:
            wanted = shared.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(n) for n in names])).alias("report"))
        else:
            wanted = spark.createDataFrame([(n,) for n in names], "report string")
        publish.write_documents(publish.report_documents(points, wanted, keys), folder, keys, replace_all=False)
    finally:
        if len(names) > 1:
            shared.unpersist()
    return points


def run_refresh_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_reports(spark, tables_dir, None, out_dir).select(*POINT_COLUMNS)


def run_refresh_report_by_name(spark: SparkSession, tables_dir: str, name: str = "epa", out_dir: str | None = None) -> DataFrame:
    return refresh_reports(spark, tables_dir, [name], out_dir).select(*POINT_COLUMNS)


def run_all_reports_by_season(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return refresh_reports(spark, tables_dir, None, out_dir, by_season=True).select("season", *POINT_COLUMNS)


def season_reports_from_store(spark: SparkSession, tables_dir: str, season: int | None = None, store_dir: str | None = None) -> DataFrame:
    """Store one season's landed feeds lastingly, then publish that season's reports from the store.

    ``season`` is by default the latest in the landed plays, or in the stored
    ones if no plays have landed. Only this season is replaced in the stored plays, participation and charting, and only its
    partition is read for the reports. A feed that hasn't landed keeps its
    stored season. Documents go to ``<store_dir>/documents``.
    """
    if store_dir is None:
        store_dir = posixpath.join(shared_dir(spark), "seasons", hashlib.sha1(tables_dir.encode()).hexdigest()[:12])
    stores = {name: posixpath.join(store_dir, name) for name in ("plays", "participation", "charting")}
    if season is None:
        landed = ingest.landed_feed(spark, table_path(tables_dir, "plays"), schemas.PLAYS, "plays")
        plays = spark.read.parquet(stores["plays"]) if landed is None else landed
        season = plays.agg(F.max("season")).first()[0]
    ingest.ingest_plays_season(spark, table_path(tables_dir, "plays"), stores["plays"], season)
    ingest.ingest_participation_season(spark, table_path(tables_dir, "participation"), stores["participation"], season)
    ingest.ingest_charting_season(spark, table_path(tables_dir, "charting"), stores["charting"], season)
    charting = ingest.read_store_season(spark, stores["charting"], season)
    return publish_reports(
        ingest.read_store_season(spark, stores["plays"], season),
        charting.withColumnsRenamed({"game_id": "nflverse_game_id", "play_id": "nflverse_play_id"}),
        load_teams(spark, tables_dir),
        posixpath.join(store_dir, "documents"),
        keys=["season"],
    ).select("season", *POINT_COLUMNS)


def run_report_publish_json(spark: SparkSession, tables_dir: str, name: str = "off_succ_epa", out_dir: str | None = None) -> DataFrame:
    """Publish one report and return its document as ``(report, document)``."""
    refresh_reports(spark, tables_dir, [name], out_dir)
    folder = reports_dir(spark, out_dir, tables_dir)
    raw = spark.read.schema("document string, report string").option("basePath", folder).text(
        posixpath.join(folder, f"report={name}")
    )
    return raw.select("report", F.col("document"))


def run_report_scan_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish all reports, then read the documents back into rows."""
    refresh_reports(spark, tables_dir, None, out_dir)
    return publish.read_documents(spark, reports_dir(spark, out_dir, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL
# All 27 reports in long form: one row per (measure, side, team) grouped
# separately, charting joined row by row, series first plays by row_number.
# {key} is the report grouping (a constant, or the season).

_ALL_REPORTS_TEMPLATE = """
WITH p AS (
  SELECT {key} AS k, game_id, play_id, week, posteam, defteam, pass, rush, down, ydstogo, series, series_success,
         passer_player_id, passer_player_name, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays),
s AS (
  SELECT k, 'offense' AS side, posteam AS team, game_id, play_id, pass, rush, down, ydstogo, series, series_success, e
  FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT k, 'defense', defteam, game_id, play_id, pass, rush, down, ydstogo, series, series_success, e
  FROM p WHERE defteam IS NOT NULL),
m AS (
  SELECT k, side, team, 'scrimmage' AS measure, e FROM s WHERE pass = 1 OR rush = 1
  UNION ALL SELECT k, side, team, 'dropback', e FROM s WHERE pass = 1
  UNION ALL SELECT k, side, team, 'rush', e FROM s WHERE rush = 1
  UNION ALL SELECT k, side, team, 'early_downs', e FROM s WHERE (pass = 1 OR rush = 1) AND down IN (1, 2)
  UNION ALL SELECT k, side, team, 'late_downs', e FROM s WHERE (pass = 1 OR rush = 1) AND down IN (3, 4)
  UNION ALL SELECT k, side, team, 'short', e FROM s WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3),
ms AS (
  SELECT k, side, team, measure, avg(e) AS mean_epa,
         CAST(nullif(count(*) FILTER (WHERE e > 0), 0) AS DOUBLE)
           / (nullif(count(*) FILTER (WHERE e > 0), 0) + nullif(count(*) FILTER (WHERE e <= 0), 0)) AS rate
  FROM m GROUP BY k, side, team, measure),
fp AS (
  SELECT k, side, team, series_success,
         row_number() OVER (PARTITION BY k, side, game_id, series, team
                            ORDER BY play_id, series_success NULLS LAST) AS rn
  FROM s WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3),
conv AS (SELECT k, side, team, avg(series_success) AS conversion FROM fp WHERE rn = 1 GROUP BY k, side, team),
cj AS (
  SELECT s.k, s.side, s.team, s.pass, s.rush, s.e,
         c.is_screen_pass, c.is_trick_play, c.is_motion, c.is_no_huddle, c.is_rpo
  FROM s LEFT JOIN charting c ON s.game_id = c.nflverse_game_id AND s.play_id = c.nflverse_play_id),
cf AS (
  SELECT k, side, team, 'screen' AS cond, e FROM cj WHERE is_screen_pass
  UNION ALL SELECT k, side, team, 'trick', e FROM cj WHERE is_trick_play
  UNION ALL SELECT k, side, team, 'motion', e FROM cj WHERE is_motion
  UNION ALL SELECT k, side, team, 'no_huddle', e FROM cj WHERE is_no_huddle
  UNION ALL SELECT k, side, team, 'rpo', e FROM cj WHERE is_rpo),
cn AS (SELECT k, side, team, count(*) AS n_plays FROM cj WHERE pass = 1 OR rush = 1 GROUP BY k, side, team),
cs AS (
  SELECT k, side, team, cond, avg(e) AS x,
         nullif(count(*) FILTER (WHERE e > 0), 0) AS sc, nullif(count(*) FILTER (WHERE e <= 0), 0) AS fc
  FROM cf GROUP BY k, side, team, cond),
pre AS (SELECT * FROM (VALUES ('offense', 'off'), ('defense', 'def')) v(side, pre)),
team_points AS (
  SELECT o.k, 'epa' AS report, o.team, o.mean_epa AS x, d.mean_epa AS y, CAST(NULL AS DOUBLE) AS r, 'scatter' AS kind
  FROM ms o JOIN ms d ON o.k = d.k AND o.team = d.team
  WHERE o.measure = 'scrimmage' AND d.measure = 'scrimmage' AND o.side = 'offense' AND d.side = 'defense'
  UNION ALL
  SELECT o.k, 'succ', o.team, o.rate, d.rate, NULL, 'scatter'
  FROM ms o JOIN ms d ON o.k = d.k AND o.team = d.team
  WHERE o.measure = 'scrimmage' AND d.measure = 'scrimmage' AND o.side = 'offense' AND d.side = 'defense'
  UNION ALL
  SELECT ms.k, pre.pre || '_' || CASE ms.measure WHEN 'scrimmage' THEN 'succ_epa' ELSE ms.measure END,
         ms.team, ms.mean_epa, ms.rate, NULL, 'scatter'
  FROM ms JOIN pre ON pre.side = ms.side
  WHERE ms.measure IN ('scrimmage', 'dropback', 'rush', 'early_downs', 'late_downs')
  UNION ALL
  SELECT a.k, pre.pre || '_dropback_rush', a.team, a.mean_epa, b.mean_epa, NULL, 'scatter'
  FROM ms a JOIN ms b ON a.k = b.k AND a.side = b.side AND a.team = b.team JOIN pre ON pre.side = a.side
  WHERE a.measure = 'dropback' AND b.measure = 'rush'
  UNION ALL
  SELECT ms.k, pre.pre || '_short', ms.team, ms.mean_epa, conv.conversion, NULL, 'scatter'
  FROM ms JOIN conv ON conv.k = ms.k AND conv.side = ms.side AND conv.team = ms.team
  JOIN pre ON pre.side = ms.side WHERE ms.measure = 'short'
  UNION ALL
  SELECT cs.k, pre.pre || '_' || cs.cond, cs.team, cs.x, CAST(cs.sc AS DOUBLE) / (cs.sc + cs.fc),
         CAST(cs.sc + cs.fc AS DOUBLE) / cn.n_plays, 'bubble'
  FROM cs JOIN cn ON cn.k = cs.k AND cn.side = cs.side AND cn.team = cs.team JOIN pre ON pre.side = cs.side),
enriched AS (
  SELECT tp.k, tp.report, tp.team AS name, tp.team, tp.x, tp.y, tp.r, CAST(NULL AS VARCHAR) AS pid
  FROM team_points tp JOIN teams t ON t.team_abbr = tp.team
  WHERE tp.x IS NOT NULL AND tp.y IS NOT NULL AND (tp.kind <> 'bubble' OR tp.r IS NOT NULL)
    AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
    AND (tp.kind <> 'bubble' OR t.team_color2 IS NOT NULL)),
j AS (
  SELECT pl.k, pl.passer_player_id AS pid, pl.passer_player_name AS pname, pl.posteam, pl.pass, pl.e,
         c.is_play_action AS pa
  FROM p pl LEFT JOIN charting c
    ON pl.game_id IS NOT DISTINCT FROM c.nflverse_game_id AND pl.play_id IS NOT DISTINCT FROM c.nflverse_play_id
   AND pl.week IS NOT DISTINCT FROM c.week
  WHERE pl.passer_player_id IS NOT NULL AND pl.passer_player_name IS NOT NULL),
v AS (SELECT k, pid, pname, count(*) FILTER (WHERE pass = 1) AS r FROM j GROUP BY k, pid, pname HAVING r > 90),
ps AS (SELECT k, pid, pname, nullif(count(*) FILTER (WHERE e > 0), 0) AS sc,
              nullif(count(*) FILTER (WHERE e <= 0), 0) AS fc
       FROM j WHERE pa GROUP BY k, pid, pname),
px AS (SELECT k, pid, pname, posteam AS team, avg(e) AS x FROM j WHERE pa AND posteam IS NOT NULL
       GROUP BY k, pid, pname, posteam),
qb AS (
  SELECT v.k, 'qb_pa' AS report, v.pname AS name, px.team, px.x, v.r, v.pid
  FROM v JOIN px ON px.k = v.k AND px.pid = v.pid AND px.pname = v.pname
  UNION ALL
  SELECT v.k, 'qb_pa', v.pname, NULL, NULL, v.r, v.pid FROM v
  WHERE NOT EXISTS (SELECT 1 FROM px WHERE px.k = v.k AND px.pid = v.pid AND px.pname = v.pname)),
qbp AS (
  SELECT qb.k, qb.report, qb.name, qb.team, qb.x, CAST(ps.sc AS DOUBLE) / (ps.sc + ps.fc) AS y,
         CAST(qb.r AS DOUBLE) AS r, qb.pid
  FROM qb LEFT JOIN ps ON ps.k = qb.k AND ps.pid = qb.pid AND ps.pname = qb.name),
pts AS (SELECT * FROM enriched UNION ALL SELECT * FROM qbp)
SELECT {out}report,
       CAST(row_number() OVER (PARTITION BY k, report ORDER BY
            CASE WHEN report = 'qb_pa' THEN -x END ASC NULLS LAST, pid ASC NULLS LAST,
            team ASC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS position,
       name, team, x, y, r
FROM pts
"""

REFRESH_ALL_REPORTS_SQL = _ALL_REPORTS_TEMPLATE.format(key="0", out="")

ALL_REPORTS_BY_SEASON_SQL = _ALL_REPORTS_TEMPLATE.format(key="season", out="k AS season, ")

REFRESH_EPA_REPORT_SQL = f"SELECT * FROM ({REFRESH_ALL_REPORTS_SQL}) WHERE report = 'epa'"

REPORT_SCAN_SQL = f"""
WITH pts AS ({REFRESH_ALL_REPORTS_SQL}),
b AS (
  SELECT *, report = 'qb_pa' OR regexp_matches(report, '^(off|def)_(screen|trick|motion|no_huddle|rpo)$') AS bubble
  FROM pts)
SELECT b.report, b.position, b.name, b.x, b.y, b.r,
       CASE WHEN NOT b.bubble THEN t.team_logo_espn END AS logo,
       CASE WHEN NOT b.bubble THEN t.team_color END AS color,
       CASE WHEN b.bubble THEN t.team_color END AS primary_color,
       CASE WHEN b.bubble THEN t.team_color2 END AS secondary_color
FROM b LEFT JOIN teams t ON t.team_abbr = b.team
"""
