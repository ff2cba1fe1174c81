"""Weekly snapshots equal the reports over the plays until then; stored seasons stay apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, check_against_sql
from gridiron.plans import passer_analytics, report_jobs, reports, snapshots, team_analytics
from gridiron.sources.tables import load_charting, load_plays, load_teams


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_snapshots_equal_reports_over_the_plays_until_then(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = snapshots.run_weekly_report_snapshots(spark, folder, str(tmp_path / "reports"))
    plays, charting, teams = load_plays(spark, folder), load_charting(spark, folder), load_teams(spark, folder)
    for season, week in plays.groupBy("season").agg(F.max("week")).orderBy(F.desc("season")).limit(1).collect():
        for until in (week, week // 2):
            seen = plays.where((F.col("season") == season) & (F.col("week") <= until))
            want = reports.report_points(seen, charting, teams).select(*report_jobs.POINT_COLUMNS)
            snapshot = got.where((F.col("season") == season) & (F.col("week") == until))
            assert_same_rows(_rows(snapshot.select(*report_jobs.POINT_COLUMNS)), _rows(want))
    documents = spark.read.text(str(tmp_path / "reports_by_week"))
    assert documents.count() == 27 * plays.select("season", "week").distinct().count()


def test_series_that_goes_on_next_week_counts_once(spark):
    first = [(1, w, "offense", "g", 1, "A", play, ok) for w, play, ok in ((1, 5, 1), (2, 3, 0), (3, 9, 1))]
    schema = "season int, week int, side string, game_id string, series int, team string, play_id bigint, series_success int"
    got = snapshots._weekly_conversion(spark.createDataFrame(first, schema)).orderBy("week")
    assert [(r.converted, r.with_outcome) for r in got.collect()] == [(1, 1), (-1, 0), (0, 0)]


def test_movement(spark):
    points = [(1, 1, "epa", "A", 0.5, 0.5, None), (1, 3, "epa", "A", 0.5, 0.5, None), (1, 3, "epa", "B", 0.1, 0.2, None),
              (1, 4, "epa", "A", 0.6, 0.5, None), (1, 4, "qb_pa", "A", 0.6, 0.5, 99.0)]
    points = spark.createDataFrame(points, "season int, week int, report string, team string, x double, y double, r double")
    got = snapshots.report_movement(points, snapshots.neighbouring_weeks(points))
    assert sorted((r.week, r.team, r.week_before, r.x_before, r.x_after, r.moved) for r in got.collect()) == [
        (3, "A", 1, 0.5, 0.5, False), (3, "B", 1, None, 0.1, True), (4, "A", 3, 0.5, 0.6, True), (4, "B", 3, 0.1, None, True),
    ]
    far = snapshots.report_movement(points, spark.createDataFrame([(1, 4, 1)], "season int, week int, week_before int"))
    assert [(r.team, r.moved) for r in far.collect()] == [("A", True)]


def test_series_by_distance_and_passer_names_match_sql(spark, sf0001, data_root):
    for folder in (sf0001, f"{data_root}/odd"):
        check_against_sql(team_analytics.run_series_conversion_by_distance(spark, folder), folder, team_analytics.SERIES_CONVERSION_BY_DISTANCE_SQL)
        check_against_sql(passer_analytics.run_passer_names(spark, folder), folder, passer_analytics.PASSER_NAMES_SQL)


def test_stored_season_gives_its_reports_and_leaves_others(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    seasons = {s: _rows(report_jobs.season_reports_from_store(spark, sf0001, s, store)) for s in (2022, 2023)}
    want = report_jobs.refresh_reports(spark, sf0001, None, str(tmp_path / "all"), by_season=True).select("season", *report_jobs.POINT_COLUMNS)
    for season, got in seasons.items():
        assert_same_rows(got, _rows(want.where(F.col("season") == season)))
    # Nothing has landed in the second folder: the stored season is used as it stands.
    (tmp_path / "landing").mkdir()
    load_teams(spark, sf0001).write.parquet(str(tmp_path / "landing" / "teams.parquet"))
    again = report_jobs.season_reports_from_store(spark, str(tmp_path / "landing"), 2022, store)
    assert_same_rows(_rows(again), seasons[2022])
    assert spark.read.text(f"{store}/documents").count() == 2 * 27


def test_uncharted_report_reads_no_charting(spark, sf0001):
    plays, charting = load_plays(spark, sf0001), load_charting(spark, sf0001)
    read = lambda names: reports.report_input(plays, charting, names).inputFiles()
    assert not any("charting" in f for f in read(["epa", "off_short"]))
    assert any("charting" in f for f in read(["epa", "off_motion"]))
