"""Corrections feed: equivalent SQL, a brute-force merge, rerun and order invariance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, duckdb_rows
from gridiron.plans import corrections as c
from gridiron.sources.tables import load_play_updates, load_plays, load_teams

CASES = [
    (c.run_latest_play_versions, c.LATEST_PLAY_VERSIONS_SQL),
    (c.run_play_version_history, c.PLAY_VERSION_HISTORY_SQL),
    (c.run_late_correction_summary, c.LATE_CORRECTION_SUMMARY_SQL),
    (c.run_epa_revision_audit, c.EPA_REVISION_AUDIT_SQL),
]
IDS = [x[0].__name__.removeprefix("run_") for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql)


def _nan_free(v):
    return None if isinstance(v, float) and v != v else v


def test_upsert_matches_brute_force(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = {(r.game_id, r.play_id): r for r in c.run_play_corrections_upsert(spark, folder, str(tmp_path / "m")).collect()}
    cols = ", ".join(c.REVISED_COLUMNS)
    _, plays = duckdb_rows(folder, f"SELECT game_id, play_id, {cols} FROM plays")
    _, updates = duckdb_rows(folder, f"SELECT game_id, play_id, {cols}, update_id, released_at FROM play_updates")
    n = len(c.REVISED_COLUMNS)
    latest = {}
    for row in updates:
        key = row[:2]
        order = (row[-1], row[-2])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, row)
    by_key = {}
    for row in plays:
        by_key.setdefault(row[:2], []).append(tuple(_nan_free(v) for v in row[2:]))
    assert set(got) == set(by_key) | set(latest)
    for key, r in got.items():
        values = tuple(_nan_free(getattr(r, col)) for col in c.REVISED_COLUMNS)
        if key in latest:
            row = latest[key][1]
            assert values == tuple(_nan_free(v) for v in row[2 : 2 + n])
            assert r.revision_update_id == row[-2]
        else:
            assert values in by_key[key]
            assert r.revision_update_id is None


def test_upsert_rerun_and_delivery_order(spark, sf001):
    plays = load_plays(spark, sf001)
    updates = load_play_updates(spark, sf001)
    once = c.merge_corrections(c.plays_as_store(plays), updates)
    twice = c.merge_corrections(once, updates)
    shuffled = c.merge_corrections(c.plays_as_store(plays), updates.orderBy("released_at").repartition(7))
    base = sorted(map(tuple, once.collect()), key=str)
    assert base == sorted(map(tuple, twice.collect()), key=str)
    assert base == sorted(map(tuple, shuffled.collect()), key=str)


def test_late_revision_never_overwrites_newer(spark):
    # Made-up revisions of one play: the newest is delivered first.
    t = dt.datetime(2023, 9, 10, 12, 0)
    cols = ", ".join(f"{x} {ty}" for x, ty in [
        ("game_id", "string"), ("play_id", "long"), ("old_game_id", "string"), ("season", "int"), ("week", "int"),
        ("posteam", "string"), ("defteam", "string"), ("play_type", "string"), ("pass", "int"), ("rush", "int"),
        ("down", "int"), ("ydstogo", "int"), ("epa", "double"), ("series", "int"), ("series_success", "int"),
        ("passer_player_id", "string"), ("passer_player_name", "string"), ("update_id", "long"),
        ("released_at", "timestamp")])
    base = ["g", 1, "20230910_g", 2023, 1, "AAA", "BBB", "pass", 1, 0, 1, 10]
    rows = [
        (*base, 0.5, 1, 1, "p", "P", 10, t + dt.timedelta(days=2)),
        (*base, -0.5, 1, 1, "p", "P", 11, t),
        (*base, 0.5, 1, 1, "p", "P", 10, t + dt.timedelta(days=2)),
    ]
    updates = spark.createDataFrame(rows, cols)
    (r,) = c.latest_play_versions(updates).collect()
    assert (r.update_id, r.epa, r.n_revisions) == (10, 0.5, 2)


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from gridiron.streaming import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check_against_sql(c.run_late_correction_summary(spark, sf001), sf001, c.LATE_CORRECTION_SUMMARY_SQL)
        check_against_sql(c.run_play_version_history(spark, sf001), sf001, c.PLAY_VERSION_HISTORY_SQL)
        check_against_sql(jobs.run_hourly_revision_counts_stream(spark, sf001), sf001, jobs.HOURLY_REVISION_COUNTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_report_diff_by_hand(spark, sf0001):
    """Made-up plays of three teams: one correction moves a success, another takes a play from one team to the next."""
    teams = load_teams(spark, sf0001)
    one, two, three = [r.team_abbr for r in teams.where("team_name is not null and team_logo_espn is not null and team_color is not null").orderBy("team_abbr").limit(3).collect()]
    kinds = {"posteam": "string", "defteam": "string", "old_game_id": "string", "play_type": "string", "passer_player_id": "string",
             "passer_player_name": "string", "epa": "double"}
    schema = "game_id string, play_id long, " + ", ".join(f"{x} {kinds.get(x, 'int')}" for x in c.REVISED_COLUMNS)

    def play(play_id, team, epa):
        given = {"posteam": team, "epa": epa, "pass": 1, "rush": 0}
        return ("g", play_id, *[given.get(x) for x in c.REVISED_COLUMNS])

    plays = [play(1, one, 1.0), play(2, one, -1.0), play(3, one, 3.0), play(4, two, 2.0), play(5, two, -1.0), play(6, three, 1.0), play(7, three, -2.0)]
    updates = [(*play(2, one, 0.5), 1), (*play(2, one, -3.0), 2), (*play(3, two, 5.0), 3), (*play(6, three, 1.0), 4)]
    feed = spark.createDataFrame(updates, schema + ", update_id long").withColumn("released_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")))
    got = {r.team: tuple(r)[1:] for r in c.corrected_report_diff(spark.createDataFrame(plays, schema), feed, teams).collect()}
    assert got == {
        one: (pytest.approx(1.0), pytest.approx(2 / 3), pytest.approx(-1.0), pytest.approx(0.5), True),
        two: (pytest.approx(0.5), pytest.approx(0.5), pytest.approx(2.0), pytest.approx(2 / 3), True),
        three: (pytest.approx(-0.5), pytest.approx(0.5), pytest.approx(-0.5), pytest.approx(0.5), False),
    }
