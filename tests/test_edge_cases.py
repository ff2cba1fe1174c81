"""Small hand-worked plays that pin down the report semantics: missing and
zero EPA, one-sided success counts, teams without a logo or without plays,
the first play of a series, charted usage, and the two grains of the passer
leaderboard. The rows are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gridiron.functions import epa_or_null
from gridiron.plans import play_joins, reports, team_metrics

PLAY_COLS = (
    "game_id string, old_game_id string, play_id long, week int, posteam string, defteam string, pass int, "
    "rush int, epa double, down int, ydstogo int, series int, series_success int, passer_player_id string, "
    "passer_player_name string"
)
N = None
PLAYS = [
    ("g1", 1, "AAA", "BBB", 1, 0, 1.0, 1, 10, 1, 1, "p1"),
    ("g1", 2, "AAA", "BBB", 0, 1, -0.5, 2, 3, 1, 1, N),
    ("g1", 3, "AAA", "BBB", 0, 1, 0.0, 3, 1, 1, 0, N),
    ("g1", 4, "AAA", "BBB", 1, 0, N, 4, 2, 2, 0, "p1"),
    ("g1", 5, "BBB", "AAA", 1, 0, 2.0, 1, 10, 3, 1, "p2"),
    ("g1", 6, "BBB", "AAA", 1, 0, -1.0, 3, 3, 3, 1, "p2"),
    ("g1", 7, "BBB", "AAA", 0, 0, 0.5, 4, 4, 3, 1, N),
    ("g1", 8, N, N, 1, 0, 9.0, N, 0, N, N, N),
    ("g2", 1, "CCC", "DDD", 1, 0, 0.5, 1, 10, 1, 1, "p1"),
    ("g2", 2, "CCC", "DDD", 0, 1, 1.5, 2, 4, 1, 1, N),
    ("g2", 3, "DDD", "CCC", 1, 0, -2.0, 1, 10, 2, 0, "p3"),
    ("g2", 4, "DDD", "CCC", 0, 1, 1.0, 2, 10, 2, 0, N),
]
CHARTING = [
    ("g1", 1, True, True), ("g1", 2, True, False), ("g1", 5, False, True), ("g1", 6, True, True),
    ("g1", 7, True, False), ("g2", 1, N, True), ("g2", 3, False, False), ("g2", 99, True, True),
]
TEAMS = [
    ("AAA", "Team A", "a.png", "#a1", "#a2"), ("BBB", "Team B", "b.png", "#b1", "#b2"),
    ("CCC", "Team C", "c.png", "#c1", "#c2"), ("DDD", "Team D", N, "#d1", "#d2"),
    ("EEE", "Team E", "e.png", "#e1", "#e2"),
]


def _plays(spark, rows=PLAYS):
    return spark.createDataFrame(
        [(g, g, p, 1, pos, d, pa, ru, e, dn, ytg, se, ss, pid, pid) for g, p, pos, d, pa, ru, e, dn, ytg, se, ss, pid in rows],
        PLAY_COLS,
    )


def _charting(spark, rows=CHARTING):
    flags = ", ".join(f"{f} boolean" for f in ("is_screen_pass", "is_trick_play", "is_no_huddle", "is_rpo"))
    return spark.createDataFrame(
        [(g, p, 1, m, pa, False, False, False, False) for g, p, m, pa in rows],
        f"nflverse_game_id string, nflverse_play_id long, week int, is_motion boolean, is_play_action boolean, {flags}",
    )


def _teams(spark):
    return spark.createDataFrame(
        TEAMS, "team_abbr string, team_name string, team_logo_espn string, team_color string, team_color2 string"
    )


def _rows(df, *cols):
    return sorted((tuple(getattr(r, c) for c in cols) for r in df.collect()), key=str)


def _same(actual, expected):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        for u, v in zip(a, e):
            if isinstance(v, float):
                assert u is not None and math.isclose(u, v, abs_tol=1e-12), (a, e)
            else:
                assert u == v, (a, e)


def test_epa_per_play_skips_missing_and_null_teams(spark):
    got = _rows(team_metrics.team_epa_per_play(_plays(spark), "offense"), "team", "epa_per_play")
    _same(got, [("AAA", 1 / 6), ("BBB", 0.5), ("CCC", 1.0), ("DDD", -0.5)])


def test_success_rate_counts_zero_as_failure_and_one_sided_as_null(spark):
    got = _rows(team_metrics.team_success_rate(_plays(spark), "offense"), "team", "successes", "failures", "success_rate")
    _same(got, [("AAA", 1, 2, 1 / 3), ("BBB", 1, 1, 0.5), ("CCC", 2, None, None), ("DDD", 1, 1, 0.5)])


def test_offense_defense_epa_needs_logo_and_plays(spark):
    got = _rows(reports.offense_defense_epa_report(_plays(spark), _teams(spark)), "team", "x", "y")
    _same(got, [("AAA", 1 / 6, 0.5), ("BBB", 0.5, 1 / 6), ("CCC", 1.0, -0.5)])


def test_epa_success_drops_one_sided_team(spark):
    got = _rows(reports.epa_success_report(_plays(spark), _teams(spark), "offense"), "team", "x", "y")
    _same(got, [("AAA", 1 / 6, 1 / 3), ("BBB", 0.5, 0.5)])


def test_motion_usage_counts_unscrimmage_flagged_plays(spark):
    got = _rows(
        reports.charted_condition_report(_plays(spark), _charting(spark), _teams(spark), "offense", "motion"),
        "team", "x", "y", "r",
    )
    _same(got, [("AAA", 0.25, 0.5, 0.5), ("BBB", -0.25, 0.5, 1.0)])


def test_short_yardage_series_outcome_from_first_play(spark):
    got = _rows(reports.short_yardage_offense_report(_plays(spark), _teams(spark)), "team", "x", "y")
    _same(got, [("AAA", -0.25, 0.5), ("BBB", -1.0, 1.0)])


@pytest.mark.parametrize("min_passes,expected", [
    (0, [("p1", "AAA", 1.0, None, 3), ("p1", "CCC", 0.5, None, 3), ("p2", "BBB", 0.5, 0.5, 2), ("p3", None, None, None, 1)]),
    (2, [("p1", "AAA", 1.0, None, 3), ("p1", "CCC", 0.5, None, 3)]),
])
def test_passer_leaderboard_two_grains(spark, min_passes, expected):
    board = reports.passer_play_action_leaderboard(_plays(spark), _charting(spark), _teams(spark), min_passes)
    got = _rows(board, "passer_player_id", "team", "x", "y", "r")
    _same(got, sorted(expected, key=str))


def test_nan_epa_changes_nothing(spark):
    nan_plays = _plays(spark).withColumn("epa", F.when(F.col("epa").isNull(), F.lit(float("nan"))).otherwise(F.col("epa")))
    cleaned = nan_plays.withColumn("epa", epa_or_null("epa"))
    a = _rows(reports.epa_success_report(cleaned, _teams(spark), "offense"), "team", "x", "y")
    b = _rows(reports.epa_success_report(_plays(spark), _teams(spark), "offense"), "team", "x", "y")
    assert a == b


def test_null_join_keys_match(spark):
    rows = [r if r[1] != 1 or r[0] != "g1" else (None, 1, *r[2:]) for r in PLAYS]
    charting = [c if (c[0], c[1]) != ("g1", 1) else (None, 1, *c[2:]) for c in CHARTING]
    got = _rows(
        reports.charted_condition_report(_plays(spark, rows), _charting(spark, charting), _teams(spark), "offense", "motion"),
        "team", "x", "y", "r",
    )
    _same(got, [("AAA", 0.25, 0.5, 0.5), ("BBB", -0.25, 0.5, 1.0)])


def test_duplicated_participation_key_doubles_the_play(spark):
    part = spark.createDataFrame(
        [("g1", 1, "SHOTGUN"), ("g1", 1, "SHOTGUN"), ("g1", 2, "SINGLEBACK")],
        "old_game_id string, play_id long, offense_formation string",
    )
    for c in play_joins.PARTICIPATION_COLUMNS:
        if c not in part.columns:
            part = part.withColumn(c, F.lit(None).cast("string"))
    plays = _plays(spark).withColumn("season", F.lit(2023))
    joined = play_joins.plays_with_participation(plays, part)
    assert joined.where("game_id = 'g1' AND play_id = 1").count() == 2
    assert joined.count() == len(PLAYS) + 1
