"""Team analytics against equivalent SQL, brute force and exact solutions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql, duckdb_rows
from gridiron.plans import team_analytics as ta
from gridiron.sources.tables import load_plays

CASES = [
    (ta.run_multi_season_team_efficiency, ta.MULTI_SEASON_TEAM_EFFICIENCY_SQL),
    (ta.run_weekly_team_efficiency, ta.WEEKLY_TEAM_EFFICIENCY_SQL),
    (ta.run_team_efficiency_by_down, ta.TEAM_EFFICIENCY_BY_DOWN_SQL),
    (ta.run_season_type_efficiency, ta.SEASON_TYPE_EFFICIENCY_SQL),
    (ta.run_home_away_efficiency, ta.HOME_AWAY_EFFICIENCY_SQL),
    (ta.run_team_rank_by_epa, ta.TEAM_RANK_BY_EPA_SQL),
    (ta.run_game_team_summary, ta.GAME_TEAM_SUMMARY_SQL),
    (ta.run_cumulative_team_epa_by_week, ta.CUMULATIVE_TEAM_EPA_BY_WEEK_SQL),
    (ta.run_team_condition_matrix, ta.TEAM_CONDITION_MATRIX_SQL),
    (ta.run_red_zone_efficiency, ta.RED_ZONE_EFFICIENCY_SQL),
    (ta.run_shotgun_efficiency, ta.SHOTGUN_EFFICIENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql)


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r.side, r.team): r for r in ta.run_team_epa_quantiles_approx(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """
        WITH p AS (SELECT posteam, defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
                   FROM plays WHERE pass = 1 OR rush = 1)
        SELECT 'offense', posteam, list(e ORDER BY e) FROM p WHERE posteam IS NOT NULL AND e IS NOT NULL GROUP BY 2
        UNION ALL
        SELECT 'defense', defteam, list(e ORDER BY e) FROM p WHERE defteam IS NOT NULL AND e IS NOT NULL GROUP BY 2""")
    assert len(got) == len(rows)
    for side, team, values in rows:
        r = got[(side, team)]
        n = len(values)
        assert r.n == n
        for q, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            allowed = set(values[lo - 1 : hi])
            assert getattr(r, name) in allowed, (side, team, name)


def test_opponent_adjustment_is_the_exact_minimiser(spark, sf001):
    got = ta.run_opponent_adjusted_epa(spark, sf001).toPandas()
    _, rows = duckdb_rows(sf001, """
        SELECT season, posteam, defteam, epa FROM plays
        WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL AND defteam IS NOT NULL
          AND epa IS NOT NULL AND NOT isnan(epa)""")
    for season in sorted({r[0] for r in rows}):
        sub = [r for r in rows if r[0] == season]
        teams = sorted({r[1] for r in sub} | {r[2] for r in sub})
        t = len(teams)
        x = np.zeros((len(sub), 1 + 2 * t))
        y = np.array([r[3] for r in sub])
        for i, r in enumerate(sub):
            x[i, 0] = 1
            x[i, 1 + teams.index(r[1])] = 1
            x[i, 1 + t + teams.index(r[2])] = 1
        pen = np.diag([0.0] + [ta.RIDGE_LAMBDA] * (2 * t))
        theta = np.linalg.solve(x.T @ x + pen, x.T @ y)
        mine = got[got.season == season].set_index("team").loc[teams]
        assert np.allclose(mine.off_rating.values, theta[1 : 1 + t], atol=1e-6)
        assert np.allclose(mine.def_rating.values, theta[1 + t :], atol=1e-6)
        assert np.allclose(mine.league_mean.values, theta[0], atol=1e-6)


def test_game_forecast_uses_earlier_weeks_only(spark, sf001):
    plays = load_plays(spark, sf001)
    got = {(r.game_id, r.season, r.week): r for r in ta.game_epa_forecast(plays).collect()}
    season = min(k[1] for k in got)
    weeks = sorted({k[2] for k in got if k[1] == season})
    assert all(r.forecast is None for k, r in got.items() if k[1:] == (season, weeks[0]))
    for week in (weeks[1], weeks[-1]):
        fitted = ta.opponent_adjusted_epa(plays.where((F.col("season") == season) & (F.col("week") < week))).collect()
        net = {r.team: r.off_rating - r.def_rating for r in fitted}
        games = [r for k, r in got.items() if k[1:] == (season, week)]
        assert games
        for r in games:
            assert math.isclose(r.forecast, net.get(r.home_team, 0) - net.get(r.away_team, 0), abs_tol=1e-9)


def test_game_outcome_by_hand(spark):
    # Made-up plays: A at home gains 1.0 a play against B's -0.5; C's guest has no play with EPA.
    rows = [("g", 1, "A", "B", "A", "B", 1, 0.5), ("g", 1, "A", "B", "A", "B", 1, 1.5), ("g", 1, "A", "B", "B", "A", 1, -0.5),
            ("g", 1, "A", "B", "B", "A", 0, 9.0), ("h", 2, "C", "A", "C", "A", 1, 1.0), ("h", 2, "C", "A", "A", "C", 1, None)]
    plays = spark.createDataFrame(
        [(g, 2020, w, h, a, p, d, x, 0, e) for g, w, h, a, p, d, x, e in rows],
        "game_id string, season int, week int, home_team string, away_team string, posteam string, defteam string, pass int, rush int, epa double",
    )
    got = {r.game_id: r for r in ta.game_epa_forecast(plays).collect()}
    assert got["g"].actual == 1.5 and got["g"].forecast is None
    assert got["h"].actual is None and got["h"].forecast < 0  # C is unknown, A did well
