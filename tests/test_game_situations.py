"""Drives, fourth downs and passing habits. Plays built here are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from conftest import check_against_sql

from gridiron.operators.storage import read_stored
from gridiron.plans import game_situations as gs

PLAYS = "season int, game_id string, play_id bigint, posteam string, qtr int, down int, play_type string, yardline_100 int, epa double"


def test_drives_match_sql(spark, sf0001, tmp_path):
    check_against_sql(gs.run_game_drives(spark, sf0001, str(tmp_path)), sf0001, gs.GAME_DRIVES_SQL)
    assert "posteam" in read_stored(spark, str(tmp_path / "conflicting_plays")).columns


def test_drives_by_hand(spark):
    rows = [
        (1, None, 1, None, "kickoff", 35, None),
        (2, "AAA", 1, 1, "run", 75, 0.5),
        (2, " aaa ", 1, 1, "run", 75, 0.5),  # the same play again
        (3, None, 1, None, None, None, None),  # a timeout ends nothing
        (4, "AAA", 1, 2, "pass", 70, None),
        (5, "BBB", 1, 1, "run", 40, 1.0),  # in conflict with the next row
        (5, "BBB", 1, 1, "run", 41, 1.0),
        (6, "AAA", 2, 3, "pass", 66, 0.25),
        (7, None, 2, None, "kickoff", 35, None),
        (8, "AAA", 2, 1, "run", 80, None),
        (9, "AAA", 3, 1, "punt", None, None),
        (10, "BBB", 3, 1, None, 9, 2.0),
    ]
    once = gs.plays_once(spark.createDataFrame([(2020, "g", *r) for r in rows], PLAYS))
    assert [r.play_id for r in once.where("conflict").collect()] == [5]
    assert sorted(tuple(r)[2:] for r in gs.game_drives(once).collect()) == [
        (1, "AAA", 2, 75, 3, 0.75, "pass"),
        (2, "AAA", 8, 80, 1, None, "run"),
        (3, "AAA", 9, None, 1, None, "punt"),
        (4, "BBB", 10, 9, 1, 2.0, None),
    ]


def test_fourth_downs_match_sql(spark, sf001, tmp_path):
    check_against_sql(gs.run_fourth_down_decisions(spark, sf001, out_dir=str(tmp_path)), sf001, gs.FOURTH_DOWN_DECISIONS_SQL)
    assert read_stored(spark, str(tmp_path / "choice_values")).where("n_plays < 5 or value is null").isEmpty()


def test_fourth_downs_are_judged_against_the_best_known_choice(spark):
    rows = [(2020, "A", 1, 3, "go", 2, 4.0), (2020, "A", 1, 3, "punt", 1, -1.0), (2020, "B", 1, 3, "punt", 1, 0.0), (2021, "B", 1, 4, "go", 2, 1.0)]
    choices = spark.createDataFrame(rows, "season int, team string, distance int, zone int, choice string, n bigint, epa double")
    got = gs.fourth_down_decisions(choices, gs.choice_values(choices, 2))
    assert sorted(map(tuple, got.collect())) == [(2020, "A", 3, 2, 3, pytest.approx(2.5 / 3)), (2020, "B", 1, 0, 1, 2.5), (2021, "B", 2, 2, 0, None)]


def test_pass_chances_minimise_the_penalised_loss():
    rnd = np.random.default_rng(5)
    rows = pd.DataFrame({"down": rnd.integers(1, 4, 80), "distance": rnd.integers(1, 3, 80), "zone": rnd.integers(0, 3, 80), "qtr": rnd.integers(1, 5, 80)})
    rows["passes"] = (rnd.random(80) < 0.3 + 0.15 * rows["down"]).astype(int)
    keys = ["down", "distance", "zone", "qtr"]
    cells = rows.groupby(keys, as_index=False).agg(n=("passes", "size"), passes=("passes", "sum"))
    got = rows.merge(gs.fit_pass_chances(cells)[[*keys, "chance"]], on=keys)
    pair = got["down"] * 10 + got["distance"]
    x = np.column_stack([np.ones(80), *[(c == v) for c in (pair, got["zone"], got["qtr"]) for v in sorted(set(c))]]).astype(float)
    b = np.zeros(x.shape[1])
    for _ in range(20_000):  # plain descent over single plays
        b -= 0.01 * (x.T @ (1 / (1 + np.exp(-x @ b)) - got["passes"]) + 2 * np.r_[0, b[1:]])
    assert np.allclose(got["chance"], 1 / (1 + np.exp(-x @ b)), atol=1e-7)
    assert gs.fit_pass_chances(cells.assign(passes=cells["n"])).empty


def test_passing_over_expected_sums_to_zero(spark, sf0001):
    got = gs.run_pass_rate_over_expected(spark, sf0001).toPandas()
    assert len(got) and ((got["n_plays"] * got["over_expected"]).groupby(got["season"]).sum().abs() < 1e-6).all()
    assert got["expected_pass_rate"].between(0, 1).all()
