"""Player ratings against a dense solution of the same equations."""

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from gridiron.plans import player_ratings
from gridiron.sources.tables import load_participation, load_plays


def dense(plays, participation, ridge=1000.0):
    """All plays as one matrix with a column per player and unit, solved directly."""
    plays = plays[((plays["pass"] == 1) | (plays["rush"] == 1)) & plays["epa"].notna()]
    epa = plays.groupby(["old_game_id", "play_id"])["epa"].mean()
    on_field = {}
    for row in participation.itertuples():
        both = on_field.setdefault((row.old_game_id, row.play_id), (set(), set()))
        for ids, text in zip(both, (row.offense_players, row.defense_players)):
            ids |= {p.strip() for p in (text or "").split(";")} - {""}
    used = [(value, *on_field[key]) for key, value in epa.items() if all(on_field.get(key, [()]))]
    players = sorted({(p, "offense") for _, o, _ in used for p in o} | {(p, "defense") for _, _, d in used for p in d})
    place = {player: i for i, player in enumerate(players)}
    a = np.zeros((len(used), len(players) + 1))
    a[:, -1] = 1
    for i, (_, offense, defense) in enumerate(used):
        a[i, [place[p, "offense"] for p in offense] + [place[p, "defense"] for p in defense]] = 1
    left = a.T @ a + np.diag([ridge] * len(players) + [0])
    rating = np.linalg.solve(left, a.T @ np.array([value for value, _, _ in used]))
    return {player: (int(a[:, i].sum()), rating[i]) for player, i in place.items()}


def compare(plays, participation):
    got = player_ratings.player_adjusted_epa(plays, participation).collect()
    expected = dense(plays.toPandas(), participation.toPandas())
    assert {(r.player_id, r.unit): r.n_plays for r in got} == {k: n for k, (n, _) in expected.items()}
    assert max(abs(r.rating - expected[r.player_id, r.unit][1]) for r in got) < 1e-7


def test_ratings_equal_the_dense_solution(spark, sf001):
    compare(load_plays(spark, sf001), load_participation(spark, sf001))


PLAYS = "old_game_id string, play_id long, pass int, rush int, epa double"
PARTICIPATION = "old_game_id string, play_id long, offense_players string, defense_players string"


def test_odd_rows(spark):
    """Made-up rows: repeats, players on both units, empty and missing lists, plays without EPA."""
    plays = [("g", i, i % 2, 1 - i % 2, 0.1 * i) for i in range(8)] + [("g", 1, 1, 0, 3.0), ("g", 8, 0, 0, 9.0), ("g", 9, 1, 0, None), ("h", 1, 1, 0, 5.0)]
    lists = [("g", i, f"a; b{i % 3};;a", f" c ;a;d{i % 2}") for i in range(10)] + [("g", 1, "z", "c"), ("g", 2, "a; b2;;a", " c ;a;d0"), ("h", 1, None, "c")]
    compare(spark.createDataFrame(plays, PLAYS).repartition(3), spark.createDataFrame(lists, PARTICIPATION).repartition(3))


@pytest.mark.parametrize("lists", [[], [("g", 1, "", "c")]])
def test_no_rated_play(spark, lists):
    plays = spark.createDataFrame([("g", 1, 1, 0, 1.0)], PLAYS)
    assert player_ratings.player_adjusted_epa(plays, spark.createDataFrame(lists, PARTICIPATION)).collect() == []


@pytest.mark.parametrize("times", [1, 40])
def test_more_plays_of_the_same_players_add_no_pairs(spark, monkeypatch, times):
    monkeypatch.setattr(player_ratings, "COUNTED", 20)
    monkeypatch.setattr(player_ratings, "HELD", 8)
    plays = [(0.5, [0, 2]), (1.0, [0, 1, 3]), (0.1, [1, 3])] * times
    numbered = spark.createDataFrame(plays, "epa double, players array<int>").repartition(3)
    rows = player_ratings._shared_plays(numbered, 4).collect()
    shared = {(r.a, b): n for r in rows for b, n in zip(r.b, r.plays)}
    assert sum(len(r.b) for r in rows) == len(shared)
    assert shared == Counter(pair for _, who in plays for pair in combinations_with_replacement([*who, 4], 2))
