"""What reports foretell, against a plain computation play by play. Rows built here are made up for the tests."""

import pytest

from gridiron.plans import snapshots
from gridiron.sources.tables import load_charting, load_plays, load_teams

POINTS = "season int, week int, report string, team string, x double, y double, r double"


def test_correlations_match_a_plain_computation(spark, data_root):
    folder = f"{data_root}/odd"
    plays = load_plays(spark, folder)
    rows = plays.select("season", "week", "posteam", "defteam", "pass", "rush", "epa").toPandas()
    rows = rows[((rows["pass"] == 1) | (rows["rush"] == 1)) & rows["epa"].notna()]
    points = snapshots.weekly_report_points(plays, load_charting(spark, folder), load_teams(spark, folder)).toPandas()
    points = points[points["report"].isin(["epa", "off_motion"]) & points["week"].isin([1, 9])]
    want = {}
    for p in points.itertuples():
        later = rows[(rows["season"] == p.season) & (rows["week"] > p.week)]
        outcome = later[later["posteam"] == p.team]["epa"].mean() - later[later["defteam"] == p.team]["epa"].mean()
        if outcome == outcome:
            for measure in "xyr" if p.report == "off_motion" else "xy":
                want.setdefault((p.report, measure, p.week), []).append((getattr(p, measure), outcome))
    got = {(r.report, r.measure, r.week): r for r in snapshots.run_report_predictive_value(spark, folder).collect()}
    assert want and {k for k in got if k[0] in ("epa", "off_motion") and k[2] in (1, 9)} == set(want)
    for key, pairs in want.items():
        assert got[key].n_teams == len(pairs)
        if len(pairs) >= 3:
            mx, my = (sum(v) / len(pairs) for v in zip(*pairs))
            over = sum((a - mx) * (b - my) for a, b in pairs)
            under = (sum((a - mx) ** 2 for a, _ in pairs) * sum((b - my) ** 2 for _, b in pairs)) ** 0.5
            assert got[key].correlation == pytest.approx(over / under, abs=1e-9)


def test_few_teams_and_equal_values_have_no_correlation(spark):
    points = [(1, 1, "a", t, x, 5.0, None) for t, x in (("A", 1.0), ("B", 2.0), ("C", 3.0))]
    points += [(1, 2, "a", "A", 1.0, 1.0, None), (1, 1, "qb_pa", "A", 1.0, 1.0, 1.0)]
    outcomes = [(1, w, t, o) for w in (1, 2) for t, o in (("A", 0.3), ("B", 0.2), ("C", 0.1))]
    got = snapshots.predictive_value(spark.createDataFrame(points, POINTS), spark.createDataFrame(outcomes, "season int, week int, team string, outcome double"))
    assert sorted(map(tuple, got.collect())) == [("a", "x", 1, 3, pytest.approx(-1)), ("a", "x", 2, 1, None), ("a", "y", 1, 3, None), ("a", "y", 2, 1, None)]
