"""Physical plans of the reports: no Python evaluation, the team table joined
by broadcast, each input table scanned once, filters pushed into the scan."""

from __future__ import annotations

import re

import pytest

from gridiron.plans import reports
from gridiron.sources.tables import load_charting, load_plays, load_teams


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    ("epa", lambda p, c, t: reports.offense_defense_epa_report(p, t)),
    ("succ", lambda p, c, t: reports.offense_defense_success_report(p, t)),
    ("dropback", lambda p, c, t: reports.play_type_efficiency_report(p, t, "defense", "dropback")),
    ("dropback_rush", lambda p, c, t: reports.dropback_rush_epa_report(p, t)),
    ("succ_epa", lambda p, c, t: reports.epa_success_report(p, t)),
    ("downs", lambda p, c, t: reports.down_group_efficiency_report(p, t, "offense", [3, 4])),
    ("motion", lambda p, c, t: reports.charted_condition_report(p, c, t, "offense", "motion")),
    ("short", lambda p, c, t: reports.short_yardage_defense_report(p, t)),
    ("qb_pa", lambda p, c, t: reports.passer_play_action_leaderboard(p, c, t)),
]


def _relations(df):
    """Parquet relations of the optimized plan, by table (plays has posteam,
    charting has ftn_play_id or nflverse_play_id, teams has team_abbr)."""
    text = df._jdf.queryExecution().optimizedPlan().toString()
    rels = re.findall(r"Relation \[([^\]]*)\] parquet", text)
    kinds = []
    for cols in rels:
        if "posteam" in cols:
            kinds.append("plays")
        elif "nflverse_play_id" in cols:
            kinds.append("charting")
        elif "team_abbr" in cols:
            kinds.append("teams")
    return kinds


@pytest.mark.parametrize("name,build", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_plan(spark, sf001, name, build):
    plays, charting, teams = load_plays(spark, sf001), load_charting(spark, sf001), load_teams(spark, sf001)
    df = build(plays, charting, teams)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    kinds = _relations(df)
    # Short yardage aggregates its series apart from its play measures.
    assert kinds.count("plays") == (2 if name == "short" else 1)
    assert kinds.count("charting") == (1 if name in ("motion", "qb_pa") else 0)
    assert kinds.count("teams") == 1


def test_team_reports_read_plays_once(spark, sf001):
    plays, charting, teams = load_plays(spark, sf001), load_charting(spark, sf001), load_teams(spark, sf001)
    df = reports.offense_defense_success_report(plays, teams)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet", plan)) + len(re.findall(r"Scan parquet", plan)) >= 2
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*\] parquet", optimized)) == 2  # plays and teams


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.epa_success_report(load_plays(spark, sf001), load_teams(spark, sf001))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    plays_schema = [s for s in schemas if "posteam" in s]
    assert plays_schema and all("desc" not in s and "game_date" not in s for s in plays_schema)
