"""All-report refresh: every point equals its single-report plan, documents
round-trip, positions follow the report order, and unknown names are refused."""

from __future__ import annotations

import json
import math

import pytest

from gridiron.plans import report_jobs, reports
from gridiron.sources.tables import load_charting, load_plays, load_teams


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.fixture(scope="module")
def refreshed(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    points = report_jobs.refresh_reports(spark, sf001, None, out).collect()
    return out, points


def _single(spark, folder, name):
    plays, charting, teams = load_plays(spark, folder), load_charting(spark, folder), load_teams(spark, folder)
    cat = reports.report_catalog()
    rep = cat[name]
    if name == "qb_pa":
        return [(r.passer_player_name, r.team, r.x, r.y, float(r.r)) for r in
                reports.passer_play_action_leaderboard(plays, charting, teams).collect()]
    rows = reports.team_report_rows(reports.team_statistics(plays, [rep], charting), [rep], teams).collect()
    return [(r.team, r.team, r.x, r.y, r.r) for r in rows]


@pytest.mark.parametrize("name", reports.REPORT_NAMES)
def test_each_report_matches_its_own_plan(spark, sf001, refreshed, name):
    _, points = refreshed
    mine = sorted([(p.name, p.team, p.x, p.y, p.r) for p in points if p.report == name], key=str)
    single = sorted(_single(spark, sf001, name), key=str)
    assert len(mine) == len(single)
    for a, b in zip(mine, single):
        assert a[:2] == b[:2] and all(_close(u, v) for u, v in zip(a[2:], b[2:]))


def test_positions_follow_report_order(refreshed):
    _, points = refreshed
    by = {}
    for p in points:
        by.setdefault(p.report, []).append(p)
    for name, pts in by.items():
        pts.sort(key=lambda p: p.position)
        assert [p.position for p in pts] == list(range(1, len(pts) + 1))
        if name == "qb_pa":
            xs = [p.x for p in pts]
            known = [x for x in xs if x is not None]
            assert known == sorted(known, reverse=True)
            assert all(x is None for x in xs[len(known):])
        else:
            assert [p.team for p in pts] == sorted(p.team for p in pts)


def test_documents_round_trip(spark, refreshed):
    out, points = refreshed
    from gridiron.plans import publish

    scanned = {(r.report, r.position): r for r in publish.read_documents(spark, out).collect()}
    assert len(scanned) == len(points)
    for p in points:
        s = scanned[(p.report, p.position)]
        assert s.name == p.name and _close(s.x, p.x) and _close(s.y, p.y) and _close(s.r, p.r)
        assert (s.logo, s.color, s.primary_color, s.secondary_color) == (p.logo, p.color, p.primary_color, p.secondary_color)


def test_every_name_has_a_document(spark, refreshed):
    out, _ = refreshed
    docs = spark.read.schema("value string, report string").option("basePath", out).text(out).collect()
    assert sorted(d.report for d in docs) == sorted(reports.REPORT_NAMES)
    for d in docs:
        parsed = json.loads(d.value)
        assert isinstance(parsed, list)
        if parsed and d.report in ("off_motion", "qb_pa"):
            assert set(parsed[0]) == {"data", "primary color", "secondary color"}
        elif parsed and d.report == "epa":
            assert set(parsed[0]) == {"data", "name", "logo", "color"}


def test_empty_report_publishes_empty_array(spark, tmp_path, sf0001):
    # sf0.001 has no passer with more than 90 dropbacks.
    out = str(tmp_path / "r")
    report_jobs.refresh_reports(spark, sf0001, ["qb_pa"], out)
    (doc,) = spark.read.text(f"{out}/report=qb_pa").collect()
    assert doc.value == "[]"


def test_unknown_name_is_refused(spark, sf001, tmp_path):
    with pytest.raises(ValueError):
        report_jobs.refresh_reports(spark, sf001, ["no_such_report"], str(tmp_path / "r"))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    plays, charting, teams = load_plays(spark, sf001), load_charting(spark, sf001), load_teams(spark, sf001)
    a = sorted(map(tuple, reports.report_points(plays, charting, teams).collect()), key=str)
    b = sorted(map(tuple, reports.report_points(plays.repartition(13), charting.repartition(3), teams).collect()), key=str)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(_close(u, v) if isinstance(u, float) else u == v for u, v in zip(ra, rb))


def test_refresh_all_matches_sql(spark, sf001):
    from conftest import check_against_sql

    check_against_sql(report_jobs.run_refresh_all_reports(spark, sf001), sf001, report_jobs.REFRESH_ALL_REPORTS_SQL)


def test_refresh_by_name_matches_sql(spark, sf001):
    from conftest import check_against_sql

    check_against_sql(report_jobs.run_refresh_report_by_name(spark, sf001), sf001, report_jobs.REFRESH_EPA_REPORT_SQL)


def test_reports_by_season_match_sql(spark, data_root):
    from conftest import check_against_sql

    folder = f"{data_root}/odd"
    check_against_sql(report_jobs.run_all_reports_by_season(spark, folder), folder, report_jobs.ALL_REPORTS_BY_SEASON_SQL)


@pytest.mark.parametrize("job,name", [
    (report_jobs.run_epa_success_report, "off_succ_epa"),
    (report_jobs.run_charted_condition_report, "off_motion"),
    (report_jobs.run_passer_play_action_leaderboard, "qb_pa"),
    (report_jobs.run_short_yardage_defense_report, "def_short"),
])
def test_single_report_publishes_the_refresh_document(spark, sf001, refreshed, tmp_path, job, name):
    out, _ = refreshed
    single = str(tmp_path / "single")
    job(spark, sf001, out_dir=single)
    (a,) = spark.read.text(f"{single}/report={name}").collect()
    (b,) = spark.read.text(f"{out}/report={name}").collect()
    pa, pb = json.loads(a.value), json.loads(b.value)
    assert len(pa) == len(pb)
    for u, v in zip(pa, pb):
        assert u.keys() == v.keys()
        assert u["data"].get("name") == v["data"].get("name") and u.get("name") == v.get("name")
        for k in ("x", "y", "r"):
            assert _close(u["data"].get(k), v["data"].get(k))


def test_report_scan_matches_sql(spark, sf001):
    from conftest import check_against_sql

    check_against_sql(report_jobs.run_report_scan_json(spark, sf001), sf001, report_jobs.REPORT_SCAN_SQL)
