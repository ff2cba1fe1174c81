"""Each report and building block equals its equivalent SQL on DuckDB."""

from __future__ import annotations

import pytest

from conftest import check_against_sql
from gridiron.plans import report_jobs, reports, team_metrics

CASES = [
    (report_jobs.run_team_side_unpivot, team_metrics.TEAM_SIDE_UNPIVOT_SQL),
    (report_jobs.run_play_outcome_labels, team_metrics.PLAY_OUTCOME_LABELS_SQL),
    (report_jobs.run_team_epa_per_play, team_metrics.TEAM_EPA_PER_PLAY_SQL),
    (report_jobs.run_team_success_rate, team_metrics.TEAM_SUCCESS_RATE_SQL),
    (report_jobs.run_series_first_play, team_metrics.SERIES_FIRST_PLAY_SQL),
    (report_jobs.run_series_conversion_rate, team_metrics.SERIES_CONVERSION_RATE_SQL),
    (report_jobs.run_team_enrichment, team_metrics.TEAM_ENRICHMENT_SQL),
    (report_jobs.run_passer_dropback_volume, team_metrics.PASSER_DROPBACK_VOLUME_SQL),
    (report_jobs.run_offense_defense_epa_report, reports.OFFENSE_DEFENSE_EPA_SQL),
    (report_jobs.run_offense_defense_success_report, reports.OFFENSE_DEFENSE_SUCCESS_SQL),
    (report_jobs.run_play_type_efficiency_report, reports.PLAY_TYPE_EFFICIENCY_SQL),
    (report_jobs.run_dropback_rush_epa_report, reports.DROPBACK_RUSH_EPA_SQL),
    (report_jobs.run_epa_success_report, reports.EPA_SUCCESS_SQL),
    (report_jobs.run_down_group_efficiency_report, reports.DOWN_GROUP_EFFICIENCY_SQL),
    (report_jobs.run_charted_condition_report, reports.CHARTED_CONDITION_SQL),
    (report_jobs.run_short_yardage_offense_report, reports.SHORT_YARDAGE_OFFENSE_SQL),
    (report_jobs.run_short_yardage_defense_report, reports.SHORT_YARDAGE_DEFENSE_SQL),
    (report_jobs.run_passer_play_action_leaderboard, reports.PASSER_PLAY_ACTION_LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:10], ids=[c[0].__name__.removeprefix("run_") for c in CASES[:10]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    check_against_sql(job(spark, odd), odd, sql)
