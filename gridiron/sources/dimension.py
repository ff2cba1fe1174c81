"""Team dimension load with its uniqueness check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridiron.operators.teams import duplicate_or_null_codes, ready_flags
from gridiron.sources.tables import load_teams


class TeamCodeError(ValueError):
    """The team table has a null or repeated team code."""


def validated_teams(teams: DataFrame) -> DataFrame:
    """Teams with readiness flags; raises when a code is null or repeated.

    The check aggregates by code and fetches at most a few offending codes.
    """
    bad = duplicate_or_null_codes(teams).limit(5).collect()
    if bad:
        raise TeamCodeError(f"team_abbr must be unique and non-null; offending codes: {[r.team_abbr for r in bad]}")
    return ready_flags(teams).select(
        "team_abbr", "team_name", "team_logo_espn", "team_color", "team_color2", "scatter_ready", "bubble_ready"
    )


def run_team_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_teams(load_teams(spark, tables_dir))


TEAM_DIMENSION_LOAD_SQL = """
SELECT team_abbr, team_name, team_logo_espn, team_color, team_color2,
       team_name IS NOT NULL AND team_logo_espn IS NOT NULL AND team_color IS NOT NULL AS scatter_ready,
       team_name IS NOT NULL AND team_logo_espn IS NOT NULL AND team_color IS NOT NULL
         AND team_color2 IS NOT NULL AS bubble_ready
FROM teams
"""
