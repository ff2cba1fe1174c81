"""Team dimension: validation and enrichment of team-level metrics.

The team table is a fixed dimension (one row per team code). It is joined
after aggregation, when the metric side has one row per team, so both sides
are small and the planner broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Attributes a team needs to be drawn as a scatter point, and as a bubble.
SCATTER_REQUIRED = ("team_name", "team_logo_espn", "team_color")
BUBBLE_REQUIRED = ("team_name", "team_logo_espn", "team_color", "team_color2")


def ready_flags(teams: DataFrame) -> DataFrame:
    """Teams with ``scatter_ready`` and ``bubble_ready`` flags."""

    def all_present(cols):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        return cond

    return teams.withColumns(
        {"scatter_ready": all_present(SCATTER_REQUIRED), "bubble_ready": all_present(BUBBLE_REQUIRED)}
    )


def duplicate_or_null_codes(teams: DataFrame) -> DataFrame:
    """Team codes that are null or appear more than once (empty when valid)."""
    return teams.groupBy("team_abbr").count().where(F.col("team_abbr").isNull() | (F.col("count") > 1))


def enrich(metrics: DataFrame, teams: DataFrame, required=SCATTER_REQUIRED, team_col: str = "team") -> DataFrame:
    """Inner join of team metrics to teams with all ``required`` attributes.

    Codes compare exactly. Adds ``team_name``, ``logo``, ``color`` and
    ``color2``.
    """
    dim = teams
    for c in required:
        dim = dim.where(F.col(c).isNotNull())
    dim = dim.select(
        F.col("team_abbr").alias("_team_abbr"),
        "team_name",
        F.col("team_logo_espn").alias("logo"),
        F.col("team_color").alias("color"),
        F.col("team_color2").alias("color2"),
    )
    return metrics.join(dim, metrics[team_col] == dim["_team_abbr"], "inner").drop("_team_abbr")


def colors(metrics: DataFrame, teams: DataFrame, team_col: str = "team") -> DataFrame:
    """Left join of team colors: ``primary_color``, ``secondary_color`` or null."""
    dim = teams.select(
        F.col("team_abbr").alias("_team_abbr"),
        F.col("team_color").alias("primary_color"),
        F.col("team_color2").alias("secondary_color"),
    )
    return metrics.join(dim, metrics[team_col] == dim["_team_abbr"], "left").drop("_team_abbr")
