"""The named reports as they stood after each week, and how they moved.

Every figure of a report comes from sums over plays, so the plays are reduced
to sums per week once, and a snapshot adds up the weeks until then. Those sums
have one row per week and team or passer: repeating them for each later week of
the season stays small however many plays there are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions import is_scrimmage, rate
from gridiron.operators.storage import materialize
from gridiron.plans import publish, reports
from gridiron.plans.report_jobs import POINT_COLUMNS, reports_dir
from gridiron.sources.tables import load_charting, load_plays, load_teams

WEEK = ["season", "week"]
# Coordinates that differ by no more than this haven't moved.
TOLERANCE = 1e-9


def _until_each_week(sums: DataFrame, weeks: DataFrame) -> DataFrame:
    """``sums`` of each week, repeated for every week of ``weeks`` from then on."""
    earlier = sums.withColumnRenamed("week", "_week")
    return earlier.join(F.broadcast(weeks), "season").where("_week <= week").drop("_week")


def _weekly_conversion(first_plays: DataFrame) -> DataFrame:
    """What each week adds to converted series and series with an outcome.

    A series that goes on in a later week counts again only as far as its first
    play changes.
    """
    series = Window.partitionBy("season", "side", "game_id", "series", "team").orderBy("week")
    first = F.struct("play_id", F.col("series_success").isNull().alias("unknown"), "series_success")
    so_far = first_plays.withColumn("now", F.min(first).over(series)["series_success"])
    change = so_far.withColumn("before", F.lag("now").over(series))
    return change.groupBy(*WEEK, "side", "team").agg(
        F.sum(F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("converted"),
        (F.count("now") - F.count("before")).alias("with_outcome"),
    )


def weekly_report_points(plays: DataFrame, charting: DataFrame, teams: DataFrame) -> DataFrame:
    """Points of all 27 reports per (season, week), over the season's plays up to that week."""
    catalog = list(reports.report_catalog().values())
    shared = reports.report_input(plays, charting).persist(StorageLevel.DISK_ONLY)
    try:
        team = materialize(reports.team_measure_partials(shared, catalog, keys=WEEK), "weekly-teams")
        passers = materialize(reports.passer_partials(shared, None, WEEK), "weekly-passers")
        series = materialize(_weekly_conversion(reports.series_first_plays(shared, catalog, WEEK)), "weekly-series")
        weeks = materialize(shared.select(*WEEK).distinct(), "weeks")
    finally:
        shared.unpersist()
    stats = reports.team_statistics_from(
        reports.combine_team_partials(_until_each_week(team, weeks), WEEK),
        None,
        WEEK,
        reports.conversion_from_sums(_until_each_week(series, weeks), WEEK),
    )
    thrown = reports.combine_passer_partials(_until_each_week(passers, weeks), WEEK)
    return reports.points_from(stats, thrown, teams, reports.REPORT_NAMES, WEEK)


def neighbouring_weeks(weeks: DataFrame) -> DataFrame:
    """Each (``season``, ``week``) but a season's first, with ``week_before``, the one before it."""
    before = F.lag("week").over(Window.partitionBy("season").orderBy("week"))
    return weeks.select(*WEEK).distinct().withColumn("week_before", before).where("week_before is not null")


def report_movement(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """How each team's point in each report differs between two snapshots.

    ``points`` are weekly report points; ``pairs`` (``season``, ``week``,
    ``week_before``) says which snapshots to compare, neighbours or not. The
    passer leaderboard has no team points and is left out.
    """
    key = [*WEEK, "week_before", "report", "team"]
    shown = points.where("report != 'qb_pa'").select(*WEEK, "report", "team", "x", "y", "r")
    place = F.struct("x", "y", "r")
    after = shown.join(pairs, WEEK).select(*key, place.alias("after"), F.lit(None).cast("struct<x:double,y:double,r:double>").alias("before"))
    earlier = shown.withColumnRenamed("week", "week_before").join(pairs, ["season", "week_before"])
    before = earlier.select(*key, F.lit(None).cast("struct<x:double,y:double,r:double>").alias("after"), place.alias("before"))
    both = after.union(before).groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    same = F.lit(True)
    for axis in ("x", "y", "r"):
        a, b = F.col(f"before.{axis}"), F.col(f"after.{axis}")
        same = same & (a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= TOLERANCE, F.lit(False)))
    missing = F.col("before").isNull() | F.col("after").isNull()
    return both.select(
        *WEEK, "report", "team", "week_before",
        *[F.col(f"{when}.{axis}").alias(f"{axis}_{when}") for when in ("before", "after") for axis in ("x", "y", "r")],
        (missing | ~same).alias("moved"),
    )


def rest_of_season(plays: DataFrame) -> DataFrame:
    """For each team and week: its mean EPA on offense less that on defense over the season's later weeks.

    Teams without plays on both sides from then on have no row.
    """
    sides = F.inline(F.array(*[F.struct(F.col(c).alias("team"), F.lit(c).alias("side")) for c in ("posteam", "defteam")]))
    rows = plays.where(is_scrimmage() & F.col("epa").isNotNull()).select("season", F.col("week").alias("_week"), "epa", sides)
    sums = rows.groupBy("season", "_week", "team", "side").agg(F.count("*").alias("n"), F.sum("epa").alias("epa"))
    later = sums.join(plays.select(*WEEK).distinct(), "season").where("_week > week")
    mean = lambda side: rate(F.sum(F.when(F.col("side") == side, F.col("epa"))), F.sum(F.when(F.col("side") == side, F.col("n"))))
    return later.groupBy(*WEEK, "team").agg((mean("posteam") - mean("defteam")).alias("outcome")).where("outcome is not null")


def predictive_value(points: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How closely each measure of each report, as it stood after each week, goes with what teams did afterwards.

    One row per report, measure (``x``, ``y``, in bubble reports ``r``) and
    week, over the teams of all seasons. Fewer than three teams, or equal
    values throughout, have no correlation. The passer leaderboard is left out.
    """
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("x", "y", "r")]))
    both = points.where("report != 'qb_pa'").join(outcomes, [*WEEK, "team"]).select("report", "week", "outcome", measures)
    # Not corr(), which fails on values without any spread.
    correlation = rate(F.covar_pop("value", "outcome"), F.stddev_pop("value") * F.stddev_pop("outcome"))
    varied = [F.min(c) < F.max(c) for c in ("value", "outcome")]
    return both.where("measure != 'r' or value is not null").groupBy("report", "measure", "week").agg(
        F.count("*").alias("n_teams"),
        F.when((F.count("*") >= 3) & varied[0] & varied[1], correlation).alias("correlation"),
    )


def run_report_predictive_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which report measures best foretell how teams play for the rest of the season."""
    plays = load_plays(spark, tables_dir)
    points = weekly_report_points(plays, load_charting(spark, tables_dir), load_teams(spark, tables_dir))
    return predictive_value(materialize(points, "weekly-points"), rest_of_season(plays))


def run_weekly_report_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute all weekly snapshots and publish one document per season, week and report."""
    plays = load_plays(spark, tables_dir)
    points = materialize(weekly_report_points(plays, load_charting(spark, tables_dir), load_teams(spark, tables_dir)), "weekly-points")
    names = F.explode(F.array(*[F.lit(n) for n in reports.REPORT_NAMES])).alias("report")
    wanted = plays.select(*WEEK).distinct().select(*WEEK, names)
    folder = reports_dir(spark, out_dir, tables_dir).rstrip("/") + "_by_week"
    publish.write_documents(publish.report_documents(points, wanted, WEEK), folder, WEEK, replace_all=False)
    return points.select(*WEEK, *POINT_COLUMNS)


def run_team_report_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement of every team's points from each week's snapshot to the next."""
    plays = load_plays(spark, tables_dir)
    points = weekly_report_points(plays, load_charting(spark, tables_dir), load_teams(spark, tables_dir))
    return report_movement(materialize(points, "weekly-points"), neighbouring_weeks(plays))
