"""Structured Streaming jobs over the play-by-play feeds.

Every job checkpoints its progress (source offsets, and state where it keeps
any) under ``checkpoint``; restarted with the same checkpoint it continues
where it stopped, reading each landed file once. Sinks are written per
micro-batch with idempotent epoch partitions (see
:mod:`gridiron.streaming.sources`), so a replayed batch never double counts.

Jobs run with ``trigger(availableNow=True)`` by default: process everything
landed so far in bounded micro-batches, then stop; a scheduler (or
``trigger(processingTime=...)``) keeps them current on game days.

State that grows with the data (one entry per charted play or per play key)
lives in the RocksDB state store the session is configured with, on local
disk of each executor and checkpointed to the shared folder.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions import is_scrimmage, rate
from gridiron.operators.aggregates import with_both_sides
from gridiron.plans import corrections, publish, reports
from gridiron.sources.tables import load_charting, load_plays, load_teams
from gridiron.streaming.sources import job_dir, read_if_exists, stream_table, write_epoch


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _latest_epoch(df: DataFrame) -> DataFrame:
    """Rows of the newest epoch of an epoch-partitioned table."""
    newest = df.agg(F.max("epoch").alias("_newest"))
    return df.join(newest, df["epoch"] == newest["_newest"], "left_semi")


# --------------------------------------------------------------------------- live team efficiency


def live_team_figures(plays_stream: DataFrame) -> DataFrame:
    """Running per-(season, side, team) sums of the scrimmage plays seen so far."""
    rows = with_both_sides(plays_stream.where(is_scrimmage()))
    return rows.groupBy("season", "side", "team").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.sum("epa").alias("epa_sum"),
        F.count("epa").alias("n_epa"),
        F.count_if(F.col("epa") > 0).alias("successes"),
        F.count_if(F.col("epa") <= 0).alias("failures"),
    )


def finish_team_figures(sums: DataFrame) -> DataFrame:
    return sums.select(
        "season", "side", "team", "n_plays",
        F.try_divide(F.col("epa_sum"), F.col("n_epa").cast("double")).alias("epa_mean"),
        "successes", "failures",
        rate(F.col("successes"), F.col("successes") + F.col("failures")).alias("success_rate"),
    )


def start_live_team_efficiency(plays_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep team figures current: every trigger publishes the full, small
    figures table (seasons x teams x 2 rows) as a new epoch."""
    sums = live_team_figures(plays_stream)
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(finish_team_figures(df), out, epoch))
    )
    return _run(writer, available_now)


def run_live_team_efficiency_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "live_team_efficiency", tables_dir)
    out = posixpath.join(base, "figures")
    start_live_team_efficiency(stream_table(spark, tables_dir, "plays"), out, posixpath.join(base, "checkpoint"))
    return _latest_epoch(spark.read.parquet(out)).drop("epoch")


# --------------------------------------------------------------------------- latest charting pull

CHARTING_LATEST_COLUMNS = (
    "nflverse_game_id", "nflverse_play_id", "week", "is_motion", "is_play_action", "is_rpo", "is_screen_pass",
)


def _latest_pull(df: DataFrame) -> DataFrame:
    return df.groupBy("ftn_play_id").agg(
        F.max(F.struct("date_pulled", *CHARTING_LATEST_COLUMNS)).alias("_latest")
    )


def _flatten_pull(df: DataFrame) -> DataFrame:
    return df.select(
        "ftn_play_id",
        *[F.col(f"_latest.{c}").alias(c) for c in ("nflverse_game_id", "nflverse_play_id", "week", "date_pulled")],
        *[F.col(f"_latest.{c}").alias(c) for c in ("is_motion", "is_play_action", "is_rpo", "is_screen_pass")],
    )


def start_charting_latest(charting_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Latest pull per charted play. The state holds each play's latest pull;
    every trigger appends the plays whose latest pull changed."""
    latest = _latest_pull(charting_stream)
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, epoch: write_epoch(_flatten_pull(df), out, epoch))
    )
    return _run(writer, available_now)


def charting_latest_table(changes: DataFrame) -> DataFrame:
    """The current latest pull per play from the appended changes."""
    return _flatten_pull(_latest_pull(changes.drop("epoch")))


def run_charting_latest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "charting_latest", tables_dir)
    out = posixpath.join(base, "changes")
    start_charting_latest(stream_table(spark, tables_dir, "charting"), out, posixpath.join(base, "checkpoint"))
    return charting_latest_table(spark.read.parquet(out))


# --------------------------------------------------------------------------- corrections upsert

UPSERT_COLUMNS = (
    "game_id", "play_id", "season", "posteam", "defteam", "pass", "rush", "down", "ydstogo", "epa",
    "series_success", "passer_player_name", "revision_update_id",
)


# Parts of the merged play table that are rebuilt on their own.
GAME_BUCKETS = 32


def start_play_updates_upsert(updates_stream: DataFrame, plays: DataFrame, out: str, checkpoint: str, available_now: bool = True, buckets: int = GAME_BUCKETS):
    """Apply the corrections feed to the play table as it streams in.

    State: each key's latest revision so far (latest by release time, then
    update id, so a late-delivered older revision never wins). The merged table
    and the log of revisions are partitioned by buckets of games: a revision may
    change a play's season, never its game. Each trigger logs the changed
    revisions, then rebuilds the buckets they touch from the base plays and the
    log. ``buckets`` has to stay the same for one output.
    """
    spark = plays.sparkSession
    cols = list(corrections.REVISED_COLUMNS)
    latest = updates_stream.groupBy(*corrections.KEY).agg(
        F.max(F.struct("released_at", "update_id", *cols)).alias("_l")
    )
    log_path = posixpath.join(out, "revisions")
    merged_path = posixpath.join(out, "merged")
    bucket = F.pmod(F.xxhash64("game_id"), F.lit(buckets)).cast("int").alias("bucket")
    stored = corrections.plays_as_store(plays)

    def write_merged(base: DataFrame, revisions: DataFrame) -> None:
        merged = corrections.merge_corrections(base, revisions).select("*", bucket).hint("rebalance", "bucket")
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(merged_path)

    if read_if_exists(spark, merged_path) is None:
        no_revisions = stored.withColumnsRenamed({"revision_update_id": "update_id", "revision_released_at": "released_at"})
        write_merged(stored, no_revisions.limit(0))

    def apply(batch: DataFrame, epoch: int) -> None:
        revisions = batch.select(
            *corrections.KEY, *[F.col(f"_l.{c}").alias(c) for c in cols],
            F.col("_l.update_id").alias("update_id"), F.col("_l.released_at").alias("released_at"), bucket,
        )
        write_epoch(revisions, log_path, epoch, ("bucket",))
        log = spark.read.parquet(log_path)
        touched = [r.bucket for r in log.where(F.col("epoch") == epoch).select("bucket").distinct().collect()]  # at most ``buckets``
        write_merged(stored.where(bucket.isin(touched)), log.where(F.col("bucket").isin(touched)).drop("epoch", "bucket"))

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


def run_play_updates_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "play_updates_upsert", tables_dir)
    plays = load_plays(spark, tables_dir).select(*corrections.KEY, *corrections.REVISED_COLUMNS)
    start_play_updates_upsert(stream_table(spark, tables_dir, "play_updates"), plays, base, posixpath.join(base, "checkpoint"))
    return spark.read.parquet(posixpath.join(base, "merged")).select(*UPSERT_COLUMNS)


# --------------------------------------------------------------------------- hourly revision counts


def start_hourly_revision_counts(updates_stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Revisions per release hour.

    Each trigger logs its revisions (copies collapsed) under their release
    month, then recounts only the months it touched from the log, so a
    revision delivered months late still lands in its own hour, earlier hours
    are updated, and copies (same ``update_id``) count once. Months keep the
    partitions few and large; a recount reads one month of revisions.
    """
    log_path = posixpath.join(out, "log")
    counts_path = posixpath.join(out, "counts")

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        released = F.col("released_at")
        # Hour start from the wall-clock fields: release times carry no zone.
        hour_start = F.make_timestamp_ntz(
            F.year(released), F.month(released), F.dayofmonth(released), F.hour(released), F.lit(0), F.lit(0)
        )
        rows = batch.select(
            "update_id", "game_id", "play_id", hour_start.alias("window_start"),
            F.col("epa").isNull().alias("null_epa"),
            F.format_string("%04d%02d", F.year(released), F.month(released)).alias("month"),
        )
        write_epoch(rows.dropDuplicates(["update_id"]), log_path, epoch, ("month",))
        touched = rows.select("month").distinct()
        logged = spark.read.parquet(log_path).join(touched, "month", "left_semi")
        revisions = logged.dropDuplicates(["update_id"])
        counts = revisions.groupBy("month", "window_start").agg(
            F.count(F.lit(1)).alias("n_revisions"),
            F.countDistinct("game_id", "play_id").alias("n_plays"),
            F.count_if("null_epa").alias("n_null_epa"),
        )
        (
            counts.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("month").parquet(counts_path)
        )

    writer = updates_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


def run_hourly_revision_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "hourly_revision_counts", tables_dir)
    start_hourly_revision_counts(stream_table(spark, tables_dir, "play_updates"), base, posixpath.join(base, "checkpoint"))
    return spark.read.parquet(posixpath.join(base, "counts")).select("window_start", "n_revisions", "n_plays", "n_null_epa")


# --------------------------------------------------------------------------- game-day report refresh


def _published(spark: SparkSession, docs_path: str) -> DataFrame | None:
    """Documents published so far as (old, report), or None before the first."""
    from pyspark.errors import AnalysisException

    try:
        old = spark.read.schema("old string, report string").option("basePath", docs_path).text(docs_path)
        old.schema  # resolves the path
        return old
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def start_game_day_refresh(plays_stream: DataFrame, charting: DataFrame, teams: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Republish all named reports as plays arrive, without rereading old plays.

    Each trigger joins its new plays to the charting of their games, once, and
    reduces them to mergeable partial aggregates
    and logs them: team measure sums and passer sums (small, summed over all
    epochs), and series first-play candidates (logged by season). Series
    conversion is recounted only for the seasons the trigger touched, from
    that season's candidates, and kept as per-season sums. Reports are then
    computed from the combined partials: the points are written as a new epoch,
    then the documents whose content changed. A trigger that stops anywhere on
    the way is repeated as a whole and ends the same.
    """
    team_reports = [r for r in reports.report_catalog().values() if r.kind != "passer"]
    names = list(reports.REPORT_NAMES)
    logs = {k: posixpath.join(out, "partials", k) for k in ("team", "series", "passer")}
    conv_path = posixpath.join(out, "partials", "conversion")
    docs_path = posixpath.join(out, "documents")
    points_path = posixpath.join(out, "points")

    def apply(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        games = batch.select(F.col("game_id").alias("nflverse_game_id")).distinct()
        shared = reports.report_input(batch, charting.join(games, "nflverse_game_id", "left_semi")).persist(StorageLevel.DISK_ONLY)
        write_epoch(reports.team_measure_partials(shared, team_reports), logs["team"], epoch)
        write_epoch(reports.passer_partials(shared, None), logs["passer"], epoch)
        write_epoch(reports.series_first_plays(shared, team_reports, ["season"]), logs["series"], epoch, ("season",))
        shared.unpersist()
        touched = batch.select("season").distinct()
        candidates = spark.read.parquet(logs["series"]).join(touched, "season", "left_semi").drop("epoch")
        first = reports.combine_series_first_plays(candidates, ["season"])
        (
            reports.conversion_sums(first, ["season"])
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("season").parquet(conv_path)
        )
        stats = reports.team_statistics_from(
            reports.combine_team_partials(spark.read.parquet(logs["team"]).drop("epoch")),
            None,
            conversion=reports.conversion_from_sums(spark.read.parquet(conv_path).drop("season")),
        )
        passers = reports.combine_passer_partials(spark.read.parquet(logs["passer"]).drop("epoch"))
        # All points, one row per team or passer per report: readers take the
        # newest epoch, so a report that empties loses its rows.
        write_epoch(reports.points_from(stats, passers, teams, names), points_path, epoch)
        points = spark.read.parquet(points_path).where(F.col("epoch") == epoch)
        wanted = spark.createDataFrame([(n,) for n in names], "report string")
        docs = publish.report_documents(points, wanted)
        old = _published(spark, docs_path)
        if old is not None:
            docs = docs.join(old, "report", "left").where(~F.col("document").eqNullSafe(F.col("old"))).drop("old")
        # At most one name per report: fixed before anything is rewritten.
        changed = [r.report for r in docs.select("report").collect()]
        if changed:
            publish.write_documents(docs.where(F.col("report").isin(changed)), docs_path, replace_all=False)

    writer = plays_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return _run(writer, available_now)


def run_game_day_report_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = job_dir(spark, "game_day_refresh", tables_dir)
    start_game_day_refresh(
        stream_table(spark, tables_dir, "plays"),
        load_charting(spark, tables_dir),
        load_teams(spark, tables_dir),
        base,
        posixpath.join(base, "checkpoint"),
    )
    return _latest_epoch(spark.read.parquet(posixpath.join(base, "points"))).select(
        "report", "position", "name", "team", "x", "y", "r"
    )


# --------------------------------------------------------------------------- equivalent SQL

LIVE_TEAM_EFFICIENCY_SQL = """
WITH p AS (
  SELECT *, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e FROM plays WHERE pass = 1 OR rush = 1),
s AS (
  SELECT season, 'offense' AS side, posteam AS team, e FROM p WHERE posteam IS NOT NULL
  UNION ALL
  SELECT season, 'defense' AS side, defteam AS team, e FROM p WHERE defteam IS NOT NULL)
SELECT season, side, team, count(*) AS n_plays, avg(e) AS epa_mean,
       count(*) FILTER (WHERE e > 0) AS successes, count(*) FILTER (WHERE e <= 0) AS failures,
       CAST(count(*) FILTER (WHERE e > 0) AS DOUBLE) / nullif(count(e), 0) AS success_rate
FROM s GROUP BY season, side, team
"""

CHARTING_LATEST_SQL = """
SELECT ftn_play_id, nflverse_game_id, nflverse_play_id, week, date_pulled,
       is_motion, is_play_action, is_rpo, is_screen_pass
FROM (SELECT *, row_number() OVER (PARTITION BY ftn_play_id ORDER BY date_pulled DESC,
             nflverse_game_id DESC, nflverse_play_id DESC, week DESC, is_motion DESC NULLS LAST,
             is_play_action DESC NULLS LAST, is_rpo DESC NULLS LAST, is_screen_pass DESC NULLS LAST) AS rn
      FROM charting)
WHERE rn = 1
"""

HOURLY_REVISION_COUNTS_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM play_updates)
SELECT date_trunc('hour', released_at) AS window_start, count(*) AS n_revisions,
       count(DISTINCT (game_id, play_id)) AS n_plays,
       count(*) FILTER (WHERE epa IS NULL OR isnan(epa)) AS n_null_epa
FROM u GROUP BY 1
"""
