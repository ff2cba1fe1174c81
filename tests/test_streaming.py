"""Streaming jobs: fed in several landed files, stopped and restarted from
their checkpoints, they end equal to the batch result and never double count."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, check_against_sql
from gridiron.plans import corrections, report_jobs
from gridiron.sources.tables import load_charting, load_teams, read_table
from gridiron.streaming import jobs
from gridiron.streaming.sources import stream_table


def _land(df, folder, n_parts, order_col):
    """Split a table into ``n_parts`` landed files by ranges of ``order_col``."""
    ranked = df.withColumn("_part", F.ntile(n_parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, n_parts + 1):
        path = f"{folder}/part-{i}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, parts, landing, upto):
    """Copy the first ``upto`` parts into the landing folder as single files."""
    import glob
    import shutil

    for i, part in enumerate(parts[:upto]):
        for f in glob.glob(f"{part}/*.parquet"):
            target = f"{landing}/part-{i:03d}.parquet"
            shutil.copy(f, target)


@pytest.fixture()
def landing(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return str(path)


def test_live_team_efficiency_restarts_without_double_counting(spark, sf001, tmp_path, landing):
    plays = read_table(spark, sf001, "plays")
    parts = _land(plays, str(tmp_path / "parts"), 3, "game_id")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _stage(spark, parts, landing, 2)
    jobs.start_live_team_efficiency(stream_table(spark, landing, "plays", glob="*.parquet"), out, ck)
    _stage(spark, parts, landing, 3)
    for _ in range(2):
        jobs.start_live_team_efficiency(stream_table(spark, landing, "plays", glob="*.parquet"), out, ck)
    got = jobs._latest_epoch(spark.read.parquet(out)).drop("epoch")
    check_against_sql(got, sf001, jobs.LIVE_TEAM_EFFICIENCY_SQL)


def test_charting_latest_keeps_newest_pull_whatever_arrives_last(spark, sf001, tmp_path, landing):
    charting = read_table(spark, sf001, "charting")
    # Newest pulls land first, older pulls afterwards.
    parts = _land(charting, str(tmp_path / "parts"), 3, F.desc("date_pulled"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 3, 3):
        _stage(spark, parts, landing, upto)
        jobs.start_charting_latest(stream_table(spark, landing, "charting", glob="*.parquet"), out, ck)
    check_against_sql(jobs.charting_latest_table(spark.read.parquet(out)), sf001, jobs.CHARTING_LATEST_SQL)


def test_upsert_stream_equals_batch_merge(spark, data_root, tmp_path, landing):
    folder = f"{data_root}/odd"
    updates = read_table(spark, folder, "play_updates")
    parts = _land(updates, str(tmp_path / "parts"), 3, "update_id")
    plays = read_table(spark, folder, "plays")
    plays = plays.withColumn("epa", F.nanvl("epa", F.lit(None).cast("double"))).select(*corrections.KEY, *corrections.REVISED_COLUMNS)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (1, 3, 3):
        _stage(spark, parts, landing, upto)
        jobs.start_play_updates_upsert(stream_table(spark, landing, "play_updates", glob="*.parquet"), plays, out, ck)
    got = spark.read.parquet(f"{out}/merged").select(*corrections.MERGED_COLUMNS)
    from gridiron.sources.tables import load_play_updates

    want = corrections.merge_corrections(corrections.plays_as_store(plays), load_play_updates(spark, folder))
    revised = F.col("revision_update_id").isNotNull()
    assert_same_rows([tuple(r) for r in got.where(revised).collect()], [tuple(r) for r in want.where(revised).select(*corrections.MERGED_COLUMNS).collect()])
    assert got.count() == want.count()


def test_hourly_counts_with_late_deliveries(spark, data_root, tmp_path, landing):
    folder = f"{data_root}/odd"
    updates = read_table(spark, folder, "play_updates")
    parts = _land(updates, str(tmp_path / "parts"), 4, "update_id")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for upto in (2, 4, 4):
        _stage(spark, parts, landing, upto)
        jobs.start_hourly_revision_counts(stream_table(spark, landing, "play_updates", glob="*.parquet"), out, ck)
    got = spark.read.parquet(f"{out}/counts").select("window_start", "n_revisions", "n_plays", "n_null_epa")
    check_against_sql(got, folder, jobs.HOURLY_REVISION_COUNTS_SQL)


def test_game_day_refresh_ends_equal_to_full_refresh(spark, sf001, tmp_path, landing):
    plays = read_table(spark, sf001, "plays")
    parts = _land(plays, str(tmp_path / "parts"), 2, "game_id")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    charting, teams = load_charting(spark, sf001), load_teams(spark, sf001)
    for upto in (1, 2):
        _stage(spark, parts, landing, upto)
        jobs.start_game_day_refresh(stream_table(spark, landing, "plays", glob="*.parquet"), charting, teams, out, ck)
    got = jobs._latest_epoch(spark.read.parquet(f"{out}/points")).select(*report_jobs.POINT_COLUMNS)
    want = report_jobs.refresh_reports(spark, sf001, None, str(tmp_path / "full")).select(*report_jobs.POINT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("job,sql", [
    (jobs.run_live_team_efficiency_stream, jobs.LIVE_TEAM_EFFICIENCY_SQL),
    (jobs.run_charting_latest_stream, jobs.CHARTING_LATEST_SQL),
    (jobs.run_hourly_revision_counts_stream, jobs.HOURLY_REVISION_COUNTS_SQL),
], ids=["live_team_efficiency", "charting_latest", "hourly_revision_counts"])
def test_stream_jobs_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    check_against_sql(job(spark, folder), folder, sql)
    # Run again from the same checkpoint: nothing new, nothing counted twice.
    check_against_sql(job(spark, folder), folder, sql)


def test_upsert_keeps_one_row_per_key_when_a_play_changes_season(spark, sf0001, tmp_path, landing):
    plays = read_table(spark, sf0001, "plays").select(*corrections.KEY, *corrections.REVISED_COLUMNS)
    (moved,) = plays.where("season = 2020").orderBy("game_id", "play_id").limit(1).collect()
    updates = read_table(spark, sf0001, "play_updates").limit(1)
    # A made-up revision that puts one play into another season; no other season is corrected.
    revised = {**moved.asDict(), "season": 2021, "update_id": 1}
    updates.select(*[F.lit(revised[c]).cast(t).alias(c) if c in revised else F.col(c) for c, t in updates.dtypes]).coalesce(1).write.parquet(str(tmp_path / "feed"))
    _stage(spark, [str(tmp_path / "feed")], landing, 1)
    out = str(tmp_path / "out")
    jobs.start_play_updates_upsert(stream_table(spark, landing, "play_updates", glob="*.parquet"), plays, out, str(tmp_path / "ck"))
    got = spark.read.parquet(f"{out}/merged")
    assert got.count() == plays.select(*corrections.KEY).distinct().count()
    rows = got.where((F.col("game_id") == moved.game_id) & (F.col("play_id") == moved.play_id)).collect()
    assert [(r.season, r.revision_update_id) for r in rows] == [(2021, 1)]


@pytest.mark.parametrize("failing", ["write_documents", "report_documents"])
def test_game_day_refresh_recovers_from_a_stop_between_its_writes(spark, sf0001, tmp_path, monkeypatch, failing):
    from pyspark.errors import StreamingQueryException

    charting, teams = load_charting(spark, sf0001), load_teams(spark, sf0001)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run = lambda: jobs.start_game_day_refresh(stream_table(spark, sf0001, "plays"), charting, teams, out, ck)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.publish, failing, stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    got = jobs._latest_epoch(spark.read.parquet(f"{out}/points")).select(*report_jobs.POINT_COLUMNS)
    want = report_jobs.refresh_reports(spark, sf0001, None, str(tmp_path / "full")).select(*report_jobs.POINT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert spark.read.text(f"{out}/documents").count() == 27


def test_a_large_partition_is_written_by_several_tasks(spark, tmp_path):
    from gridiron.streaming.sources import write_epoch

    rows = spark.range(0, 200_000, 1, 8).select(F.lit(2023).alias("season"), F.xxhash64("id").alias("value"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        write_epoch(rows, str(tmp_path / "log"), 0, ("season",))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.parquet(str(tmp_path / "log")).inputFiles()) > 1
