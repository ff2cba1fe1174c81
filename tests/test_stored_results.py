"""Stored tables and documents survive other runs; streams read folders. Rows are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from gridiron.operators.storage import read_stored, replace_table
from gridiron.plans import corrections, publish, quality, report_jobs
from gridiron.sources.tables import load_plays
from gridiron.streaming.sources import stream_table


def test_season_documents_survive_a_full_refresh(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    report_jobs.run_all_reports_by_season(spark, sf0001, out)
    report_jobs.run_refresh_all_reports(spark, sf0001, out)
    assert publish.read_documents(spark, out).select("report").distinct().count() > 20
    assert publish.read_documents(spark, out + "_by_season", [("season", "int")]).select("season").distinct().count() > 1


def test_a_failed_rerun_leaves_the_stored_table(spark, tmp_path):
    folder = str(tmp_path / "table")
    replace_table(spark.range(5).withColumn("season", F.lit(2020)), folder, "t", ["season"])
    broken = spark.range(5).select("id", F.raise_error(F.lit("stop")).cast("int").alias("season"))
    try:
        replace_table(broken, folder, "t", ["season"])
    except Exception as error:
        assert "stop" in str(error)
    assert read_stored(spark, folder).count() == 5


def test_a_stored_table_changes_only_when_its_new_rows_are_complete(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "table")
    old = replace_table(spark.range(5).withColumn("season", F.lit("2020")), folder, "t", ["season"])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # all rows are written, but the version isn't named yet
        m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            replace_table(spark.range(9).withColumn("season", F.lit("2021")), folder, "t", ["season"])
    assert read_stored(spark, folder).count() == 5
    doubled = read_stored(spark, folder).unionByName(old)
    assert replace_table(doubled, folder, "t", ["season"]).count() == 10
    assert old.count() == 5 and read_stored(spark, folder).schema["season"].dataType.simpleString() == "string"
    replace_table(doubled.where("id < 0"), folder, "t", ["season"])
    assert read_stored(spark, folder).count() == 0


def test_a_partition_is_written_as_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).withColumn("season", (F.col("id") % 10).cast("int"))
    assert len(replace_table(rows, str(tmp_path / "t"), "t", ["season"]).inputFiles()) <= 20


def test_season_reports_without_a_landed_play_file(spark, sf0001, tmp_path):
    store, landing = str(tmp_path / "store"), tmp_path / "landing"
    landing.mkdir()
    first = report_jobs.season_reports_from_store(spark, sf0001, store_dir=store).collect()
    for name in ("teams", "charting"):
        (landing / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    again = report_jobs.season_reports_from_store(spark, str(landing), store_dir=store).collect()
    assert first and sorted(map(str, again)) == sorted(map(str, first))


def test_runs_over_different_tables_do_not_disturb_each_other(spark, sf0001, sf001):
    first = corrections.run_play_corrections_upsert(spark, sf0001)
    rows = first.count()
    corrections.run_play_corrections_upsert(spark, sf001)
    assert first.count() == rows


def test_clean_plays_keep_nan(spark, sf0001, tmp_path):
    quality.run_play_row_quarantine(spark, sf0001, str(tmp_path))
    nan = lambda df: df.where(F.isnan("epa")).count()
    given = load_plays(spark, sf0001, keep_nan=True)
    stored = read_stored(spark, str(tmp_path / "clean"))
    assert nan(stored) > 0 and nan(stored) <= nan(given)


def test_coverage_lists_seasons_without_scrimmage_plays(spark):
    plays = spark.createDataFrame([(2020, "g", 1, 1, 0), (2021, "h", 1, 0, 0)], "season int, old_game_id string, play_id int, pass int, rush int")
    participation = spark.createDataFrame([("g", 1), ("h", 1)], "old_game_id string, play_id int")
    got = {r.season: (r.n_plays, r.n_covered, r.coverage) for r in quality.participation_coverage(plays, participation).collect()}
    assert got == {2020: (1, 1, 1.0), 2021: (0, 0, None)}


def test_a_table_is_streamed_from_a_file_or_a_partitioned_folder(spark, sf0001, tmp_path):
    plays = load_plays(spark, sf0001, keep_nan=True)
    plays.repartition(3).write.partitionBy("season").parquet(str(tmp_path / "plays.parquet"))
    counts = []
    for n, folder in enumerate((sf0001, str(tmp_path))):
        query = stream_table(spark, folder, "plays").writeStream.format("memory").queryName(f"plays_{n}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(sorted(tuple(r) for r in spark.table(f"plays_{n}").groupBy("season").count().collect()))
    assert counts[0] == counts[1] and sum(n for _, n in counts[0]) == plays.count()
