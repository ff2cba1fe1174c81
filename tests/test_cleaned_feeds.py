"""Reports from cleaned feeds: against SQL, and unmoved by what feeds do. Altered rows are made up for the tests."""

import os

from conftest import assert_same_rows, check_against_sql
from pyspark.sql import functions as F

from gridiron.operators.storage import read_stored
from gridiron.plans import cleaned_feeds, corrections
from gridiron.plans.publish import read_documents


def test_against_sql(spark, sf001, tmp_path):
    got = cleaned_feeds.run_reports_from_cleaned_feeds(spark, sf001, str(tmp_path))
    check_against_sql(got, sf001, cleaned_feeds.REPORTS_FROM_CLEANED_FEEDS_SQL)
    plays, conflicts = (read_stored(spark, str(tmp_path / part)) for part in ("plays", "conflicts"))
    key = ["game_id", "play_id"]
    assert plays.groupBy(*key).count().where("count > 1").isEmpty()
    assert plays.join(conflicts, key, "left_semi").isEmpty()
    assert read_documents(spark, str(tmp_path / "documents")).count() == got.count()


def test_copies_and_order_change_nothing(spark, sf0001, tmp_path):
    """Every feed delivered again in another order, and charting with an earlier pull of opposite flags."""
    again = tmp_path / "again"
    for name in ("plays", "play_updates", "charting", "teams"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        if name == "charting":
            earlier = rows.withColumns({"date_pulled": F.expr("date_pulled - interval 9 years"), "is_motion": ~F.col("is_motion")})
            rows = rows.unionByName(earlier)
        if name in ("play_updates", "charting"):
            rows = rows.unionByName(rows)
        rows.orderBy(F.rand(3)).write.parquet(str(again / f"{name}.parquet"))
    runs = [cleaned_feeds.run_reports_from_cleaned_feeds(spark, d, str(tmp_path / n)).collect() for d, n in ((sf0001, "a"), (str(again), "b"))]
    assert runs[0]
    assert_same_rows(*[[tuple(r) for r in rows] for rows in runs])


def test_conflicts_wait_for_a_revision(spark):
    columns = {c: "int" for c in corrections.REVISED_COLUMNS} | {"epa": "double"}
    schema = "game_id string, play_id long, " + ", ".join(f"{c} {t}" for c, t in columns.items())
    row = lambda play, epa, down=None: ("g", play, *[epa if c == "epa" else down if c == "down" else None for c in columns])
    plays = spark.createDataFrame([row(1, 0.5), row(1, 0.5), row(2, 0.5), row(2, None), row(3, 0.5), row(3, 0.6), row(4, 1.0, 1), row(4, 1.0, 2)], schema)
    updates = spark.createDataFrame([(*row(3, 0.7), 1)], schema + ", update_id long").withColumn("released_at", F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")))
    got = {r.play_id: (r.conflict, r.epa) for r in corrections.merge_with_conflicts(corrections.plays_as_store(plays), updates).collect()}
    assert got[1] == (False, 0.5) and got[3] == (False, 0.7) and got[2][0] and got[4][0]


def test_flags_of_the_latest_pull(spark):
    flags = cleaned_feeds.CHARTING_FLAGS
    rows = [(1, 1, None), (1, 2, True), (1, 2, None), (2, 1, True), (2, 1, False), (3, 1, True), (3, 2, None)]
    charting = spark.createDataFrame([("g", p, day, 1, *[v] * len(flags)) for p, day, v in rows],
                                     "nflverse_game_id string, nflverse_play_id long, date_pulled int, week int, " + ", ".join(f"{f} boolean" for f in flags))
    got = {r.nflverse_play_id: r.is_motion for r in cleaned_feeds.latest_charting(charting).collect()}
    assert got == {1: True, 2: None, 3: None}
