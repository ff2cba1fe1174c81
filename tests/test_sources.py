"""Loaders and season ingest: equivalent SQL, partition replacement, reruns,
missing landing files and schema checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import check_against_sql
from gridiron.plans import corrections as c
from gridiron.sources import dimension, ingest
from gridiron.sources.tables import load_plays, read_table

CASES = [
    (ingest.run_plays_season_ingest, ingest.PLAYS_SEASON_INGEST_SQL),
    (ingest.run_participation_season_ingest, ingest.PARTICIPATION_SEASON_INGEST_SQL),
    (ingest.run_charting_season_ingest, ingest.CHARTING_SEASON_INGEST_SQL),
    (ingest.run_season_selected_load, ingest.SEASON_SELECTED_LOAD_SQL),
    (dimension.run_team_dimension_load, dimension.TEAM_DIMENSION_LOAD_SQL),
]
IDS = [x[0].__name__.removeprefix("run_") for x in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sf001, sql)


def test_ingest_replaces_only_its_season_and_reruns_cleanly(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    landing = f"{sf001}/plays.parquet"
    seasons = sorted(r.season for r in read_table(spark, sf001, "plays").select("season").distinct().collect())
    for s in seasons:
        assert ingest.ingest_plays_season(spark, landing, store, s)
    before = {s: ingest.read_store_season(spark, store, s).count() for s in seasons}
    # Replace the latest season with a landing file holding fewer rows of it.
    small = tmp_path / "landing"
    read_table(spark, sf001, "plays").where(f"season = {seasons[-1]} AND play_id % 2 = 0").write.parquet(str(small))
    assert ingest.ingest_plays_season(spark, str(small), store, seasons[-1])
    assert ingest.ingest_plays_season(spark, str(small), store, seasons[-1])
    after = {s: ingest.read_store_season(spark, store, s).count() for s in seasons}
    expected = spark.read.parquet(str(small)).count()
    assert after[seasons[-1]] == expected
    assert all(after[s] == before[s] for s in seasons[:-1])


def test_missing_landing_leaves_store(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    assert ingest.ingest_plays_season(spark, f"{sf001}/plays.parquet", store, 2023)
    n = spark.read.parquet(store).count()
    assert not ingest.ingest_plays_season(spark, str(tmp_path / "nothing-here"), store, 2023)
    assert spark.read.parquet(store).count() == n


def test_missing_column_fails(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    read_table(spark, sf001, "plays").drop("epa").write.parquet(landing)
    with pytest.raises(ValueError, match="epa"):
        ingest.ingest_plays_season(spark, landing, str(tmp_path / "store"), 2023)


def test_nan_epa_becomes_null(spark, tmp_path, sf001):
    plays = read_table(spark, sf001, "plays").limit(3).withColumn("epa", F.lit(float("nan")))
    landing = str(tmp_path / "landing")
    plays.write.parquet(landing)
    season = plays.first().season
    store = str(tmp_path / "store")
    ingest.ingest_plays_season(spark, landing, store, season)
    assert ingest.read_store_season(spark, store, season).where("epa IS NULL").count() == 3


def test_team_codes_must_be_unique(spark):
    teams = spark.createDataFrame(
        [("AAA", "A", "a.png", "#1", "#2"), ("AAA", "B", "b.png", "#3", "#4")],
        "team_abbr string, team_name string, team_logo_espn string, team_color string, team_color2 string",
    )
    with pytest.raises(dimension.TeamCodeError):
        dimension.validated_teams(teams)


def test_loaded_plays_have_no_nan(spark, data_root):
    plays = load_plays(spark, f"{data_root}/odd")
    assert plays.where("isnan(epa)").count() == 0
    assert c.KEY == ("game_id", "play_id")
