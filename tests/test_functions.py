"""Column builders on small rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridiron.functions import (
    epa_or_null,
    game_key_season,
    normalized_personnel,
    player_ids,
    side_column,
    zero_as_null,
)


def test_game_key_season(spark):
    df = spark.createDataFrame([("20230910_x",), ("20240107_x",), ("20240215_x",), ("20240301_x",), (None,)], "k string")
    got = [r.s for r in df.select(game_key_season("k").alias("s")).collect()]
    assert got == [2023, 2023, 2023, 2024, None]


def test_normalized_personnel(spark):
    df = spark.createDataFrame([(" 1 RB,1 TE ,  3 WR ",), ("1 RB, 1 TE, 3 WR",), ("\t2 RB,2 TE\n",), (None,)], "p string")
    got = [r.n for r in df.select(normalized_personnel("p").alias("n")).collect()]
    assert got == ["1 RB, 1 TE, 3 WR", "1 RB, 1 TE, 3 WR", "2 RB, 2 TE", None]


def test_player_ids(spark):
    df = spark.createDataFrame([(" A ; B;;C ",), ("",), (None,), ("A;A",)], "p string")
    got = [r.ids for r in df.select(player_ids("p").alias("ids")).collect()]
    assert got == [["A", "B", "C"], [], None, ["A", "A"]]


def test_epa_or_null_and_zero_as_null(spark):
    df = spark.createDataFrame([(float("nan"), 0), (0.0, 3), (None, 1)], "e double, n long")
    got = [tuple(r) for r in df.select(epa_or_null("e"), zero_as_null(F.col("n"))).collect()]
    assert got == [(None, None), (0.0, 3), (None, 1)]


def test_side_column():
    assert side_column("offense") == "posteam"
    assert side_column("defense") == "defteam"
    with pytest.raises(ValueError):
        side_column("special_teams")


def test_game_key_season_tolerates_malformed_keys(spark):
    # Made-up malformed keys.
    df = spark.createDataFrame([("abcd0101",), ("2023",)], "k string")
    assert [r.s for r in df.select(game_key_season("k").alias("s")).collect()] == [None, 2023]
