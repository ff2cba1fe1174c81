"""Play success model: every scrimmage play scored once; on held-out games it
is calibrated and no worse than the base rate, and it learns a real signal."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from conftest import duckdb_rows
from gridiron.plans import modeling


def _log_loss(p, y):
    p = min(max(p, 1e-12), 1 - 1e-12)
    return -(y * math.log(p) + (1 - y) * math.log(1 - p))


def test_scores_every_play_and_is_calibrated_on_held_out_games(spark, sf001):
    scored = modeling.run_play_success_model(spark, sf001)
    _, ((n,),) = duckdb_rows(sf001, "SELECT count(*) FROM plays WHERE pass = 1 OR rush = 1")
    assert scored.count() == n
    assert scored.where(F.col("p_success").isNull() | (F.col("p_success") < 0) | (F.col("p_success") > 1)).count() == 0
    train_rate = scored.where("split = 'train' AND success IS NOT NULL").agg(F.avg("success")).first()[0]
    test = [(r.p_success, r.success) for r in scored.where("split = 'test' AND success IS NOT NULL").collect()]
    assert len(test) > 500
    mean_p = sum(p for p, _ in test) / len(test)
    mean_y = sum(y for _, y in test) / len(test)
    assert abs(mean_p - mean_y) < 0.03
    model_loss = sum(_log_loss(p, y) for p, y in test) / len(test)
    base_loss = sum(_log_loss(train_rate, y) for _, y in test) / len(test)
    assert model_loss <= base_loss * 1.01


def test_learns_a_real_signal(spark):
    # Made-up plays: success depends on down and play type only.
    rng = random.Random(7)
    plays, charting, part = [], [], []
    for g in range(400):
        for p in range(1, 26):
            down = rng.randint(1, 4)
            kind = rng.choice(["pass", "run"])
            prob = 0.85 if (down <= 2 and kind == "pass") else 0.15
            epa = 1.0 if rng.random() < prob else -1.0
            plays.append((f"G{g}", f"O{g}", p, 2023, "AAA", down, 10, 50, kind, 1, 0,
                          int(kind == "pass"), int(kind == "run"), epa))
    cols = ("game_id string, old_game_id string, play_id long, season int, posteam string, down int, ydstogo int, "
            "yardline_100 int, play_type string, shotgun int, no_huddle int, pass int, rush int, epa double")
    plays_df = spark.createDataFrame(plays, cols)
    charting_df = spark.createDataFrame([], "nflverse_game_id string, nflverse_play_id long, " + ", ".join(f"{f} boolean" for f in modeling.MODEL_FLAGS))
    part_df = spark.createDataFrame([], "old_game_id string, play_id long, defenders_in_box int")
    scored = modeling.play_success_model(plays_df, charting_df, part_df)
    acc = scored.where("split = 'test'").agg(
        F.avg(((F.col("p_success") > 0.5).cast("int") == F.col("success")).cast("double"))
    ).first()[0]
    assert acc > 0.8


def test_features_do_not_multiply_plays(spark, data_root):
    from gridiron.sources.tables import load_charting, load_participation, load_plays

    folder = f"{data_root}/odd"
    plays = load_plays(spark, folder)
    feats = modeling.play_features(plays, load_charting(spark, folder), load_participation(spark, folder))
    assert feats.count() == plays.where("pass = 1 OR rush = 1").count()
