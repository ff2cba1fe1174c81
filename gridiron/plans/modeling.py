"""Play success model: the chance that a scrimmage play gains expected points.

Features per play: down, yards to go, field position, play type, shotgun and
no-huddle indicators (plays), charted flags (charting, reduced to one row per
play: a flag is set when any of the play's charting rows sets it), and the
number of defenders in the box (participation, averaged per play key). Both
feeds are reduced to one row per play key before the join, so no play is
multiplied. The label is ``epa > 0`` on scrimmage plays with non-missing EPA.

Training uses Spark ML's logistic regression, whose gradient steps are
distributed aggregations over the partitions. Plays are split into training
and held-out games by a hash of ``game_id`` (whole games on one side, so
plays of one drive never straddle the split). Every scrimmage play, labelled
or not, is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions import is_scrimmage
from gridiron.sources.tables import load_charting, load_participation, load_plays

MODEL_FLAGS = ("is_motion", "is_play_action", "is_screen_pass", "is_rpo", "is_trick_play", "is_no_huddle")
# Share of games held out for evaluation: games whose 64-bit hash falls in the
# lowest HELD_OUT_PERCENT of the hash range. Every play is still scored.
HELD_OUT_PERCENT = 20
_HELD_OUT_BELOW = -(2**63) + (2**64 * HELD_OUT_PERCENT) // 100


def play_features(plays: DataFrame, charting: DataFrame, participation: DataFrame) -> DataFrame:
    """One row per scrimmage plays row with model features and the label."""
    flags = charting.groupBy(F.col("nflverse_game_id").alias("_cg"), F.col("nflverse_play_id").alias("_cp")).agg(
        *[F.max(F.col(f).cast("int")).alias(f) for f in MODEL_FLAGS]
    )
    box = participation.groupBy(F.col("old_game_id").alias("_pg"), F.col("play_id").alias("_pp")).agg(
        F.avg("defenders_in_box").alias("defenders_in_box")
    )
    rows = plays.where(is_scrimmage()).select(
        "game_id", "old_game_id", "play_id", "season", "posteam", "down", "ydstogo", "yardline_100",
        "play_type", "shotgun", "no_huddle", "epa",
    )
    j = rows.join(flags, (rows["game_id"] == flags["_cg"]) & (rows["play_id"] == flags["_cp"]), "left")
    j = j.join(box, (j["old_game_id"] == box["_pg"]) & (j["play_id"] == box["_pp"]), "left")
    charted = F.col("_cg").isNotNull()
    return j.select(
        "game_id", "play_id", "season", "posteam",
        F.coalesce(F.col("down").cast("string"), F.lit("none")).alias("down_label"),
        F.coalesce(F.col("play_type"), F.lit("none")).alias("play_type_label"),
        F.coalesce(F.col("ydstogo"), F.lit(0)).cast("double").alias("ydstogo"),
        F.coalesce(F.col("yardline_100"), F.lit(50)).cast("double").alias("yardline_100"),
        F.coalesce(F.col("shotgun"), F.lit(0)).cast("double").alias("shotgun"),
        F.coalesce(F.col("no_huddle"), F.lit(0)).cast("double").alias("no_huddle"),
        charted.cast("double").alias("charted"),
        *[F.coalesce(F.col(f), F.lit(0)).cast("double").alias(f) for f in MODEL_FLAGS],
        F.col("defenders_in_box").isNotNull().cast("double").alias("has_box"),
        F.coalesce(F.col("defenders_in_box"), F.lit(0.0)).alias("defenders_in_box"),
        F.when(F.col("epa").isNotNull(), (F.col("epa") > 0).cast("double")).alias("label"),
        F.when(F.xxhash64("game_id") < F.lit(_HELD_OUT_BELOW), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def success_pipeline() -> Pipeline:
    numeric = ["ydstogo", "yardline_100", "shotgun", "no_huddle", "charted", *MODEL_FLAGS, "has_box", "defenders_in_box"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["down_label", "play_type_label"], outputCols=["down_ix", "type_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["down_ix", "type_ix"], outputCols=["down_vec", "type_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["down_vec", "type_vec", *numeric], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3),
        ]
    )


def train_success_model(features: DataFrame) -> PipelineModel:
    """Fit on the labelled training games."""
    return success_pipeline().fit(features.where((F.col("split") == "train") & F.col("label").isNotNull()))


def score_plays(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "game_id", "play_id", "season", "posteam", "split",
        F.col("label").cast("int").alias("success"),
        vector_to_array("probability")[1].alias("p_success"),
    )


def play_success_model(plays: DataFrame, charting: DataFrame, participation: DataFrame) -> DataFrame:
    """Every scrimmage play with its modelled success probability.

    The feature table is written to the shared folder once, since training
    passes over it many times and scoring once more.
    """
    from gridiron.operators.storage import materialize

    features = materialize(play_features(plays, charting, participation), "play-features")
    return score_plays(train_success_model(features), features)


def run_play_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_success_model(
        load_plays(spark, tables_dir), load_charting(spark, tables_dir), load_participation(spark, tables_dir)
    )
