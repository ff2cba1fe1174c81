"""Typed loaders for the play-by-play tables.

Each loader reads a table by name from a folder that holds one Parquet file
or partitioned folder per table (``<tables_dir>/plays.parquet``), selects the
columns of its fixed schema with casts, and fails early on a missing column.
Selecting by name lets Catalyst prune every column a job does not use and push
its filters into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridiron import schemas
from gridiron.functions import epa_or_null


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def typed(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` with casts; a missing column is an error."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{what} lacks columns {missing}")
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as stored, with its own types."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_plays(spark: SparkSession, tables_dir: str, keep_nan: bool = False) -> DataFrame:
    """Plays, typed; EPA NaN becomes null unless ``keep_nan``."""
    df = typed(read_table(spark, tables_dir, "plays"), schemas.PLAYS, "plays")
    return df if keep_nan else df.withColumn("epa", epa_or_null("epa"))


def load_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participation, typed; ``play_id`` widened to 64 bits to match plays."""
    return typed(read_table(spark, tables_dir, "participation"), schemas.PARTICIPATION, "participation")


def load_charting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(read_table(spark, tables_dir, "charting"), schemas.CHARTING, "charting")


def load_play_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections feed, typed; EPA NaN becomes null."""
    df = typed(read_table(spark, tables_dir, "play_updates"), schemas.PLAY_UPDATES, "play_updates")
    return df.withColumn("epa", epa_or_null("epa"))


def load_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed(read_table(spark, tables_dir, "teams"), schemas.TEAMS, "teams")
