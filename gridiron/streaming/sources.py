"""Streaming sources and idempotent micro-batch sinks.

A feed is read as a file stream from the folder it lands in: every new
Parquet file is picked up once, and the checkpoint's source log records which
files each micro-batch read, so a restart never reads a file twice.

Sinks write each micro-batch under its own ``epoch=<id>`` partition with
dynamic partition overwrite. Replaying an epoch after a failure overwrites
the same partition with the same rows, so output is exactly once.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron import schemas
from gridiron.functions import epa_or_null
from gridiron.session import shared_dir
from gridiron.sources.tables import table_path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A feed table as a stream of typed rows.

    Reads the table ``<folder>/<name>.parquet``, which may be one file or a
    (partitioned) folder of parts; with ``glob``, the files under ``folder``
    whose names match it. EPA NaN becomes null.
    """
    schema = schemas.TABLES[name]
    table = table_path(folder, name)
    if not glob:
        # A stream over one file has to name its folder; one over a folder of parts finds its partitions.
        part = spark.read.schema(schema).parquet(table).select("_metadata.file_name").first()
        folder, glob = (table, "*") if part and part.file_name != f"{name}.parquet" else (folder, f"{name}.parquet")
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if "epa" in df.columns:
        df = df.withColumn("epa", epa_or_null("epa"))
    return df


def write_epoch(df: DataFrame, path: str, epoch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``epoch=<epoch_id>``, replacing any
    earlier attempt of the same epoch.

    With ``partition_by``, rows of one partition come together in few files; a
    large partition is still written by several tasks.
    """
    out = df.withColumn("epoch", F.lit(int(epoch_id)).cast("long"))
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "epoch")
        .parquet(path)
    )


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for a streaming job over one source (output and checkpoint)."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "streams", f"{job}-{tag}")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
