"""Written tables: intermediate results in the shared folder, and stored tables with versions.

A result read by several later steps is written once as Parquet under the
session's shared checkpoint folder and read back. That cuts the lineage (a
lost executor recomputes from the written files, not from the raw tables) and
lets every reader prune columns and push filters into the scan.

A stored table is a folder that keeps each complete write in a folder of its
own, and a small table ``versions`` that names them with their columns. A version is named there
only after its rows are complete, so readers see the old table or the new one,
wherever a write stops, and a reader that has the old one open keeps it.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.session import scratch_path

_VERSIONS = "version string, columns string"


def _write(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Write ``df`` to the new folder ``path``, with few files for each partition, and read it back."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back."""
    return _write(df, scratch_path(df.sparkSession, name), partition_by)


def replace_table(df: DataFrame, folder: str | None, name: str, partition_by: Sequence[str]) -> DataFrame:
    """Store ``df`` as the newest version of the table in ``folder``, or without one in a new folder of this run.

    Returns the stored rows. ``df`` may read the table that it replaces.
    Earlier versions stay until whoever runs the jobs clears them.
    """
    if not folder:
        return materialize(df, name, partition_by)
    spark = df.sparkSession
    version = f"rows-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    stored = _write(df, posixpath.join(folder, version), partition_by)
    named = spark.createDataFrame([(version, df.schema.json())], _VERSIONS).coalesce(1)
    named.write.mode("append").parquet(posixpath.join(folder, "versions"))
    return stored


def read_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table that ``replace_table`` stored in ``folder``."""
    versions = spark.read.schema(_VERSIONS).parquet(posixpath.join(folder, "versions"))
    newest = versions.agg(F.max(F.struct("version", "columns")).alias("v")).first().v
    return spark.read.schema(StructType.fromJson(json.loads(newest.columns))).parquet(posixpath.join(folder, newest.version))
