"""Intermediate tables in the session's shared folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.session import scratch_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Later steps then start from written files: they see one fixed set of rows,
    and a lost executor costs a rerun of its own tasks only.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows of ``df`` whose ``key`` has the smallest hashes: the same rows in any order and partitioning.

    Rows are first cut by a bound on the hash that leaves little more than
    ``n``, so tasks don't each send ``n`` rows of their own to be merged.
    """
    total = df.count()
    place = F.xxhash64(key)
    enough = n + 6 * int(n**0.5) + 6
    if total > enough:
        df = df.where(place <= int(enough / total * 2**64) - 2**63)
    return df.orderBy(place).limit(n)
