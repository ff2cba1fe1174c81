"""Bitmaps of hashed keys, small enough for every task, that keep most other rows out of a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits (64 MB). With more keys more of the other rows pass; no row with a key is lost.
MAX_BITS = 1 << 29
_BLOCK = 32_768  # bits in a value of bitmap_construct_agg


def bits_for(keys: int, each: int) -> int:
    """A power of two with at least ``each`` bits for each key, as far as MAX_BITS allows."""
    return min(MAX_BITS, max(_BLOCK, 1 << (each * keys).bit_length()))


def bitmap(places: DataFrame, size: int) -> np.ndarray:
    """``size`` bits, of which those at the single column of ``places`` are set."""
    place = F.col(places.columns[0])
    blocks = places.groupBy(F.floor(place / _BLOCK).alias("block")).agg(F.bitmap_construct_agg(place % _BLOCK).alias("bits"))
    found = np.zeros(size // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():  # MAX_BITS at most
        found[block * _BLOCK // 8 :][: _BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return found


def is_set(found: np.ndarray, place: Column) -> Column:
    """Whether the bit at ``place`` is set."""

    @F.pandas_udf("boolean")
    def look(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series((found[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return look(place)


def rows_with(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is among the distinct ``keys``, and few others."""
    size = bits_for(keys.count(), 8)
    place = F.pmod(F.xxhash64(column), F.lit(size))
    return rows.where(is_set(bitmap(keys.select(place.alias("place")), size), place))
