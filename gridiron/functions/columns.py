"""Column expressions shared by every report.

Conventions that all reports follow:

* ``epa`` is missing when null or NaN. NaN is turned into null as soon as a
  table is loaded, because Spark orders NaN above every number (``NaN > 0`` is
  true) and lets it spread through ``avg``.
* A scrimmage play has ``pass = 1`` or ``rush = 1``; a dropback has
  ``pass = 1``.
* A play succeeds when ``epa > 0`` and fails when ``epa <= 0``; a missing EPA
  is neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Which play column holds the team of each side of the ball.
SIDES = {"offense": "posteam", "defense": "defteam"}


def side_column(side: str) -> str:
    """Name of the team column for ``side``; any other value is an error."""
    try:
        return SIDES[side]
    except KeyError:
        raise ValueError(f"side must be one of {sorted(SIDES)}, not {side!r}") from None


def epa_or_null(col: str | Column = "epa") -> Column:
    """EPA with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_scrimmage() -> Column:
    return (F.col("pass") == 1) | (F.col("rush") == 1)


def is_dropback() -> Column:
    return F.col("pass") == 1


def is_rush() -> Column:
    return F.col("rush") == 1


def success(epa: str | Column = "epa") -> Column:
    c = F.col(epa) if isinstance(epa, str) else epa
    return c > 0


def failure(epa: str | Column = "epa") -> Column:
    c = F.col(epa) if isinstance(epa, str) else epa
    return c <= 0


def zero_as_null(count: Column) -> Column:
    """A count of zero reported as null, as the success reports do."""
    return F.when(count != 0, count)


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def game_key_season(old_game_id: str | Column = "old_game_id") -> Column:
    """Season of a game from its ``YYYYMMDD...`` key.

    Games played in January and February belong to the season that started
    the year before. A key without a leading year gives null.
    """
    c = F.col(old_game_id) if isinstance(old_game_id, str) else old_game_id
    year = F.substring(c, 1, 4).try_cast("int")
    month = F.substring(c, 5, 2)
    return F.when(month.isin("01", "02"), year - 1).otherwise(year)


def player_ids(players: str | Column) -> Column:
    """Player ids of a ``;``-joined list: pieces trimmed, empty pieces dropped."""
    c = F.col(players) if isinstance(players, str) else players
    return F.filter(F.transform(F.split(c, ";"), lambda p: F.trim(p)), lambda p: p != "")


def trimmed(c: Column) -> Column:
    """Text with outer white space removed."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalized_personnel(personnel: str | Column) -> Column:
    """Personnel text with outer space removed and each comma followed by one space."""
    c = F.col(personnel) if isinstance(personnel, str) else personnel
    return F.regexp_replace(trimmed(c), r"\s*,\s*", ", ")
