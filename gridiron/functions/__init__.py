"""Column builders: predicates, measures and text normalisation.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none evaluates Python per row.
"""

from gridiron.functions.columns import (
    SIDES,
    epa_or_null,
    failure,
    game_key_season,
    is_dropback,
    is_rush,
    is_scrimmage,
    normalized_personnel,
    player_ids,
    rate,
    side_column,
    success,
    trimmed,
    zero_as_null,
)

__all__ = [
    "SIDES",
    "epa_or_null",
    "failure",
    "game_key_season",
    "is_dropback",
    "is_rush",
    "is_scrimmage",
    "normalized_personnel",
    "player_ids",
    "rate",
    "side_column",
    "success",
    "trimmed",
    "zero_as_null",
]
