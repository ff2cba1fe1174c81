"""Fixed schemas of the input tables and the report payloads.

Inputs are read by name and cast to these types on load, so a file written
with narrower integers (participation's 32-bit ``play_id``) still joins, and a
missing column fails the job before any work is done.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed timestamps are stored without a time zone and read as such, so no
# session time zone shifts them.
S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAYS = _schema(
    ("play_id", L), ("game_id", S), ("old_game_id", S), ("home_team", S), ("away_team", S),
    ("season_type", S), ("week", I), ("posteam", S), ("posteam_type", S), ("defteam", S),
    ("yardline_100", I), ("game_date", S), ("qtr", I), ("down", I), ("ydstogo", I),
    ("play_type", S), ("yards_gained", I), ("shotgun", I), ("no_huddle", I), ("pass", I),
    ("rush", I), ("epa", D), ("series", I), ("series_success", I), ("passer_player_id", S),
    ("passer_player_name", S), ("rusher_player_id", S), ("rusher_player_name", S),
    ("receiver_player_id", S), ("receiver_player_name", S), ("desc", S), ("season", I),
)

PARTICIPATION = _schema(
    ("nflverse_game_id", S), ("old_game_id", S), ("play_id", L), ("possession_team", S),
    ("offense_formation", S), ("offense_personnel", S), ("defenders_in_box", I),
    ("defense_personnel", S), ("number_of_pass_rushers", I), ("offense_players", S),
    ("defense_players", S), ("n_offense", I), ("n_defense", I), ("time_to_throw", D),
    ("was_pressure", B), ("defense_man_zone_type", S), ("defense_coverage_type", S),
)

# The charted per-play flags, in the order the charting feed stores them.
CHARTING_FLAGS = (
    "is_no_huddle", "is_motion", "is_play_action", "is_screen_pass", "is_rpo", "is_trick_play",
    "is_qb_out_of_pocket", "is_interception_worthy", "is_throw_away", "is_catchable_ball",
    "is_contested_ball", "is_created_reception", "is_drop", "is_qb_sneak", "is_qb_fault_sack",
)

CHARTING = _schema(
    ("ftn_game_id", L), ("nflverse_game_id", S), ("season", I), ("week", I), ("ftn_play_id", L),
    ("nflverse_play_id", L), ("starting_hash", S), ("qb_location", S), ("n_offense_backfield", I),
    ("n_defense_box", I), *[(flag, B) for flag in CHARTING_FLAGS], ("read_thrown", S),
    ("n_blitzers", I), ("n_pass_rushers", I), ("date_pulled", TS),
)

PLAY_UPDATES = _schema(
    ("update_id", L), ("released_at", TS), ("game_id", S), ("old_game_id", S), ("play_id", L),
    ("season", I), ("week", I), ("posteam", S), ("defteam", S), ("play_type", S), ("pass", I),
    ("rush", I), ("down", I), ("ydstogo", I), ("epa", D), ("series", I), ("series_success", I),
    ("passer_player_id", S), ("passer_player_name", S),
)

TEAMS = _schema(
    ("team_abbr", S), ("team_name", S), ("team_id", L), ("team_nick", S), ("team_conf", S),
    ("team_division", S), ("team_color", S), ("team_color2", S), ("team_logo_espn", S),
    ("team_wordmark", S),
)

TABLES = {
    "plays": PLAYS,
    "participation": PARTICIPATION,
    "charting": CHARTING,
    "play_updates": PLAY_UPDATES,
    "teams": TEAMS,
}

# A published chart point, flattened: one row per array element.
REPORT_POINTS = _schema(
    ("report", S), ("position", I), ("name", S), ("team", S), ("x", D), ("y", D), ("r", D),
)

SCATTER_POINT = T.StructType([
    T.StructField("data", T.StructType([T.StructField("x", D), T.StructField("y", D)])),
    T.StructField("name", S), T.StructField("logo", S), T.StructField("color", S),
])

BUBBLE_POINT = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("x", D), T.StructField("y", D), T.StructField("r", D), T.StructField("name", S),
    ])),
    T.StructField("primary color", S), T.StructField("secondary color", S),
])
