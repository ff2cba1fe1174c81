"""Data-quality checks of the play-by-play feeds.

Each check returns the offending keys or rows, never a sample; the work is
aggregations and joins keyed by game and play, which spread evenly over
partitions. Checks that compare whole rows first narrow the input to the keys
that repeat, so only those rows are shuffled in full.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron import schemas
from gridiron.functions import is_scrimmage, rate, trimmed
from gridiron.operators.storage import replace_table
from gridiron.sources.tables import load_charting, load_participation, load_plays, load_teams

# Validation rules of play rows, in the order their names are reported.
QUARANTINE_RULES = ("unknown_team", "same_team", "both_types", "bad_down", "bad_distance", "bad_indicator")


def play_rule_violations(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Plays with ``reasons``: the names of the rules each row breaks (may be empty).

    Team codes are checked against the team dimension with two left joins;
    each code matches at most one team, and the planner broadcasts the code
    set when its measured size is under the broadcast threshold.
    """
    codes = teams.select(F.col("team_abbr").alias("_code")).where(F.col("_code").isNotNull())
    pos = codes.withColumnRenamed("_code", "_pos_code")
    dfn = codes.withColumnRenamed("_code", "_def_code")
    j = plays.join(pos, plays["posteam"] == pos["_pos_code"], "left")
    j = j.join(dfn, j["defteam"] == dfn["_def_code"], "left")
    unknown = (F.col("posteam").isNotNull() & F.col("_pos_code").isNull()) | (
        F.col("defteam").isNotNull() & F.col("_def_code").isNull()
    )
    rules = {
        "unknown_team": unknown,
        "same_team": F.col("posteam") == F.col("defteam"),
        "both_types": (F.col("pass") == 1) & (F.col("rush") == 1),
        "bad_down": F.col("down").isNotNull() & ~F.col("down").between(1, 4),
        "bad_distance": F.col("ydstogo") < 0,
        "bad_indicator": ~F.col("pass").isin(0, 1) | ~F.col("rush").isin(0, 1),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(rules[name], F.lit(False)), F.lit(name)) for name in QUARANTINE_RULES]),
        lambda r: r.isNotNull(),
    )
    return j.withColumn("reasons", reasons).drop("_pos_code", "_def_code")


def play_row_quarantine(plays: DataFrame, teams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with their reasons, remaining rows unchanged)."""
    checked = play_rule_violations(plays, teams)
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def duplicate_play_keys(raw_plays: DataFrame) -> DataFrame:
    """Play keys with more than one row, and whether those rows are identical
    in every column (nulls equal nulls, NaN equals NaN).

    Pass the plays as stored (EPA NaN kept), so NaN and null stay distinct.
    """
    keys = ["game_id", "play_id"]
    repeated = raw_plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    rows = raw_plays.join(repeated.select(*keys), keys, "left_semi")
    # Spark's distinct treats nulls as equal, all NaN as equal, and NaN apart from null.
    variants = rows.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_variants"))
    return repeated.join(variants, keys, "inner").select(
        *keys, "n_rows", (F.col("n_variants") == 1).alias("identical")
    )


def orphan_charting_rows(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Charting rows whose game and play key matches no play (weeks not compared)."""
    keys = plays.select(F.col("game_id").alias("_g"), F.col("play_id").alias("_p"))
    ch = charting.select("ftn_play_id", "nflverse_game_id", "nflverse_play_id", "season", "date_pulled")
    cond = (ch["nflverse_game_id"].eqNullSafe(keys["_g"])) & (ch["nflverse_play_id"].eqNullSafe(keys["_p"]))
    return ch.join(keys, cond, "left_anti")


def _charted_keys(charting: DataFrame) -> DataFrame:
    return charting.select(F.col("nflverse_game_id").alias("_g"), F.col("nflverse_play_id").alias("_p")).distinct()


def uncharted_scrimmage_plays(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Share of each offense's scrimmage plays without a charting row, by season."""
    rows = plays.where(is_scrimmage() & F.col("posteam").isNotNull()).select("season", "posteam", "game_id", "play_id")
    keys = _charted_keys(charting)
    cond = rows["game_id"].eqNullSafe(keys["_g"]) & rows["play_id"].eqNullSafe(keys["_p"])
    j = rows.join(keys, cond, "left")
    agg = j.groupBy("season", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_if(F.col("_g").isNull() & F.col("_p").isNull()).alias("n_uncharted")
    )
    return agg.withColumn("uncharted_share", rate(F.col("n_uncharted"), F.col("n_plays")))


def charting_week_mismatch(plays: DataFrame, charting: DataFrame) -> DataFrame:
    """Pairs of a play and a charting row of the same key whose weeks differ (or one is null)."""
    p = plays.select("game_id", "play_id", F.col("week").alias("play_week"))
    c = charting.select("nflverse_game_id", "nflverse_play_id", F.col("week").alias("charting_week"), "ftn_play_id")
    cond = p["game_id"].eqNullSafe(c["nflverse_game_id"]) & p["play_id"].eqNullSafe(c["nflverse_play_id"])
    j = p.join(c, cond, "inner").where(~F.col("play_week").eqNullSafe(F.col("charting_week")))
    return j.select("game_id", "play_id", "play_week", "charting_week", "ftn_play_id")


def series_outcome_conflicts(plays: DataFrame) -> DataFrame:
    """Offensive series whose scrimmage plays disagree on the series outcome."""
    rows = plays.where(
        is_scrimmage() & F.col("game_id").isNotNull() & F.col("series").isNotNull() & F.col("posteam").isNotNull()
    )
    agg = rows.groupBy("game_id", "series", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("series_success") == 1).alias("n_success"),
        F.count_if(F.col("series_success") == 0).alias("n_failure"),
    )
    return agg.where((F.col("n_success") > 0) & (F.col("n_failure") > 0))


def passer_name_variants(plays: DataFrame) -> DataFrame:
    """Passer ids seen under more than one exact spelling of their name.

    The names of one id are few, so gathering them per id stays small.
    """
    rows = plays.where(F.col("passer_player_id").isNotNull() & F.col("passer_player_name").isNotNull())
    per_name = rows.groupBy("passer_player_id", "passer_player_name").agg(F.count(F.lit(1)).alias("n"))
    agg = per_name.groupBy("passer_player_id").agg(
        F.array_sort(F.collect_list("passer_player_name")).alias("names"), F.sum("n").alias("n_rows")
    )
    return agg.where(F.size("names") > 1)


def unknown_team_codes(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """Team codes in plays matching no team, and whether trimming and
    upper-casing would fix them. Codes are counted first, so the joins see one
    row per distinct code."""
    sides = F.array(
        F.struct(F.lit("posteam").alias("column"), F.col("posteam").alias("code")),
        F.struct(F.lit("defteam").alias("column"), F.col("defteam").alias("code")),
    )
    counts = (
        plays.select(F.inline(sides)).where(F.col("code").isNotNull())
        .groupBy("column", "code").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    codes = teams.select(F.col("team_abbr").alias("_code")).where(F.col("_code").isNotNull())
    unknown = counts.join(codes, counts["code"] == codes["_code"], "left_anti")
    fixed = codes.withColumnRenamed("_code", "_fixed")
    j = unknown.join(fixed, F.upper(trimmed(unknown["code"])) == fixed["_fixed"], "left")
    return j.select("column", "code", "n_rows", F.col("_fixed").isNotNull().alias("fixable"))


def participation_key_duplicates(participation: DataFrame) -> DataFrame:
    """Participation keys with more than one row."""
    return (
        participation.groupBy("old_game_id", "play_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def charting_repull_conflicts(charting: DataFrame) -> DataFrame:
    """Charted plays pulled at least twice whose flags changed between pulls."""
    flags = list(schemas.CHARTING_FLAGS)
    agg = charting.groupBy("ftn_play_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("date_pulled").alias("n_pulls"),
        *[F.count_if(F.col(f)).alias(f"_t_{f}") for f in flags],
        *[F.count_if(~F.col(f)).alias(f"_f_{f}") for f in flags],
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when((F.col(f"_t_{f}") > 0) & (F.col(f"_f_{f}") > 0), F.lit(f)) for f in flags]),
            lambda x: x.isNotNull(),
        )
    )
    out = agg.select("ftn_play_id", "n_rows", "n_pulls", changed.alias("changed_flags"))
    return out.where((F.col("n_pulls") >= 2) & (F.size("changed_flags") > 0))


def participation_coverage(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """Share of scrimmage plays, per season, with at least one participation row."""
    rows = plays.select("season", "old_game_id", "play_id", F.coalesce(is_scrimmage(), F.lit(False)).alias("counts"))
    keys = participation.select(F.col("old_game_id").alias("_g"), F.col("play_id").alias("_p")).distinct()
    cond = rows["old_game_id"].eqNullSafe(keys["_g"]) & rows["play_id"].eqNullSafe(keys["_p"])
    j = rows.join(keys, cond, "left")
    agg = j.groupBy("season").agg(
        F.count_if("counts").alias("n_plays"),
        F.count_if(F.col("counts") & ~(F.col("_g").isNull() & F.col("_p").isNull())).alias("n_covered"),
    )
    return agg.withColumn("coverage", rate(F.col("n_covered"), F.col("n_plays")))


# --------------------------------------------------------------------------- jobs over a table folder


def run_play_row_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split plays into quarantined and clean rows, write both tables
    (partitioned by season), and return the quarantined rows."""
    bad, good = play_row_quarantine(load_plays(spark, tables_dir, keep_nan=True), load_teams(spark, tables_dir))
    place = lambda part: posixpath.join(out_dir, part) if out_dir else None
    stored = replace_table(bad, place("quarantined"), "quarantined", ["season"])
    replace_table(good, place("clean"), "clean-plays", ["season"])
    return stored.select("game_id", "play_id", "season", "posteam", "defteam", "reasons")


def run_duplicate_play_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_play_keys(load_plays(spark, tables_dir, keep_nan=True))


def run_orphan_charting_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_charting_rows(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_uncharted_scrimmage_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uncharted_scrimmage_plays(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_charting_week_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charting_week_mismatch(load_plays(spark, tables_dir), load_charting(spark, tables_dir))


def run_series_outcome_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_outcome_conflicts(load_plays(spark, tables_dir))


def run_passer_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return passer_name_variants(load_plays(spark, tables_dir))


def run_unknown_team_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_team_codes(load_plays(spark, tables_dir), load_teams(spark, tables_dir))


def run_participation_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return participation_key_duplicates(load_participation(spark, tables_dir))


def run_charting_repull_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charting_repull_conflicts(load_charting(spark, tables_dir))


def run_participation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return participation_coverage(load_plays(spark, tables_dir), load_participation(spark, tables_dir))


# --------------------------------------------------------------------------- equivalent SQL

PLAY_ROW_QUARANTINE_SQL = """
WITH r AS (
  SELECT p.game_id, p.play_id, p.season, p.posteam, p.defteam,
    list_filter([
      CASE WHEN (p.posteam IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_abbr = p.posteam))
             OR (p.defteam IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_abbr = p.defteam))
           THEN 'unknown_team' END,
      CASE WHEN p.posteam = p.defteam THEN 'same_team' END,
      CASE WHEN p.pass = 1 AND p.rush = 1 THEN 'both_types' END,
      CASE WHEN p.down IS NOT NULL AND p.down NOT BETWEEN 1 AND 4 THEN 'bad_down' END,
      CASE WHEN p.ydstogo < 0 THEN 'bad_distance' END,
      CASE WHEN p.pass NOT IN (0, 1) OR p.rush NOT IN (0, 1) THEN 'bad_indicator' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM plays p)
SELECT * FROM r WHERE len(reasons) > 0
"""

DUPLICATE_PLAY_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plays),
k AS (SELECT game_id, play_id, count(*) AS n_rows FROM plays GROUP BY game_id, play_id HAVING count(*) > 1),
v AS (SELECT game_id, play_id, count(*) AS n_variants FROM d GROUP BY game_id, play_id)
SELECT k.game_id, k.play_id, k.n_rows, v.n_variants = 1 AS identical
FROM k JOIN v ON v.game_id = k.game_id AND v.play_id = k.play_id
"""

ORPHAN_CHARTING_ROWS_SQL = """
SELECT c.ftn_play_id, c.nflverse_game_id, c.nflverse_play_id, c.season, c.date_pulled
FROM charting c
WHERE NOT EXISTS (SELECT 1 FROM plays p WHERE p.game_id = c.nflverse_game_id AND p.play_id = c.nflverse_play_id)
"""

UNCHARTED_SCRIMMAGE_PLAYS_SQL = """
WITH p AS (
  SELECT season, posteam AS team,
         NOT EXISTS (SELECT 1 FROM charting c WHERE c.nflverse_game_id = plays.game_id
                                                AND c.nflverse_play_id = plays.play_id) AS uncharted
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL)
SELECT season, team, count(*) AS n_plays, count(*) FILTER (WHERE uncharted) AS n_uncharted,
       CAST(count(*) FILTER (WHERE uncharted) AS DOUBLE) / count(*) AS uncharted_share
FROM p GROUP BY season, team
"""

CHARTING_WEEK_MISMATCH_SQL = """
SELECT p.game_id, p.play_id, p.week AS play_week, c.week AS charting_week, c.ftn_play_id
FROM plays p JOIN charting c ON p.game_id = c.nflverse_game_id AND p.play_id = c.nflverse_play_id
WHERE p.week IS DISTINCT FROM c.week
"""

SERIES_OUTCOME_CONFLICTS_SQL = """
SELECT game_id, series, posteam AS team, count(*) AS n_rows,
       count(*) FILTER (WHERE series_success = 1) AS n_success,
       count(*) FILTER (WHERE series_success = 0) AS n_failure
FROM plays
WHERE (pass = 1 OR rush = 1) AND game_id IS NOT NULL AND series IS NOT NULL AND posteam IS NOT NULL
GROUP BY game_id, series, posteam
HAVING count(*) FILTER (WHERE series_success = 1) > 0 AND count(*) FILTER (WHERE series_success = 0) > 0
"""

PASSER_NAME_VARIANTS_SQL = """
SELECT passer_player_id, list_sort(list(DISTINCT passer_player_name)) AS names, count(*) AS n_rows
FROM plays
WHERE passer_player_id IS NOT NULL AND passer_player_name IS NOT NULL
GROUP BY passer_player_id
HAVING count(DISTINCT passer_player_name) > 1
"""

UNKNOWN_TEAM_CODES_SQL = """
WITH c AS (
  SELECT 'posteam' AS "column", posteam AS code FROM plays WHERE posteam IS NOT NULL
  UNION ALL
  SELECT 'defteam', defteam FROM plays WHERE defteam IS NOT NULL),
n AS (SELECT "column", code, count(*) AS n_rows FROM c GROUP BY "column", code)
SELECT "column", code, n_rows,
       EXISTS (SELECT 1 FROM teams t
               WHERE t.team_abbr = upper(regexp_replace(code, '^\\s+|\\s+$', '', 'g'))) AS fixable
FROM n WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.team_abbr = n.code)
"""

PARTICIPATION_KEY_DUPLICATES_SQL = """
SELECT old_game_id, CAST(play_id AS BIGINT) AS play_id, count(*) AS n_rows
FROM participation GROUP BY old_game_id, play_id HAVING count(*) > 1
"""

CHARTING_REPULL_CONFLICTS_SQL = """
WITH f AS (
  SELECT ftn_play_id, date_pulled, unnest([
    {'f': 'is_no_huddle', 'v': is_no_huddle}, {'f': 'is_motion', 'v': is_motion},
    {'f': 'is_play_action', 'v': is_play_action}, {'f': 'is_screen_pass', 'v': is_screen_pass},
    {'f': 'is_rpo', 'v': is_rpo}, {'f': 'is_trick_play', 'v': is_trick_play},
    {'f': 'is_qb_out_of_pocket', 'v': is_qb_out_of_pocket},
    {'f': 'is_interception_worthy', 'v': is_interception_worthy},
    {'f': 'is_throw_away', 'v': is_throw_away}, {'f': 'is_catchable_ball', 'v': is_catchable_ball},
    {'f': 'is_contested_ball', 'v': is_contested_ball},
    {'f': 'is_created_reception', 'v': is_created_reception}, {'f': 'is_drop', 'v': is_drop},
    {'f': 'is_qb_sneak', 'v': is_qb_sneak}, {'f': 'is_qb_fault_sack', 'v': is_qb_fault_sack}
  ]) AS x FROM charting),
ch AS (
  SELECT ftn_play_id, x.f AS flag FROM f GROUP BY ftn_play_id, x.f
  HAVING count(*) FILTER (WHERE x.v) > 0 AND count(*) FILTER (WHERE NOT x.v) > 0),
k AS (SELECT ftn_play_id, count(*) AS n_rows, count(DISTINCT date_pulled) AS n_pulls
      FROM charting GROUP BY ftn_play_id HAVING count(DISTINCT date_pulled) >= 2)
SELECT k.ftn_play_id, k.n_rows, k.n_pulls, list_sort(list(ch.flag)) AS changed_flags
FROM k JOIN ch ON ch.ftn_play_id = k.ftn_play_id
GROUP BY k.ftn_play_id, k.n_rows, k.n_pulls
"""

PARTICIPATION_COVERAGE_SQL = """
WITH p AS (
  SELECT season,
         EXISTS (SELECT 1 FROM participation q WHERE q.old_game_id = plays.old_game_id
                                                 AND q.play_id = plays.play_id) AS covered,
         coalesce(pass = 1 OR rush = 1, false) AS counts
  FROM plays)
SELECT season, count(*) FILTER (WHERE counts) AS n_plays, count(*) FILTER (WHERE counts AND covered) AS n_covered,
       CAST(count(*) FILTER (WHERE counts AND covered) AS DOUBLE) / nullif(count(*) FILTER (WHERE counts), 0) AS coverage
FROM p GROUP BY season
"""
