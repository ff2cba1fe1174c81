"""The named chart reports.

Every team report is a projection of one small *team statistics* table: per
``(side, team)`` (plus optional keys such as ``season``), the measures of
:mod:`gridiron.operators.aggregates` for scrimmage plays, dropbacks, rushes,
early and late downs, short yardage and each charted condition, and the
short-yardage series conversion. The measures are one aggregation over the
plays, built with just the measures the requested reports use, so one report
reads as little as possible and all 26 team reports share it; the series
conversion is a second, narrow aggregation at series grain.

Report semantics:

* x, y (and r) must all be non-null for a team to appear, and the team must
  have a teams row with its exact code and the attributes its chart shows.
* A success rate is null unless the team has both successes and failures.
* Defensive figures are the opponents' EPA, with no sign change.
* Charted-condition reports weight each play by its charting rows: a play
  matched by two charting rows counts twice, as a row-by-row join would; an
  uncharted scrimmage play counts once in the usage denominator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions import is_dropback, is_rush, is_scrimmage, rate, zero_as_null
from gridiron.operators.aggregates import (
    Measure,
    aggregate_measures,
    first_play_of_series,
    mean_epa,
    one_sided_rate,
    series_conversion,
    with_both_sides,
    with_side,
)
from gridiron.operators.joins import charting_summary, plays_with_charting_summary, week_match
from gridiron.operators.teams import SCATTER_REQUIRED, colors, enrich

# Charted conditions: argument name -> (suffix of the published name, charting flag).
CONDITIONS = {
    "screen": ("screen", "is_screen_pass"),
    "trick play": ("trick", "is_trick_play"),
    "motion": ("motion", "is_motion"),
    "no huddle": ("no_huddle", "is_no_huddle"),
    "rpo": ("rpo", "is_rpo"),
}
# Down groups of the down reports.
DOWN_GROUPS = {"early_downs": (1, 2), "late_downs": (3, 4)}
# Yards to go at or below which a play is short yardage.
SHORT_YARDAGE = 3
# Dropbacks a passer needs, strictly more than, to enter the play-action leaderboard.
MIN_PASSES = 90

SIDE_PREFIX = {"offense": "off", "defense": "def"}


def _plays_measures(downs: dict[str, Sequence[int]] | None = None, max_yards: int = SHORT_YARDAGE) -> dict[str, Measure]:
    downs = downs if downs is not None else DOWN_GROUPS
    out = {
        "scrimmage": Measure("scrimmage", is_scrimmage()),
        "dropback": Measure("dropback", is_dropback()),
        "rush": Measure("rush", is_rush()),
        "short": Measure("short", is_scrimmage() & (F.col("ydstogo") <= max_yards)),
    }
    for name, group in downs.items():
        out[name] = Measure(name, is_scrimmage() & F.col("down").isin(*group))
    return out


def _charted_measures() -> dict[str, Measure]:
    out = {"chart_plays": Measure("chart_plays", is_scrimmage(), F.coalesce(F.col("chart_rows"), F.lit(1)))}
    for suffix, flag in CONDITIONS.values():
        out[suffix] = Measure(suffix, F.lit(True), F.coalesce(F.col(f"chart_{flag}"), F.lit(0)))
    return out


@dataclass(frozen=True)
class Report:
    """A named chart: how x, y and r come from the team statistics.

    ``x``, ``y`` and ``r`` build the expression over one row of team
    statistics (they take a column prefix, empty here). A report without a
    side takes x from the offense and y from the defense of the same team.
    """

    name: str
    kind: str  # 'scatter', 'bubble' or 'passer'
    side: str | None
    measures: tuple[str, ...] = ()
    x: Callable[[str], Column] | None = None
    y: Callable[[str], Column] | None = None
    r: Callable[[str], Column] | None = None
    series: bool = False
    charted: bool = False


def _scatter(name, side, measures, x, y, series=False) -> Report:
    return Report(name, "scatter", side, measures, x, y, None, series)


def report_catalog() -> dict[str, Report]:
    """The 27 named reports, in publishing order."""
    cat: dict[str, Report] = {}
    cat["epa"] = _scatter(
        "epa", None, ("scrimmage",), lambda p: mean_epa(p + "scrimmage"), lambda p: mean_epa(p + "scrimmage")
    )
    cat["succ"] = _scatter(
        "succ", None, ("scrimmage",),
        lambda p: one_sided_rate(p + "scrimmage"), lambda p: one_sided_rate(p + "scrimmage"),
    )
    for side, pre in SIDE_PREFIX.items():
        for pt in ("dropback", "rush"):
            cat[f"{pre}_{pt}"] = _scatter(
                f"{pre}_{pt}", side, (pt,),
                lambda p, pt=pt: mean_epa(p + pt), lambda p, pt=pt: one_sided_rate(p + pt),
            )
        cat[f"{pre}_dropback_rush"] = _scatter(
            f"{pre}_dropback_rush", side, ("dropback", "rush"),
            lambda p: mean_epa(p + "dropback"), lambda p: mean_epa(p + "rush"),
        )
        cat[f"{pre}_succ_epa"] = _scatter(
            f"{pre}_succ_epa", side, ("scrimmage",),
            lambda p: mean_epa(p + "scrimmage"), lambda p: one_sided_rate(p + "scrimmage"),
        )
        for group in DOWN_GROUPS:
            cat[f"{pre}_{group}"] = _scatter(
                f"{pre}_{group}", side, (group,),
                lambda p, g=group: mean_epa(p + g), lambda p, g=group: one_sided_rate(p + g),
            )
        for suffix, _flag in CONDITIONS.values():
            cat[f"{pre}_{suffix}"] = Report(
                f"{pre}_{suffix}",
                "bubble",
                side,
                (suffix, "chart_plays"),
                lambda p, s=suffix: mean_epa(p + s),
                lambda p, s=suffix: one_sided_rate(p + s),
                lambda p, s=suffix: rate(_flagged(p + s), F.col(p + "chart_plays_rows")),
                charted=True,
            )
        cat[f"{pre}_short"] = _scatter(
            f"{pre}_short", side, ("short",),
            lambda p: mean_epa(p + "short"), lambda p: F.col(p + "conversion_rate"), series=True,
        )
    cat["qb_pa"] = Report("qb_pa", "passer", None)
    return cat


REPORT_NAMES = tuple(report_catalog())


def _flagged(name: str) -> Column:
    """Flagged rows with non-missing EPA; null when successes or failures are zero."""
    s = zero_as_null(F.col(f"{name}_successes"))
    f = zero_as_null(F.col(f"{name}_failures"))
    return s + f


# --------------------------------------------------------------------------- team statistics


def _team_frame(plays: DataFrame, reports: Sequence[Report], charting: DataFrame | None) -> DataFrame:
    """Plays (with charting counts when needed) once per side the reports use."""
    sides = {r.side for r in reports}
    charted = any(r.charted for r in reports)
    # Only scrimmage plays and charted plays feed any measure; drop the rest
    # before the shuffle (the scrimmage test reaches the Parquet scan).
    frame = plays.where(is_scrimmage() | F.lit(charted))
    if charted and "chart_rows" not in plays.columns:
        if charting is None:
            raise ValueError("charted reports need the charting table")
        flags = [flag for _s, flag in CONDITIONS.values()]
        frame = plays_with_charting_summary(plays, charting_summary(charting, flags))
    if charted:
        frame = frame.where(is_scrimmage() | (F.coalesce(F.col("chart_rows"), F.lit(0)) > 0))
    if sides == {"offense"}:
        return with_side(frame, "offense")
    if sides == {"defense"}:
        return with_side(frame, "defense")
    return with_both_sides(frame)


def _measures_for(reports: Sequence[Report]) -> list[Measure]:
    charted = any(r.charted for r in reports)
    catalog = {**_plays_measures(), **(_charted_measures() if charted else {})}
    return [catalog[m] for m in sorted({m for r in reports for m in r.measures})]


def team_measure_partials(plays: DataFrame, reports: Iterable[Report], charting: DataFrame | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``(*keys, side, team)``: the measure sums the reports need.

    Every column is a sum, so partials of disjoint sets of plays combine by
    summing (see :func:`combine_team_partials`).
    """
    reports = [r for r in reports if r.kind != "passer"]
    frame = _team_frame(plays, reports, charting)
    return aggregate_measures(frame, [*keys, "side", "team"], _measures_for(reports))


def combine_team_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    group = [*keys, "side", "team"]
    values = [c for c in partials.columns if c not in group]
    return partials.groupBy(*group).agg(*[F.sum(c).alias(c) for c in values])


def series_first_plays(plays: DataFrame, reports: Iterable[Report], keys: Sequence[str] = ()) -> DataFrame:
    """First short-yardage play of each ``(*keys, side, game_id, series, team)``.

    Taking the first play again over the union of two results gives the first
    play of the union, so results of disjoint sets of plays combine.
    """
    reports = [r for r in reports if r.kind != "passer"]
    frame = _team_frame(plays, [r for r in reports if r.series] or reports, None)
    short = frame.where(is_scrimmage() & (F.col("ydstogo") <= SHORT_YARDAGE))
    return first_play_of_series(short, [*keys, "side", "game_id", "series", "team"])


def combine_series_first_plays(first: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return first_play_of_series(first, [*keys, "side", "game_id", "series", "team"])


def team_statistics_from(partials: DataFrame, first_plays: DataFrame | None, keys: Sequence[str] = (), conversion: DataFrame | None = None) -> DataFrame:
    """Team statistics from combined measure sums and either series first
    plays or ready conversion rates (columns ``*keys, side, team,
    conversion_rate``)."""
    keys = list(keys)
    if conversion is None:
        if first_plays is None:
            return partials
        conversion = series_conversion(first_plays, [*keys, "side", "team"]).drop("n_series")
    return partials.join(conversion, [*keys, "side", "team"], "left")


def conversion_sums(first_plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``(*keys, side, team)``: converted series and series with an outcome,
    which add up across disjoint groups of games (e.g. seasons)."""
    return first_plays.groupBy(*keys, "side", "team").agg(
        F.sum("series_success").alias("converted"), F.count("series_success").alias("with_outcome")
    )


def conversion_from_sums(sums: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    total = sums.groupBy(*keys, "side", "team").agg(F.sum("converted").alias("c"), F.sum("with_outcome").alias("n"))
    return total.select(*keys, "side", "team", rate(F.col("c"), F.col("n")).alias("conversion_rate"))


def team_statistics(
    plays: DataFrame,
    reports: Iterable[Report],
    charting: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per ``(*keys, side, team)``: the measures the reports need.

    The plays are aggregated once, to a few dozen rows per season; reports
    with a series measure also aggregate their short-yardage series.
    """
    reports = [r for r in reports if r.kind != "passer"]
    partials = team_measure_partials(plays, reports, charting, keys)
    first = series_first_plays(plays, reports, keys) if any(r.series for r in reports) else None
    return team_statistics_from(partials, first, keys)


def _side_struct(report: Report, side: str) -> Column | None:
    """The report's values from one ``(side, team)`` statistics row, or None
    when this side does not contribute to the report."""
    none_d = F.lit(None).cast("double")
    if report.side is None:
        x = report.x("") if side == "offense" else none_d
        y = report.y("") if side == "defense" else none_d
        r, n_flagged = none_d, F.lit(None).cast("long")
    elif report.side == side:
        x, y = report.x(""), report.y("")
        r = report.r("") if report.r else none_d
        n_flagged = _flagged(report.measures[0]) if report.charted else F.lit(None).cast("long")
    else:
        return None
    return F.struct(
        F.lit(report.name).alias("report"),
        F.lit(report.kind).alias("kind"),
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
        r.cast("double").alias("r"),
        n_flagged.cast("long").alias("n_flagged"),
    )


def team_report_rows(stats: DataFrame, reports: Sequence[Report], teams: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of the team reports from the team statistics, in one pass.

    Each ``(side, team)`` row emits the reports of its side (and its half of
    the offense-against-defense reports); a small aggregation joins the two
    halves. Columns: ``*keys``, report, kind, team, x, y, r, n_flagged, logo,
    color, color2. A team appears in a report when x and y (and r for
    bubbles) are non-null and its teams row has the attributes the chart
    shows.
    """
    keys = list(keys)
    per_side = {}
    for side in ("offense", "defense"):
        structs = [st for st in (_side_struct(r, side) for r in reports) if st is not None]
        if structs:
            per_side[side] = F.array(*structs)
    arrays = None
    for side, arr in per_side.items():
        arrays = F.when(F.col("side") == side, arr) if arrays is None else arrays.when(F.col("side") == side, arr)
    halves = stats.select(*keys, "team", F.inline(arrays))
    rows = halves.groupBy(*keys, "report", "kind", "team").agg(
        F.max("x").alias("x"), F.max("y").alias("y"), F.max("r").alias("r"), F.max("n_flagged").alias("n_flagged")
    )
    rows = rows.where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ((F.col("kind") != "bubble") | F.col("r").isNotNull())
    )
    rows = enrich(rows, teams, SCATTER_REQUIRED)
    return rows.where((F.col("kind") != "bubble") | F.col("color2").isNotNull())


def _scatter_columns(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return rows.select(*keys, "team", "x", "y", "logo", "color")


def _bubble_columns(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return rows.select(
        *keys, "team", "x", "y", "r", "n_flagged",
        F.col("color").alias("primary_color"), F.col("color2").alias("secondary_color"),
    )


def _one(plays, teams, name, charting=None) -> DataFrame:
    report = report_catalog()[name]
    rows = team_report_rows(team_statistics(plays, [report], charting), [report], teams)
    return _bubble_columns(rows) if report.kind == "bubble" else _scatter_columns(rows)


def _name(side: str, suffix: str) -> str:
    if side not in SIDE_PREFIX:
        raise ValueError(f"side must be one of {sorted(SIDE_PREFIX)}, not {side!r}")
    return f"{SIDE_PREFIX[side]}_{suffix}"


# --------------------------------------------------------------------------- public report functions


def offense_defense_epa_report(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """'epa': offensive (x) against defensive (y) EPA per scrimmage play."""
    return _one(plays, teams, "epa")


def offense_defense_success_report(plays: DataFrame, teams: DataFrame) -> DataFrame:
    """'succ': offensive (x) against defensive (y) success rate."""
    return _one(plays, teams, "succ")


def play_type_efficiency_report(plays: DataFrame, teams: DataFrame, side: str = "offense", play_type: str = "dropback") -> DataFrame:
    """'<side>_dropback' or '<side>_rush': mean EPA (x) against success rate (y)."""
    if play_type not in ("dropback", "rush"):
        raise ValueError("play_type must be 'dropback' or 'rush'")
    return _one(plays, teams, _name(side, play_type))


def dropback_rush_epa_report(plays: DataFrame, teams: DataFrame, side: str = "offense") -> DataFrame:
    """'<side>_dropback_rush': mean EPA on dropbacks (x) against rushes (y)."""
    return _one(plays, teams, _name(side, "dropback_rush"))


def epa_success_report(plays: DataFrame, teams: DataFrame, side: str = "offense") -> DataFrame:
    """'<side>_succ_epa': EPA per scrimmage play (x) against success rate (y)."""
    return _one(plays, teams, _name(side, "succ_epa"))


def down_group_efficiency_report(plays: DataFrame, teams: DataFrame, side: str = "offense", downs: Sequence[int] = (1, 2)) -> DataFrame:
    """Mean EPA (x) against success rate (y) of scrimmage plays on the given downs.

    ``[1, 2]`` is published as '<side>_early_downs' and ``[3, 4]`` as
    '<side>_late_downs'; any other non-empty list is computed the same way.
    """
    downs = [int(d) for d in downs]
    if not downs:
        raise ValueError("downs must not be empty")
    measure = Measure("downs", is_scrimmage() & F.col("down").isin(*downs))
    rows = aggregate_measures(with_side(plays, side), ["side", "team"], [measure]).select(
        "team", mean_epa("downs").alias("x"), one_sided_rate("downs").alias("y"),
    )
    rows = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return _scatter_columns(enrich(rows, teams, SCATTER_REQUIRED))


def charted_condition_report(plays: DataFrame, charting: DataFrame, teams: DataFrame, side: str = "offense", condition: str = "motion") -> DataFrame:
    """Bubble report of a charted condition: EPA (x), success rate (y) and usage rate (r)."""
    if condition not in CONDITIONS:
        raise ValueError(f"condition must be one of {sorted(CONDITIONS)}")
    return _one(plays, teams, _name(side, CONDITIONS[condition][0]), charting)


def short_yardage_report(plays: DataFrame, teams: DataFrame, side: str = "offense") -> DataFrame:
    """'<side>_short': EPA per short-yardage play (x) against series conversion (y)."""
    return _one(plays, teams, _name(side, "short"))


def short_yardage_offense_report(plays: DataFrame, teams: DataFrame) -> DataFrame:
    return short_yardage_report(plays, teams, "offense")


def short_yardage_defense_report(plays: DataFrame, teams: DataFrame) -> DataFrame:
    return short_yardage_report(plays, teams, "defense")


# --------------------------------------------------------------------------- passer leaderboard


def passer_partials(plays: DataFrame, charting: DataFrame | None, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``(*keys, passer id, passer name, posteam)``: dropback rows and
    play-action sums. Plays and charting match on game, play and week; a play
    matched by k charting rows stands for k joined rows (1 when unmatched) and
    counts as play action as many times as those rows flag it. Every column is
    a sum, so partials of disjoint sets of plays combine by summing."""
    keys = list(keys)
    passers = plays.where(F.col("passer_player_id").isNotNull() & F.col("passer_player_name").isNotNull())
    if "chart_weeks" not in plays.columns:
        summary = charting_summary(charting, [], ["is_play_action"]).select(
            "nflverse_game_id", "nflverse_play_id", "chart_weeks"
        )
        passers = plays_with_charting_summary(passers, summary)
    frame = passers.withColumns(
        {
            "_rows": F.greatest(F.coalesce(week_match(), F.lit(0)), F.lit(1)),
            "_pa": F.coalesce(week_match("is_play_action"), F.lit(0)),
        }
    )
    pa = F.col("_pa")
    e = F.col("epa")
    return frame.groupBy(*keys, "passer_player_id", "passer_player_name", "posteam").agg(
        F.sum(F.when(F.col("pass") == 1, F.col("_rows")).otherwise(0)).alias("r_part"),
        F.sum(pa).alias("pa_rows"),
        F.sum(F.when(e.isNotNull(), pa).otherwise(0)).alias("pa_n_epa"),
        F.sum(F.when(e.isNotNull(), pa * e)).alias("pa_epa_sum"),
        F.sum(F.when(e > 0, pa).otherwise(0)).alias("pa_s"),
        F.sum(F.when(e <= 0, pa).otherwise(0)).alias("pa_f"),
    )


def combine_passer_partials(partials: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    group = [*keys, "passer_player_id", "passer_player_name", "posteam"]
    values = [c for c in partials.columns if c not in group]
    return partials.groupBy(*group).agg(*[F.sum(c).alias(c) for c in values])


def passer_rows(per_team: DataFrame, teams: DataFrame, min_passes: int = MIN_PASSES, keys: Sequence[str] = ()) -> DataFrame:
    """Leaderboard rows from combined passer partials.

    One row per (passer, team with play-action rows); a qualifying passer with
    none keeps a single row with null team and x. Windows run per passer over
    the aggregated rows (one per team the passer threw for).
    """
    keys = list(keys)
    passer = Window.partitionBy(*keys, "passer_player_id", "passer_player_name")
    team_ok = (F.col("pa_rows") > 0) & F.col("posteam").isNotNull()
    per_team = per_team.withColumns(
        {
            "r": F.sum("r_part").over(passer),
            "s": F.sum("pa_s").over(passer),
            "f": F.sum("pa_f").over(passer),
            "has_team": F.max(team_ok).over(passer),
            "team_ok": team_ok,
            "_first": F.row_number().over(passer.orderBy(F.col("posteam").asc_nulls_first())) == 1,
        }
    ).where((F.col("r") > min_passes) & (F.col("team_ok") | (~F.col("has_team") & F.col("_first"))))
    s = zero_as_null(F.col("s"))
    f = zero_as_null(F.col("f"))
    rows = per_team.select(
        *keys, "passer_player_id", "passer_player_name",
        F.when(F.col("team_ok"), F.col("posteam")).alias("team"),
        F.when(F.col("team_ok"), F.try_divide(F.col("pa_epa_sum"), F.col("pa_n_epa").cast("double"))).alias("x"),
        rate(s, s + f).alias("y"),
        "r",
    )
    rows = colors(rows, teams)
    return rows.select(*keys, "passer_player_id", "passer_player_name", "team", "x", "y", "r", "primary_color", "secondary_color")


def passer_play_action_leaderboard(plays: DataFrame, charting: DataFrame, teams: DataFrame, min_passes: int = MIN_PASSES, keys: Sequence[str] = ()) -> DataFrame:
    """'qb_pa': play-action EPA (x, per passer and team) and success rate (y, per
    passer) of passers with more than ``min_passes`` dropbacks (r)."""
    return passer_rows(passer_partials(plays, charting, keys), teams, min_passes, keys)


def passer_order() -> list[Column]:
    """Leaderboard order: x descending, nulls last; ties by passer id, team and name."""
    return [F.desc_nulls_last("x"), F.asc("passer_player_id"), F.asc_nulls_last("team"), F.asc("passer_player_name")]


# --------------------------------------------------------------------------- all reports as points

# Play columns the reports read.
REPORT_COLUMNS = (
    "game_id", "play_id", "season", "week", "posteam", "defteam", "pass", "rush", "epa", "down",
    "ydstogo", "series", "series_success", "passer_player_id", "passer_player_name",
)


def report_input(plays: DataFrame, charting: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """The one input the named reports (all 27 by default) share.

    These are the play columns they read and, if any of them uses charted
    flags, each play's charting summary; otherwise charting isn't read.
    """
    selected = _selected(names)
    plays = plays.select(*REPORT_COLUMNS)
    passers = any(r.kind == "passer" for r in selected)
    if not passers and not any(r.charted for r in selected):
        return plays
    flags = [flag for suffix, flag in CONDITIONS.values() if any(suffix in r.measures for r in selected)]
    return plays_with_charting_summary(plays, charting_summary(charting, flags, ["is_play_action"] if passers else None))


def report_points(plays: DataFrame, charting: DataFrame | None, teams: DataFrame, names: Iterable[str] | None = None, keys: Sequence[str] = (), min_passes: int = MIN_PASSES) -> DataFrame:
    """Published points of the named reports (all 27 by default), one row per point.

    Columns: ``*keys``, report, position (1-based within its report), name
    (team code, or passer name in qb_pa), team, x, y, r, logo, color,
    primary_color, secondary_color. All team reports come from one team
    statistics table, so the plays are aggregated once for all of them.
    """
    selected = _selected(names)
    team_reports = [r for r in selected if r.kind != "passer"]
    stats = team_statistics(plays, team_reports, charting, keys) if team_reports else None
    passers = passer_partials(plays, charting, keys) if any(r.kind == "passer" for r in selected) else None
    return points_from(stats, passers, teams, [r.name for r in selected], keys, min_passes)


def _selected(names: Iterable[str] | None) -> list[Report]:
    catalog = report_catalog()
    names = list(names) if names is not None else list(catalog)
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise ValueError(f"unknown report names {unknown}")
    return [catalog[n] for n in names]


def points_from(stats: DataFrame | None, passers: DataFrame | None, teams: DataFrame, names: Iterable[str], keys: Sequence[str] = (), min_passes: int = MIN_PASSES) -> DataFrame:
    """Report points from team statistics and combined passer partials."""
    keys = list(keys)
    selected = _selected(names)
    team_reports = [r for r in selected if r.kind != "passer"]
    parts = []
    if team_reports:
        rows = team_report_rows(stats, team_reports, teams, keys)
        bubble = F.col("kind") == "bubble"
        parts.append(
            rows.select(
                *keys,
                "report",
                F.col("team").alias("name"),
                "team",
                "x",
                "y",
                "r",
                F.when(~bubble, F.col("logo")).alias("logo"),
                F.when(~bubble, F.col("color")).alias("color"),
                F.when(bubble, F.col("color")).alias("primary_color"),
                F.when(bubble, F.col("color2")).alias("secondary_color"),
                F.lit(None).cast("string").alias("_passer_id"),
            )
        )
    if any(r.kind == "passer" for r in selected):
        qb = passer_rows(passers, teams, min_passes, keys)
        parts.append(
            qb.select(
                *keys,
                F.lit("qb_pa").alias("report"),
                F.col("passer_player_name").alias("name"),
                "team",
                "x",
                "y",
                F.col("r").cast("double").alias("r"),
                F.lit(None).cast("string").alias("logo"),
                F.lit(None).cast("string").alias("color"),
                "primary_color",
                "secondary_color",
                F.col("passer_player_id").alias("_passer_id"),
            )
        )
    points = parts[0]
    for p in parts[1:]:
        points = points.unionByName(p)
    is_qb = F.col("report") == "qb_pa"
    order = Window.partitionBy(*keys, "report").orderBy(
        F.when(is_qb, -F.col("x")).asc_nulls_last(),
        F.when(is_qb, F.col("_passer_id")).asc_nulls_last(),
        F.col("team").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    )
    return points.withColumn("position", F.row_number().over(order)).select(
        *keys, "report", "position", "name", "team", "x", "y", "r", "logo", "color", "primary_color", "secondary_color"
    )


# --------------------------------------------------------------------------- equivalent SQL
# Each report written out in the plain, unfused form (separate groupings and
# joins), over tables registered under their own names; tests run these on
# DuckDB and compare with the fused Spark plans.

OFFENSE_DEFENSE_EPA_SQL = """
WITH p AS (
  SELECT posteam, defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE pass = 1 OR rush = 1),
o AS (SELECT posteam AS team, avg(e) AS x FROM p WHERE posteam IS NOT NULL GROUP BY 1),
d AS (SELECT defteam AS team, avg(e) AS y FROM p WHERE defteam IS NOT NULL GROUP BY 1)
SELECT o.team, o.x, d.y, t.team_logo_espn AS logo, t.team_color AS color
FROM o JOIN d ON o.team = d.team JOIN teams t ON t.team_abbr = o.team
WHERE o.x IS NOT NULL AND d.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

OFFENSE_DEFENSE_SUCCESS_SQL = """
WITH p AS (
  SELECT posteam, defteam, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE pass = 1 OR rush = 1),
o AS (SELECT posteam AS team, nullif(count(*) FILTER (WHERE e > 0), 0) AS s,
             nullif(count(*) FILTER (WHERE e <= 0), 0) AS f
      FROM p WHERE posteam IS NOT NULL GROUP BY 1),
d AS (SELECT defteam AS team, nullif(count(*) FILTER (WHERE e > 0), 0) AS s,
             nullif(count(*) FILTER (WHERE e <= 0), 0) AS f
      FROM p WHERE defteam IS NOT NULL GROUP BY 1),
r AS (SELECT o.team, CAST(o.s AS DOUBLE) / (o.s + o.f) AS x, CAST(d.s AS DOUBLE) / (d.s + d.f) AS y
      FROM o JOIN d ON o.team = d.team)
SELECT r.team, r.x, r.y, t.team_logo_espn AS logo, t.team_color AS color
FROM r JOIN teams t ON t.team_abbr = r.team
WHERE r.x IS NOT NULL AND r.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

# Offensive dropbacks: mean EPA against success rate.
PLAY_TYPE_EFFICIENCY_SQL = """
WITH p AS (
  SELECT posteam AS team, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE pass = 1 AND posteam IS NOT NULL),
m AS (SELECT team, avg(e) AS x FROM p GROUP BY team),
s AS (SELECT team, count(*) AS n FROM p WHERE e > 0 GROUP BY team),
f AS (SELECT team, count(*) AS n FROM p WHERE e <= 0 GROUP BY team),
r AS (SELECT m.team, m.x, CAST(s.n AS DOUBLE) / (s.n + f.n) AS y
      FROM m JOIN s ON s.team = m.team JOIN f ON f.team = m.team)
SELECT r.team, r.x, r.y, t.team_logo_espn AS logo, t.team_color AS color
FROM r JOIN teams t ON t.team_abbr = r.team
WHERE r.x IS NOT NULL AND r.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

# Offense: mean EPA on dropbacks against mean EPA on rushes.
DROPBACK_RUSH_EPA_SQL = """
WITH p AS (
  SELECT posteam AS team, pass, rush, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE posteam IS NOT NULL),
a AS (SELECT team, avg(e) AS x FROM p WHERE pass = 1 GROUP BY team),
b AS (SELECT team, avg(e) AS y FROM p WHERE rush = 1 GROUP BY team)
SELECT a.team, a.x, b.y, t.team_logo_espn AS logo, t.team_color AS color
FROM a JOIN b ON a.team = b.team JOIN teams t ON t.team_abbr = a.team
WHERE a.x IS NOT NULL AND b.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

# Offense: EPA per scrimmage play against success rate.
EPA_SUCCESS_SQL = """
WITH p AS (
  SELECT posteam AS team, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND posteam IS NOT NULL),
m AS (SELECT team, avg(e) AS x FROM p GROUP BY team),
s AS (SELECT team, count(*) AS n FROM p WHERE e > 0 GROUP BY team),
f AS (SELECT team, count(*) AS n FROM p WHERE e <= 0 GROUP BY team),
r AS (SELECT m.team, m.x, CAST(s.n AS DOUBLE) / (s.n + f.n) AS y
      FROM m JOIN s ON s.team = m.team JOIN f ON f.team = m.team)
SELECT r.team, r.x, r.y, t.team_logo_espn AS logo, t.team_color AS color
FROM r JOIN teams t ON t.team_abbr = r.team
WHERE r.x IS NOT NULL AND r.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

# Offense, downs 1 and 2.
DOWN_GROUP_EFFICIENCY_SQL = """
WITH p AS (
  SELECT posteam AS team, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND down IN (1, 2) AND posteam IS NOT NULL),
m AS (SELECT team, avg(e) AS x FROM p GROUP BY team),
s AS (SELECT team, count(*) AS n FROM p WHERE e > 0 GROUP BY team),
f AS (SELECT team, count(*) AS n FROM p WHERE e <= 0 GROUP BY team),
r AS (SELECT m.team, m.x, CAST(s.n AS DOUBLE) / (s.n + f.n) AS y
      FROM m JOIN s ON s.team = m.team JOIN f ON f.team = m.team)
SELECT r.team, r.x, r.y, t.team_logo_espn AS logo, t.team_color AS color
FROM r JOIN teams t ON t.team_abbr = r.team
WHERE r.x IS NOT NULL AND r.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

# Offense, motion: plays joined row by row to charting.
CHARTED_CONDITION_SQL = """
WITH j AS (
  SELECT p.posteam AS team, p.pass, p.rush, c.is_motion AS flag,
         CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS e
  FROM plays p LEFT JOIN charting c
    ON p.game_id IS NOT DISTINCT FROM c.nflverse_game_id AND p.play_id IS NOT DISTINCT FROM c.nflverse_play_id
  WHERE p.posteam IS NOT NULL),
m AS (SELECT team, avg(e) AS x FROM j WHERE flag GROUP BY team),
s AS (SELECT team, count(*) AS n FROM j WHERE flag AND e > 0 GROUP BY team),
f AS (SELECT team, count(*) AS n FROM j WHERE flag AND e <= 0 GROUP BY team),
n AS (SELECT team, count(*) AS n FROM j WHERE pass = 1 OR rush = 1 GROUP BY team),
r AS (SELECT m.team, m.x, CAST(s.n AS DOUBLE) / (s.n + f.n) AS y,
             CAST(s.n + f.n AS DOUBLE) / n.n AS r, s.n + f.n AS n_flagged
      FROM m JOIN s ON s.team = m.team JOIN f ON f.team = m.team JOIN n ON n.team = m.team)
SELECT r.team, r.x, r.y, r.r, r.n_flagged, t.team_color AS primary_color, t.team_color2 AS secondary_color
FROM r JOIN teams t ON t.team_abbr = r.team
WHERE r.x IS NOT NULL AND r.y IS NOT NULL AND r.r IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
  AND t.team_color2 IS NOT NULL
"""

SHORT_YARDAGE_OFFENSE_SQL = """
WITH p AS (
  SELECT game_id, series, play_id, series_success, posteam AS team,
         CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3),
m AS (SELECT team, avg(e) AS x FROM p WHERE team IS NOT NULL GROUP BY team),
k AS (SELECT team, series_success,
             row_number() OVER (PARTITION BY game_id, series, team
                                ORDER BY play_id, series_success NULLS LAST) AS rn FROM p),
c AS (SELECT team, avg(series_success) AS y FROM k WHERE rn = 1 AND team IS NOT NULL GROUP BY team)
SELECT m.team, m.x, c.y, t.team_logo_espn AS logo, t.team_color AS color
FROM m JOIN c ON c.team = m.team JOIN teams t ON t.team_abbr = m.team
WHERE m.x IS NOT NULL AND c.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

SHORT_YARDAGE_DEFENSE_SQL = """
WITH p AS (
  SELECT game_id, series, play_id, series_success, defteam AS team,
         CASE WHEN isnan(epa) THEN NULL ELSE epa END AS e
  FROM plays WHERE (pass = 1 OR rush = 1) AND ydstogo <= 3),
m AS (SELECT team, avg(e) AS x FROM p WHERE team IS NOT NULL GROUP BY team),
k AS (SELECT team, series_success,
             row_number() OVER (PARTITION BY game_id, series, team
                                ORDER BY play_id, series_success NULLS LAST) AS rn FROM p),
c AS (SELECT team, avg(series_success) AS y FROM k WHERE rn = 1 AND team IS NOT NULL GROUP BY team)
SELECT m.team, m.x, c.y, t.team_logo_espn AS logo, t.team_color AS color
FROM m JOIN c ON c.team = m.team JOIN teams t ON t.team_abbr = m.team
WHERE m.x IS NOT NULL AND c.y IS NOT NULL
  AND t.team_name IS NOT NULL AND t.team_logo_espn IS NOT NULL AND t.team_color IS NOT NULL
"""

PASSER_PLAY_ACTION_LEADERBOARD_SQL = """
WITH j AS (
  SELECT p.passer_player_id AS pid, p.passer_player_name AS pname, p.posteam, p.pass,
         CASE WHEN isnan(p.epa) THEN NULL ELSE p.epa END AS e, c.is_play_action AS pa
  FROM plays p FULL OUTER JOIN charting c
    ON p.game_id IS NOT DISTINCT FROM c.nflverse_game_id
   AND p.play_id IS NOT DISTINCT FROM c.nflverse_play_id
   AND p.week IS NOT DISTINCT FROM c.week
  WHERE p.passer_player_id IS NOT NULL AND p.passer_player_name IS NOT NULL),
v AS (SELECT pid, pname, count(*) FILTER (WHERE pass = 1) AS r FROM j GROUP BY pid, pname),
k AS (SELECT * FROM v WHERE r > 90),
s AS (SELECT pid, pname, nullif(count(*) FILTER (WHERE e > 0), 0) AS s,
             nullif(count(*) FILTER (WHERE e <= 0), 0) AS f
      FROM j WHERE pa GROUP BY pid, pname),
x AS (SELECT pid, pname, posteam AS team, avg(e) AS x FROM j WHERE pa AND posteam IS NOT NULL
      GROUP BY pid, pname, posteam),
rows AS (
  SELECT k.pid, k.pname, x.team, x.x, k.r FROM k JOIN x ON x.pid = k.pid AND x.pname = k.pname
  UNION ALL
  SELECT k.pid, k.pname, NULL, NULL, k.r FROM k
  WHERE NOT EXISTS (SELECT 1 FROM x WHERE x.pid = k.pid AND x.pname = k.pname))
SELECT rows.pid AS passer_player_id, rows.pname AS passer_player_name, rows.team, rows.x,
       CAST(s.s AS DOUBLE) / (s.s + s.f) AS y, rows.r,
       t.team_color AS primary_color, t.team_color2 AS secondary_color
FROM rows LEFT JOIN s ON s.pid = rows.pid AND s.pname = rows.pname
LEFT JOIN teams t ON t.team_abbr = rows.team
"""
