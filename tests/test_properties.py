"""Property tests: the latest-revision merge against a brute-force choice,
for made-up revision sets with redeliveries, equal release times and any
delivery order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridiron.plans import corrections as c

COLS = [
    ("game_id", "string"), ("play_id", "long"), ("old_game_id", "string"), ("season", "int"), ("week", "int"),
    ("posteam", "string"), ("defteam", "string"), ("play_type", "string"), ("pass", "int"), ("rush", "int"),
    ("down", "int"), ("ydstogo", "int"), ("epa", "double"), ("series", "int"), ("series_success", "int"),
    ("passer_player_id", "string"), ("passer_player_name", "string"), ("update_id", "long"), ("released_at", "timestamp_ntz"),
]
SCHEMA = ", ".join(f"{n} {t}" for n, t in COLS)
T0 = dt.datetime(2023, 9, 10, 12, 0)

revision = st.tuples(
    st.integers(0, 2),          # play key
    st.integers(0, 5),          # release hour, small range so times tie
    st.one_of(st.none(), st.floats(-3, 3, allow_nan=False)),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(revision, min_size=1, max_size=12), st.randoms(use_true_random=False))
def test_latest_revision_is_brute_force_latest(spark, revisions, rnd):
    rows = []
    for update_id, (key, hour, epa) in enumerate(revisions):
        row = (f"g{key}", key, f"20230910_{key}", 2023, 1, "AAA", "BBB", "pass", 1, 0, 1, 10, epa, 1, 1,
               "p", "P", update_id, T0 + dt.timedelta(hours=hour))
        rows.append(row)
        if rnd.random() < 0.3:
            rows.append(row)  # a redelivered copy
    rnd.shuffle(rows)
    updates = spark.createDataFrame(rows, SCHEMA)
    got = {(r.game_id, r.play_id): (r.update_id, r.epa, r.n_revisions) for r in c.latest_play_versions(updates).collect()}
    want = {}
    for key in {(r[0], r[1]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1]) == key]
        latest = max(mine, key=lambda r: (r[-1], r[-2]))
        want[key] = (latest[-2], latest[12], len({r[-2] for r in mine}))
    assert got == want
