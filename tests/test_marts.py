"""Flat plays, described tables and shared accounts on small hand-written feeds."""

import random

from tests.fixtures import _event, events_df, songs_df
from tunestar.operators import accounts
from tunestar.plans import describe, refresh
from tunestar.schemas import TABLES
from tunestar.warehouse import Warehouse


def test_tables_are_described_by_name(spark, scratch):
    wh = Warehouse(spark, scratch)
    refresh.full_refresh(wh, events_df(spark), songs_df(spark))
    wh.replace("time", wh.read("time").limit(0))
    rows = describe.describe_tables({name: wh.read(name) for name in TABLES}).collect()
    rows = {(r["table_name"], r["column_name"]): r for r in rows}
    assert len(rows) == sum(len(t.fields) for t in TABLES.values()) == 60
    song = rows["staging_songs", "song_id"]
    assert (song["position"], song["data_type"], song["required"]) == (7, "string", True)
    assert (song["row_count"], song["null_rows"], song["distinct_values"]) == (6, 0, 5)
    latitude = rows["staging_songs", "artist_latitude"]
    assert (latitude["data_type"], latitude["null_rows"], latitude["distinct_values"]) == ("decimal(18,0)", 3, 2)
    assert (rows["time", "hour"]["row_count"], rows["time", "hour"]["null_rows"]) == (0, 0)


def test_shared_time_counts_each_instant_once(spark):
    # Plays made up for the test: session, start and length in seconds; three sessions overlap across a full hour.
    plays = [(1, 3500, 200), (1, 3600, 50), (2, 3590, 20), (3, 3600, 5), (4, 9000, 10), (5, 9010, 10)]
    rows = [{**_event(at * 1000, "7", "Lu", "free", "NextSong", session=s), "length": float(n)} for s, at, n in plays]
    found = accounts.shared_accounts(events_df(spark, rows)).collect()
    assert [(r["user_id"], r["session_pairs"], r["first_clash"].minute, r["shared_seconds"]) for r in found] == [("7", 3, 59, 20.0)]


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_median_lengths_of_sessions(spark):
    # Sessions made up for the test: seconds and plays of each. Zero plays are common.
    sessions = {"free": [(0, 1), (10, 2), (30, 2), (100, 5)], "paid": [(5, 1), (5, 1), (7, 3)]}
    rows, number = [], 0
    for level, lengths in sessions.items():
        for seconds, count in lengths:
            number += 1
            times = [0] * (count - 1) + [seconds * 1000]
            rows += [_event(1541990258000 + t, "7", "Lu", level, "NextSong", session=number, item=i) for i, t in enumerate(times)]
            rows.append(_event(1541990258000, "7", "Lu", level, "Home", session=number, item=-1))
    found = {r["level"]: r for r in accounts.session_length_by_level(events_df(spark, rows)).collect()}
    assert {k: (r["sessions"], r["median_duration_seconds"], r["median_plays"]) for k, r in found.items()} == {"free": (4, 20, 2), "paid": (3, 5, 1)}
    assert found["free"]["avg_duration_seconds"] == 35
