"""Subscription periods, sequences, listener sketches, segments and table changes."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

from tests.fixtures import EVENTS, events_df
from tunestar.operators import changes, levels, sequences, sketches

DAY = 86_400_000


def _plays(spark, rows):
    """Plays made up for the test from (user, session, ts, song, artist)."""
    place = itertools.count()
    return events_df(spark, [
        dict(EVENTS[0], userId=str(u), sessionId=s, ts=ts, song=song, artist=artist, itemInSession=next(place)) for u, s, ts, song, artist in rows
    ])


def test_plays_belong_to_the_period_they_fall_in(spark):
    draw = random.Random(3)

    def time(minute):
        return datetime.datetime(2018, 11, 1) + datetime.timedelta(minutes=minute)

    periods = []
    for user in range(4):
        starts = sorted(draw.sample(range(0, 14_400, 30), 6 * (user > 0) + 1))
        starts.insert(3, starts[min(3, len(starts) - 1)])  # a period without length
        ends = [*starts[1:], None]
        periods += [(user, f"level{i}", time(a), b and time(b)) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]
    plays = [(draw.randrange(5), time(draw.randrange(-3000, 16_000, 10)), draw.choice([1.5, 2.0, None, float("nan"), float("inf")])) for _ in range(2000)]
    expected = {}
    for user, level, start, end in periods:
        inside = [(ts, n) for u, ts, n in plays if u == user and start <= ts and (end is None or ts < end)]
        seconds = sum(n for _, n in inside if n in (1.5, 2.0))
        expected[user, level, start] = (len(inside), len({ts.date() for ts, _ in inside}), seconds)
    found = levels.plays_at_level(
        spark.createDataFrame(periods, "user_id int, level string, valid_from timestamp, valid_to timestamp"),
        spark.createDataFrame(plays, "user_id int, ts timestamp, length double"),
    ).collect()
    assert {(r["user_id"], r["level"], r["valid_from"]): (r["plays"], r["active_days"], r["seconds"]) for r in found} == expected
    assert len(found) == len(periods)


def test_sequences_equal_brute_force(spark):
    draw = random.Random(8)
    sessions = [[draw.choice("aaabbcdefgh") for _ in range(draw.randint(1, 6))] for _ in range(60)]
    rows = [(i % 7, i, 1000 * j, song, "x|\"" + song) for i, songs in enumerate(sessions) for j, song in enumerate(songs)]
    counts = Counter()
    for songs in sessions:
        counts.update({c for n in range(2, len(songs) + 1) for c in itertools.combinations(songs, n)})
    expected = {s: n for s, n in counts.items() if n >= 6}
    raw = _plays(spark, rows)
    found = sequences.song_sequences(raw.union(raw.limit(5)), 0.1, 5).collect()
    assert {tuple(r["songs"]): r["sessions"] for r in found} == expected
    assert len(expected) > 10
    assert all(r["artists"] == ["x|\"" + s for s in r["songs"]] and r["share"] == r["sessions"] / 60 for r in found)
    assert sequences.song_sequences(raw.limit(0)).count() == 0


def test_listeners_of_any_period_come_from_daily_summaries(spark):
    draw = random.Random(1)
    start = 1538352000000  # Monday, 1 October 2018
    rows = [(draw.randrange(3000), 1, start + draw.randrange(92) * DAY, draw.choice(["hit", "hit", "hit", "rare"]), "A") for _ in range(12_000)]
    daily = sketches.daily_listeners(_plays(spark, rows)).checkpoint()
    exact, plays = defaultdict(set), Counter()
    for user, _, ts, song, _ in rows:
        date = datetime.datetime.fromtimestamp(ts / 1000, datetime.UTC).date()
        for key in (("week", date - datetime.timedelta(date.weekday())), ("month", date.replace(day=1)), ("quarter", datetime.date(2018, 10, 1))):
            exact[(*key, song)].add(user)
            plays[(*key, song)] += 1
    found = {(r["period"], r["period_start"], r["song"]): r for r in sketches.listeners_in_period(daily).collect()}
    assert found.keys() == exact.keys()
    for key, users in exact.items():
        assert found[key]["plays"] == plays[key]
        assert abs(found[key]["listeners"] - len(users)) <= 0.05 * len(users)


def test_changes_between_versions(spark):
    schema = "id int, name string, year int"
    old = spark.createDataFrame([(1, "a", None), (2, "b", 2), (3, "c", 3), (4, None, 4)], schema)
    new = spark.createDataFrame([(1, "a", None), (2, "B", 5), (4, "d", 4), (5, None, None)], schema)
    expected = {("2", "updated", "name,year"), ("3", "deleted", None), ("4", "updated", "name"), ("5", "inserted", None)}
    assert set(map(tuple, changes.table_changes(old, new, "id").collect())) == expected
    swapped = {"inserted": "deleted", "deleted": "inserted", "updated": "updated"}
    assert set(map(tuple, changes.table_changes(new, old, "id").collect())) == {(k, swapped[c], n) for k, c, n in expected}
    assert changes.table_changes(old, old, "id").count() == 0
