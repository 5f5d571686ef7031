"""The whole warehouse on ten events and six songs, checked by hand."""

from pyspark.sql import functions as F

from tests.fixtures import EVENTS, events_df, songs_df
from tunestar.operators import staging, star
from tunestar.plans import refresh
from tunestar.warehouse import Warehouse


def _star(spark):
    events = staging.stage_events(events_df(spark))
    songs = staging.stage_songs(songs_df(spark))
    return events, songs, star.build_songplays(events, songs)


def test_staging_rules(spark):
    events = staging.stage_events(events_df(spark)).collect()
    assert len(events) == 10
    assert events[0]["registration"] == 1541078000000
    assert events[2]["registration"] == 1541078000000
    assert [e["userId"] for e in events][:7] == [10, 10, 10, 10, 20, 20, None]
    songs = staging.stage_songs(songs_df(spark)).collect()
    assert [int(s["duration"]) for s in songs] == [153, 153, 200, 100, 310, 180]
    assert [s["artist_location"] for s in songs] == ["Oslo", "Oslo", None, None, None, "Perth"]


def test_fact_and_dimensions(spark):
    events, songs, fact = _star(spark)
    assert fact.count() == 6
    assert {r["song_id"] for r in fact.collect()} == {"SO1", "SO2", "SO3", "SO4"}
    assert fact.select("songplay_id").distinct().count() == 6
    assert star.build_users(events).count() == 4
    latest = {r["user_id"]: r["level"] for r in star.build_users_latest(events).collect()}
    assert latest == {10: "paid", 20: "free", 30: "free"}
    assert star.build_songs(songs).count() == 5
    assert star.build_artists(songs).count() == 4
    keyed = {r["artist_id"]: r["location"] for r in star.build_artists_keyed(songs).collect()}
    assert keyed == {"AR1": "Oslo", "AR2": None, "AR3": "Perth"}
    assert star.build_time(events).count() == 8
    assert star.build_time_from_plays(fact).count() == 4


def test_bad_number_fails_before_any_write(spark, scratch):
    import pytest

    wh = Warehouse(spark, scratch)
    refresh.full_refresh(wh, events_df(spark), songs_df(spark))
    rows = [dict(e) for e in EVENTS]
    rows[0]["registration"] = "abc"
    with pytest.raises(ValueError):
        refresh.full_refresh(wh, events_df(spark, rows), songs_df(spark))
    assert wh.read("staging_events").count() == 10
    rows[0]["registration"] = "1.5"
    with pytest.raises(ValueError):
        staging.check_event_files(events_df(spark, rows))


def test_missing_song_id_fails_load(spark):
    import pytest

    bad = songs_df(spark).withColumn("song_id", F.when(F.col("track_id") == "TR6", F.lit("  ")).otherwise(F.col("song_id")))
    with pytest.raises(ValueError):
        staging.check_song_rows(bad)
