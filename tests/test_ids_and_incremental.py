"""Dense ids, incremental loads, keyed merges and level history."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EVENTS, events_df, songs_df
from tunestar.operators import ids, staging, star
from tunestar.plans import incremental
from tunestar.warehouse import Warehouse


def test_dense_ids_follow_the_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    out = ids.dense_ids(df, ["k"], "rid", partitions=4).orderBy("rid").collect()
    assert [r["rid"] for r in out] == list(range(1000))
    assert [r["k"] for r in out] == list(range(1000))


def _days(spark):
    rows = []
    for i, e in enumerate(EVENTS):
        r = dict(e)
        r["file_path"] = f"log_data/2018/11/2018-11-{12 + i % 3:02d}-events.json"
        rows.append(r)
    return events_df(spark, rows)


def test_upsert_users_matches_latest(spark, scratch):
    wh = Warehouse(spark, scratch)
    raw = _days(spark)
    merged = incremental.upsert_users(wh, raw)
    again = incremental.upsert_users(wh, raw)
    expect = star.latest_users(staging.stage_events(raw))
    assert sorted(merged.collect()) == sorted(expect.collect()) == sorted(again.collect())


def test_merge_song_delivery(spark, scratch):
    wh = Warehouse(spark, scratch)
    # A delivery made up for the test: one new song and one replaced song.
    files = spark.createDataFrame([
        ("a", '{"num_songs": 1, "artist_id": "AR9", "song_id": "SO9", "title": "New", "year": 2001}'),
        ("b", '{"num_songs": 1, "artist_id": "AR1", "song_id": "SO1", "title": "Alpha (Remaster)"}'),
        ("c", '{"num_songs": 1'),
    ], "file_path string, body string")
    first = {r["song_id"]: r["title"] for r in incremental.merge_song_delivery(wh, songs_df(spark), files).collect()}
    second = {r["song_id"]: r["title"] for r in incremental.merge_song_delivery(wh, songs_df(spark), files).collect()}
    assert first == second
    assert first["SO9"] == "New" and first["SO1"] == "Alpha (Remaster)" and first["SO2"] == "Beta"
    assert wh.read("songs_quarantine").count() == 1


def test_level_history(spark):
    events = staging.stage_events(events_df(spark))
    periods = incremental.level_history(events).orderBy("user_id", "valid_from").collect()
    ida = [(p["level"], p["is_current"]) for p in periods if p["user_id"] == 10]
    assert ida == [("free", False), ("paid", True)]
    assert sum(1 for p in periods if p["is_current"]) == 3


def test_stopped_replacement_leaves_the_table(spark, scratch):
    wh, raw = Warehouse(spark, scratch), _days(spark)
    users = sorted(incremental.upsert_users(wh, raw).collect())
    broken = wh.read("users_latest").select(F.raise_error(F.lit("stopped")).alias("user_id"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace("users_latest", broken)
    assert sorted(wh.read("users_latest").collect()) == users
    assert sorted(wh.replace("users_latest", wh.read("users_latest")).collect()) == users
