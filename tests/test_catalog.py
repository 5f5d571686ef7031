"""Warehouse tables in the catalogue: created, dropped, and laid out for joins."""

import os

import pytest

from tests.fixtures import events_df, songs_df
from tunestar import jobs
from tunestar.plans import catalog, refresh
from tunestar.schemas import TABLES
from tunestar.warehouse import Warehouse


def test_tables_follow_the_current_version(spark, scratch):
    wh = Warehouse(spark, scratch, "follow_db")
    catalog.create_tables(wh)
    other = spark.newSession()
    for name, schema in TABLES.items():
        assert other.sql(f"SELECT * FROM follow_db.{name}").schema == schema
        assert other.table(f"follow_db.{name}").count() == 0
    refresh.load_staging(wh, events_df(spark), songs_df(spark))
    refresh.build_star(wh)
    catalog.create_tables(wh)
    counts = {r["table_name"]: r["row_count"] for r in refresh.row_counts(wh, refresh.ALL_TABLES).collect()}
    assert counts["staging_events"] == 10
    assert {name: spark.newSession().table(f"follow_db.{name}").count() for name in TABLES} == counts


def test_dropping_leaves_nothing(spark, scratch):
    wh = Warehouse(spark, scratch, "drop_db")
    assert catalog.drop_tables(wh) == []
    first = catalog.reset_tables(wh, events_df(spark), songs_df(spark)).collect()
    assert len(first) == 7
    assert all(r["rows_dropped"] == r["rows_reloaded"] > 0 for r in first)
    wh.replace("users_latest", wh.read("users"))
    assert catalog.drop_tables(wh) == []
    assert spark.catalog.listTables("drop_db") == []
    assert not any(wh.exists(name) for name in TABLES)
    left = {os.path.relpath(folder, scratch.removeprefix("file:")).split("/")[0] for folder, _, names in os.walk(scratch.removeprefix("file:")) if any(n.endswith(".parquet") for n in names)}
    assert left == {"users_latest"}
    assert wh.read("users_latest").count() > 0


def test_versions_of_earlier_runs_are_listed(spark, scratch):
    Warehouse(spark, scratch).replace("songs", songs_df(spark).select("song_id"))
    later = Warehouse(spark, scratch)
    left = later.drop("songs")
    assert len(left) == 1
    assert os.path.isdir(left[0].removeprefix("file:"))
    assert not later.exists("songs")


def test_tables_of_others_are_left_alone(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS others_db")
    spark.createDataFrame([(1,)], "id int").write.option("path", scratch + "/theirs").saveAsTable("others_db.users")
    wh = Warehouse(spark, scratch + "/ours", "others_db")
    for change in (catalog.create_tables, catalog.drop_tables):
        with pytest.raises(ValueError, match="does not belong"):
            change(wh)
    assert spark.table("others_db.users").count() == 1


def test_clustered_tables_join_without_a_shuffle(spark, scratch):
    wh = Warehouse(spark, scratch, "clustered_db")
    refresh.full_refresh(wh, events_df(spark), songs_df(spark))
    counts = {r["table_name"]: r["row_count"] for r in refresh.write_clustered(wh, partitions=4).collect()}
    assert counts == {name: wh.read(name).count() for name in ("staging_events", "songplays", "users", "artists")}
    artists = spark.table("clustered_db.clustered_artists")
    plays = wh.replace_bucketed("plays_by_artist", wh.read("songplays"), "artist_id", 4)
    joined = plays.hint("merge").join(artists, "artist_id")
    grouped = artists.groupBy("artist_id").count()
    for table in (joined, grouped):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == wh.read("songplays").join(wh.read("artists"), "artist_id").count() > 0
    refresh.write_clustered(wh, partitions=4)


def test_plays_by_month(spark, scratch):
    wh = Warehouse(spark, scratch)
    refresh.full_refresh(wh, events_df(spark), songs_df(spark))
    fact = wh.read("songplays")
    written = {(r["year"], r["month"]): r["rows"] for r in refresh.write_plays_partitioned(wh, fact).collect()}
    # The play without a time is in a partition of its own.
    assert sum(written.values()) == fact.count()
    assert set(written) == {(2018, 11), (None, None)}
    assert wh.read("songplays_by_month").where("year = 2018 AND month = 11").count() == written[2018, 11]
    # Months that a later write doesn't hold stay.
    assert refresh.write_plays_partitioned(wh, fact.limit(0)).count() == 0
    assert wh.read("songplays_by_month").count() == fact.count()


def test_jobs_give_the_same_rows_before_and_after_a_reset(spark, small_dir):
    rows = jobs.reset_tables(spark, small_dir).collect()
    full = {r["table_name"]: r["row_count"] for r in jobs.full_refresh(spark, small_dir).collect()}
    assert {r["table_name"]: r["rows_dropped"] for r in rows} == full
    assert {r["table_name"]: r["rows_reloaded"] for r in rows} == full
