"""Runnable jobs: each takes a SparkSession and the folder of delivered tables.

Every job reads the feeds it needs from ``data_dir`` (``listen_events``,
``song_catalog``, ``log_lines``, ``song_files``, ``json_paths``), does its
work with Spark and returns a DataFrame. Jobs that store tables write them
under the warehouse root named by the session setting ``tunestar.warehouse``,
or under a fresh folder in the shared checkpoint folder when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import session
from tunestar.operators import (
    accounts, activity, changes, checks, fuzzy, graph, ids, ingest, levels, marts, models, quality, reports, segments,
    sequences, sketches, staging, star, users,
)
from tunestar.operators import songs as songs_ops
from tunestar.operators.events import has_user, plays
from tunestar.plans import catalog, charts, describe, incremental, loads, privacy, refresh
from tunestar.sources import tables
from tunestar.warehouse import Warehouse, guard_required


def warehouse(spark: SparkSession, purpose: str, named: bool = False) -> Warehouse:
    """The session's warehouse; ``named`` if its tables go by name in the catalogue.

    Their database is the setting ``tunestar.database``, or else ``default``.
    """
    session.prepare(spark)
    root = spark.conf.get("tunestar.warehouse", None)
    database = spark.conf.get("tunestar.database", "default") if named else ""
    return Warehouse(spark, root or session.scratch_path(spark, purpose), database)


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return staging.stage_events(tables.listen_events(spark, data_dir))


def staged_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return staging.stage_songs(tables.song_catalog(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songplays(staged_events(spark, data_dir), staged_songs(spark, data_dir))


# --- staging and the warehouse -------------------------------------------------

def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and write staging_events from the activity log; return the table."""
    wh = warehouse(spark, "stage-events")
    raw = tables.listen_events(spark, data_dir)
    files = staging.check_event_files(raw)
    return loads.replace_all(wh, loads.STAGING, staging.stage_events(raw), files)


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and write staging_songs from the song catalogue; return the table."""
    wh = warehouse(spark, "stage-songs")
    raw = tables.song_catalog(spark, data_dir)
    staging.check_song_rows(raw)
    return loads.replace_all(wh, loads.SONGS, staging.stage_songs(raw))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging, fact and dimensions; row count per table."""
    wh = warehouse(spark, "full-refresh")
    return refresh.full_refresh(
        wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir)
    )


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds, build the five star tables from stored staging; counts."""
    wh = warehouse(spark, "build-star")
    refresh.load_staging(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    refresh.build_star(wh)
    return refresh.row_counts(wh, refresh.STAR_TABLES)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports over freshly stored warehouse tables, stacked."""
    wh = warehouse(spark, "run-reports")
    refresh.load_staging(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    refresh.build_star(wh)
    return refresh.run_reports(wh)


def write_clustered_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "clustered", named=True)
    refresh.full_refresh(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    return refresh.write_clustered(wh)


def write_plays_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "plays-by-month")
    return refresh.write_plays_partitioned(wh, fact(spark, data_dir))


# --- star builders ---------------------------------------------------------------

def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "songplays")
    return wh.replace("songplays", guard_required(fact(spark, data_dir), "songplays"))


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "users")
    return wh.replace("users", guard_required(star.build_users(staged_events(spark, data_dir)), "users"))


def build_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_users_latest(staged_events(spark, data_dir))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "songs")
    return wh.replace("songs", guard_required(star.build_songs(staged_songs(spark, data_dir)), "songs"))


def build_songs_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_songs_keyed(staged_songs(spark, data_dir))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "artists")
    return wh.replace("artists", guard_required(star.build_artists(staged_songs(spark, data_dir)), "artists"))


def build_artists_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artists_keyed(staged_songs(spark, data_dir))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "time")
    return wh.replace("time", star.build_time(staged_events(spark, data_dir)))


def build_time_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_time_from_plays(fact(spark, data_dir))


def number_songplays_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = star.songplay_rows(staged_events(spark, data_dir), staged_songs(spark, data_dir))
    return ids.dense_ids(rows, star.FACT_COLUMNS, "songplay_id")


# --- reports -----------------------------------------------------------------------

def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return reports.top_songs(fact(spark, data_dir), star.build_songs(songs))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return reports.top_artists(fact(spark, data_dir), star.build_artists(songs))


def top_artists_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return reports.top_artists(fact(spark, data_dir), star.build_artists_keyed(songs)).select(
        "artist_id", "artist_name", "cnt"
    )


def listen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    events = staged_events(spark, data_dir)
    return reports.listen_time(fact(spark, data_dir), star.build_time(events))


def listen_time_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listen_time_keyed(fact(spark, data_dir))


# --- checks ------------------------------------------------------------------------

def _literal_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return refresh.star_tables(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    built = refresh.star_tables(events, songs)
    built["staging_events"], built["staging_songs"] = events, songs
    return checks.required_null_counts(built)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_keys(_literal_star(spark, data_dir))


def star_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _literal_star(spark, data_dir)
    plays = t["songplays"].select("song_id", "artist_id", "start_time").checkpoint()
    return checks.star_orphans(plays, t["songs"], t["artists"], t["time"])


# --- feed quality --------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.listen_events(spark, data_dir)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_events(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(_raw(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_plays(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def catalog_match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_match_rate_daily(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def ambiguous_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    return quality.ambiguous_catalog_matches(events, songs)


def normalized_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.normalized_catalog_match(staged_events(spark, data_dir), staged_songs(spark, data_dir))


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_attribute_conflicts(staged_songs(spark, data_dir))


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuzzy.fuzzy_catalog_match(staged_events(spark, data_dir), staged_songs(spark, data_dir))


# --- raw JSON deliveries ---------------------------------------------------------------

def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines, append good rows to staging_events, quarantine bad lines."""
    wh = warehouse(spark, "event-lines")
    lines, manifest = tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir)
    parsed = ingest.classify_event_lines(lines, manifest)
    load = f"lines-{uuid.uuid4().hex}"
    loads.add_rejected(wh, "event_lines_quarantine", ingest.rejected_lines(parsed), load)
    loads.add(wh, loads.STAGING, ingest.staged_lines(parsed), load)
    return loads.stored(wh, loads.STAGING, [load])


def quarantine_bad_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return ingest.bad_event_lines(tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir))


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse song files, append accepted rows to staging_songs, quarantine the rest."""
    wh = warehouse(spark, "song-files")
    files = tables.song_files(spark, data_dir)
    parsed = ingest.classify_song_files(files)
    accepted = ingest.staged_songs(parsed)
    load = f"files-{uuid.uuid4().hex}"
    loads.add_rejected(wh, "song_files_quarantine", ingest.rejected_songs(parsed), load)
    loads.add(wh, loads.SONGS, accepted.drop("file_path"), load)
    return accepted


def quarantine_bad_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return ingest.bad_song_files(tables.song_files(spark, data_dir))


def unknown_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return ingest.unknown_json_keys(tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir))


# --- incremental loads -------------------------------------------------------------------

def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.incremental_daily_load(warehouse(spark, "daily-load"), _raw(spark, data_dir))


def upsert_users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "users-upsert")
    return incremental.upsert_users(wh, _raw(spark, data_dir))


def merge_song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "song-merge")
    session.prepare(spark)
    return incremental.merge_song_delivery(
        wh, tables.song_catalog(spark, data_dir), tables.song_files(spark, data_dir)
    )


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, artists and users that the next delivery adds, changes or removes."""
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    lines = ingest.load_event_lines(tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir))
    files = ingest.load_song_files(tables.song_files(spark, data_dir)).drop("file_path")
    all_events, all_songs = events.unionByName(lines), songs.unionByName(files)
    found = [
        changes.table_changes(build(old), build(new), key).select(F.lit(name).alias("table_name"), "*")
        for name, key, build, old, new in (
            ("songs", "song_id", star.build_songs_keyed, songs, all_songs),
            ("artists", "artist_id", star.build_artists_keyed, songs, all_songs),
            ("users", "user_id", star.build_users_latest, events, all_events),
        )
    ]
    return found[0].unionByName(found[1]).unionByName(found[2])


def maintained_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs after each newly delivered log file."""
    wh = warehouse(spark, "charts")
    refresh.load_staging(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    loads.add(wh, loads.SONGS, ingest.load_song_files(tables.song_files(spark, data_dir)).drop("file_path"), "files")
    loads.replace_all(wh, "songplays", star.build_songplays(wh.read("staging_events"), wh.read("staging_songs")))
    charts.count_plays(wh)
    return charts.deliver_to_charts(wh, tables.log_lines(spark, data_dir), tables.json_paths(spark, data_dir))


def forget_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the personal data of users who cancelled and did not come back."""
    wh = warehouse(spark, "forget")
    refresh.load_staging(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    refresh.build_star(wh)
    return privacy.forget_users(wh, privacy.cancelled_users(wh.read("staging_events")))


def plays_at_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user listened in each of their subscription periods."""
    raw = _raw(spark, data_dir)
    played = staging.stage_events(plays(raw.filter(has_user() & F.col("ts").isNotNull())))
    played = played.filter("userId IS NOT NULL").select(F.col("userId").alias("user_id"), "ts", "length")
    return levels.plays_at_level(incremental.level_history(staging.stage_events(raw)), played)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, "user-levels")
    return wh.replace("user_levels", incremental.level_history(staged_events(spark, data_dir)))


# --- listening analytics -------------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_users(_raw(spark, data_dir))


def plays_by_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.plays_by_level_daily(_raw(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekday_hour_heatmap(_raw(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.error_rate_daily(_raw(spark, data_dir))


def user_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_agent_breakdown(_raw(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_summary(_raw(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.page_transitions(_raw(spark, data_dir))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.peak_concurrent_plays(_raw(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_listening_profile(_raw(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.repeat_listens(_raw(spark, data_dir))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.free_to_paid_conversion(_raw(spark, data_dir))


def churned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.churned_users(_raw(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.weekly_retention_cohorts(_raw(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.new_vs_returning_daily(_raw(spark, data_dir))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.rolling_7day_active_users(_raw(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.churn_features(_raw(spark, data_dir))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.listening_streaks(_raw(spark, data_dir))


def top_songs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.top_songs_per_day(_raw(spark, data_dir))


def top_artists_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.top_artists_by_state(_raw(spark, data_dir))


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = staged_songs(spark, data_dir)
    return songs_ops.plays_by_release_decade(fact(spark, data_dir), star.build_songs_keyed(songs))


def weekly_song_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.weekly_song_trends(_raw(spark, data_dir))


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.song_feedback(_raw(spark, data_dir))


def song_cooccurrence_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.song_cooccurrence_similar(_raw(spark, data_dir))


def artist_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_transition_rank(_raw(spark, data_dir))


def artist_plays_by_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_ops.artist_plays_by_state_share(_raw(spark, data_dir))


def hourly_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hourly_error_spikes(_raw(spark, data_dir))


def account_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.account_funnels(_raw(spark, data_dir))


def session_length_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.session_length_by_level(_raw(spark, data_dir))


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.shared_accounts(_raw(spark, data_dir))


# --- tables for analysts ------------------------------------------------------------------------

def flatten_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the song plays joined to all their dimensions; return the table."""
    events, songs = staged_events(spark, data_dir), staged_songs(spark, data_dir)
    flat = marts.flatten_songplays(
        star.build_songplays(events, songs), star.build_users_latest(events),
        star.build_songs_keyed(songs), star.build_artists_keyed(songs),
    )
    return warehouse(spark, "flat-songplays").replace("songplays_flat", flat)


def songplay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.songplay_totals(fact(spark, data_dir))


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.artist_royalty_shares(fact(spark, data_dir), star.build_artists_keyed(staged_songs(spark, data_dir)))


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse, make its tables queryable by name, and describe their columns."""
    wh = warehouse(spark, "describe", named=True)
    catalog.create_tables(wh)
    refresh.load_staging(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))
    refresh.build_star(wh)
    return describe.describe_tables({name: wh.read(name) for name in refresh.ALL_TABLES})


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, drop it with all notes on what was loaded, and load it afresh."""
    wh = warehouse(spark, "reset", named=True)
    return catalog.reset_tables(wh, tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir))


# --- estimates and models ---------------------------------------------------------------------

def approx_distinct_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_listeners_per_song(_raw(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(_raw(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_session_length_quantiles(_raw(spark, data_dir))


def approx_heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_songs(_raw(spark, data_dir))


def listeners_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a daily summary of every song's listeners, and answer weeks, months and quarters from it."""
    wh = warehouse(spark, "song-listeners")
    return sketches.listeners_in_period(wh.replace("song_listeners_daily", sketches.daily_listeners(_raw(spark, data_dir))))


def song_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.song_sequences(_raw(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.listener_segments(_raw(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.similar_listeners(_raw(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_prediction(users.churn_features(_raw(spark, data_dir)))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.song_recommendations(fact(spark, data_dir))
