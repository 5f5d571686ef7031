"""Incremental loads: daily appends, keyed merges and slowly changing history.

Restart safety comes from two rules. A batch of files is one partition of the
table, so rewriting a batch after a stop replaces exactly what that batch wrote.
The ledger of loaded files is written after the batch commits, so a file is only
skipped once its rows are durable. Keyed tables are merged by recomputing the
winner per key over (stored rows, new rows), which is idempotent; the result is
written as the table's next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.operators import ingest, staging, star
from tunestar.operators.pick import asc_nulls_last, desc_time, pick_first
from tunestar.plans import loads
from tunestar.schemas import USERS
from tunestar.warehouse import Warehouse


def incremental_daily_load(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Append the log files that staging_events doesn't hold yet, each exactly once.

    All of them are one load, read in one pass; if it was stopped, it is written again in
    its place. Returns the ledger: one row per loaded file with the rows it held.
    """
    done = loads.loaded_files(wh)
    fresh = raw.join(done.select("file_path"), "file_path", "left_anti")
    files = staging.check_event_files(fresh)
    if not files.isEmpty():
        batch = loads.next_batch(wh)
        loads.add(wh, loads.STAGING, staging.stage_events(fresh), f"batch-{batch}")
        loads.note_files(wh, loads.STAGING, files, batch)
    return loads.loaded_files(wh).select("file_path", "rows_loaded")


def merge_latest_users(current: DataFrame | None, events: DataFrame) -> DataFrame:
    """Users keyed by user_id holding their latest attributes and ``last_seen``.

    A stored row is replaced only by a newer event: the winner per user is
    recomputed over stored rows and the new events' latest rows.
    """
    fresh = star.latest_users(events)
    rows = fresh if current is None else current.unionByName(fresh)
    order = [desc_time(F.col("last_seen"))]
    for a in star.USER_ATTRIBUTES:
        order += asc_nulls_last(F.col(a))
    return pick_first(rows, ["user_id"], order, star.USER_ATTRIBUTES + ["last_seen"])


def upsert_users(wh: Warehouse, raw: DataFrame, table: str = "users_latest") -> DataFrame:
    """Merge the log files not merged yet into a one-row-per-user table.

    The latest event wins whatever the order of files, so all of them are merged in
    one pass. A stop before the files are noted repeats the merge, which changes nothing.
    """
    schema = T.StructType([*USERS.fields, T.StructField("last_seen", T.TimestampType())])
    done = wh.read(table + "_merged", "file_path string") if wh.exists(table + "_merged") else raw.select("file_path").limit(0)
    fresh = raw.join(done, "file_path", "left_anti")
    files = staging.check_event_files(fresh)
    if not files.isEmpty():
        current = wh.read(table, schema) if wh.exists(table) else None
        wh.replace(table, merge_latest_users(current, staging.stage_events(fresh)))
        wh.append(table + "_merged", files.select("file_path"))
    wh.open(table)
    return wh.read(table, schema)


def merge_song_delivery(wh: Warehouse, catalog: DataFrame, files: DataFrame, table: str = "songs_keyed") -> DataFrame:
    """Keyed songs of the catalogue with accepted song files upserted; the rest is quarantined."""
    base = star.build_songs_keyed(staging.stage_songs(catalog))
    parsed = ingest.classify_song_files(files)
    delivered = ingest.staged_songs(parsed).filter(F.col("song_id").isNotNull())
    wh.replace("songs_quarantine", ingest.rejected_songs(parsed))
    incoming = star.keyed_songs(delivered.select("song_id", *star.SONG_ATTRIBUTES))
    kept = base.join(incoming.select("song_id"), "song_id", "left_anti")
    return wh.replace(table, kept.unionByName(incoming))


def level_history(events: DataFrame) -> DataFrame:
    """Periods of each user's subscription level (slowly changing history).

    Events are ordered per user by (ts, level). Change points are found within
    (user, day) groups, and each day's first event is compared with the last
    event of the user's previous active day, so no window ever holds more
    than one user-day of events; the final windows run over change points.
    """
    rows = events.filter(
        F.col("userId").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull()
    ).select(F.col("userId").alias("user_id"), "ts", "level").distinct()
    rows = rows.withColumn("_day", F.to_date("ts"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("ts", "level")
    rows = rows.withColumn("_prev", F.lag("level").over(in_day))
    days = rows.groupBy("user_id", "_day").agg(F.max(F.struct("ts", "level")).alias("_last"))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    days = days.select("user_id", "_day", F.lag(F.col("_last.level")).over(by_day).alias("_prev_day"))
    joined = rows.join(days, ["user_id", "_day"])
    prev = F.when(F.col("_prev").isNull(), F.col("_prev_day")).otherwise(F.col("_prev"))
    starts = joined.filter(prev.isNull() | (prev != F.col("level"))).select(
        "user_id", "level", F.col("ts").alias("valid_from")
    )
    per_user = Window.partitionBy("user_id").orderBy("valid_from", "level")
    out = starts.withColumn("valid_to", F.lead("valid_from").over(per_user))
    return out.select(
        "user_id", "level", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
