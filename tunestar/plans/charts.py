"""The chart of most played songs, kept current as log files arrive.

The play count of every song is stored. A delivery adds the counts of the plays that it
gained, so the chart after each of its files needs no count over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators import ingest, star
from tunestar.plans import loads
from tunestar.warehouse import Warehouse

COUNTS = "song_play_counts"
CHARTS = "song_charts"
COUNTS_SCHEMA = "song_id string, plays bigint, load string"
CHARTS_SCHEMA = "file_path string, rank int, song_id string, title string, cnt bigint, gained bigint, load string"


def count_plays(wh: Warehouse) -> None:
    """Store the play count of every song of the stored fact."""
    counts = wh.read("songplays").groupBy("song_id").agg(F.count("*").alias("plays"))
    wh.replace(COUNTS, counts.withColumn(loads.LOAD, F.lit(loads.FULL)), [loads.LOAD])


def _gained_plays(wh: Warehouse, events: DataFrame, load: str) -> DataFrame:
    """New rows of the fact, each with the first file that gives it."""
    rows = star.songplay_rows(events, wh.read(loads.SONGS), ["file_path"])
    rows = rows.groupBy(*star.FACT_COLUMNS).agg(F.min("file_path").alias("file_path")).checkpoint()
    # Stored plays from before the first new one can't be equal to any.
    first = F.lit(rows.agg(F.min("start_time")).first()[0]).cast("timestamp")
    held = loads.with_loads(wh, "songplays").where((F.col(loads.LOAD) != load) & (F.col("start_time").isNull() | (F.col("start_time") >= first)))
    return rows.join(held, loads.same_row(rows, held, star.FACT_COLUMNS), "left_anti").checkpoint()


def _charts(before: DataFrame, gained: DataFrame, files: DataFrame, songs: DataFrame, k: int) -> DataFrame:
    """The first ``k`` songs after each file, with what the file added to them."""
    new = gained.groupBy("song_id", "file_path").agg(F.count("*").alias("new"))
    known = before.select("song_id").union(new.select("song_id")).distinct()
    # The files of one delivery are few, and each changes the count of every song.
    each = known.crossJoin(F.broadcast(files)).join(new, ["song_id", "file_path"], "left").join(before, "song_id", "left")
    so_far = Window.partitionBy("song_id").orderBy("file_path")
    each = each.fillna(0, ["new", "plays"]).withColumn("cnt", F.col("plays") + F.sum("new").over(so_far))
    titled = each.join(songs.select("song_id", "title"), "song_id").groupBy("file_path", "song_id", "title")
    counts = titled.agg(F.sum("cnt").alias("cnt"), F.sum("new").alias("gained"))
    place = Window.partitionBy("file_path").orderBy(F.desc("cnt"), "song_id", F.col("title").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("file_path", "rank", "song_id", "title", "cnt", "gained")


def deliver_to_charts(wh: Warehouse, lines: DataFrame, manifest: DataFrame, k: int = 10) -> DataFrame:
    """Load the log files not loaded yet, by rising path, and return all charts stored so far.

    The files are noted as loaded last: a stopped delivery is repeated as a whole and
    replaces what it had written.
    """
    fresh = lines.join(loads.loaded_files(wh).select("file_path"), "file_path", "left_anti")
    files = fresh.select("file_path").distinct().checkpoint()
    if not files.isEmpty():
        batch = loads.next_batch(wh)
        load = f"batch-{batch}"
        parsed = ingest.classify_event_lines(fresh, manifest)
        loads.add_rejected(wh, "event_lines_quarantine", ingest.rejected_lines(parsed), load)
        events = ingest.staged_lines(parsed, ("file_path",))
        gained = _gained_plays(wh, events, load)
        counts = wh.read(COUNTS, COUNTS_SCHEMA).where(F.col(loads.LOAD) != load)
        before = counts.groupBy("song_id").agg(F.sum("plays").alias("plays"))
        charts = _charts(before, gained, files, star.build_songs(wh.read(loads.SONGS)), k).checkpoint()

        numbered = gained.select(F.monotonically_increasing_id().alias("songplay_id"), *star.FACT_COLUMNS)
        loads.add(wh, "songplays", numbered, load)
        added = gained.groupBy("song_id").agg(F.count("*").alias("plays"))
        wh.replace_partitions(COUNTS, added.withColumn(loads.LOAD, F.lit(load)), [loads.LOAD])
        wh.replace_partitions(CHARTS, charts.withColumn(loads.LOAD, F.lit(load)), [loads.LOAD])
        loads.add(wh, loads.STAGING, events.drop("file_path"), load)
        loads.note_files(wh, loads.STAGING, files, batch)
    wh.open(CHARTS)
    return wh.read(CHARTS, CHARTS_SCHEMA).drop(loads.LOAD)
