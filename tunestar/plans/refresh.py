"""Full refresh of the warehouse: stage both feeds, build the star, report.

Staging is written once and every builder reads the stored staging tables, so
the JSON-shaped input is parsed a single time. Each table is replaced, never
appended, so a rerun yields the same tables (apart from generated ids).
Numeric and required-column checks run as cheap aggregates before the first
write: a failing check stops the job before any table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import reports, staging, star
from tunestar.plans import loads
from tunestar.warehouse import Warehouse

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]
ALL_TABLES = ["staging_events", "staging_songs"] + STAR_TABLES


def load_staging(wh: Warehouse, raw_events: DataFrame, raw_songs: DataFrame) -> None:
    """Check, then replace staging_events and staging_songs."""
    files = staging.check_event_files(raw_events)
    staging.check_song_rows(raw_songs)
    loads.replace_all(wh, loads.STAGING, staging.stage_events(raw_events), files)
    loads.replace_all(wh, loads.SONGS, staging.stage_songs(raw_songs))


def star_tables(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse-form star tables over staged events and songs."""
    return {
        "songplays": star.build_songplays(events, songs),
        "users": star.build_users(events),
        "songs": star.build_songs(songs),
        "artists": star.build_artists(songs),
        "time": star.build_time(events),
    }


def build_star(wh: Warehouse) -> None:
    """Replace the five star tables from the stored staging tables."""
    # Read before the tables: a load that finishes meanwhile is not taken for included.
    sources = loads.included_loads(wh)
    tables = star_tables(loads.stored(wh), loads.stored(wh, loads.SONGS))
    for name in STAR_TABLES:
        loads.replace_all(wh, name, tables[name])
    loads.note_included(wh, sources)


def row_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    """(table_name, row_count) of stored tables; Parquet footers make it cheap."""
    spark = wh.spark
    rows = [(n, wh.read(n).count()) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_reports(wh: Warehouse) -> DataFrame:
    """Top songs, top artists and plays per part of day, stacked."""
    fact = wh.read("songplays")
    return reports.stacked_reports(
        reports.top_songs(fact, wh.read("songs")),
        reports.top_artists(fact, wh.read("artists")),
        reports.listen_time(fact, wh.read("time")),
    )


def full_refresh(wh: Warehouse, raw_events: DataFrame, raw_songs: DataFrame) -> DataFrame:
    """Rebuild all seven tables, store the reports, return row counts."""
    load_staging(wh, raw_events, raw_songs)
    build_star(wh)
    wh.replace("reports", run_reports(wh))
    return row_counts(wh, ALL_TABLES)


def write_clustered(wh: Warehouse, prefix: str = "clustered_", partitions: int | None = None) -> DataFrame:
    """Rewrite stored tables with the warehouse's distribution and sort keys.

    users and artists are bucketed by their keys, so joining or grouping by these needs no
    shuffle; songplays and staging_events are range-distributed and sorted by their ids,
    which gives Parquet row groups tight min/max ranges for id lookups. Rows are unchanged.
    """
    n = partitions or int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    written = []
    for name, key in (("staging_events", "event_id"), ("songplays", "songplay_id")):
        written.append((name, wh.replace(prefix + name, wh.read(name).repartitionByRange(n, key).sortWithinPartitions(key))))
    for name, key in (("users", "user_id"), ("artists", "artist_id")):
        written.append((name, wh.replace_bucketed(prefix + name, wh.read(name), key, n)))
    return wh.spark.createDataFrame([(name, table.count()) for name, table in written], "table_name string, row_count bigint")


def write_plays_partitioned(wh: Warehouse, fact: DataFrame, name: str = "songplays_by_month") -> DataFrame:
    """Write the fact partitioned by UTC year and month of start_time.

    Dynamic partition overwrite replaces only the months present in ``fact``
    and leaves other months alone. Returns rows per partition written.
    """
    out = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time")).checkpoint()
    wh.replace_partitions(name, out.hint("rebalance", "year", "month"), ["year", "month"])
    return out.groupBy("year", "month").agg(F.count("*").alias("rows"))
