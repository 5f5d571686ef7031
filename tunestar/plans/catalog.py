"""The seven warehouse tables by name: created with their declared columns, dropped whole."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunestar.operators import staging
from tunestar.plans import incremental, loads, refresh
from tunestar.schemas import TABLES
from tunestar.warehouse import Warehouse


def create_tables(wh: Warehouse) -> None:
    """Create the tables that don't exist yet, empty, and name all in the catalogue."""
    for name in TABLES:
        wh.create(name)


def drop_tables(wh: Warehouse) -> list[str]:
    """Drop the tables with their rows, older versions and notes on loaded files.

    Returns the paths of versions that earlier runs wrote; they can't be read as tables
    any more, and the deployment should remove them.
    """
    notes = [name + kind for name in TABLES for kind in ("_files", "_loads")]
    return [path for name in [*TABLES, *notes, loads.INCLUDED] for path in wh.drop(name)]


def reset_tables(wh: Warehouse, raw_events: DataFrame, raw_songs: DataFrame) -> DataFrame:
    """Load both feeds, drop everything and load it afresh; rows per table before and after."""

    def load() -> dict[str, int]:
        staging.check_song_rows(raw_songs)
        incremental.incremental_daily_load(wh, raw_events)
        loads.replace_all(wh, loads.SONGS, staging.stage_songs(raw_songs))
        refresh.build_star(wh)
        return {r["table_name"]: r["row_count"] for r in refresh.row_counts(wh, refresh.ALL_TABLES).collect()}

    dropped = load()
    drop_tables(wh)
    create_tables(wh)
    rows = [(name, dropped[name], count) for name, count in load().items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_dropped bigint, rows_reloaded bigint")
