"""Consistency checks of the star schema: required values, keys, orphans.

The warehouse declares keys and NOT NULL columns but does not enforce them;
these checks report violations instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.schemas import PRIMARY_KEYS
from tunestar.warehouse import required_null_counts

__all__ = ["required_null_counts", "duplicate_keys", "star_orphans"]


def _key_text(df: DataFrame, key: str):
    c = F.col(key)
    if isinstance(df.schema[key].dataType, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, cnt) for every non-NULL key held by 2+ rows."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        df = tables[name]
        dup = (
            df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1)
        )
        parts.append(dup.select(F.lit(name).alias("table_name"), _key_text(dup, key).alias("key_value"), "cnt"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(fact: DataFrame, key: str, dim: DataFrame, name: str) -> DataFrame:
    per_key = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(dim.select(key).distinct(), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")).select(
        F.lit(name).alias("check_name"), "orphans"
    )


def star_orphans(fact: DataFrame, songs: DataFrame, artists: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows whose song, artist or (non-NULL) time has no dimension row."""
    checks = (
        _orphans(fact, "song_id", songs, "song")
        .unionByName(_orphans(fact, "artist_id", artists, "artist"))
        .unionByName(_orphans(fact, "start_time", time, "time"))
    )
    total = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    return checks.crossJoin(total)


# Reference SQL (DuckDB) over the staged and star fragments.
CHECK_PRIMARY_KEYS_SQL = (
    "{staged}{star} SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS cnt FROM "
    "(SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM staged_events WHERE userId IS NOT NULL) "
    "GROUP BY 1, 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'songs', song_id, count(*) FROM songs GROUP BY 1, 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 1, 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM time_rows "
    "GROUP BY 1, 2 HAVING count(*) > 1"
)
STAR_ORPHANS_SQL = (
    "{staged}{star} SELECT 'song' AS check_name, (SELECT count(*) FROM fact WHERE song_id NOT IN "
    "(SELECT song_id FROM songs)) AS orphans, (SELECT count(*) FROM fact) AS fact_rows "
    "UNION ALL SELECT 'artist', (SELECT count(*) FROM fact WHERE artist_id NOT IN (SELECT artist_id FROM artists)), "
    "(SELECT count(*) FROM fact) "
    "UNION ALL SELECT 'time', (SELECT count(*) FROM fact WHERE start_time IS NOT NULL AND start_time NOT IN "
    "(SELECT start_time FROM time_rows)), (SELECT count(*) FROM fact)"
)
CHECK_REQUIRED_COLUMNS_SQL = (
    "{staged}{star} SELECT 'staging_events' AS table_name, 'event_id' AS column_name, CAST(0 AS BIGINT) AS null_rows "
    "UNION ALL SELECT 'staging_songs', 'num_songs', count(*) FILTER (WHERE num_songs IS NULL) FROM staged_songs "
    "UNION ALL SELECT 'staging_songs', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM staged_songs "
    "UNION ALL SELECT 'staging_songs', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM staged_songs "
    "UNION ALL SELECT 'songplays', 'song_id', count(*) FILTER (WHERE song_id IS NULL) FROM fact "
    "UNION ALL SELECT 'songplays', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM fact "
    "UNION ALL SELECT 'users', 'user_id', 0 "
    "UNION ALL SELECT 'songs', 'song_id', 0 UNION ALL SELECT 'artists', 'artist_id', 0"
)
