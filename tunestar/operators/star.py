"""Star schema builders: the song-play fact and four dimensions.

Two forms exist. The warehouse form deduplicates whole rows, so a key may
repeat (a user whose level changed has two rows; an artist with two locations
has two rows) and the time table holds raw event times to the millisecond.
The keyed form gives one row per key and a time table built from the fact's
own start times, so every timed play joins exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.calendar import calendar_parts, to_second
from tunestar.operators.pick import asc_nulls_last, desc_time, pick_first

PLAY_PAGE = "NextSong"

FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]


def song_plays(events: DataFrame) -> DataFrame:
    """Staged events that are song plays."""
    return events.filter(F.col("page") == PLAY_PAGE)


def catalog_keys(songs: DataFrame) -> DataFrame:
    """The catalogue columns the play match needs."""
    return songs.select("title", "artist_name", "song_id", "artist_id")


def match_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays paired with every catalogue song of equal title and artist name.

    Exact text equality; NULL matches nothing; one play matching two song ids
    gives two pairs. Adaptive execution splits a hot song's partition or turns
    the join into a broadcast when the catalogue side proves small at runtime.
    """
    plays = song_plays(events)
    keys = catalog_keys(songs)
    return plays.join(
        keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]), "inner"
    )


def songplay_rows(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact's eight columns and those to ``keep``, distinct, without an id."""
    pairs = match_plays(events, songs)
    return pairs.select(
        to_second(F.col("ts")).alias("start_time"),
        F.col("userId").cast("string").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    ).distinct()


def build_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Song-play fact with a unique ``songplay_id`` (values open)."""
    rows = songplay_rows(events, songs)
    return rows.select(F.monotonically_increasing_id().alias("songplay_id"), *FACT_COLUMNS)


def _users_source(events: DataFrame) -> DataFrame:
    return events.filter(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "ts",
    )


def build_users(events: DataFrame) -> DataFrame:
    """Distinct user attribute rows from events of every page."""
    return _users_source(events).drop("ts").distinct()


USER_ATTRIBUTES = ["first_name", "last_name", "gender", "level"]


def latest_users(events: DataFrame) -> DataFrame:
    """One row per user from their latest event, with ``last_seen``.

    Latest is greatest ``ts`` (NULL below any time); ties go to the smallest
    attributes, ascending, NULLs last.
    """
    src = _users_source(events)
    order = [desc_time(F.col("ts"))]
    for a in USER_ATTRIBUTES:
        order += asc_nulls_last(F.col(a))
    picked = pick_first(src, ["user_id"], order, USER_ATTRIBUTES + ["ts"])
    return picked.withColumnRenamed("ts", "last_seen")


def build_users_latest(events: DataFrame) -> DataFrame:
    return latest_users(events).drop("last_seen")


SONG_ATTRIBUTES = ["title", "artist_id", "year", "duration"]


def build_songs(songs: DataFrame) -> DataFrame:
    """Distinct song rows of the catalogue, played or not."""
    return songs.filter(F.col("song_id").isNotNull()).select("song_id", *SONG_ATTRIBUTES).distinct()


def keyed_songs(rows: DataFrame) -> DataFrame:
    """One row per song_id: the smallest (title, artist_id, year, duration)."""
    order = [k for a in SONG_ATTRIBUTES for k in asc_nulls_last(F.col(a))]
    return pick_first(rows, ["song_id"], order, SONG_ATTRIBUTES)


def build_songs_keyed(songs: DataFrame) -> DataFrame:
    return keyed_songs(songs.filter(F.col("song_id").isNotNull()))


ARTIST_ATTRIBUTES = ["name", "location", "latitude", "longitude"]


def build_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist attribute rows of the catalogue."""
    return songs.filter(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_artists_keyed(songs: DataFrame) -> DataFrame:
    """One row per artist_id: the smallest (name, location, latitude, longitude)."""
    order = [k for a in ARTIST_ATTRIBUTES for k in asc_nulls_last(F.col(a))]
    return pick_first(build_artists(songs), ["artist_id"], order, ARTIST_ATTRIBUTES)


def time_rows(times: DataFrame, column: str) -> DataFrame:
    """Calendar parts of the distinct non-NULL values of a timestamp column."""
    ts = times.select(F.col(column).alias("start_time")).filter(F.col("start_time").isNotNull()).distinct()
    return ts.select("start_time", *calendar_parts(F.col("start_time")))


def build_time(events: DataFrame) -> DataFrame:
    """Every distinct event time (any page), to the millisecond."""
    return time_rows(events, "ts")


def build_time_from_plays(fact: DataFrame) -> DataFrame:
    """Every distinct start time of the fact (whole seconds)."""
    return time_rows(fact, "start_time")


# Reference SQL (DuckDB) for the star tables, over the staged tables of
# ``STAGED_TABLES_SQL``; each fragment continues that WITH clause.
FACT_ROWS_SQL = (
    ", fact AS (SELECT DISTINCT date_trunc('second', e.ts) AS start_time, CAST(e.userId AS VARCHAR) AS user_id, "
    "e.level, s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent "
    "FROM staged_events e JOIN staged_songs s ON e.song = s.title AND e.artist = s.artist_name "
    "WHERE e.page = 'NextSong')"
    ", songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM staged_songs WHERE song_id IS NOT NULL)"
    ", artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, "
    "artist_latitude AS latitude, artist_longitude AS longitude FROM staged_songs WHERE artist_id IS NOT NULL)"
    ", artists_keyed AS (SELECT artist_id, name, location, latitude, longitude FROM (SELECT *, row_number() OVER "
    "(PARTITION BY artist_id ORDER BY name NULLS LAST, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn "
    "FROM artists) WHERE rn = 1)"
    ", songs_keyed AS (SELECT song_id, title, artist_id, year, duration FROM (SELECT *, row_number() OVER "
    "(PARTITION BY song_id ORDER BY title NULLS LAST, artist_id NULLS LAST, year NULLS LAST, duration NULLS LAST) AS rn "
    "FROM songs) WHERE rn = 1)"
    ", time_rows AS (SELECT DISTINCT ts AS start_time FROM staged_events WHERE ts IS NOT NULL)"
    ", play_times AS (SELECT DISTINCT start_time FROM fact WHERE start_time IS NOT NULL)"
)

_CALENDAR_SQL = (
    "start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week, "
    "month(start_time) AS month, year(start_time) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday"
)

BUILD_USERS_SQL = (
    "{staged} SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level "
    "FROM staged_events WHERE userId IS NOT NULL"
)
BUILD_USERS_LATEST_SQL = (
    "{staged} SELECT user_id, first_name, last_name, gender, level FROM (SELECT userId AS user_id, firstName AS "
    "first_name, lastName AS last_name, gender, level, row_number() OVER (PARTITION BY userId ORDER BY ts DESC "
    "NULLS LAST, firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST, level NULLS LAST) AS rn "
    "FROM staged_events WHERE userId IS NOT NULL) WHERE rn = 1"
)
BUILD_SONGS_SQL = "{staged}{star} SELECT * FROM songs"
BUILD_SONGS_KEYED_SQL = "{staged}{star} SELECT * FROM songs_keyed"
BUILD_ARTISTS_SQL = "{staged}{star} SELECT * FROM artists"
BUILD_ARTISTS_KEYED_SQL = "{staged}{star} SELECT * FROM artists_keyed"
BUILD_TIME_SQL = "{staged}{star} SELECT " + _CALENDAR_SQL + " FROM time_rows"
BUILD_TIME_FROM_PLAYS_SQL = "{staged}{star} SELECT " + _CALENDAR_SQL + " FROM play_times"
NUMBER_SONGPLAYS_DENSE_SQL = (
    "{staged}{star} SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, "
    "song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST, user_agent NULLS FIRST) - 1 "
    "AS songplay_id, * FROM fact"
)
