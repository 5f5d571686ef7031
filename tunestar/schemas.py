"""Table definitions of the warehouse: staging, fact and dimensions."""

from __future__ import annotations

from pyspark.sql import types as T

# Bytes a warehouse text column holds; longer text is cut on load.
TEXT_WIDTH = 256

# Warehouse DECIMAL columns without precision hold 18 digits and no fraction.
DECIMAL = T.DecimalType(18, 0)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "decimal(18,0)": DECIMAL,
}


def _schema(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in spec.split(", "):
        name, kind = part.split(" ")
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


STAGING_EVENTS = _schema(
    "event_id bigint, artist string, auth string, firstName string, gender string, "
    "iteminSession int, lastName string, length double, level string, location string, "
    "method string, page string, registration bigint, sessionId int, song string, "
    "status int, ts timestamp, userAgent string, userId int"
)

STAGING_SONGS = _schema(
    "num_songs int, artist_id string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, artist_name string, "
    "song_id string, title string, duration decimal(18,0), year int"
)

SONGPLAYS = _schema(
    "songplay_id bigint, start_time timestamp, user_id string, level string, "
    "song_id string, artist_id string, session_id int, location string, user_agent string"
)

USERS = _schema(
    "user_id int, first_name string, last_name string, gender string, level string"
)

SONGS = _schema(
    "song_id string, title string, artist_id string, year int, duration decimal(18,0)"
)

ARTISTS = _schema(
    "artist_id string, name string, location string, latitude decimal(18,0), "
    "longitude decimal(18,0)"
)

TIME = _schema(
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday string"
)

# Raw activity log as delivered: JSON key names, raw types, plus the file.
LISTEN_EVENTS = _schema(
    "file_path string, artist string, auth string, firstName string, gender string, "
    "itemInSession int, lastName string, length double, level string, location string, "
    "method string, page string, registration string, sessionId int, song string, "
    "status int, ts bigint, userAgent string, userId string"
)

# Raw log lines as delivered: the daily file and one line of it.
LOG_LINES = _schema("file_path string, line string")

TABLES = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}

# Tables beside the seven: what could not be loaded, and the fact by month.
SIDE_TABLES = {
    "event_lines_quarantine": "file_path string, line string, reason string",
    "song_files_quarantine": "file_path string, reason string",
    "songs_quarantine": "file_path string, reason string",
    "songplays_by_month": T.StructType([*SONGPLAYS.fields, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]),
}

# Tables whose folders give columns of their own.
PARTITIONED = {"songplays_by_month"}

# Columns the warehouse declares NOT NULL, per table, in declaration order.
REQUIRED_COLUMNS = [
    ("staging_events", "event_id"),
    ("staging_songs", "num_songs"),
    ("staging_songs", "artist_id"),
    ("staging_songs", "song_id"),
    ("songplays", "song_id"),
    ("songplays", "artist_id"),
    ("users", "user_id"),
    ("songs", "song_id"),
    ("artists", "artist_id"),
]

# Declared primary keys (not enforced by the warehouse).
PRIMARY_KEYS = {
    "songplays": "songplay_id",
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}

# Staging columns the event path manifest fills, in manifest position order
# 1 to 18, with their staged types.
EVENT_MANIFEST_COLUMNS = [
    ("artist", "string"),
    ("auth", "string"),
    ("firstName", "string"),
    ("gender", "string"),
    ("iteminSession", "int"),
    ("lastName", "string"),
    ("length", "double"),
    ("level", "string"),
    ("location", "string"),
    ("method", "string"),
    ("page", "string"),
    ("registration", "bigint"),
    ("sessionId", "int"),
    ("song", "string"),
    ("status", "int"),
    ("ts", "timestamp"),
    ("userAgent", "string"),
    ("userId", "int"),
]

# Song file keys and their staged types, in staging column order.
SONG_FILE_COLUMNS = [
    ("num_songs", "int"),
    ("artist_id", "string"),
    ("artist_latitude", "decimal"),
    ("artist_longitude", "decimal"),
    ("artist_location", "string"),
    ("artist_name", "string"),
    ("song_id", "string"),
    ("title", "string"),
    ("duration", "decimal"),
    ("year", "int"),
]
