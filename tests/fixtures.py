"""Small hand-written feeds for exact tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tunestar.schemas import LISTEN_EVENTS

SONG_COLUMNS = (
    "track_id string, num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year int"
)

# Six song records: a repeated record, an artist with two attribute sets, two
# song ids sharing title and artist, and a title reused by another artist.
SONGS = [
    ("TR1", 1, "AR1", 59.91, 10.75, "Oslo", "Ann Vale", "SO1", "Alpha", 152.92, 0),
    ("TR2", 1, "AR1", 59.91, 10.75, "Oslo", "Ann Vale", "SO1", "Alpha", 152.92, 0),
    ("TR3", 1, "AR1", None, None, "", "Ann Vale", "SO2", "Beta", 200.4, 1999),
    ("TR4", 1, "AR2", None, None, "   ", "Bo Reed", "SO3", "Gamma", 99.5, 2004),
    ("TR5", 1, "AR2", None, None, None, "Bo Reed", "SO4", "Gamma", 310.0, 2010),
    ("TR6", 1, "AR3", -31.5, 115.86, "Perth", "Cy Moor", "SO5", "Alpha", 180.0, 1987),
]


def _event(ts, user, first, level, page, song=None, artist=None, session=1, item=0, registration=None):
    return {
        "file_path": "log_data/2018/11/2018-11-12-events.json", "artist": artist, "auth": "Logged In",
        "firstName": first, "gender": None, "itemInSession": item, "lastName": None, "length": None,
        "level": level, "location": None, "method": "PUT", "page": page, "registration": registration,
        "sessionId": session, "song": song, "status": 200, "ts": ts, "userAgent": None, "userId": user,
    }


# Ten events: an exact repeat, a play in the same second, a level change, one
# play matching two song ids, a case-changed title, an empty user id, a
# non-play page, a NULL time and a logged-out play.
EVENTS = [
    _event(1541990258796, "10", "Ida", "free", "NextSong", "Alpha", "Ann Vale", 1, 0, "1.541078e+12"),
    _event(1541990258796, "10", "Ida", "free", "NextSong", "Alpha", "Ann Vale", 1, 0, "1.541078e+12"),
    _event(1541990258900, "10", "Ida", "free", "NextSong", "Alpha", "Ann Vale", 1, 1, "1541078000000.0"),
    _event(1542013200000, "10", "Ida", "paid", "NextSong", "Beta", "Ann Vale", 2),
    _event(1542583800000, "20", "Jo", "free", "NextSong", "Gamma", "Bo Reed", 3),
    _event(1542546000250, "20", "Jo", "free", "NextSong", "alpha", "Ann Vale", 3, 1),
    _event(1546218000000, "", None, "free", "Home", None, None, 4),
    _event(1542481200000, "30", "Kai", "free", "Home", "Alpha", "Ann Vale", 5),
    _event(None, "20", "Jo", "free", "NextSong", "Alpha", "Ann Vale", 6),
    _event(1542481200500, "", None, "free", "NextSong", "Alpha", "Ann Vale", 7),
]


def songs_df(spark: SparkSession):
    return spark.createDataFrame(SONGS, SONG_COLUMNS)


def events_df(spark: SparkSession, rows=None):
    names = [f.name for f in LISTEN_EVENTS.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in (rows or EVENTS)], LISTEN_EVENTS)
