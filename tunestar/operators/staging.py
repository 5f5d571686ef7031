"""Typed, cleaned staging tables from the two feeds.

Rows are kept one for one (repeats included). Text is blank-to-NULL and cut
to the warehouse width; numeric text becomes numbers; event times become UTC
timestamps. A value that cannot convert fails the job: writers call
``check_event_files`` / ``check_song_rows`` first so nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions import numeric
from tunestar.functions.calendar import epoch_millis
from tunestar.functions.text import blank_to_null, clean_text_columns

EVENT_TEXT = [
    "artist", "auth", "firstName", "gender", "lastName", "level",
    "location", "method", "page", "song", "userAgent",
]
SONG_TEXT = ["artist_id", "artist_location", "artist_name", "song_id", "title"]
SONG_DECIMALS = ["artist_latitude", "artist_longitude", "duration"]
SONG_REQUIRED = ["num_songs", "artist_id", "song_id"]

# Event columns whose raw values may be text and must convert to integers.
_EVENT_INTEGERS = [
    ("itemInSession", "int"), ("registration", "bigint"), ("sessionId", "int"),
    ("status", "int"), ("ts", "bigint"), ("userId", "int"),
]


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _integer(df: DataFrame, name: str, kind: str) -> Column:
    c = F.col(name)
    if not _is_text(df, name):
        return c.cast(kind)
    return numeric.checked_integer(c, kind, name)


def _integer_problem(df: DataFrame, name: str, kind: str) -> Column | None:
    return numeric.integer_problem(F.col(name), kind) if _is_text(df, name) else None


def check_event_files(raw: DataFrame) -> DataFrame:
    """(file_path, rows_loaded) of the log's files, after a check of all their numbers.

    Raises, before any write, if a numeric value cannot convert. Rows are counted in the
    same pass as the checks.
    """
    checks = [(n, _integer_problem(raw, n, k)) for n, k in _EVENT_INTEGERS]
    if _is_text(raw, "length"):
        checks.append(("length", numeric.double_problem(F.col("length"))))
    checks = [(n, p) for n, p in checks if p is not None]
    counts = [F.count_if(p).alias(f"bad_{n}") for n, p in checks]
    files = raw.groupBy("file_path").agg(F.count("*").alias("rows_loaded"), *counts).checkpoint()
    if checks:
        row = files.agg(*[F.coalesce(F.sum(f"bad_{n}"), F.lit(0)).alias(n) for n, _ in checks]).first()
        bad = {n: row[n] for n, _ in checks if row[n]}
        if bad:
            raise ValueError(f"activity log has values that are not valid numbers: {bad}")
    return files.select("file_path", "rows_loaded")


def stage_events(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Staged events, one row per raw event; ``event_id`` is unique, values open.

    Columns named in ``keep`` are passed through unchanged after the staged ones.
    """
    length = F.col("length")
    if _is_text(raw, "length"):
        length = numeric.checked(numeric.double_value(length), numeric.double_problem(length), "length")
    raw = clean_text_columns(raw, EVENT_TEXT)
    text = {n: F.col(n) for n in EVENT_TEXT}
    return raw.select(
        F.monotonically_increasing_id().alias("event_id"),
        text["artist"], text["auth"], text["firstName"], text["gender"],
        _integer(raw, "itemInSession", "int").alias("iteminSession"),
        text["lastName"],
        length.cast("double").alias("length"),
        text["level"], text["location"], text["method"], text["page"],
        _integer(raw, "registration", "bigint").alias("registration"),
        _integer(raw, "sessionId", "int").alias("sessionId"),
        text["song"],
        _integer(raw, "status", "int").alias("status"),
        epoch_millis(_integer(raw, "ts", "bigint")).alias("ts"),
        text["userAgent"],
        _integer(raw, "userId", "int").alias("userId"),
        *[F.col(k) for k in keep],
    )


def stage_songs(raw: DataFrame) -> DataFrame:
    """Staged songs, one row per raw record; coordinates and duration rounded."""
    raw = clean_text_columns(raw, SONG_TEXT)
    out = []
    for name, kind in [
        ("num_songs", "int"), ("artist_id", "s"), ("artist_latitude", "d"),
        ("artist_longitude", "d"), ("artist_location", "s"), ("artist_name", "s"),
        ("song_id", "s"), ("title", "s"), ("duration", "d"), ("year", "int"),
    ]:
        c = F.col(name)
        if kind == "s":
            out.append(c)
        elif kind == "d":
            out.append(
                numeric.checked(numeric.decimal_value(c), numeric.decimal_problem(c), name).alias(name)
            )
        else:
            out.append(_integer(raw, name, kind).alias(name))
    return raw.select(*out)


def song_row_problems(staged: DataFrame) -> dict[str, int]:
    """NULL count per required column of staged songs (only the non-zero ones)."""
    row = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in SONG_REQUIRED]).first()
    return {c: row[c] for c in SONG_REQUIRED if row[c]}


def check_song_rows(raw: DataFrame) -> None:
    """Raise before any write on a bad number or a missing required value."""
    problems = [(n, numeric.decimal_problem(F.col(n))) for n in SONG_DECIMALS if _is_text(raw, n)]
    problems += [(n, p) for n in ("num_songs", "year") if (p := _integer_problem(raw, n, "int")) is not None]
    required = [(f"missing {c}", blank_to_null(F.col(c).cast("string")).isNull()) for c in SONG_REQUIRED]
    checks = problems + required
    row = raw.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, p) in enumerate(checks)]).first()
    bad = {name: row[f"c{i}"] for i, (name, _) in enumerate(checks) if row[f"c{i}"]}
    if bad:
        raise ValueError(f"song catalogue fails its load checks: {bad}")


def _clean_sql(c: str) -> str:
    """DuckDB form of the text load rule for column ``c``."""
    return (
        f"CASE WHEN regexp_matches({c}, '^[ \\t\\r\\n]*$') THEN NULL WHEN strlen({c}) <= 256 THEN {c} "
        f"ELSE left({c}, len(list_filter(range(1, length({c}) + 1), lambda i: strlen(left({c}, i)) <= 256))) END"
    )


def _number_sql(c: str, kind: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '^[ \\t\\r\\n]*$') THEN NULL ELSE CAST(CAST({c} AS DOUBLE) AS {kind}) END"


# Staged events and songs as DuckDB common table expressions (a WITH prefix),
# used by the reference SQL of the queries built on staging.
STAGED_TABLES_SQL = (
    "WITH staged_events AS (SELECT "
    + ", ".join(
        [_clean_sql(c) + f" AS {c}" for c in ["artist", "auth", "firstName", "gender"]]
        + ["itemInSession AS iteminSession", _clean_sql("lastName") + " AS lastName", "length"]
        + [_clean_sql(c) + f" AS {c}" for c in ["level", "location", "method", "page"]]
        + [_number_sql("registration", "BIGINT") + " AS registration", "sessionId", _clean_sql("song") + " AS song"]
        + ["status", "epoch_ms(ts) AS ts", _clean_sql("userAgent") + " AS userAgent"]
        + [_number_sql("userId", "INTEGER") + " AS userId"]
    )
    + " FROM listen_events), staged_songs AS (SELECT num_songs, "
    + ", ".join(
        [_clean_sql("artist_id") + " AS artist_id"]
        + [f"CAST(round({c}) AS DECIMAL(18,0)) AS {c}" for c in ["artist_latitude", "artist_longitude"]]
        + [_clean_sql(c) + f" AS {c}" for c in ["artist_location", "artist_name", "song_id", "title"]]
        + ["CAST(round(duration) AS DECIMAL(18,0)) AS duration", "year"]
    )
    + " FROM song_catalog)"
)

STAGE_SONGS_SQL = STAGED_TABLES_SQL + " SELECT * FROM staged_songs"
