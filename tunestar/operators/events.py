"""Shared views of the raw activity log used by the analytics operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAY = "NextSong"


def is_play() -> Column:
    return F.col("page") == PLAY


def has_user() -> Column:
    """A real user: userId present and not '' (a logged-out visitor)."""
    return F.col("userId").isNotNull() & (F.col("userId") != "")


def event_time() -> Column:
    return F.timestamp_millis(F.col("ts"))


def event_date() -> Column:
    return F.to_date(F.timestamp_millis(F.col("ts")))


def unique_rows(raw: DataFrame) -> DataFrame:
    """The log with rows equal in every column (NULLs equal) counted once.

    Rows are compared by two hashes of all columns and of which of them are NULL, so
    only the hashes and the columns that the query uses are shuffled.
    """
    values = [F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in raw.columns]), *raw.columns]
    keys = {f"_row_{i}": F.xxhash64(F.lit(i), *values) for i in (0, 1)}
    return raw.withColumns(keys).dropDuplicates(list(keys)).drop(*keys)


def plays(raw: DataFrame, distinct: bool = True) -> DataFrame:
    rows = raw.filter(is_play())
    return unique_rows(rows) if distinct else rows


def session_key() -> list[str]:
    """A listening session is a (sessionId, userId) pair."""
    return ["sessionId", "userId"]
