"""Time conversions and calendar parts, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(c: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(c)


def utc_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(F.timestamp_millis(millis))


def to_second(ts: Column) -> Column:
    """Timestamp cut down to the whole second."""
    return F.date_trunc("second", ts)


def weekday_text(ts: Column) -> Column:
    """Day of week as text, '0' Sunday to '6' Saturday."""
    return (F.dayofweek(ts) - 1).cast("string")


def calendar_parts(ts: Column) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday text."""
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday_text(ts).alias("weekday"),
    ]


# Parts of the day used by the listening-time report: inclusive hour ranges
# with their labels; every other hour falls in the last label.
HOUR_BANDS = [(2, 8, "2-8"), (9, 12, "9-12"), (13, 18, "13-18"), (19, 22, "19-22")]
OTHER_HOURS = "23-24, 0-2"


def hour_band(hour: Column) -> Column:
    expr = None
    for lo, hi, label in HOUR_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_HOURS)


def week_start(day: Column) -> Column:
    """Monday of the week holding ``day`` (a date)."""
    return F.to_date(F.date_trunc("week", day))
