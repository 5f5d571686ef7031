"""Activity sessions split by inactivity gaps, without a per-user event window.

Events are first split into sessions inside (user, UTC day) groups. Those
day-local sessions are then merged across days when the gap between one's
end and the next one's start is within the limit. The only per-user window
runs over session summaries, never over a user's raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000


def sessionize(rows: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of (user, ts_ms, is_play) rows; a gap of exactly ``gap_ms`` continues.

    Returns user, start_ms, end_ms, events, plays.
    """
    day = F.floor(F.col("ts_ms") / 86_400_000)
    local = rows.withColumn("_day", day)
    w = Window.partitionBy("user", "_day").orderBy("ts_ms")
    local = local.withColumn(
        "_new", (F.col("ts_ms") - F.lag("ts_ms").over(w) > gap_ms).cast("int")
    ).withColumn(
        "_part", F.sum(F.coalesce("_new", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = local.groupBy("user", "_day", "_part").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("events"), F.sum(F.col("is_play").cast("int")).alias("plays"),
    )
    return join_sessions(pieces, gap_ms)


def join_sessions(pieces: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of several sets of rows, each split by ``sessionize`` on its own.

    ``pieces`` may overlap. They are one session where no gap between them exceeds ``gap_ms``.
    """
    by_user = Window.partitionBy("user").orderBy("start_ms")
    last_end = F.max("end_ms").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn(
        "_new", (F.col("start_ms") - last_end > gap_ms).cast("int")
    ).withColumn(
        "_sid", F.sum(F.coalesce("_new", F.lit(0))).over(by_user.rowsBetween(Window.unboundedPreceding, 0))
    )
    return pieces.groupBy("user", "_sid").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        F.sum("events").cast("bigint").alias("events"), F.sum("plays").cast("bigint").alias("plays"),
    ).drop("_sid")
