"""Join hints and partitions that depend on the measured size of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
PARTITION_ROWS = 100_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Meant for stored or checkpointed tables of a few narrow columns; beyond the limit
    Spark shuffles both sides.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def few_partitions(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of about ``rows`` narrow rows, in no more partitions than these and the cores need.

    Every partition leaves files behind in each shuffle that reads it, however little it holds.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, -(-rows // PARTITION_ROWS)))


def compact(df: DataFrame) -> DataFrame:
    """``df`` checkpointed and then read in partitions that fit its number of rows."""
    stored = df.checkpoint()
    return few_partitions(stored, few_partitions(stored, 0).count())
