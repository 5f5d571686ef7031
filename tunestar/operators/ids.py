"""Dense, reproducible row ids 0..n-1 in a total order, without one task.

The rows are range-partitioned on the order and sorted within partitions; a
partition's rows then get consecutive local positions. The per-partition row
counts (one row per partition) give each partition its starting offset. Only
that small count table is broadcast; the rows never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, order: list[str], id_col: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``id_col`` = 0..n-1 ascending by ``order`` (NULLs first).

    The order must be total (rows distinct in ``order``) for the ids to be
    reproducible. The sorted rows are checkpointed so that recomputing a lost
    partition cannot change positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id is (partition index << 33) + position within
    # the partition, assigned in the sorted order of this same stage.
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint()
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, ["_start"])
    numbered = located.join(F.broadcast(offsets), "_part")
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return numbered.select((F.col("_start") + position).alias(id_col), *df.columns)


def running_totals(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``amount`` over all rows up to this one by ``order``.

    Totals are formed within range partitions, and each partition starts from the sum of
    those before it.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    located = df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = located.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    starts = starts.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, 0)
    return located.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_start") + F.sum(amount).over(within)).alias(name))
