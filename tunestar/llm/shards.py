"""Shards that follow a Hilbert curve through several columns at once.

Each column is cut into ranges that hold about equally many rows; a row's ranges
are a cell of a grid, and the Hilbert curve visits all cells so that neighbours on
the curve are neighbours in every column. Rows sorted along the curve and cut into
runs give files with narrow minima and maxima in all the columns, so readers can
skip files whichever of the columns they filter on.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.joins import broadcast_if_small
from tunestar.operators.ids import dense_ids, running_totals

BITS = 4
SHARDS = 16


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve (Skilling's transform)."""
    x, high = list(cell), 1 << (bits - 1)
    level = high
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            if x[i] & level:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, level = 0, high
    while level > 1:
        if x[-1] & level:
            flip ^= level - 1
        level >>= 1
    x = [value ^ flip for value in x]
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | (value >> bit) & 1
    return index


def _text_ranges(df: DataFrame, name: str, bits: int) -> DataFrame:
    """Every value of a text column and its range, by how many rows have smaller values."""
    counts = df.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("_value")).agg(F.count("*").alias("n"))
    placed = running_totals(counts, ["_value"], "n", "upto").checkpoint()
    total = placed.agg(F.coalesce(F.max("upto"), F.lit(1))).first()[0]
    middle = (F.col("upto") - F.col("n") / 2) * (1 << bits) / total
    return placed.select("_value", F.floor(middle).cast("int").alias("_range"))


def along_curve(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``curve``, each row's place on the Hilbert curve over ``dimensions``.

    Each dimension (text or number) is cut at quantiles of all rows into 2 ** bits
    ranges; NULL belongs to the lowest.
    """
    kinds, steps = dict(df.dtypes), [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [(i, F.col(d).cast("double")) for i, d in enumerate(dimensions) if kinds[d] != "string"]
    cuts = df.agg(F.count("*"), *(F.percentile_approx(n, steps) for _, n in numbers)).first()[1:]
    placed = df
    for (i, number), points in zip(numbers, cuts, strict=True):
        above = [F.coalesce((number > point).cast("int"), F.lit(0)) for point in points or []]
        placed = placed.withColumn(f"_range{i}", sum(above, F.lit(0)))
    for i, name in enumerate(dimensions):
        if kinds[name] == "string":
            ranges = broadcast_if_small(_text_ranges(df, name, bits).toDF(f"_value{i}", f"_range{i}"))
            placed = placed.join(ranges, F.col(name) == F.col(f"_value{i}"), "left").drop(f"_value{i}").fillna(0, [f"_range{i}"])
    names = [f"_range{i}" for i in range(len(dimensions))]
    cells = [(*cell, hilbert_index(cell, bits)) for cell in product(range(1 << bits), repeat=len(dimensions))]
    schema = ", ".join(f"{name} int" for name in [*names, "curve"])
    # The grid has 2 ** (bits * dimensions) cells, whatever the data.
    grid = F.broadcast(df.sparkSession.createDataFrame(cells, schema))
    return placed.join(grid, names).drop(*names)


def assign_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot``, the row's place in its shard.

    Rows are numbered along the Hilbert curve, rows of one cell by ``ties``, and cut
    into runs whose row counts differ by at most one. Equal rows stay, side by side.
    An empty table gives no rows. Columns already called ``curve``, ``shard`` or
    ``slot`` are replaced.
    """
    df = df.drop("curve", "shard", "slot")
    placed = along_curve(df, dimensions, bits)
    numbered = dense_ids(placed, ["curve", *ties], "_place")
    total = numbered.count()
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        numbered.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_place") - first)
        .drop("_place")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders ``shard=N``, rows in curve order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
