"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.joins import compact, few_partitions


def _toward_smallest(edges: DataFrame, rows: int, both_ways: bool) -> DataFrame:
    """Relink neighbours to the smallest node near them.

    With ``both_ways`` every node links its larger neighbours to the smallest of all
    its neighbours; without, its smaller neighbours and itself to the smallest of those.
    """
    near = edges.union(edges.select("low", "high").toDF("high", "low")) if both_ways else edges
    near = near.toDF("node", "other")
    smallest = near.groupBy("node").agg(F.min("other").alias("smallest"))
    smallest = smallest.select("node", F.least("node", "smallest").alias("smallest"))
    linked = few_partitions(near.join(smallest, "node"), rows)
    if both_ways:
        moved = linked.where("other > node").select("other", "smallest")
    else:
        moved = linked.select("other", "smallest").union(smallest.select("node", "smallest"))
    return few_partitions(moved.toDF("high", "low").where("high > low").distinct(), rows)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with an edge.

    ``edges`` has two columns of ids; direction, loops and repeats don't matter. Links
    are rewired toward the smallest node until each component is a star, which takes a
    number of rounds that grows with the logarithm of its size. Each round's links are
    checkpointed.
    """
    a, b = edges.columns
    edges = compact(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new == state:
            break
        state = new
        rows = new[0]
        edges = _toward_smallest(_toward_smallest(edges, rows, both_ways=True), rows, both_ways=False).checkpoint()
    return compact(edges.union(edges.select("low", "low").distinct()).toDF("node", "component"))
