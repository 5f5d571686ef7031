"""Hard negatives for contrastive training, found by exact integer inner products.

Scores are computed in a residue number system: vectors are reduced modulo several
small primes, each pair of residue matrices is multiplied in float32, which is exact
for numbers this small, and Chinese remaindering gives back the signed integers. A
score so costs a few fast float32 products and is never rounded, so ties are real.

Anchors meet all rows in tiles of bounded size. A first round finds each anchor's
positives; the second looks for rows of other labels within the window of scores that
each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.vectors import vector_matrix

POSITIVES = 5
NEGATIVES = 3
WINDOW = (50, 95)
"""Percent of the positive's score that a negative must reach and may not exceed."""
ROW_TILE = 8192
ANCHOR_TILE = 16384
LONGEST = 2.0**52
"""Squared length from which a vector is left out; doubles hold no exact integers there."""
_STRIP = 256
_DEPTH = 1024
_NONE = np.iinfo(np.int64).min


def choose_primes(depth: int, bound: float) -> list[int]:
    """Primes for inner products of ``depth`` terms with absolute values up to ``bound``.

    Sums of ``depth`` products of residues (at most half a prime each) stay below 2 ** 24,
    where float32 is exact, and the primes' product tells all scores apart.
    """
    candidate = 2 * int((2**24 / min(max(depth, 1), _DEPTH)) ** 0.5) + 1
    primes, product = [], 1
    while product <= 2 * bound + 1:
        candidate -= 1
        if all(candidate % i for i in range(2, int(candidate**0.5) + 1)):
            primes.append(candidate)
            product *= candidate
    return primes


def _residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Residues between minus and plus half the prime."""
    half = prime // 2
    return (np.mod(vectors + half, prime) - half).astype(np.float32)


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all pairs of rows, from the residue matrices for each prime."""
    value, size = None, 1
    for prime, left, right in zip(primes, a, b, strict=True):
        rest = 0
        for i in range(0, max(left.shape[1], 1), _DEPTH):
            rest = rest + np.rint(left[:, i : i + _DEPTH] @ right[:, i : i + _DEPTH].T).astype(np.int64)
        if value is None:
            value = np.mod(rest, prime)
        else:
            value += size * np.mod(np.mod(rest - value, prime) * pow(size, -1, prime), prime)
        size *= prime
    return np.where(value > size // 2, value - size, value)


def _best(scores: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place up to ``count``: rows with a score left, its column and the score.

    The first column wins a tie. ``scores`` is used up.
    """
    found = []
    every = np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(axis=1)
        score = scores[every, column]
        rows = np.flatnonzero(score > _NONE)
        found.append((rows, column[rows], score[rows]))
        scores[every, column] = _NONE
    return found


class _Tile:
    """One tile of rows, by id, and the anchors to compare with it."""

    def __init__(self, anchors: pa.Table, rows: pa.Table, depth: int, primes: list[int]) -> None:
        rows = rows.sort_by("vec_id")
        self.primes = primes
        self.anchor_id, self.anchor_label = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        self.row_id, self.row_label = (rows[c].to_numpy() for c in ("vec_id", "label"))
        self.a, self.b = ([_residues(vector_matrix(t["vector"].combine_chunks(), depth), p) for p in primes] for t in (anchors, rows))

    def scores(self, anchors: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return exact_products([a[anchors] for a in self.a], [b[rows] for b in self.b], self.primes)


def _positives(depth: int, primes: list[int], count: int) -> Callable:
    def find(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if anchors.num_rows and rows.num_rows:
            tile = _Tile(anchors, rows, depth, primes)
            for label in np.unique(tile.anchor_label):
                same = np.flatnonzero(tile.row_label == label)
                every = np.flatnonzero(tile.anchor_label == label)
                for some in np.split(every, range(_STRIP, len(every), _STRIP)) if len(same) else []:
                    scores = tile.scores(some, same)
                    scores[tile.anchor_id[some][:, None] == tile.row_id[same]] = _NONE
                    found += [np.stack([tile.anchor_id[some[i]], tile.row_id[same[j]], s]) for i, j, s in _best(scores, count)]
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "row_id", "score"])

    return find


def _negatives(depth: int, primes: list[int], count: int, window: tuple[int, int]) -> Callable:
    low, high = window

    def find(key: tuple, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and rows.num_rows:
            tile = _Tile(anchors, rows, depth, primes)
            # One column for each positive; an anchor with fewer has a window that nothing fits.
            places = anchors["positive_scores"].combine_chunks()
            wanted = np.full((len(places), max(len(p) for p in places)), -1)
            for i, scores in enumerate(places.to_pylist()):
                wanted[i, : len(scores)] = scores
            least, most = -(-low * wanted // 100), high * wanted // 100
            for start in range(0, len(wanted), _STRIP):
                some = np.arange(start, min(start + _STRIP, len(wanted)))
                scores = tile.scores(some, slice(None))
                scores[tile.anchor_label[some][:, None] == tile.row_label] = _NONE
                for place in range(wanted.shape[1]):
                    fits = (scores >= least[some, place, None]) & (scores <= most[some, place, None])
                    for i, j, s in _best(np.where(fits, scores, _NONE), count):
                        found.append(np.stack([tile.anchor_id[some[i]], np.full(len(i), place + 1), tile.row_id[j], s]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "place", "row_id", "score"])

    return find


def _tiled(anchors: DataFrame, rows: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Let every anchor meet every row, one pair of tiles in a group."""
    row_tiles, anchor_tiles = rows.count() // ROW_TILE + 1, anchors.count() // ANCHOR_TILE + 1
    tile = F.xxhash64("vec_id")
    left = anchors.withColumns({"_a": F.pmod(tile, F.lit(anchor_tiles)), "_r": F.explode(F.sequence(F.lit(0), F.lit(row_tiles - 1)))})
    # Renaming tells the columns from those of the anchors, which may be the same rows.
    right = rows.toDF(*rows.columns).withColumns({"_r": F.pmod(tile, F.lit(row_tiles)).cast("int"), "_a": F.explode(F.sequence(F.lit(0), F.lit(anchor_tiles - 1)))})
    right = right.withColumn("_a", F.col("_a").cast("bigint"))
    return left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r")).applyInArrow(find, schema)


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each group of the tiles' findings, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """Hard negatives of every anchor and positive, by falling score, ties by smaller id.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers). An anchor's
    positives are the other rows of its label with the highest scores; its negatives are
    rows of other labels whose score lies within ``window`` percent of the positive's.
    Rows with a NULL in one of the columns, or with a vector of squared length LONGEST or
    more, take no part. Shorter vectors end in zeros. Of rows with the same id the one
    with the smallest label and vector counts. Other columns are ignored; an empty table
    gives no rows.
    """
    vector = F.col("vector").cast("array<bigint>")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    known = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), vector.alias("vector"), is_anchor.alias("is_anchor"))
    known = known.withColumn("square", square).where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.col("square") < LONGEST))
    first = F.min(F.struct("label", "vector", "is_anchor", "square")).alias("first")
    known = known.groupBy("vec_id").agg(first).select("vec_id", "first.*").checkpoint()
    depth, bound = known.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max("square"), F.lit(0.0))).first()
    primes = choose_primes(depth, bound)
    everything = known.select("vec_id", "label", "vector")
    anchors = known.where("is_anchor").select("vec_id", "label", "vector")

    found = _tiled(anchors, everything, _positives(depth, primes, positives), "anchor_id bigint, row_id bigint, score bigint")
    near = _first(found, ["anchor_id"], positives).toDF("anchor_id", "positive_id", "positive_score", "place").checkpoint()
    ordered = F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(ordered.alias("positive_scores"))

    schema = "anchor_id bigint, place bigint, row_id bigint, score bigint"
    found = _tiled(anchors.join(wanted, "vec_id"), everything, _negatives(depth, primes, negatives, window), schema)
    best = _first(found, ["anchor_id", "place"], negatives).withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
    return best.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
