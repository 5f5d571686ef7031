"""Whitening of vectors by an eigendecomposition that grows with the data.

Every partition keeps the eigenvalues and eigenvectors of the scatter of the rows it has
seen. More rows are added as rank-one updates: the new eigenvalues solve the secular
equation, and directions that an update doesn't touch are left as they are (deflation).
A block of rows is first reduced to the triangular factor of its centred values, which
has the same scatter in no more rows than there are dimensions. Spectra of partitions
are merged by the same updates, several at a time, until one is left. Rounding errors of
many updates are then removed by one Rayleigh-Ritz step over all rows.

Sums of whole numbers and deviations from the mean are exact, so a large common offset
costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.vectors import vector_matrix

COMPONENTS = 32
MERGED_AT_ONCE = 16
_LARGEST = 2**63 - 1
_EPS = np.finfo(float).eps


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) for rising poles and weights above 0.

    Root j lies between pole j and the next, or the sum of weights above the last. It is
    given as an offset from the nearer pole, which keeps its distance to that pole exact.
    Returns the pole's number and the offset.
    """
    n = len(poles)
    every = np.arange(n)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    value = 1 + (weights / (poles - poles[:, None] - half[:, None])).sum(axis=1)
    # The function rises from minus to plus infinity between two poles.
    near = np.where((value >= 0) | (every == n - 1), every, every + 1)
    low = np.where(near == every, 0.0, -half)
    high = np.where(near == every, np.where(every == n - 1, 2 * half, half), 0.0)
    gaps = poles - poles[near][:, None]
    left = every <= every[:, None]
    x = (low + high) / 2
    for _ in range(100):
        distance = gaps - x[:, None]
        terms = weights / distance
        value = 1 + terms.sum(axis=1)
        done = np.abs(value) <= 8 * _EPS * n * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Fit one term for the poles on each side and solve for where they cancel.
        slopes = terms / distance
        slope_left = np.where(left, slopes, 0).sum(axis=1)
        slope_right = slopes.sum(axis=1) - slope_left
        to_left = distance[every, every]
        to_right = np.append(distance[every[:-1], every[1:]], upper[-1] - poles[-1] - x[-1])
        c = value - to_left * slope_left - to_right * slope_right
        a = (to_left + to_right) * value - to_left * to_right * (slope_left + slope_right)
        b = to_left * to_right * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = x + step
        inside = (moved > low) & (moved < high)
        x = np.where(done, x, np.where(inside, moved, (low + high) / 2))
    return near, x


def _concentrate(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, active: np.ndarray, tiny: float) -> np.ndarray:
    """Turn the vectors of nearly equal eigenvalues so that only the last of them is touched.

    Changes ``vectors`` and ``z``; returns the numbers that are still active.
    """
    for group in np.split(active, np.flatnonzero(np.diff(values[active]) > tiny) + 1):
        if len(group) > 1:
            length = np.copysign(np.linalg.norm(z[group]), -z[group[-1]])
            mirror = z[group].copy()
            mirror[-1] -= length
            mirror /= np.linalg.norm(mirror)
            vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
            z[group] = 0.0
            z[group[-1]] = length
    return active[z[active] != 0]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a matrix plus the outer product of ``added``."""
    z = added @ vectors
    square = z @ z
    tiny = 8 * _EPS * max(abs(values[-1]), square)
    active = np.flatnonzero(np.abs(z) * np.sqrt(square) > tiny)
    if not len(active):
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    active = _concentrate(values, vectors, z, active, tiny)
    poles = values[active]
    near, offset = _secular_roots(poles, z[active] ** 2)
    distance = poles[:, None] - poles[near] - offset
    # The weights for which the computed roots are exact give orthogonal eigenvectors.
    others = poles[:, None] - poles
    np.fill_diagonal(others, -1.0)
    weights = np.sqrt(np.abs(np.prod(distance / others, axis=1)))
    turned = np.copysign(weights, z[active])[:, None] / distance
    turned /= np.linalg.norm(turned, axis=0)
    values[active], vectors[:, active] = poles[near] + offset, vectors[:, active] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum(NamedTuple):
    """Number of rows, their exact sum, and eigenvalues and eigenvectors of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Spectrum:
        return cls(0, np.zeros(depth, np.int64), np.zeros(depth), np.eye(depth))

    def _grown(self, n: int, total: np.ndarray, directions: Iterable[np.ndarray]) -> Spectrum:
        values, vectors = self.values, self.vectors
        if self.n and n:
            # The distance between the two means is one more direction. Whole numbers of
            # any size keep it exact.
            apart = n * self.total.astype(object) - self.n * total.astype(object)
            directions = [apart.astype(float) / (float(n) * self.n * (n + self.n)) ** 0.5, *directions]
        for added in directions:
            values, vectors = rank_one_update(values, vectors, added)
        return Spectrum(self.n + n, self.total + total, values, vectors)

    def add(self, rows: np.ndarray) -> Spectrum:
        """Add a block of rows of whole numbers."""
        n, total = len(rows), rows.sum(axis=0)
        return self._grown(n, total, np.linalg.qr((n * rows - total) / n, mode="r"))

    def merge(self, other: Spectrum) -> Spectrum:
        return self._grown(other.n, other.total, (np.sqrt(np.maximum(other.values, 0)) * other.vectors).T)


_SPECTRUM = "part bigint, n bigint, total array<bigint>, `values` array<double>, vectors array<double>"


def _record(part: int, s: Spectrum) -> pa.RecordBatch:
    columns = [[part], [s.n], [s.total], [s.values], [s.vectors.ravel()]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "n", "total", "values", "vectors"])


def _spectra(table: pa.Table | pa.RecordBatch) -> list[Spectrum]:
    rows = table.to_pylist()
    return [Spectrum(r["n"], np.array(r["total"]), np.array(r["values"]), np.array(r["vectors"]).reshape(len(r["total"]), -1)) for r in rows]


def _decompose(rows: DataFrame, depth: int) -> Spectrum:
    """The spectrum of all rows, from those of the partitions."""

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (vector_matrix(batch.column("vector"), depth) for batch in batches if batch.num_rows)
        yield _record(0, reduce(Spectrum.add, blocks, Spectrum.empty(depth)))

    def several(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py() // MERGED_AT_ONCE
        return pa.Table.from_batches([_record(part, reduce(Spectrum.merge, _spectra(table)))])

    spectra = rows.select("vector").mapInArrow(one, _SPECTRUM).withColumn("part", F.spark_partition_id().cast("bigint")).checkpoint()
    while spectra.count() > 1:
        spectra = spectra.groupBy(F.expr(f"part div {MERGED_AT_ONCE}")).applyInArrow(several, _SPECTRUM).checkpoint()
    return _spectra(spectra.toArrow())[0]


def _moments(rows: DataFrame, n: int, total: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred rows' projections on the columns of ``basis``."""
    depth, size = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            projected = (n * vector_matrix(batch.column("vector"), depth) - total) / n @ basis
            products += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(products.ravel())], ["place", "value"])

    parts = rows.select("vector").mapInArrow(multiply, "place bigint, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return sums["value"].to_numpy().reshape(size, size) / n


def _project(n: int, total: np.ndarray, basis: np.ndarray) -> Callable:
    depth, size = basis.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * vector_matrix(batch.column("vector"), depth) - total
            square = (apart.astype(float) ** 2).sum(axis=1)
            exact = (apart * apart).sum(axis=1)
            for i in np.flatnonzero(square > 2.0**62):
                exact[i] = min(sum(int(x) ** 2 for x in apart[i]), _LARGEST)
            row = np.repeat(np.arange(len(apart)), size)
            columns = [
                batch.column("vec_id").take(pa.array(row)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(apart))),
                pa.array(exact[row]),
                pa.array((apart / n @ basis).ravel()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened"])

    return project


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every row, one row per component.

    ``rows`` has ``vec_id`` and ``vector`` (whole numbers, none NULL); shorter vectors end
    in zeros and other columns are ignored. Components are the eigenvectors of the
    covariance of all rows, by falling variance. Adds ``n`` (rows), ``deviation`` (sum over
    dimensions of the square of n * x less the column's sum; the largest long if it is
    greater), ``explained`` (share of the variance) and ``identity_error`` (how far the
    covariance of the whitened rows is from the identity). Along a component without
    variance every row is at 0, and it is left out of that error. Repeated rows stay; an
    empty table gives no rows.
    """
    schema = "vec_id bigint, component int, deviation bigint, whitened double"
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"))
    depth = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    size = min(components, depth)
    explained, error = np.zeros(size), 0.0
    n, basis, total = 0, np.zeros((depth, size)), np.zeros(depth, np.int64)
    if depth:
        n, total, _, vectors = _decompose(rows, depth)
        vectors = np.linalg.qr(vectors)[0]
        variances, turned = np.linalg.eigh(_moments(rows, n, total, vectors))
        variances, turned = variances[::-1], turned[:, ::-1]
        varied = np.arange(size)[variances[:size] > 8 * _EPS * depth * abs(variances).sum()]
        basis[:, varied] = (vectors @ turned)[:, varied] / np.sqrt(variances[varied])
        explained[varied] = variances[varied] / variances.sum()
        if len(varied):
            error = float(np.abs(_moments(rows, n, total, basis[:, varied]) - np.eye(len(varied))).max())
    shares = F.array(*(F.lit(float(x)) for x in explained)) if size else F.array().cast("array<double>")
    found = rows.mapInArrow(_project(n, total, basis), schema) if size else rows.sparkSession.createDataFrame([], schema)
    return found.select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
