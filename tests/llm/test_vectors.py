"""Hard negatives and whitening of vectors against direct computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import hard_negatives as mining
from tunestar.llm import jobs, whitening


@pytest.mark.parametrize(("depth", "size"), [(1, 1), (7, 10**6), (64, 300), (3000, 20_000)])
def test_products_are_exact(depth, size):
    draw = np.random.default_rng(depth)
    a, b = draw.integers(-size, size + 1, (9, depth)), draw.integers(-size, size + 1, (5, depth))
    a[0], b[0], b[1] = size, size, -size
    primes = mining.choose_primes(depth, float(size) ** 2 * depth)
    parts = [[mining._residues(m, p) for p in primes] for m in (a, b)]
    assert (mining.exact_products(*parts, primes) == a @ b.T).all()


def _mined(rows, every=5):
    """Hard negatives by comparing every pair (rows: id, label, vector)."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v, strict=False)), i, other) for i, other, v in rows if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found |= {(anchor, i, rank, s[1], -positive, -s[0]) for rank, s in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(mining, "ROW_TILE", 40)
    monkeypatch.setattr(mining, "ANCHOR_TILE", 9)
    monkeypatch.setattr(mining, "_STRIP", 4)
    draw = random.Random(1)
    # Small numbers make ties, a third of all rows has one label, and some vectors repeat or end early.
    rows = [(i, draw.choice([0, 0, 1, 2, 3]), [draw.randint(-2, 4) for _ in range(draw.choice([6, 6, 6, 4]))]) for i in range(150)]
    rows += [(i, i % 2, [3, 1, 0, 2, 2, 1]) for i in range(200, 230)] + [(300, 9, [1, 1, 1, 1, 1, 1]), (301, 8, [])]
    odd = [(400, None, [1]), (405, 1, None), (410, 1, [1, None]), (None, 1, [1]), (0, 5, [9, 9, 9, 9, 9, 9]), (415, 1, [2**40] * 6)]
    table = spark.createDataFrame([(*r, 0.5, 1) for r in rows + odd], "vec_id bigint, label int, vector array<bigint>, score double, rank int")
    found = mining.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = _mined(rows)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mining.mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_hard_negatives_of_stored_embeddings(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 8)).astype(np.float32)
    labels = draw.integers(0, 10, 300)
    rows = [(i, [float(x) for x in v], int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")] * 8, 1), (303, [float("inf")] * 8, 1), (304, [1.0] * 8, None)]
    spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch}/embeddings.parquet")
    stepped = np.floor(256 * vectors.astype(float)).astype(int)
    moved = [(i, int(label + (i % 7 == 0)) % 10, v.tolist()) for i, (v, label) in enumerate(zip(stepped, labels, strict=True))]
    assert set(map(tuple, jobs.hard_negatives(spark, scratch).collect())) == _mined(moved, 50)


@pytest.mark.parametrize("kind", ["general", "equal values", "single direction", "same direction", "nothing"])
def test_rank_one_updates_equal_direct_decomposition(kind):
    draw = np.random.default_rng(5)
    values, vectors = np.sort(draw.exponential(size=20)), np.linalg.qr(draw.normal(size=(20, 20)))[0]
    added = draw.normal(size=20)
    if kind == "equal values":
        values[3:9] = values[3]
    elif kind == "single direction":
        added = 3 * vectors[:, 7]
    elif kind == "same direction":
        values[:] = 0
    elif kind == "nothing":
        added[:] = 0
    matrix = vectors * values @ vectors.T + np.outer(added, added)
    new_values, new_vectors = whitening.rank_one_update(values, vectors, added)
    assert np.allclose(new_vectors * new_values @ new_vectors.T, matrix, atol=1e-13)
    assert np.allclose(new_vectors.T @ new_vectors, np.eye(20), atol=1e-13)
    assert (np.diff(new_values) >= 0).all()


def _whitened(vectors, size):
    """Deviations, whitened rows (up to sign) and explained shares from the whole covariance."""
    n, x = len(vectors), np.array(vectors)
    apart = n * x - x.sum(axis=0)
    values, directions = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    values, directions = values[::-1][:size], directions[:, ::-1][:, :size]
    return (apart**2).sum(axis=1), apart / n @ directions / np.sqrt(values), values


@pytest.mark.parametrize("partitions", [1, 40])
def test_whitening_equals_direct_computation(spark, partitions):
    draw = np.random.default_rng(2)
    vectors = np.floor(draw.normal(size=(500, 6)) * [50, 20, 10, 5, 3, 40]).astype(int) + 1_000_000
    vectors[:100] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist(), 7, "x") for i, v in enumerate(vectors)], "vec_id bigint, vector array<bigint>, n int, component string")
    rows = whitening.whiten(table.repartition(partitions), components=4).toPandas().sort_values(["vec_id", "component"])
    deviation, expected, values = _whitened(vectors, 4)
    assert len(rows) == 2000
    assert set(rows.n) == {500}
    assert (rows.deviation.to_numpy().reshape(500, 4) == deviation[:, None]).all()
    got = rows.whitened.to_numpy().reshape(500, 4)
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    total = np.cov(vectors.T, bias=True).trace()
    assert np.allclose(rows.explained.to_numpy()[:4], values / total)
    assert rows.identity_error.max() < 1e-12


def test_whitening_of_odd_tables(spark):
    def whitened(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")).toPandas()

    assert whitened([]).empty
    assert whitened([(1, [])]).empty
    # One row, or rows that are all equal, have no variance.
    assert whitened([(1, [3, 4])] * 2).whitened.tolist() == [0.0] * 4
    # The second column never changes, and the short vector ends in a zero.
    flat = whitened([(1, [2, 0]), (2, [4, 0]), (None, [6])]).sort_values(["component", "whitened"])
    assert np.allclose(np.abs(flat.whitened), [1.5**0.5, 0, 1.5**0.5, 0, 0, 0])
    assert np.allclose(flat.explained, [1, 1, 1, 0, 0, 0])
    assert whitened([(1, [2**40]), (2, [-(2**40)])]).deviation.tolist() == [2**63 - 1] * 2


def test_whitened_embeddings(spark, small_dir):
    rows = jobs.whitened_embeddings(spark, small_dir)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    stored = spark.read.parquet(f"{small_dir}/embeddings.parquet").toPandas()
    vectors = np.floor(64 * np.stack(stored.embedding).astype(float)).astype(int) + 1_000_000
    deviation, expected, _ = _whitened(vectors, 32)
    found = rows.toPandas().pivot(index="vec_id", columns="component", values="whitened").loc[stored.vec_id].to_numpy()
    assert np.allclose(np.abs((found * expected).sum(axis=0)), len(stored), rtol=1e-8)
    assert dict(rows.select("vec_id", "deviation").distinct().collect()) == dict(zip(stored.vec_id, deviation, strict=True))
