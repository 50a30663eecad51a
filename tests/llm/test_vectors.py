"""Clusters, codes and neighbours of vectors, against versions that compare everything."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchlens.llm.block_codes import decode_vectors, encode_vectors, hilbert_order
from watchlens.llm.heap_means import cluster_vectors
from watchlens.llm.neighbour_graph import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"
CLASHING = "group part node near distance cluster code error rank score copy".split()


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((points[:, None] - entries) ** 2).sum(2)
    return squares.argmin(1), squares.min(1)


def means(points: np.ndarray, entries: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain k-means over whole numbers: the last entries, and each point's nearest with its distance."""
    entries = entries.copy()
    for _ in range(rounds):
        own, _ = nearest(points, entries)
        for number in np.unique(own):
            entries[number] = points[own == number].sum(0) // (own == number).sum()
    return entries, *nearest(points, entries)


@pytest.fixture(scope="module")
def sound() -> list[tuple]:
    """Made-up vectors of 32 components: scattered ones, near copies of one, equal ones and a large one."""
    rng = np.random.default_rng(8)
    centre = rng.normal(0, .2, 32)
    scattered = rng.normal(0, .2, (700, 32))
    near = centre + rng.normal(0, .01, (300, 32))
    equal = np.repeat(centre[None], 60, 0)
    whole = np.concatenate([scattered, near, equal, [np.full(32, 40.5)]])
    return [(i * 5, v, None if i % 9 == 0 else i % 4) for i, v in enumerate(whole.tolist())]


@pytest.fixture(scope="module")
def vectors(spark, sound):
    """The sound vectors among unusable ones, with extra columns that have the operators' own names."""
    odd = [(1, None, 1), (2, [], 1), (3, [0.5] * 31 + [None], 1), (4, [0.5] * 31 + [float("nan")], 1),
           (6, [0.5] * 31 + [float("inf")], 1), (7, [0.5] * 16, 1)]
    return spark.createDataFrame(sound + odd, SCHEMA).repartition(5).withColumns(
        {name: F.lit("extra") for name in CLASHING}).cache()


def test_clusters_equal_those_of_plain_means(vectors, sound):
    points = np.floor(64 * np.array([r[1] for r in sound])).astype(np.int64)
    draw = sorted(range(len(sound)), key=lambda i: hashlib.sha256(f"1:{sound[i][0]}".encode()).hexdigest())
    centroids, own, squares = means(points, points[draw[:16]], 3)
    found = {r.vec_id: r for r in cluster_vectors(vectors, length=32).collect()}
    assert len(found) == len(sound)
    for (vec_id, *_), number, square in zip(sound, own, squares):
        row = found[vec_id]
        text = ",".join(map(str, centroids[number]))
        assert (row.cluster, row.distance) == (number, square)
        assert (row.cluster_inertia, row.inertia) == (squares[own == number].sum(), squares.sum())
        assert row.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_those_of_plain_means(vectors, sound):
    points = np.floor(256 * np.array([r[1] for r in sound])).astype(np.int64)
    coded, books = encode_vectors(vectors)
    found = {r.vec_id: r for r in coded.collect()}
    assert len(found) == len(sound)
    error = np.zeros(len(sound), np.int64)
    for part in range(16):
        pieces = points[:, 2 * part:2 * part + 2]
        entries, own, squares = means(pieces, pieces[:64], 2)
        error += squares
        assert (books[part] == entries).all()
        assert [int(found[r[0]].code[2 * part:2 * part + 2], 16) for r in sound] == own.tolist()
    assert [found[r[0]].error for r in sound] == error.tolist()
    back = decode_vectors([found[r[0]].code for r in sound], books)
    assert (((back * 256 - points) ** 2).sum(1) == error).all()


def test_a_hilbert_curve_steps_from_neighbour_to_neighbour():
    for axes, side in ((2, 16), (3, 8), (4, 4)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * axes), -1).reshape(-1, axes)
        steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(1)
        assert (steps == 1).all()


def test_neighbours_are_nearly_those_of_a_full_comparison(vectors, sound):
    ids, points = np.array([r[0] for r in sound]), np.array([r[1] for r in sound])
    found = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        apart = np.sqrt(((points - points[query]) ** 2).sum(1))
        apart[query] = np.inf
        want = ids[np.lexsort((ids, apart))[:10]].tolist()
        rows = found.pop(ids[query])
        assert [r.rank for r in rows] == list(range(1, 11))
        assert [r.score for r in rows] == pytest.approx([apart[r.vec_id // 5] for r in rows])
        assert [(r.score, r.vec_id) for r in rows] == sorted((r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & set(want))
        if apart[np.lexsort((ids, apart))[9]] == 0:  # equal vectors are found in full
            assert [r.vec_id for r in rows] == want
    assert not found and hits >= 0.95 * 10 * (ids % 20 == 0).sum()


def test_few_and_repeated_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cluster_vectors(none).count() == encode_vectors(none)[0].count() == 0
    assert nearest_vectors(none, F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [1.0] * 16, 0), (1, [1.0] * 16, 0), (2, [2.0] * 16, None),
                                 (None, [3.0] * 16, 1), (3, [0.0] * 16, 1)], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(few).collect()) == [0] * 5
    assert [r.error for r in encode_vectors(few)[0].collect()] == [0] * 5
    assert sorted(map(tuple, nearest_vectors(few, F.lit(True)).collect())) == [(1, 1, 2, 4.0), (2, 1, 1, 4.0)]
    odd_length = spark.createDataFrame([(1, [1.0] * 5, 0)], SCHEMA)
    assert encode_vectors(odd_length)[0].count() == 0
    assert nearest_vectors(odd_length, F.lit(True)).count() == 0
