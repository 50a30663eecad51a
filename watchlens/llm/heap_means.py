"""K-means over integer vectors, with heaps of bounds that say which vectors to look at again.

A vector that is clearly nearer to its own centroid than to any other stays with it until the centroids
have moved far enough. Its gap is the distance to the second nearest centroid minus that to its own. In
each update a cluster's drift grows by how far its own centroid moved plus the farthest move of any
other, which is the most that a gap can have shrunk. Every cluster keeps its vectors in a heap by the
drift at which their gap expires; a round pops the expired ones and compares only these with all centroids.

The vectors lie in blocks, one table row each, with a heap per cluster beside them. A heap is held as a
sorted array: its expired part is a prefix, which numpy cuts off in one step. A block returns by how much its
moved vectors change the sums of the clusters, so that neither vectors nor bounds are ever shuffled.
Coordinates are whole numbers small enough for doubles to hold all distances exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlens.llm.vectors import components, finite_vectors, scaled_floors
from watchlens.session import stage, staging

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
LARGEST = 1 << 22
SLACK = 1e-6  # above the rounding error of a difference of two distances
BLOCK = "ids array<long>, points binary, cluster binary, expiry binary, members binary, sizes array<int>"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """From every point to every centroid; exact for whole numbers up to LARGEST."""
    points, centroids = points.astype(np.float64), centroids.astype(np.float64)
    return (points ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * points @ centroids.T


def nearest_with_gap(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid, the first of equals, and how much farther the second nearest is."""
    squares = squared_distances(points, centroids)
    nearest = squares.argmin(1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    least = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
    return nearest, least[:, 1] - least[:, 0]


def reassign(points: np.ndarray, cluster: np.ndarray, heaps: list[tuple[np.ndarray, np.ndarray]],
             centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Moves the vectors whose gap has expired, in place; returns the change of each cluster's size and sums.

    A heap is a pair of arrays: rising drifts at which gaps expire, and the vectors that they belong to.
    """
    expired = []
    for number, (expiry, members) in enumerate(heaps):
        cut = np.searchsorted(expiry, drift[number] + SLACK, side="right")
        expired.append(members[:cut])
        heaps[number] = expiry[cut:], members[cut:]
    again = np.concatenate(expired)
    nearest, gap = nearest_with_gap(points[again], centroids)
    expires = gap + drift[nearest]
    for number in np.unique(nearest):
        mine = np.flatnonzero(nearest == number)
        mine = mine[np.argsort(expires[mine], kind="stable")]
        expiry, members = heaps[number]
        at = np.searchsorted(expiry, expires[mine])
        heaps[number] = np.insert(expiry, at, expires[mine]), np.insert(members, at, again[mine])
    change = np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    moved = nearest != cluster[again]
    for numbers, sign in ((nearest[moved], 1), (cluster[again][moved], -1)):
        for number in np.unique(numbers[numbers >= 0]):
            chosen = points[again[moved][numbers == number]]
            change[number, 0] += sign * len(chosen)
            change[number, 1:] += sign * chosen.sum(0, dtype=np.int64)
    cluster[again] = nearest
    return change


def _blocks(kept: DataFrame, length: int, clusters: int) -> DataFrame:
    """Vectors in blocks; all are in the first heap, expired, and in no cluster."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if n:
                points = scaled_floors(components(batch.column("embedding"), length), SCALE, LARGEST)
                yield pa.RecordBatch.from_pylist([{
                    "ids": batch.column("vec_id").to_pylist(), "points": points.tobytes(),
                    "cluster": np.full(n, -1, np.int32).tobytes(), "expiry": np.full(n, -np.inf).tobytes(),
                    "members": np.arange(n, dtype=np.int32).tobytes(),
                    "sizes": [n] + [0] * (clusters - 1)}], schema=PACKED)

    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(pack, BLOCK)


PACKED = pa.schema([("ids", pa.list_(pa.int64())), ("points", pa.binary()), ("cluster", pa.binary()),
                    ("expiry", pa.binary()), ("members", pa.binary()), ("sizes", pa.list_(pa.int32()))])


def _reassigned(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks after one round, and the change that each makes to the clusters."""
    schema = PACKED.append(pa.field("change", pa.list_(pa.int64())))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.select(PACKED.names).to_pylist():
                points = np.frombuffer(block["points"], np.int32).reshape(-1, centroids.shape[1])
                cluster = np.frombuffer(block["cluster"], np.int32).copy()
                cuts = np.cumsum(block["sizes"])[:-1]
                heaps = list(zip(np.split(np.frombuffer(block["expiry"]), cuts),
                                 np.split(np.frombuffer(block["members"], np.int32), cuts)))
                change = reassign(points, cluster, heaps, centroids, drift)
                yield pa.RecordBatch.from_pylist([block | {
                    "cluster": cluster.tobytes(), "expiry": np.concatenate([h[0] for h in heaps]).tobytes(),
                    "members": np.concatenate([h[1] for h in heaps]).tobytes(),
                    "sizes": [len(h[0]) for h in heaps], "change": change.ravel().tolist()}], schema=schema)

    return blocks.mapInArrow(turn, BLOCK + ", change array<long>")


def _summed(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The changes of all blocks, added up; as many numbers as the centroids have."""
    total = np.zeros(shape[0] * shape[1], np.int64)
    for at, value in blocks.select(F.posexplode("change").alias("at", "value")).groupBy("at").agg(
            F.sum("value")).collect():
        total[at] = value
    return total.reshape(shape)


def _distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, points, cluster in zip(*(batch.column(c) for c in ("ids", "points", "cluster"))):
                cluster = np.frombuffer(cluster.as_py(), np.int32)
                points = np.frombuffer(points.as_py(), np.int32).reshape(len(cluster), -1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(cluster),
                     pa.array(((points - centroids[cluster]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    return blocks.select("ids", "points", "cluster").mapInArrow(
        measure, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    length: int | None = None) -> DataFrame:
    """The k-means cluster of every vector.

    ``vectors`` has vec_id and embedding, an array of numbers; other columns are ignored. Components become
    floor(64 * x), within 2**22 on both sides. The first centroids are the vectors whose ``1:<vec_id>`` has
    the smallest SHA-256; each round assigns all vectors to the nearest centroid, the first of equals, and
    moves every centroid that has vectors to the floor of their mean.

    Returns per vector vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    Left out are vectors that are null, hold a null or non-finite component, or have another length than
    ``length`` (by default that of the smallest vec_id). Repeated rows count as often as they occur, a null
    vec_id is drawn last, and fewer vectors than clusters make fewer clusters. An empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    kept, length = finite_vectors(vectors, length)
    drawn = kept.select(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).alias("draw"),
                        "embedding").orderBy(F.asc_nulls_last("draw"), "embedding").limit(clusters).collect()
    centroids = scaled_floors(np.array([r["embedding"] for r in drawn], np.float64).reshape(len(drawn), length),
                              SCALE, LARGEST).astype(np.int64)
    if not drawn:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    drift = np.zeros(len(drawn))
    totals = np.zeros((len(drawn), length + 1), np.int64)
    with staging(spark) as keep:
        blocks = keep(_blocks(kept, length, len(drawn)), "vector-blocks")
        for turn in range(rounds + 1):
            blocks = keep(_reassigned(blocks, centroids, drift), "vector-blocks")
            if turn == rounds:
                break
            totals += _summed(blocks, totals.shape)
            held = totals[:, 0] > 0
            moved = centroids.copy()
            moved[held] = totals[held, 1:] // totals[held, :1]
            moves = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1))
            drift += moves + [np.delete(moves, i).max(initial=0) for i in range(len(moves))]
            centroids = moved
        assigned = stage(spark, _distances(blocks, centroids), "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame(
        [(number, value, sum(inertia.values()), names[number]) for number, value in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
