"""Cluster embedding vectors around centroids, exactly and in integers.

Vectors and centroids go through an integer Walsh-Hadamard transform, which
keeps squared distances up to a constant factor. Distances are then summed
from coarse coefficients to fine ones. A centroid whose sum so far exceeds the
whole distance of another one is strictly worse and drops out; those that are
left are summed to the last coefficient, so the result is exact, ties included.

Vectors are never shuffled: each round sends the few centroids to the tasks,
and only one sum per cluster and component comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import saved
from hedonic.storage import read_table

#: Components of a vector, a power of two, and the factor that turns them into integers.
COMPONENTS, SCALE = 64, 64
CLUSTERS, ROUNDS = 16, 3
#: Coefficients summed before each elimination; the last step finishes all of them.
STEPS = (8, 24, COMPONENTS)
#: Components up to this size have distances that fit into 64 bits; in the transform they need more beyond the second size.
LARGEST, LARGEST_FAST = 2**21, 2**15


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, with coarse coefficients (few sign changes) first."""
    return _butterflies(rows)[:, _COARSE_FIRST]


def _butterflies(rows: np.ndarray) -> np.ndarray:
    half = 1
    while half < COMPONENTS:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), COMPONENTS)
        half *= 2
    return rows


_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(COMPONENTS, dtype=np.int64)), axis=0) != 0).sum(axis=0))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the number of its nearest centroid (the smallest of equals) and the squared distance to it."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) >= LARGEST_FAST * SCALE:
        vectors, centroids = vectors.astype(object), centroids.astype(object)  # Python's integers, of any size
    rows, centres = walsh_hadamard(vectors), walsh_hadamard(centroids)
    everyone = np.arange(len(rows))
    sums = np.zeros((len(rows), len(centres)), dtype=rows.dtype)
    alive = np.ones(sums.shape, dtype=bool)
    done = 0
    for step in STEPS:
        for number, centre in enumerate(centres):
            left = everyone if done == 0 else np.flatnonzero(alive[:, number])
            sums[left, number] += np.square(rows[left, done:step] - centre[done:step]).sum(axis=1)
        if step < COMPONENTS:
            leader = np.where(alive, sums, sums.max() + 1).argmin(axis=1)
            whole = sums[everyone, leader] + np.square(rows[:, step:] - centres[leader, step:]).sum(axis=1)
            alive &= sums <= whole[:, None]
        done = step
    best = np.where(alive, sums, sums.max() + 1).argmin(axis=1)
    return best, sums[everyone, best] // COMPONENTS


def _integers(column: pa.Array) -> np.ndarray:
    """The scaled components of complete vectors, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, COMPONENTS)


def _move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Replace each centroid by the mean of its vectors, rounded down; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), COMPONENTS + 1), dtype=object)  # the last column counts vectors
        for batch in batches:
            rows = _integers(batch.column(0))
            clusters, _ = nearest(rows, centroids)
            for number in np.unique(clusters):
                own = rows[clusters == number]
                totals[number] += np.append(own.sum(axis=0), len(own))
        cells = [[i for i in range(len(centroids)) for _ in range(COMPONENTS + 1)], [*range(COMPONENTS + 1)] * len(centroids)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*cells, totals.ravel().tolist())], ["cluster", "place", "value"])

    parts = vectors.select("embedding").mapInArrow(run, "cluster long, place long, value long")
    totals = [[0] * (COMPONENTS + 1) for _ in centroids]
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        totals[row["cluster"]][row["place"]] = int(row["value"])
    return np.array([[s // t[-1] for s in t[:-1]] if t[-1] else old.tolist() for t, old in zip(totals, centroids)], dtype=np.int64)


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be clustered."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > LARGEST))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == COMPONENTS) & ~unusable)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(order, "embedding").limit(clusters).select("embedding").collect()
    return np.floor(np.array([r["embedding"] for r in chosen], dtype=np.float64).reshape(-1, COMPONENTS) * SCALE).astype(np.int64)


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Cluster vectors by their nearest centroid after some rounds of moving the centroids.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns
    vec_id, cluster, distance (squared, between scaled integers), the
    cluster_inertia and inertia (distances summed over the cluster and over
    all vectors) and centroid_sha256, the digest of the cluster's centroid.

    Left out are null vectors, those of another length, and those with a
    component that is null, not finite or beyond two million in size, whose
    distances would not fit into the result. Repeated rows count as often as
    they occur. With fewer vectors than clusters, each starts a cluster; an
    empty table has an empty result.
    """
    vectors = complete_vectors(vectors)
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(vectors, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest(_integers(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c.tolist(), pa.int64()) for c in found)], ["vec_id", "cluster", "distance"])

    assigned = saved(vectors.mapInArrow(run, "vec_id long, cluster long, distance long"), "vector-clusters")
    inertia = {r["cluster"]: r["distance"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(number, own, sum(inertia.values()), digests[number]) for number, own in inertia.items()]
    known = vectors.sparkSession.createDataFrame(rows, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the whole embeddings table."""
    return cluster(read_table(spark, data_dir, "embeddings"))
