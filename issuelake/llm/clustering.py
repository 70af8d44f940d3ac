"""Clusters of vectors around centroids, exact in whole numbers.

A vector is stored with its leading coordinates in a rotated space (principal components, where most of
the spread lies) and the length of what they leave out.  For a vector and a centroid, the distance of
the leading coordinates and the difference of the two remaining lengths bound the true distance from
below.  Only centroids whose bound doesn't exceed the best distance found are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.llm.common import written

#: Whole numbers per unit of a component.
SCALE = 1024
#: Components beyond this size have squared distances that no long holds.
LARGEST = 1 << 27
#: Share of the squared lengths by which a bound may be off, as leading coordinates are stored in single precision.
SLACK = 1e-5


def whole_vectors(vectors: DataFrame, dimensions: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: each component of ``embedding`` times 1024, rounded down.

    Vectors that are null, have another number of components, or hold a null, a non-finite number or one of
    2**17 or more are left out.  Repeated rows stay.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return vectors.where((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in order of their hashes; fewer if there are fewer vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.orderBy(order, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def with_rotated(whole: DataFrame, leading: int = 16) -> tuple[DataFrame, np.ndarray]:
    """``whole`` with ``leading`` rotated coordinates and the length of the ``rest``, and the rotation.

    ``whole`` holds two vectors or more.
    """
    spread = whole.select(array_to_vector(F.col("vector").cast("array<double>")).alias("x"))
    rotation = PCA(k=leading, inputCol="x", outputCol="y").fit(spread).pc.toArray()

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected, rest = _rotated(_matrix(batch["vector"], len(rotation)), rotation)
            parts = pa.ListArray.from_arrays(np.arange(len(projected) + 1, dtype=np.int32) * leading, pa.array(projected.astype(np.float32).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, parts, pa.array(rest.astype(np.float32))], ["vec_id", "vector", "leading", "rest"])

    return whole.mapInArrow(rotate, "vec_id long, vector array<int>, leading array<float>, rest float"), rotation


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rotated(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates of each vector, and the length of what they leave out."""
    x = vectors.astype(np.float64)
    projected = x @ rotation
    return projected, np.sqrt(np.maximum((x * x).sum(axis=1) - (projected * projected).sum(axis=1), 0))


def nearest(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (of several the first), its squared distance, and how many distances that took."""
    c_leading, c_rest = _rotated(centroids, rotation)
    leading, rest = leading.astype(np.float64), rest.astype(np.float64)
    lengths, c_lengths = (leading * leading).sum(axis=1) + rest * rest, (c_leading * c_leading).sum(axis=1) + c_rest * c_rest
    bounds = lengths[:, None] + c_lengths - 2 * (leading @ c_leading.T + rest[:, None] * c_rest)
    bounds -= SLACK * (lengths[:, None] + c_lengths) + 1

    def distance(rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        apart = vectors[rows].astype(np.int64) - to
        return np.einsum("ij,ij->i", apart, apart)

    every = np.arange(len(vectors))
    cluster = bounds.argmin(axis=1) if len(vectors) else np.zeros(0, np.int64)
    best, compared, guess = distance(every, centroids[cluster]), len(vectors), cluster.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= best) & (guess != number))
        found = distance(rows, centroid)
        nearer = (found < best[rows]) | ((found == best[rows]) & (number < cluster[rows]))
        cluster[rows[nearer]], best[rows[nearer]] = number, found[nearer]
        compared += len(rows)
    return cluster, best, compared


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch["vector"], len(rotation))
    cluster, distance, _ = nearest(vectors, _matrix(batch["leading"], rotation.shape[1]), batch["rest"].to_numpy(), centroids, rotation)
    return vectors, cluster, distance


def cluster_sums(rotated: DataFrame, centroids: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """By cluster: the sum of its vectors, then their number, then the sum of their squared distances.

    Each task adds up its own vectors, so what is shuffled and collected depends on clusters and dimensions only.
    """
    width = centroids.shape[1] + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width), np.int64)
        for batch in batches:
            vectors, cluster, distance = _assigned(batch, centroids, rotation)
            for number in np.unique(cluster):
                own = cluster == number
                total[number] += [*vectors[own].sum(axis=0, dtype=np.int64), own.sum(), distance[own].sum()]
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "part"])

    sums = rotated.mapInArrow(add, "place long, part long").groupBy("place").agg(F.sum("part").alias("part")).collect()
    out = np.zeros(len(centroids) * width, np.int64)
    for place, part in sums:
        out[place] = part
    return out.reshape(-1, width)


def _of_cluster(values: list, kind: str) -> Column:
    return F.get(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = 64, leading: int = 16
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (``vec_id``, ``embedding``) that ``whole_vectors`` keeps.

    Centroids start as the vectors whose ids hash lowest.  Each round assigns every vector to the nearest
    centroid, of several the first, and moves each centroid to the mean of its vectors, rounded down; one
    without vectors stays.  Returns ``vec_id``, ``cluster``, ``distance`` (squared), the sum of distances in
    the cluster and in all (``cluster_inertia``, ``inertia``), and ``centroid_sha256``.  Repeated rows count
    as often as they occur; a table without usable vectors gives no rows.
    """
    whole = whole_vectors(vectors, dimensions)
    centroids = first_centroids(whole, clusters, seed)
    if len(centroids) < 2:  # no spread to rotate by: a lone vector is its own centroid
        digest = hashlib.sha256(",".join(map(str, centroids.ravel())).encode()).hexdigest()
        zero = F.lit(0).cast("long")
        return whole.select(
            "vec_id", F.lit(0).alias("cluster"), zero.alias("distance"), zero.alias("cluster_inertia"), zero.alias("inertia"),
            F.lit(digest).alias("centroid_sha256"),
        )
    rotated, rotation = with_rotated(whole, leading)
    rotated = written(rotated)
    for _ in range(rounds):
        sums = cluster_sums(rotated, centroids, rotation)
        filled = sums[:, -2] > 0
        centroids[filled] = sums[filled, :-2] // sums[filled, -2:-1]
    inertia = cluster_sums(rotated, centroids, rotation)[:, -1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = _assigned(batch, centroids, rotation)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return rotated.mapInArrow(assign, "vec_id long, cluster int, distance long").select(
        "vec_id", "cluster", "distance", _of_cluster(inertia.tolist(), "long").alias("cluster_inertia"),
        F.lit(int(inertia.sum())).cast("long").alias("inertia"), _of_cluster(digests, "string").alias("centroid_sha256"),
    )
