"""Clusters of integer vectors around centroids, with every distance exact.

The nearest centroid is searched by equal average and equal variance: centroids
are sorted by the sum of their components, and a vector looks outward from its own
sum. With d components, d times the squared distance is never less than the
squared difference of the sums plus the squared difference of the deviations. So
the search ends where the sums alone are too far apart, and passes over centroids
whose deviation is too different. Those left are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest size of a component, so that a squared distance of 64 components fits 64 bits.
LARGEST = 1 << 27


def deviations(vectors: np.ndarray) -> np.ndarray:
    """For each row, the square root of d times the squared distances of its d components from their mean."""
    return np.sqrt(vectors.shape[1] * np.square(vectors - vectors.mean(1, keepdims=True)).sum(1))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance, for rows of integers."""
    size, order = vectors.shape[1], np.argsort(centroids.sum(1), kind="stable")
    sums, spreads = centroids.sum(1)[order], deviations(centroids)[order]
    own, spread = vectors.sum(1), deviations(vectors)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(order))
    left = np.arange(len(vectors))
    for _ in order:
        up, down = above[left], below[left]
        far_up = np.where(up < len(order), np.abs(sums[np.minimum(up, len(order) - 1)] - own[left]), np.iinfo(np.int64).max)
        far_down = np.where(down >= 0, np.abs(own[left] - sums[np.maximum(down, 0)]), np.iinfo(np.int64).max)
        rising = far_up <= far_down
        at, gap = np.where(rising, up, down), np.minimum(far_up, far_down).astype(float)
        above[left[rising]] += 1
        below[left[~rising]] -= 1
        # Rounding may make a bound slightly too large; the margin is far above that error.
        limit = (best[left].astype(float) * size + 1) * (1 + 1e-9)
        near = gap * gap <= limit
        left, at, gap, limit = left[near], at[near], gap[near], limit[near]
        close = gap * gap + np.square(spread[left] - spreads[at]) <= limit
        rows, which = left[close], order[at[close]]
        distance = np.square(vectors[rows] - centroids[which]).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (which < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], which[better]
    return number, best


def whole_components(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row for each vector of size components."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component times {scale} is beyond {LARGEST}: exact distances need a smaller scale")
    return values.astype(np.int64).reshape(-1, size)


def usable_vectors(vectors: DataFrame, size: int, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector has exactly size components, all of them finite numbers."""
    return vectors.where(F.size(vector_column) == size).where(F.forall(vector_column, lambda x: F.abs(x) < float("inf")))


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Cluster of every vector after so many rounds of assigning vectors and moving centroids.

    Components are taken as floor(scale * x). The first centroids are the vectors with
    the smallest SHA-256 of "<seed>:<id>". A round assigns each vector to its nearest
    centroid, then moves each centroid to the floored mean of its vectors; one without
    vectors stays. Returns id_column, cluster int, distance long (squared),
    cluster_inertia and inertia long (distances summed over the cluster and over all)
    and centroid array<bigint>.

    Vectors that are null, of another size or with a null or non-finite component are
    left out. With fewer vectors than clusters each starts one; without any, the result
    is empty. Repeated ids count as vectors of their own. A component beyond LARGEST / scale
    is an error. Only sums for each cluster reach the driver; no row is moved.
    """
    usable = usable_vectors(vectors.select(id_column, vector_column), size, vector_column)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    first = usable.orderBy(digest, vector_column).limit(clusters).select(vector_column).toArrow().column(0).combine_chunks()
    centroids = whole_components(first, size, scale)

    def sums(centroids: np.ndarray) -> list:
        """For each cluster that has vectors: how many, their summed distance and their summed components."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = whole_components(batch[vector_column], size, scale)
                number, distance = nearest_centroids(x, centroids)
                found = np.unique(number)
                own = [number == c for c in found]
                # Halves are summed apart, since their sum may need more than 64 bits.
                apart = [(int((distance[m] >> 31).sum()) << 31) + int((distance[m] & 0x7FFFFFFF).sum()) for m in own]
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(found, pa.int32()), "n": pa.array([int(m.sum()) for m in own], pa.int64()),
                    "distance": pa.array(map(Decimal, apart), pa.decimal128(38, 0)),
                    "total": pa.array([x[m].sum(0) for m in own], pa.list_(pa.int64()))})

        parts = usable.select(vector_column).mapInArrow(run, "cluster int, n bigint, distance decimal(38, 0), total array<bigint>")
        return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance"), F.array(
            *[F.sum(F.col("total")[i]) for i in range(size)]).alias("total")).collect()

    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for row in sums(centroids):
            moved[row["cluster"]] = [total // row["n"] for total in row["total"]]
        centroids = moved
    inertia = {row["cluster"]: int(row["distance"]) for row in sums(centroids)} if len(centroids) else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_cluster, whole = np.array([inertia.get(c, 0) for c in range(len(centroids))], np.int64), sum(inertia.values())
        lists = pa.array(list(centroids), pa.list_(pa.int64()))
        for batch in batches:
            number, distance = nearest_centroids(whole_components(batch[vector_column], size, scale), centroids)
            yield pa.RecordBatch.from_pydict({
                id_column: batch[id_column], "cluster": pa.array(number, pa.int32()), "distance": distance,
                "cluster_inertia": of_cluster[number], "inertia": np.full(len(number), whole), "centroid": lists.take(pa.array(number))})

    kind = usable.schema[id_column].dataType.simpleString()
    return usable.mapInArrow(run, f"`{id_column}` {kind}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, "
                                  "centroid array<bigint>")
