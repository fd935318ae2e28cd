"""Centroid clustering that skips most distances by Ptolemy's inequality.

A few fixed vectors serve as pivots.  Each vector's distances to them are found once and stored with it; each round adds
only those between pivots and centroids.  For pivots p and s, vector x and centroid c, Ptolemy's inequality says

    |x - c| * |p - s|  >=  | |x - p| * |c - s|  -  |x - s| * |c - p| |

so every pair of pivots gives a lower bound for a distance that is not known yet.  Bounds are rounded down, and a centroid is
skipped only if its bound lies above a distance already found.  All others are compared in whole numbers, so assignments and
ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchpulse.llm.whole_vectors import matrix, whole_vectors
from launchpulse.session import work_dir

PIVOTS = 6
#: Vectors among which the pivots are chosen.
PIVOT_CANDIDATES = 64
CHUNK_ROWS = 4096
#: Far above the rounding error of the few double-precision steps behind a bound.
SLACK = 1e-12
UNKNOWN = np.iinfo(np.int64).max


def squared_distances(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``v`` to each row of ``w``."""
    return np.stack([((v - c) ** 2).sum(axis=1) for c in w], axis=1) if len(w) else np.zeros((len(v), 0), np.int64)


def choose_pivots(candidates: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` different vectors, each the farthest from those chosen before."""
    chosen = [0]
    while len(chosen) < PIVOTS:
        near = squared_distances(candidates, candidates[chosen]).min(axis=1)
        if not near.max(initial=0):
            break
        chosen.append(int(near.argmax()))
    return candidates[chosen]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A bound below the distance of each vector to each centroid, from the vectors' squared distances to the pivots."""
    x, c = np.sqrt(to_pivots.astype(float)), np.sqrt(squared_distances(centroids, pivots).astype(float))
    apart = np.sqrt(squared_distances(pivots, pivots).astype(float))
    best = np.zeros((len(x), len(c)))
    for p, s in combinations(range(len(pivots)), 2):
        one, two = np.outer(x[:, p], c[:, s]), np.outer(x[:, s], c[:, p])
        np.maximum(best, (np.abs(one - two) - SLACK * (one + two)) / apart[p, s], out=best)
    return best * (1 - SLACK)


def nearest(v: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the exact squared distance to it."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    at_least = bounds * bounds * (1 - SLACK)
    found = np.full(bounds.shape, UNKNOWN)
    first = bounds.argmin(axis=1)
    every = np.arange(len(v))
    best = ((v - centroids[first]) ** 2).sum(axis=1)
    found[every, first] = best
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero((first != j) & (at_least[:, j] <= best))
        found[rows, j] = ((v[rows] - centroid) ** 2).sum(axis=1)
        best[rows] = np.minimum(best[rows], found[rows, j])
    return found.argmin(axis=1), best


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64) -> DataFrame:
    """Cluster of every vector after ``rounds`` of moving ``k`` centroids to the means of their vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Components are taken as floor(scale * x).  The
    first centroids are the vectors whose ``1:<vec_id>`` has the smallest SHA-256; means are rounded down, and a centroid
    without vectors stays.  Result: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (its
    sum over the cluster and over all) and ``centroid``.

    Vectors that are NULL, hold a NULL or non-finite component or don't have ``dimensions`` components are left out.
    Repeated rows each count; with fewer than ``k`` vectors there are fewer centroids, and an empty table gives no rows.
    The vectors are written once, with their pivot distances, to the shared folder; each round reads them and brings only
    the sums of each cluster together.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, scale, dimensions)
    by_hash = usable.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v")
    sample = np.array([r["v"] for r in by_hash.limit(max(k, PIVOT_CANDIDATES)).collect()], np.int64).reshape(-1, dimensions)
    if not len(sample):
        return usable.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")),
                             F.col("v").alias("centroid"))
    centroids, pivots = sample[:k].copy(), choose_pivots(sample)
    id_type = usable.schema["vec_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = squared_distances(matrix(batch.column("v"), dimensions), pivots)
            cuts = pa.array(np.arange(len(away) + 1, dtype=np.int32) * len(pivots))
            yield pa.record_batch({**{c: batch.column(c) for c in ("vec_id", "v")},
                                   "pivots": pa.ListArray.from_arrays(cuts, pa.array(away.ravel()))})

    path = work_dir(spark, "vectors")
    usable.mapInArrow(measure, f"vec_id {id_type}, v array<long>, pivots array<long>").write.parquet(path)
    stored = spark.read.parquet(path)

    def assigned(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        v, to_pivots = matrix(batch.column("v"), dimensions), matrix(batch.column("pivots"), len(pivots))
        for first in range(0, len(v), CHUNK_ROWS):
            part = v[first : first + CHUNK_ROWS]
            yield first, part, *nearest(part, to_pivots[first : first + CHUNK_ROWS], centroids, pivots)

    def totals(with_vectors: bool) -> dict[int, list[int]]:
        """Number of vectors, summed distance and, if wanted, summed vectors of each cluster that has any."""
        width = dimensions if with_vectors else 0

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), 2 + width), object)
            for batch in batches:
                for _, part, cluster, distance in assigned(batch):
                    for j in np.unique(cluster):
                        mine = cluster == j
                        sums[j] += [int(mine.sum()), int(distance[mine].sum()), *map(int, part[mine].sum(axis=0)[:width])]
            used = np.flatnonzero(sums[:, 0])
            lists = [[Decimal(x) for x in sums[j]] for j in used]
            yield pa.record_batch({"cluster": pa.array(used.astype(np.int32)), "sums": pa.array(lists, pa.list_(pa.decimal128(28, 0)))})

        parts = stored.mapInArrow(add, "cluster int, sums array<decimal(28,0)>")
        merged = parts.groupBy("cluster").agg(*(F.sum(F.col("sums")[i]) for i in range(2 + width)))
        return {r[0]: [int(x) for x in r[1:]] for r in merged.collect()}

    for _ in range(rounds):
        for cluster, (n, _, *sums) in totals(True).items():
            centroids[cluster] = [s // n for s in sums]
    inertia = {cluster: total for cluster, (_, total) in totals(False).items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part, cluster, distance in assigned(batch):
                yield pa.record_batch({"vec_id": batch.column("vec_id").slice(first, len(part)), "cluster": pa.array(cluster.astype(np.int32)),
                                       "distance": pa.array(distance)})

    of_cluster = lambda values, kind: F.lit(values).cast(f"array<{kind}>")[F.col("cluster")]
    return stored.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long").select(
        "*", of_cluster([inertia.get(j, 0) for j in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*(F.lit([int(x) for x in c]).cast("array<long>") for c in centroids))[F.col("cluster")].alias("centroid"),
    )
