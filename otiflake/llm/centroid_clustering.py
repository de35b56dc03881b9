"""Exact integer k-means whose comparisons are filtered by n-simplex projection.

Distances to a few pivots fix a vector's place relative to them: with the pivots
as the base of a simplex, the vector is its apex, given by as many coordinates as
there are pivots, the last being its height over the base.  Two vectors are at
least as far apart as their apexes, and at most as far as with one apex turned to
the other side of the base.  Apexes of the data are computed once; in each round
only centroids whose lower bound is within the smallest upper bound are compared
with the whole vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from otiflake.llm.shared import pin

# Vectors that pivots are chosen from, and the most pivots.
CANDIDATES, PIVOTS = 64, 12
# Least height of a pivot over the base of those before it, as a share of the candidates' largest distance.
LEAST_HEIGHT = 0.05
# Components this large could have distances beyond 64 bits.
LARGEST = 2**27


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to those of ``y``, exact in integers."""
    return np.stack([((x - row) ** 2).sum(1) for row in y], axis=1)


class Simplex:
    """A base of pivots and the apexes of vectors over it."""

    def __init__(self, candidates: np.ndarray):
        """Choose pivots from the candidates, each as high as possible over the base of those before it."""
        rest = (candidates - candidates[0]).astype(float)
        least = LEAST_HEIGHT * np.linalg.norm(rest, axis=1).max()
        chosen, axes = [0], []
        while len(chosen) < PIVOTS:
            heights = np.linalg.norm(rest, axis=1)
            top = int(heights.argmax())
            if heights[top] <= least:
                break
            chosen.append(top)
            axes.append(rest[top] / heights[top])
            rest = rest - np.outer(rest @ axes[-1], axes[-1])
        self.pivots = candidates[chosen]
        self.base = (self.pivots[1:] - self.pivots[0]) @ np.array(axes).T if axes else np.zeros((0, 0))

    def apexes(self, x: np.ndarray) -> np.ndarray:
        """Apex coordinates from the distances to the pivots."""
        apart = _squares(x, self.pivots).astype(float)
        inner = (apart[:, :1] + (self.base**2).sum(1) - apart[:, 1:]) / 2
        along = np.linalg.solve(self.base, inner.T).T if len(self.base) else inner
        height = np.sqrt(np.maximum(apart[:, 0] - (along**2).sum(1), 0))
        return np.column_stack([along, height])


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on ties."""
    lower = np.stack([((apexes - a) ** 2).sum(1) for a in centroid_apexes], axis=1)
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    # The slack covers the rounding of doubles.
    slack = 1 + 1e-7 * ((apexes**2).sum(1)[:, None] + (centroid_apexes**2).sum(1))
    possible = lower - slack <= (upper + slack).min(1)[:, None]
    best, cluster = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        apart = ((x[rows] - centroid) ** 2).sum(1)
        closer = apart < best[rows]
        best[rows[closer]], cluster[rows[closer]] = apart[closer], number
    return cluster, best


def _matrix(column: pa.ListArray, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel())


def _with_apexes(simplex: Simplex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("v"), np.int64)
                if np.abs(x).max() >= LARGEST:
                    raise ValueError(f"vector components must stay below {LARGEST} after scaling")
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), _lists(simplex.apexes(x))], ["vec_id", "v", "apex"])

    return run


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, centroid_apexes: np.ndarray):
    x = _matrix(batch.column("v"), np.int64)
    return x, *nearest(x, _matrix(batch.column("apex"), float), centroids, centroid_apexes)


def _sums(*centroids: np.ndarray):
    """One row per cluster and task: number and sum of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids[0]), np.int64), np.zeros(centroids[0].shape, np.int64)
        for batch in batches:
            if len(batch):
                x, cluster, _ = _assigned(batch, *centroids)
                counts += np.bincount(cluster, minlength=len(counts))
                for number in np.unique(cluster):
                    sums[number] += x[cluster == number].sum(0)
        numbers = pa.array(np.arange(len(counts), dtype=np.int32))
        yield pa.RecordBatch.from_arrays([numbers, pa.array(counts), _lists(sums)], ["cluster", "n", "total"])

    return run


def _labels(*centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = _assigned(batch, *centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of k-means.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``.  Centroids start as the vectors whose ``seed:vec_id`` has the
    smallest SHA-256; each round replaces those that have vectors by the floor of
    their mean.  Returns ``vec_id, cluster, distance`` (squared), the sums of distances
    over the cluster and over all (``cluster_inertia, inertia``) and
    ``centroid_sha256``, a digest of the final centroid.

    Vectors that are null, of another length, or hold a null or non-finite component
    are left out.  Rows that repeat an id count each; a row without an id is clustered
    but starts no centroid, unless no row has one.  With fewer vectors than clusters
    there are as many clusters as vectors.
    """
    v = F.col("embedding")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * scale))
    data = vectors.where(v.isNotNull() & (F.size(v) == length) & sound).select("vec_id", whole.alias("v"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = data.orderBy(drawn.asc_nulls_last(), "v").limit(max(CANDIDATES, clusters)).collect()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    candidates = np.array([r.v for r in first], np.int64)
    simplex, centroids = Simplex(candidates), candidates[:clusters]
    data = pin(data.mapInArrow(_with_apexes(simplex), f"vec_id {id_type}, v array<long>, apex array<double>"), "vector-apexes")
    for _ in range(rounds):
        sums = data.mapInArrow(_sums(centroids, simplex.apexes(centroids)), "cluster int, n long, total array<long>")
        sums = sums.where("n > 0").select("cluster", "n", F.posexplode("total").alias("at", "total"))
        means = sums.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        centroids = centroids.copy()
        for r in means:
            centroids[r.cluster, r["at"]] = r.total // r.n
    labelled = data.mapInArrow(_labels(centroids, simplex.apexes(centroids)), f"vec_id {id_type}, cluster int, distance long")
    labelled = pin(labelled, "vector-clusters")
    inertia = {r.cluster: r.total for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    summary = vectors.sparkSession.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
