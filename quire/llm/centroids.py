"""Centroid clustering of vectors in exact integer arithmetic.

Every round assigns each vector to its nearest centroid and moves the centroids to the means.
The centroids are few and are kept in a vantage-point tree (Yianilos 1993), which is rebuilt
and broadcast each round. Every vector walks the tree best first: it opens the branch that
could hold the nearest centroid, and stops when no open branch can hold one as near as the
best so far. All vectors of a batch take their steps together.

Components are scaled to integers, so sums, means and distances are exact, ties are real and
results do not depend on how Spark splits the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import settled

LEAF_SIZE = 4
BATCH_CELLS = 1 << 20
# Scaled components stay within this, so that squared distances fit 64 bits.
MAX_COMPONENT = 1 << 26


class Branch(NamedTuple):
    """Centroids of a part of the tree that are measured on arrival, and the parts below.

    Each part below has the least and greatest distance of its centroids from the first one here.
    """

    centroids: list[int]
    below: list[tuple[int, float, float]]


class VantageTree:
    """Finds the nearest of few integer points for many; equally near ones give the smaller number."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.branches: list[Branch] = []
        self._grow(list(range(len(points))))

    def _grow(self, members: list[int]) -> int:
        at = len(self.branches)
        if len(members) <= LEAF_SIZE:
            self.branches.append(Branch(members, []))
            return at
        vantage, *others = members
        branch = Branch([vantage], [])
        self.branches.append(branch)
        away = np.sqrt(_squared(self.points[others], self.points[vantage]))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            branch.below.append((self._grow([others[i] for i in half]), float(away[half[0]]), float(away[half[-1]])))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest point to each vector, and the squared distance."""
        step = max(1, BATCH_CELLS // len(self.branches))
        parts = [self._walk(vectors[at : at + step]) for at in range(0, len(vectors), step)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        # How near a centroid of each branch could be; infinite for branches not open.
        bound = np.full((len(vectors), len(self.branches)), np.inf)
        bound[:, 0] = 0
        walking = np.arange(len(vectors))
        while len(walking):
            nearest = bound[walking].argmin(axis=1)
            # Branches that could hold an equally near centroid are opened too; the margin covers rounding.
            reach = np.sqrt(best[walking]) * (1 + 1e-12) + 1e-6
            going = bound[walking, nearest] <= reach
            walking, nearest = walking[going], nearest[going]
            for at in np.unique(nearest):
                self._open(at, walking[nearest == at], vectors, number, best, bound)
        return number, best

    def _open(self, at: int, rows: np.ndarray, vectors: np.ndarray, number: np.ndarray, best: np.ndarray, bound: np.ndarray) -> None:
        branch = self.branches[at]
        bound[rows, at] = np.inf
        for centroid in branch.centroids:
            squared = _squared(vectors[rows], self.points[centroid])
            better = (squared < best[rows]) | (squared == best[rows]) & (centroid < number[rows])
            best[rows[better]], number[rows[better]] = squared[better], centroid
        for child, least, greatest in branch.below:
            away = np.sqrt(squared)
            bound[rows, child] = np.maximum(np.maximum(away - greatest, least - away), 0)


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _usable(vector: Column, dimensions: int) -> Column:
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return (F.size(vector) == dimensions) & F.forall(vector, finite)


def _scaled(vectors: pa.ListArray, dimensions: int, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -MAX_COMPONENT, MAX_COMPONENT).astype(np.int64).reshape(-1, dimensions)


def clustered(
    table: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance``, with figures of its cluster.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``: the
    distances summed over the cluster and over all, and a hash of the final centroid. Only
    vectors with exactly ``dimensions`` components, none null or non-finite, are used; other
    rows are not returned. Each component x becomes floor(``scale`` * x), held within
    ``MAX_COMPONENT``. The first centroids are the vectors whose ids, put after ``seed``, hash
    least. A table with fewer vectors has fewer clusters, and an empty one gives no rows. A
    cluster that loses all vectors keeps its centroid. Repeated rows count each time. An inertia
    beyond 64 bits is null.

    The table is read once a round; keep a costly one in storage first. Only centroids and their
    sums, ``clusters`` rows each, pass through the driver.
    """
    spark = table.sparkSession
    used = table.where(_usable(F.col(vector_col), dimensions)).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = used.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    id_type = used.schema["vec_id"].dataType.simpleString()
    if not first.num_rows:
        return spark.createDataFrame([], _result_type(id_type))
    centroids = _scaled(first["vector"].combine_chunks(), dimensions, scale)
    for _ in range(rounds):
        centroids = _moved(used, centroids, dimensions, scale)
    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = tree.value.nearest(_scaled(batch.column(1), dimensions, scale))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    placed = settled(used.mapInArrow(rows, f"vec_id {id_type}, cluster int, distance bigint"))
    sums = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    fits = lambda total: total if total < 1 << 63 else None
    whole = sum(int(r.inertia) for r in sums)
    named = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    figures = spark.createDataFrame(
        [(r.cluster, fits(int(r.inertia)), fits(whole), named(r.cluster)) for r in sums],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    # One row a cluster, whatever the size of the table.
    joined = placed.join(F.broadcast(figures), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _result_type(id_type: str) -> str:
    return f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"


def _moved(used: DataFrame, centroids: np.ndarray, dimensions: int, scale: int) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each."""
    tree = used.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _scaled(batch.column(0), dimensions, scale)
            number, _ = tree.value.nearest(vectors)
            for cluster in np.unique(number):
                own = vectors[number == cluster]
                total[cluster] += own.sum(axis=0)
                count[cluster] += len(own)
        met = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met.astype(np.int32)), pa.array(count[met]), pa.array(list(total[met]), pa.list_(pa.int64()))],
            ["cluster", "n", "total"],
        )

    found = (
        used.select("vector").mapInArrow(sums, "cluster int, n bigint, total array<bigint>")
        .select("cluster", "n", F.posexplode("total").alias("place", "total"))
        .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .toArrow()
    )
    tree.unpersist()
    moved = centroids.copy()
    cluster, place, n, total = (found[c].to_numpy() for c in ("cluster", "place", "n", "total"))
    moved[cluster, place] = total // n
    return moved
