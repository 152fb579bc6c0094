"""Clusters of vectors around centroids, by whole numbers, so that the result never depends on the order of additions.

Every vector's distances to a few pivots are worked out once. With the distances between the pivots they fix a simplex, and
the vector becomes its apex, a point with as many coordinates as pivots. Between two apexes, the distance is never
more than that of the vectors; with the last coordinate's sign turned it is never less. In each round
these bounds rule centroids out, and only those left are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.session import cut_lineage

SCALE = 256
#: Whole numbers of this size and more could overflow the distance of two vectors.
_LIMIT = 1 << 27


def whole_numbers(flat: np.ndarray, size: int) -> np.ndarray:
    """Vectors of `size` components, one after another, as rows of whole numbers."""
    scaled = np.floor(flat.astype(np.float64) * SCALE).reshape(-1, size)
    if (np.abs(scaled) >= _LIMIT).any():
        raise ValueError(f"components of {_LIMIT // SCALE} and more have no exact distance in 64 bits")
    return scaled.astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of `a` and of `b` (or its only row)."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Simplex:
    """The base that `pivots` span. Pivots too close to the span of those before them are left out."""

    def __init__(self, pivots: np.ndarray) -> None:
        self.pivots, self.base = pivots[:1], np.zeros((1, 0))
        for row in pivots[1:]:
            apex = self.apexes(row[None])[0]
            if apex[-1] > 0.01 * np.linalg.norm(apex):
                self.pivots = np.vstack([self.pivots, row])
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """A point for each vector, whose distances to the base are the vector's to the pivots."""
        far = np.stack([squared(vectors, p) for p in self.pivots], 1).astype(np.float64)
        # The difference of two squared distances is linear in the point's coordinates.
        sides = (far[:, :1] - far[:, 1:] + (self.base[1:] ** 2).sum(1)) / 2
        inner = np.linalg.solve(self.base[1:], sides.T).T if len(self.base) > 1 else sides
        height = np.sqrt(np.maximum(far[:, 0] - (inner ** 2).sum(1), 0))
        return np.column_stack([inner, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid, the smaller of equals, and its squared distance."""
    others = simplex.apexes(centroids)
    low = (apexes ** 2).sum(1)[:, None] + (others ** 2).sum(1) - 2 * apexes @ others.T
    high = low + 4 * np.outer(apexes[:, -1], others[:, -1])
    # Room for rounding, far above its size.
    possible = low <= high.min(1)[:, None] * (1 + 1e-6) + 1e-6 * (1 + (apexes ** 2).sum(1)[:, None] + (others ** 2).sum(1))
    best, chosen = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        far = squared(vectors[rows], centroid)
        closer = far < best[rows]
        best[rows[closer]], chosen[rows[closer]] = far[closer], number
    return chosen, best


def _placed(simplex: Simplex, size: int) -> Callable:
    """(row, vector) to whole numbers and the apex."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column(1).flatten().to_numpy(), size)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                     for x in (numbers.astype(np.int32), simplex.apexes(numbers))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["row", "vector", "apex"])
    return run


def _read(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(centroids: np.ndarray, simplex: Simplex) -> Callable:
    """(vector, apex) to the number and the sum of the vectors nearest to each centroid; one row for each in a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), 1 + centroids.shape[1]), np.int64)
        for batch in batches:
            vectors = _read(batch, 0).astype(np.int64)
            chosen, _ = nearest(vectors, _read(batch, 1), centroids, simplex)
            order = np.argsort(chosen, kind="stable")
            found, first = np.unique(chosen[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(np.column_stack([np.ones(len(vectors), np.int64), vectors])[order], first)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums), dtype=np.int32), "sums": list(sums)})
    return run


def _assigned(centroids: np.ndarray, simplex: Simplex) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, far = nearest(_read(batch, 1).astype(np.int64), _read(batch, 2), centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen), pa.array(far)], names=["row", "cluster", "distance"])
    return run


def usable(vector: Column | str, size: int) -> Column:
    """Whether a vector has `size` components, all of them finite numbers."""
    return F.coalesce((F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, pivots: int = 16,
                    columns: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """The given columns of `vectors` (all by default) with `cluster` and `distance` (squared), and the final centroids.

    Components of `embedding` count as floor(256 * x). The first centroids are the vectors whose `vec_id` comes first by a hash with `seed`.
    Each round gives every vector to its nearest centroid and moves centroids to the mean of theirs, rounded down; one without vectors stays.

    Only sums for each centroid come to the driver. Vectors of another size than `size`, null ones and those with null or
    infinite components or NaN are left out. Repeated rows each count; null ids come last as first centroids; with fewer vectors than
    `clusters` there are fewer clusters; existing columns `cluster` and `distance` are replaced; an empty table gives an empty table.
    """
    names = [c for c in columns or vectors.columns if c not in ("cluster", "distance")]
    kept = vectors.where(usable("embedding", size))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.select(drawn.alias("drawn"), F.col("embedding").cast("array<double>").alias("vector")) \
        .orderBy(F.col("drawn").asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = whole_numbers(np.array([r.vector for r in first], np.float64), size)
    packed = kept.select(F.struct(*[kept[c] for c in names]).alias("row"), F.col("embedding").cast("array<double>").alias("vector"))
    if not first:
        return packed.select(*[F.col("row")[c].alias(c) for c in names], F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    simplex, row = Simplex(centroids[:pivots]), packed.schema["row"]
    points = cut_lineage(packed.mapInArrow(_placed(simplex, size), StructType(
        [row, *StructType.fromDDL("vector array<int>, apex array<double>").fields])), "points")
    for _ in range(rounds):
        sums = points.select("vector", "apex").mapInArrow(_sums(centroids, simplex), "cluster int, sums array<bigint>")
        total = np.zeros((len(centroids), 1 + size), np.int64)
        for r in sums.select("cluster", F.posexplode("sums").alias("at", "n")).groupBy("cluster", "at").agg(F.sum("n").alias("n")).collect():
            total[r.cluster, r.at] = r.n
        filled = total[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, 1:] // total[filled, :1]
    final = points.mapInArrow(_assigned(centroids, simplex), StructType([row, *StructType.fromDDL("cluster int, distance bigint").fields]))
    return final.select(*[F.col("row")[c].alias(c) for c in names], "cluster", "distance"), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster and squared distance, how far the cluster and all clusters are spread, and a digest of the centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), columns=["vec_id"])
    assigned = cut_lineage(assigned, "clusters")
    # One row for each cluster.
    spread = {r.cluster: r.far for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("far")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return assigned.select(
        "vec_id", "cluster", "distance", by_cluster([spread.get(k, 0) for k in range(len(digests))] or [0], "bigint").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"), by_cluster(digests or [""], "string").alias("centroid_sha256"))
