"""Exact k-means over integer vectors, most centroids ruled out by simplex bounds.

A few pivots span a simplex.  A vector's distances to them, measured once, place
it as a further corner (apex) over that simplex: one coordinate per direction
that the pivots span, and its height above them.  The Euclidean distance of two
apexes never exceeds that of the vectors; with one height turned downwards it is
never below it.  A centroid whose lower bound lies above another's upper bound
can't be the nearest.  The few that are left are compared exactly, in integers.

Rounds read the stored vectors and apexes, and every task returns one sum per
cluster, so only centroids and sums (clusters times components) reach the driver."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import ship_package

#: Pivots that vectors are placed by, at most; more of them rule out more centroids.
PIVOTS = 16
#: Vectors that a task compares at once.
BLOCK = 4096
#: Room for rounding in stored apexes, as a share of squared distances.
SLACK = 1e-6


class Simplex(NamedTuple):
    """Pivots and their own corners: row i of ``corners`` places pivot i + 1, pivot 0 is the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Place points by their distances to the pivots; the last coordinate is the height."""
        squares = np.column_stack([((points - pivot) ** 2).sum(axis=1) for pivot in self.pivots]).astype(float)
        sides = (squares[:, :1] + (self.corners ** 2).sum(axis=1) - squares[:, 1:]) / 2
        base = np.linalg.solve(self.corners, sides.T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(axis=1), 0))
        return np.column_stack((base, height))


def span_simplex(points: np.ndarray, pivots: int = PIVOTS) -> Simplex:
    """Choose pivots among ``points``: always the one that lies highest above those chosen.

    Fewer are taken where the points have fewer directions."""
    chosen, rest = [0], (points - points[0]).astype(float)
    smallest = 1e-6 * (rest ** 2).sum(axis=1).max()
    for _ in range(min(pivots, len(points), points.shape[1]) - 1):
        heights = (rest ** 2).sum(axis=1)
        highest = int(heights.argmax())
        if heights[highest] <= smallest:
            break
        chosen.append(highest)
        direction = rest[highest] / np.sqrt(heights[highest])
        rest = rest - np.outer(rest @ direction, direction)
    edges = (points[chosen[1:]] - points[0]).astype(float)
    return Simplex(points[chosen], np.linalg.cholesky(edges @ edges.T) if len(edges) else np.zeros((0, 0)))


def possible_nearest(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centres (a column each) can be nearest to each vector, by the bounds of their apexes."""
    own, other = (apexes ** 2).sum(axis=1)[:, None], (centres ** 2).sum(axis=1)
    lower, heights = own + other - 2 * apexes @ centres.T, 4 * np.outer(apexes[:, -1], centres[:, -1])
    slack = SLACK * (own + other)
    return lower - slack <= (lower + heights + slack).min(axis=1, keepdims=True)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance); of equally near ones the first."""
    rows, columns = np.nonzero(possible_nearest(apexes, centres))
    gaps = points[rows] - centroids[columns]
    squares = np.full((len(points), len(centroids)), np.iinfo(np.int64).max)
    squares[rows, columns] = np.einsum("ij,ij->i", gaps, gaps)
    found = squares.argmin(axis=1)
    return found, squares[np.arange(len(points)), found]


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down.

    Components are refused from where squared distances don't fit a long."""
    scaled = np.floor(vectors.astype(float) * scale)
    limit = 2.0 ** 30 / np.sqrt(max(vectors.shape[-1], 1))
    if (np.abs(scaled) > limit).any():
        raise ValueError(f"vector components times {scale} must lie within {limit:.0f}")
    return scaled.astype(np.int64)


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _bytes_per_row(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _placed(whole: DataFrame, simplex: Simplex, scale: int) -> DataFrame:
    """(id, point, apex), stored; both as bytes, of 32-bit integers and floats."""
    shared = whole.sparkSession.sparkContext.broadcast(simplex)
    size = simplex.pivots.shape[1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size), scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _bytes_per_row(points.astype(np.int32)),
                 _bytes_per_row(shared.value.apexes(points).astype(np.float32))], ["id", "point", "apex"])

    kind = whole.schema["id"].dataType.simpleString()
    return stored(whole.mapInArrow(place, f"id {kind}, point binary, apex binary"), "placed-vectors")


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, centres: np.ndarray):
    """(batch, points, cluster, squared distance) for blocks of stored vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            piece = batch.slice(start, BLOCK)
            points = _matrix(piece.column("point"), np.int32, centroids.shape[1]).astype(np.int64)
            apexes = _matrix(piece.column("apex"), np.float32, centres.shape[1]).astype(float)
            yield piece, points, *nearest(points, apexes, centroids, centres)


def _moved(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    shared = placed.sparkSession.sparkContext.broadcast((centroids, simplex.apexes(centroids)))

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, points, found, _ in _assigned(batches, *shared.value):
            member = (found == np.arange(len(centroids))[:, None]).astype(float)
            # whole numbers far below 2 to the power of 53: the product is exact
            sums += (member @ points.astype(float)).astype(np.int64)
            counts += member.sum(axis=1).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    exact = "decimal(38,0)"
    sums = placed.select("point", "apex").mapInArrow(add, "cluster int, n long, sums array<long>") \
        .select("cluster", "n", F.posexplode("sums").alias("place", "part")) \
        .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast(exact)).alias("total"))
    moved = centroids.copy()
    for row in sums.collect():
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    shared.unpersist()
    return moved


def cluster(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: int = 256, seed: int = 0,
            id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Group vectors around ``clusters`` centroids and return, for each vector, its id,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances
    summed over its cluster and over all) and ``centroid_sha256``.

    Vectors without exactly ``size`` components, or with a null or non-finite one, are
    left out.  Components count as whole numbers, times ``scale`` and rounded down.  The
    first centroids are the vectors whose ids have the smallest hashes (null counts as
    an empty id; equal ids go by their vectors); fewer vectors make fewer clusters.
    Repeated rows count each; no usable vector gives no rows.  Only the two named
    columns are read."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector).alias("vector")) \
        .where(F.size("vector") == size) \
        .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    ids = F.coalesce(F.col("id").cast("string"), F.lit(""))
    first = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), ids), 256), "vector").limit(clusters).collect()
    result = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    kind = whole.schema["id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"id {kind}, {result}").withColumnRenamed("id", id_col)
    centroids = to_integers(np.array([row["vector"] for row in first]), scale)
    simplex = span_simplex(centroids)
    placed = _placed(whole, simplex, scale)
    for _ in range(rounds):
        centroids = _moved(placed, simplex, centroids)
    shared = spark.sparkContext.broadcast((centroids, simplex.apexes(centroids)))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, found, squares in _assigned(batches, *shared.value):
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found, pa.int32()), pa.array(squares)],
                                             ["id", "cluster", "distance"])

    assigned = stored(placed.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned-vectors")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    summary = spark.createDataFrame([(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
