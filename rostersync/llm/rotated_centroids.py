"""K-means over integer vectors, in which most distances are never worked out.

Principal components rotate the vectors so that a few leading coordinates tell most of them apart. Each vector is
stored once with these coordinates and the length of what they leave over. The squared distance of the coordinates
plus the squared difference of the left-over lengths never exceeds the true squared distance to a centroid, so
centroids whose bound is above a distance already found drop out. The others are compared in whole numbers. Spark
sums the vectors of each cluster; only the centroids reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage, new_folder

# Components beyond this could give squared distances that don't fit 64 bits.
LARGEST = 2**26


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, x)``: the usable vectors with each component as ``floor(scale * component)``."""
    scaled = F.transform("embedding", lambda v: v.cast("double") * scale)
    usable = (F.size("embedding") == size) & F.forall(
        "scaled", lambda v: F.coalesce((v > -LARGEST) & (v < LARGEST), F.lit(False)))
    return (vectors.select("vec_id", "embedding", scaled.alias("scaled")).where(usable)
            .select("vec_id", F.transform("scaled", lambda v: F.floor(v).cast("int")).alias("x")))


def leading_axes(whole: DataFrame, size: int, axes: int) -> np.ndarray:
    """The directions in which the vectors vary most, as orthonormal columns."""
    if whole.limit(2).count() < 2:  # nothing varies
        return np.eye(size)[:, :axes]
    rows = whole.select(array_to_vector(F.col("x").cast("array<double>")).alias("x"))
    found = PCA(k=axes, inputCol="x", outputCol="y").fit(rows).pc.toArray()
    return np.linalg.qr(found)[0]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _rotate(axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(axes)).astype(float)
            lead = x @ axes
            rest = np.linalg.norm(x - lead @ axes.T, axis=1)
            rotated = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("x"), rotated, pa.array(rest)],
                                             names=["vec_id", "x", "lead", "rest"])
    return rotate


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the squared distance to it."""
    turned = centroids @ axes
    left = np.linalg.norm(centroids - turned @ axes.T, axis=1)
    bound = (rest[:, None] - left) ** 2
    for j in range(axes.shape[1]):
        bound += (lead[:, j, None] - turned[:, j]) ** 2
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    guess = bound.argmin(axis=1)
    here = np.arange(len(x))
    known = ((x - centroids[guess]) ** 2).sum(axis=1)
    exact[here, guess] = known
    # A little slack, since the bounds are rounded.
    survives = bound * (1 - 1e-6) - 1 <= known[:, None]
    survives[here, guess] = False
    for c, rows in enumerate(survives.T):
        exact[rows, c] = ((x[rows] - centroids[c]) ** 2).sum(axis=1)
    cluster = exact.argmin(axis=1)
    return cluster, exact[here, cluster]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, axes: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column("x"), len(axes)).astype(np.int64)
            rest = batch.column("rest").to_numpy()
            yield batch, x, *nearest(x, _matrix(batch.column("lead"), axes.shape[1]), rest, centroids, axes)


def _sum_up(centroids: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, x, cluster, _ in _assigned(batches, centroids, axes):
            counts += np.bincount(cluster, minlength=len(centroids))
            for c in range(len(centroids)):
                sums[c] += x[cluster == c].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(counts), pa.array(list(sums))],
                                         names=["cluster", "n", "sums"])
    return sum_up


def _place(centroids: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, axes):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])
    return place


def _moved(rotated: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    parts = rotated.select("x", "lead", "rest").mapInArrow(_sum_up(centroids, axes), "cluster int, n bigint, sums array<bigint>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(len(axes))]).alias("sums"))
    moved = centroids.copy()
    for row in totals.where("n > 0").collect():  # one row for each centroid
        moved[row.cluster] = [s // row.n for s in row.sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, axes: int = 8) -> DataFrame:
    """Each vector's cluster and squared distance after ``rounds`` of k-means in whole numbers.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns don't matter. Returns ``vec_id, cluster, distance``,
    the sums ``cluster_inertia`` and ``inertia``, and ``centroid_sha256``, a digest of the cluster's centroid. The
    first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.

    Vectors that are NULL, have another size, or a component that is NULL, not finite or 2^26 or more once scaled
    take no part. Repeated rows count each time and may start two equal centroids, of which the first gets all. Rows
    without ``vec_id`` start a centroid only if others run out. Fewer rows than ``clusters`` give fewer clusters; an
    empty table gives no rows. ``axes`` changes how many distances are worked out, not the result.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64).reshape(-1, size)
    turn = leading_axes(whole, size, axes)
    folder = new_folder(spark, "rotated-vectors")
    whole.mapInArrow(_rotate(turn), "vec_id bigint, x array<int>, lead array<double>, rest double").write.parquet(folder)
    rotated = spark.read.parquet(folder)
    for _ in range(rounds if first else 0):
        centroids = _moved(rotated, centroids, turn)
    placed = cut_lineage(rotated.mapInArrow(_place(centroids, turn), "vec_id bigint, cluster int, distance bigint"))
    sums = {r.cluster: int(r.s) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    about = spark.createDataFrame(
        [(c, s, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(  # one row for each centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
