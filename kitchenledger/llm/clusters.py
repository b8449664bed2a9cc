"""Exact k-means on whole-number vectors by counting common bits.

A vector of 64 components is packed into bit planes: word ``k`` holds bit ``k`` of every
component, and the last word the signs. The dot product of two vectors is then a weighted
sum, over pairs of their planes, of the bits that both have. A packed vector takes an
eighth of the room or less, and every pass over the data reads only the planes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.llm.vectors import finite_vectors, read_embeddings, whole_numbers
from kitchenledger.session import checkpoint_root

#: Components of a vector, one bit of a plane each.
COMPONENTS = 64
#: Components are multiplied by this and rounded down.
SCALE = 64
CLUSTERS = 16
ROUNDS = 3

#: Components stay below this, so that squared distances fit 64 bits.
_LIMIT = 1 << 27


def to_planes(values: np.ndarray) -> np.ndarray:
    """The bit planes of whole-number vectors, a row each, as many as the largest component needs."""
    count = max(int(values.max(initial=0)), -int(values.min(initial=0)) - 1).bit_length() + 1
    planes = np.zeros((len(values), count), dtype="<u8")
    for k in range(count):
        planes[:, k] = np.packbits((values >> k & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def _weights(planes: np.ndarray) -> np.ndarray:
    weights = np.left_shift(1, np.arange(planes.shape[1]), dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return np.einsum("nkc,k->nc", bits.reshape(len(planes), -1, COMPONENTS), _weights(planes))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of broadcastable rows of planes (planes last)."""
    out = np.int64(0)
    for j, wa in enumerate(_weights(a.reshape(-1, a.shape[-1])).tolist()):
        for k, wb in enumerate(_weights(b.reshape(-1, b.shape[-1])).tolist()):
            out = out + np.bitwise_count(a[..., j] & b[..., k]).astype(np.int64) * (wa * wb)
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    distances = (
        dot_products(planes, planes)[:, None] + dot_products(centroids, centroids)[None, :]
        - 2 * dot_products(planes[:, None, :], centroids[None, :, :])
    )
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(planes)), best]


def _unpacked(column: pa.Array) -> np.ndarray:
    """The planes of a batch; where some vectors have fewer, their signs are repeated."""
    held = [np.frombuffer(x, dtype="<u8") for x in column.to_pylist()]
    out = np.zeros((len(held), max(map(len, held), default=1)), dtype="<u8")
    for row, own in zip(out, held):
        row[: len(own)], row[len(own) :] = own, own[-1]
    return out


def _packed(vectors: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = finite_vectors(batch.column(1), COMPONENTS)
            planes = to_planes(whole_numbers(values, SCALE, _LIMIT))
            ids = batch.column(0).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in planes], pa.binary())], ["vec_id", "planes"])

    return vectors.mapInArrow(pack, "vec_id long, planes binary")


def _sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """The number of vectors nearest to each centroid and the sums of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros((len(centroids), COMPONENTS), dtype=np.int64)
        for batch in batches:
            planes = _unpacked(batch.column(1))
            best, values = nearest(planes, centroids)[0], from_planes(planes)
            count += np.bincount(best, minlength=len(centroids))
            np.add.at(total, best, values)
        used = np.flatnonzero(count)
        arrays = [pa.array(used), pa.array(count[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["cluster", "n", "total"])

    parts = packed.mapInArrow(add, "cluster long, n long, total array<long>")
    rows = parts.groupBy("cluster").agg(F.sum("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(COMPONENTS)))).collect()
    return {cluster: (n, total) for cluster, n, total in rows}


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1
) -> DataFrame:
    """Each vector's ``cluster`` and squared ``distance``, with the cluster's and the total inertia.

    Components are scaled to whole numbers, and all later steps are exact, so the result is
    the same however the rows are spread. The first centroids are vectors picked by a hash of
    their ids; a round replaces each by the mean of its vectors, rounded down, or leaves it
    if it has none. ``centroid_sha256`` is a digest of the final centroid.

    Vectors with other than 64 components, or with NULL, NaN or infinite ones, are left out.
    Repeated rows each count. With fewer vectors than ``clusters`` each is a first centroid. An empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    packed = _packed(vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector_col)).checkpoint()
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(picked.asc_nulls_last(), "planes").limit(clusters).collect()
    values = [from_planes(np.frombuffer(row.planes, dtype="<u8")[None, :])[0].tolist() for row in first]
    centroids = np.array(values, dtype=np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds if first else 0):
        for cluster, (n, total) in _sums(packed, to_planes(centroids)).items():
            centroids[cluster] = [x // n for x in total]
    planes = to_planes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = nearest(_unpacked(batch.column(1)), planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint()
    inertia = dict(map(tuple, assigned.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    known = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all embeddings."""
    return cluster_vectors(read_embeddings(spark, root))
