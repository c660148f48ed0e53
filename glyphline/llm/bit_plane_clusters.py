"""Clusters of vectors around centroids, by counting common bits.

A vector of 64 whole numbers is kept as bit planes: one 64-bit word for every
binary place, holding that place of all 64 components. The inner product of two
vectors is then the number of common bits of every pair of planes, weighted by
their places, and distances follow from it exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.llm.tables import saved
from glyphline.llm.vector_codes import code_matrix, component_range, whole_components

SIZE = 64  # components, one for each bit of a word
ROWS = 4096  # vectors compared at once


def places(low: int, high: int) -> np.ndarray:
    """What each binary place counts in two's complement; the last one is the sign."""
    bits = max(high, -low - 1).bit_length() + 1
    if bits > 28:
        raise ValueError(f"components from {low} to {high} are too large for exact distances")
    return np.array([1 << b for b in range(bits - 1)] + [-(1 << (bits - 1))], np.int64)


def to_planes(codes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """One row of planes for every row of 64 components."""
    bits = (codes[:, None, :] >> np.arange(len(worth))[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[..., 0]


def from_planes(planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """The components that ``to_planes`` was given."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[..., None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("b,nbc->nc", worth, bits)


def inner_products(left: np.ndarray, right: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Of all rows of planes in ``left`` with all in ``right``."""
    total = np.zeros((len(left), len(right)), np.int64)
    for a, x in enumerate(worth):
        for b, y in enumerate(worth):
            total += x * y * np.bitwise_count(left[:, None, a] & right[:, b]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first one on ties, and the squared distance."""
    def squares(x: np.ndarray) -> np.ndarray:
        return (from_planes(x, worth) ** 2).sum(1)
    away = squares(centroids) - 2 * inner_products(planes, centroids, worth)
    chosen = away.argmin(axis=1)
    return chosen, away[np.arange(len(planes)), chosen] + squares(planes)


def clusters(vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of every vector of 64 finite components, after ``rounds`` of moving the centroids.

    Components become ``floor(256 * x)``. The first centroids are the ``count``
    vectors whose ``sha256("<seed>:<vec_id>")`` is smallest. A round gives each
    vector to its nearest centroid and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256`` of the components joined by commas. Vectors that are NULL,
    of another length, or hold a component that is NULL or not finite are left
    out. Repeated rows count as often as they occur; a NULL ``vec_id`` is placed
    but never starts a cluster. With fewer vectors than ``count``, each is a
    centroid. Further columns are ignored; an empty table gives no rows.
    """
    kept = vectors.where(F.size("embedding") == SIZE).select(
        "vec_id", whole_components(F.col("embedding")).alias("codes")).where("codes IS NOT NULL")
    worth = places(*component_range(kept)[2:])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = to_planes(code_matrix(batch.column("codes"), SIZE), worth).view(np.int64)
            ends = np.arange(len(planes) + 1, dtype=np.int32) * len(worth)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"),
                                              "planes": pa.ListArray.from_arrays(ends, planes.ravel())})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    packed = saved(kept.mapInArrow(pack, f"vec_id {id_type}, planes array<long>"), "bit-planes")

    def planes_of(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray]]:
        table = batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, len(worth))
        for at in range(0, len(table), ROWS):
            yield slice(at, at + ROWS), table[at:at + ROWS]

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.where("vec_id IS NOT NULL").orderBy(order, "planes").limit(count).select("planes").collect()
    centroids = np.array([r.planes for r in first], np.int64).view(np.uint64).reshape(-1, len(worth))
    if not len(centroids):
        return packed.limit(0).selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia",
                                          "0L AS inertia", "'' AS centroid_sha256")

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), SIZE + 1), np.int64)  # the last column counts the vectors
            for planes in (p for b in batches for _, p in planes_of(b)):
                mine = nearest(planes, centroids, worth)[0] == np.arange(len(centroids))[:, None]
                sums[:, :SIZE] += (mine.astype(float) @ from_planes(planes, worth)).astype(np.int64)
                sums[:, SIZE] += mine.sum(1)
            cluster, place = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": sums[cluster, place]})

        totals = packed.mapInArrow(add, "cluster long, place long, total long").groupBy("cluster", "place").agg(
            F.sum("total").alias("total")).toArrow()  # at most 65 numbers a cluster
        sums = np.zeros((len(centroids), SIZE + 1), np.int64)
        sums[totals["cluster"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy()
        some = sums[:, SIZE] > 0
        codes = from_planes(centroids, worth)
        codes[some] = sums[some, :SIZE] // sums[some, SIZE:]
        return to_planes(codes, worth)

    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, planes in planes_of(batch):
                cluster, distance = nearest(planes, centroids, worth)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id")[at],
                                                  "cluster": cluster.astype(np.int32), "distance": distance})

    placed = saved(packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
               for c in from_planes(centroids, worth).tolist()]
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row a cluster
    total = sum(r.cluster_inertia for r in sums)
    facts = packed.sparkSession.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, digests[r.cluster]) for r in sums],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
