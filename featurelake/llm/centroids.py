"""Exact centroid clustering of vectors, with blocks of neighbours along a Hilbert curve.

Vectors are laid out along a space-filling curve and packed into blocks that carry the least and
greatest value of every component.  The distances from a centroid to the near and far corner of
such a box bound its distance to every vector inside, so a block is compared only with the
centroids that can be nearest to one of its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import ship_package
from featurelake.sinks.tables import materialize

#: Vectors in a block.
BLOCK = 256
#: The curve runs through this many components, each cut into 2**CURVE_BITS steps: a 63-bit position.
CURVE_AXES, CURVE_BITS = 9, 7
#: Greatest size of an integer component; squared distances then fit 64 bits.
LARGEST = 2**27


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (integers below ``2**bits``) on the Hilbert curve."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            high = axes[axis] >> bit & 1 == 1
            # In the upper half the first axis is mirrored, in the lower half it trades places.
            traded = np.where(high, 0, (axes[0] ^ axes[axis]) & below)
            axes[axis] = axes[axis] ^ traded
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ traded)
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    position = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | ((axis ^ turn) >> bit & 1)
    return position


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _placed(start: np.ndarray):
    """Adds each vector's curve position, along the components in which the first centroids differ most."""
    spread = start.max(axis=0) - start.min(axis=0)
    axes = np.argsort(-spread, kind="stable")[:CURVE_AXES]
    low, width = start.min(axis=0)[axes], np.maximum(spread[axes], 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("point"), start.shape[1])[:, axes]
            cells = np.clip(((points - low) << CURVE_BITS) // width, 0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("position", pa.array(hilbert_position(cells, CURVE_BITS)))

    return place


def _packed(width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, points = batch.column("vec_id"), _matrix(batch.column("point"), width)
            ends = [*range(0, len(points), BLOCK), len(points)]
            blocks = [points[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), pa.array([b.astype("<i4").tobytes() for b in blocks]),
                 pa.array([b.min(axis=0).tolist() for b in blocks], pa.list_(pa.int64())),
                 pa.array([b.max(axis=0).tolist() for b in blocks], pa.list_(pa.int64()))], ["ids", "points", "low", "high"])

    return pack


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to some point of the box, ascending."""
    under, over = low - centroids, centroids - high
    near = np.square(np.maximum(np.maximum(under, over), 0)).sum(axis=1)
    far = np.square(np.maximum(np.abs(centroids - low), np.abs(centroids - high))).sum(axis=1)
    return np.flatnonzero(near <= far.min())


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(ids, points, cluster, distance)`` of each block; the smaller number wins a tie."""
    for batch in batches:
        for ids, raw, low, high in zip(*(batch.column(c) for c in ("ids", "points", "low", "high")), strict=True):
            points = np.frombuffer(raw.as_buffer(), "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            possible = candidates(low.values.to_numpy(), high.values.to_numpy(), centroids)
            chosen = centroids[possible]
            distance = np.square(points).sum(axis=1)[:, None] - 2 * (points @ chosen.T) + np.square(chosen).sum(axis=1)
            nearest = distance.argmin(axis=1)
            yield ids.values, points, possible[nearest], distance[np.arange(len(points)), nearest]


def _totals(centroids: np.ndarray):
    """Vectors and component sums of each cluster, one row per cluster and task."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids):
            members += np.bincount(cluster, minlength=len(centroids))
            for own in np.unique(cluster):
                sums[own] += points[cluster == own].sum(axis=0)
        filled = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled.astype(np.int32)), pa.array(members[filled]), pa.array(sums[filled].tolist(), pa.list_(pa.int64()))],
            ["cluster", "members", "sums"])

    return total


def _members(centroids: np.ndarray):
    def member(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return member


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of the vectors nearest to it; those without any stay.

    Only one sum per centroid and component comes back to the driver.
    """
    totals = blocks.mapInArrow(_totals(centroids), "cluster int, members long, sums array<long>")
    moved = centroids.copy()
    for row in totals.select("cluster", "members", F.posexplode("sums")).groupBy("cluster", "pos").agg(
            F.sum("members").alias("members"), F.sum("col").alias("total")).collect():
        moved[row.cluster, row.pos] = row.total // row.members
    return moved


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` for ``vectors(vec_id, embedding)``.

    Vectors of ``size`` finite components take part, each component as the integer
    ``floor(scale * x)``; all arithmetic is exact.  The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256 digest.  Each round assigns every vector to its nearest
    centroid (squared Euclidean distance, the smaller number on a tie) and moves the centroids
    to the rounded-down mean of their vectors; a centroid without vectors stays.

    ``distance`` is the squared distance to the final centroid, summed over the cluster in
    ``cluster_inertia`` and over all vectors in ``inertia``.  Vectors that are NULL, of another
    length, or hold a NULL, non-finite or oversized component (``LARGEST`` after scaling) are left
    out.  Repeated rows count as vectors of their own and NULL ids stay NULL.  With fewer
    vectors than ``clusters``, each starts a cluster; none give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sound = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    points = vectors.where(F.coalesce(sound, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    start = points.orderBy(digest, "point").limit(clusters).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not start:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row.point for row in start], dtype=np.int64)

    placed = points.mapInArrow(_placed(centroids), f"vec_id {kind}, point array<long>, position long")
    # The hash splits a position that a large share of all vectors holds.
    ordered = placed.repartitionByRange("position", F.xxhash64("vec_id")).sortWithinPartitions("position")
    blocks = materialize(ordered.mapInArrow(_packed(size), f"ids array<{kind}>, points binary, low array<long>, high array<long>"))
    for _ in range(rounds):
        centroids = moved_centroids(blocks, centroids)

    members = materialize(blocks.mapInArrow(_members(centroids), f"vec_id {kind}, cluster int, distance long"))
    inertia = {row.cluster: row.inertia for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), centroid.tolist()) for i, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return members.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
