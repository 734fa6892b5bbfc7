"""Centroid clustering that rescans only vectors whose bounds have run out.

A vector's gap is the distance to its second nearest centroid less that to its own.
While the centroids have drifted less than the gap since, its cluster can't change.
Each block of vectors keeps one heap per cluster, ordered by the drift at which the
gaps run out (Hamerly & Drake, "Accelerating Lloyd's Algorithm for k-Means Clustering",
2015): a round pops the expired vectors only and measures them against all centroids.

Vectors are whole numbers, so distances, sums and ties are exact. Blocks stay on the
executors' disks between rounds; only heaps, without the vectors, are written and
shuffled, and only sums of k centroids reach the driver.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

BLOCK_ROWS = 2048
# Rounding errors of bounds are far below this share of the distances.
_MARGIN = 1e-9


def scaled(vector: Column, dims: int, scale: int) -> Column:
    """floor(scale * x) of every component; null for vectors that can't be measured.

    Those have another length, a null or non-finite component, or one so large that
    squared distances would exceed 64 bits.
    """
    most = math.isqrt((1 << 61) // dims)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < most, F.lit(False)) & ~F.isnan(x))
    return F.when((F.size(vector) == dims) & sound, whole.cast("array<int>"))


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every centre."""
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(centers).max(initial=0)))
    # Whole numbers below 2**53 are exact as doubles, which multiply faster.
    kind = np.float64 if 4 * points.shape[1] * most * most < 1 << 53 else np.int64
    p, c = points.astype(kind), centers.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ c.T) + (c * c).sum(1)[None, :]).astype(np.int64)


def pack(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of (id, vector) as rows of (block, ids, points) with up to BLOCK_ROWS vectors each."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            points = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4")
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
            yield pa.record_batch([pa.array([number], pa.int64()), ids.cast(schema.field(1).type), pa.array([points.tobytes()], pa.binary())], schema=schema)
            number += 1


class Heaps:
    """The vectors of one block by cluster, each with the drift at which it expires."""

    def __init__(self, clusters: int, sizes: list[int] | None, expiries: list[float] | None, members: list[int] | None):
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in range(clusters)]
        at = 0
        for heap, size in zip(self.heaps, sizes or ()):
            # A stored heap is in heap order already.
            heap.extend(zip(expiries[at : at + size], members[at : at + size]))
            at += size

    def pop_expired(self, drift: np.ndarray) -> tuple[list[int], list[int]]:
        """Takes out vectors whose gap the drift has used up: (members, their clusters)."""
        members, clusters = [], []
        for cluster, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= drift[cluster]:
                members.append(heapq.heappop(heap)[1])
                clusters.append(cluster)
        return members, clusters

    def columns(self) -> tuple[list[int], list[float], list[int]]:
        entries = [entry for heap in self.heaps for entry in heap]
        return [len(heap) for heap in self.heaps], [e for e, _ in entries], [m for _, m in entries]


def rescan(heaps: Heaps, points: np.ndarray, centers: np.ndarray, drift: np.ndarray, fresh: bool, moved: np.ndarray) -> int:
    """Gives expired vectors (all of a fresh block) their nearest centroid; returns their number.

    ``moved`` (cluster, components and count) gains the vectors that enter a cluster
    and loses those that leave it. Of equally near centroids the first wins.
    """
    members, before = (list(range(len(points))), None) if fresh else heaps.pop_expired(drift)
    if not members:
        return 0
    taken = points[members]
    distances = squared_distances(taken, centers)
    nearest = distances.argmin(1)
    own = np.sqrt(distances[np.arange(len(members)), nearest])
    distances[np.arange(len(members)), nearest] = np.iinfo(np.int64).max
    second = np.sqrt(distances.min(1)) if len(centers) > 1 else np.full(len(members), np.inf)
    expiry = (second - own) - _MARGIN * (1 + own + second) + drift[nearest]
    for cluster, key, member in zip(nearest.tolist(), expiry.tolist(), members):
        heapq.heappush(heaps.heaps[cluster], (key, member))
    counted = np.hstack([taken.astype(np.int64), np.ones((len(members), 1), np.int64)])
    np.add.at(moved, nearest, counted)
    if before is not None:
        np.subtract.at(moved, before, counted)
    return len(members)


def assign_round(batches: Iterator[pa.RecordBatch], schema: pa.Schema, centers: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
    """New heaps of every block, then a row per cluster with what entered and left it in this task."""
    moved = np.zeros((len(centers), centers.shape[1] + 1), np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            points = np.frombuffer(row["points"], "<i4").reshape(-1, centers.shape[1]).astype(np.int64)
            heaps = Heaps(len(centers), row["sizes"], row["expiries"], row["members"])
            rescan(heaps, points, centers, drift, row["sizes"] is None, moved)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (row["block"], *heaps.columns(), None, None)))], schema=schema)
    changed = np.flatnonzero(moved.any(1)).tolist()
    yield pa.RecordBatch.from_pylist([{"cluster": c, "moved": moved[c].tolist()} for c in changed], schema=schema)


def final_distances(batches: Iterator[pa.RecordBatch], schema: pa.Schema, centers: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(id, cluster, distance) of every vector of blocks joined with their heaps."""
    for batch in batches:
        for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
            points = np.frombuffer(row["points"], "<i4").reshape(-1, centers.shape[1]).astype(np.int64)
            clusters = np.empty(len(points), np.int32)
            clusters[row["members"]] = np.repeat(np.arange(len(centers)), row["sizes"])
            away = points - centers[clusters]
            yield pa.record_batch([batch.column("ids")[i].values, pa.array(clusters), pa.array((away * away).sum(1))], schema=schema)


def _in_arrow(df: DataFrame, task: Callable, schema: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return df.mapInArrow(partial(task, schema=to_arrow_schema(_parse_datatype_string(schema))), schema)


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    dims: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Clusters the vectors around centroids that move ``rounds`` times.

    Components become floor(scale * x). The first centroids are the vectors with the
    smallest SHA-256 of ``<seed>:<id>`` (a null id counts as empty, equal ids go by
    their components). Each round takes every vector to the nearest centroid, the first of equally
    near ones, and moves centroids to the floor of their vectors' mean; those without
    vectors stay. Then vectors are assigned once more.

    Returns per vector: id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid_sha256. Vectors that
    ``scaled`` can't measure are left out; repeated rows each get a row; fewer vectors
    than ``clusters`` give as many clusters; an empty table gives no rows. Other
    columns are ignored.
    """
    path = fresh_dir(spark, "centroids")
    kind = vectors.schema[id_col].dataType.simpleString()
    whole = vectors.select(F.col(id_col).alias("id"), scaled(F.col(vector_col), dims, scale).alias("vector")).where("vector is not null")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.select(rank.alias("rank"), "vector").orderBy("rank", "vector").limit(clusters).collect()
    centers = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, dims)

    packed = stored(spark, _in_arrow(whole, pack, f"block long, ids array<{kind}>, points binary"), f"{path}/blocks")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Kept blocks stay partitioned, so a round shuffles heaps only. Lost ones are read again.
    blocks = packed.repartition(parts, "block").persist(StorageLevel.DISK_ONLY)
    heap_columns = "block long, sizes array<int>, expiries array<double>, members array<int>"
    heaps = spark.createDataFrame([], heap_columns)
    sums, drift = [[0] * (dims + 1) for _ in centers], np.zeros(len(centers))
    for step in range(rounds + 1 if len(centers) else 0):
        joined = blocks.drop("ids").join(heaps.hint("shuffle_hash"), "block", "left")
        task = partial(assign_round, centers=centers, drift=drift)
        done = stored(spark, _in_arrow(joined, task, f"{heap_columns}, cluster int, moved array<long>"), f"{path}/{step}")
        heaps = done.where("block is not null").drop("cluster", "moved")
        if step == rounds:
            break
        changes = done.where("block is null").groupBy("cluster")
        for row in changes.agg(*(F.sum(F.col("moved")[i].cast("decimal(38,0)")) for i in range(dims + 1))).collect():
            sums[row[0]] = [x + int(change) for x, change in zip(sums[row[0]], row[1:])]
        means = [[x // s[-1] for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centers.tolist())]
        shift = np.sqrt((np.subtract(means, centers).astype(np.float64) ** 2).sum(1)) * (1 + _MARGIN)
        others = [max(np.delete(shift, c), default=0.0) for c in range(len(shift))]
        centers, drift = np.array(means, dtype=np.int64), drift + shift + others

    placed = blocks.join(heaps.hint("shuffle_hash"), "block")
    result = stored(spark, _in_arrow(placed, partial(final_distances, centers=centers), f"id {kind}, cluster int, distance long"), f"{path}/placed")
    blocks.unpersist()
    inertia = {r[0]: r[1] for r in result.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers.tolist()]
    report = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    about = spark.createDataFrame(report, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
