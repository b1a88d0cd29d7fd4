"""Exact clusters of vectors around moving centroids, with bounds kept in heaps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.vectors import finite_rows, grid, sums, usable
from cartwheel.session import run_folder

#: Vectors in a block, the unit that a task works on at a time.
BLOCK = 4096
#: Gaps below this count as none; rounding of distances stays far below it.
SLACK = 1e-3

STATES = "block long, gaps binary, members binary, sizes array<int>, moved array<long>"


def hashed_starts(vectors: DataFrame, count: int, dims: int, seed: int, scale: int = 256, key: str = "vec_id",
                  vector: str = "embedding") -> np.ndarray:
    """First centroids for ``cluster``: the vectors whose ``<seed>:<id>`` has the smallest SHA-256; null ids come last."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.where(usable(vector) & (F.size(vector) == dims)).select(
        rank.alias("rank"), F.col(vector).cast("array<double>").alias("vector"))
    chosen = first.orderBy(F.col("rank").asc_nulls_last(), "vector").limit(count).collect()
    return grid(np.array([r.vector for r in chosen]).reshape(-1, dims), scale)


def squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each centroid, both of integers."""
    if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) ** 2 * points.shape[1] < 1 << 50:
        x, c = points.astype(np.float64), centroids.astype(np.float64)  # every sum is an integer that doubles hold
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids.astype(np.int64)], axis=1)


def reassign(points: np.ndarray, heaps: list[list], centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
    """Bring one block's heaps up to date with the centroids.

    Each cluster's heap holds ``(gap, row)``: how much nearer a vector was to
    its own centroid than to any other when last looked at, plus the cluster's
    ``drift`` at that time.  While the drift stays below it, no other centroid
    can have come nearer.  Only rows whose gap is used up are popped and
    measured against all centroids.  Returns the change in each cluster's
    component sums and, in the last column, size.
    """
    rows, old = [], []
    for cluster, heap in enumerate(heaps):
        while heap and heap[0][0] <= drift[cluster] + SLACK:
            rows.append(heappop(heap)[1])
            old.append(cluster)
    return _push(points, np.array(rows, np.int64), np.array(old, np.int64), heaps, centroids, drift)


def _push(points: np.ndarray, rows: np.ndarray, old: np.ndarray | None, heaps: list[list], centroids: np.ndarray,
          drift: np.ndarray) -> np.ndarray:
    if not len(rows):
        return np.zeros((len(centroids), points.shape[1] + 1), np.int64)
    far = squared(points[rows], centroids)
    new = far.argmin(axis=1)
    if len(centroids) > 1:
        two = np.sqrt(np.partition(far, 1, axis=1)[:, :2])
        gaps = two[:, 1] - two[:, 0] + drift[new]
    else:
        gaps = np.full(len(rows), np.inf)
    for gap, row, cluster in zip(gaps.tolist(), rows.tolist(), new.tolist()):
        heappush(heaps[cluster], (gap, row))
    if old is None:
        return sums(new, points[rows], len(centroids))
    changed = old != new
    left, points = old[changed], points[rows[changed]]
    return sums(new[changed], points, len(centroids)) - sums(left, points, len(centroids))


def _blocks(vectors: DataFrame, dims: int, scale: int, key: str, vector: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                at, values = finite_rows(part.column(1), dims)
                if len(at):
                    points = grid(values, scale)
                    small = np.result_type(*map(np.min_scalar_type, (points.min(), points.max(), -1)))
                    ids = pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), part.column(0).take(pa.array(at)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), ids, pa.array([points.astype(small).tobytes()]), pa.array([small.str])],
                        ["block", "ids", "points", "kind"])
                    block += 1

    kind = dict(vectors.dtypes)[key]
    return vectors.select(key, vector).mapInArrow(run, f"block long, ids array<{kind}>, points binary, kind string")


class _Bucketed:
    """Tables of one run with the same buckets of ``block``, which Spark joins without a shuffle."""

    def __init__(self, df: DataFrame):
        self.spark, self.names = df.sparkSession, []
        self.buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def write(self, df: DataFrame) -> DataFrame:
        name = f"clusters_{uuid.uuid4().hex}"
        self.names.append(name)
        path = run_folder(self.spark, "clusters")
        df.write.bucketBy(self.buckets, "block").option("path", path).saveAsTable(name)
        return self.spark.table(name)

    def forget(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE {name}")


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int = 5, scale: int = 256, key: str = "vec_id",
            vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of each vector after ``rounds`` rounds, and the centroids.

    Components become ``floor(scale * x)``; ``starts`` holds the first
    centroids as such integers.  A round assigns every vector to the nearest
    centroid (of equally near ones the first) and moves each centroid to the
    floor of its vectors' mean; one without vectors stays.

    Vectors are stored once, in blocks.  What a round keeps for the next, the
    clusters' heaps of each block, is a small table with the same buckets, so
    that neither is shuffled again.  Tasks send the driver only changes of the
    clusters' sums.

    Returns ``id, cluster, distance``, the squared distance.  Vectors that are
    null, hold null or non-finite components or differ in length from
    ``starts`` have no row.  Repeated rows and null ids count each time; an
    empty table, or one without starts, gives no rows.
    """
    k, dims = starts.shape
    kind = dict(vectors.dtypes)[key]
    if not k:
        return vectors.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance long"), starts
    tables = _Bucketed(vectors)
    try:
        blocks = tables.write(_blocks(vectors, dims, scale, key, vector).repartition(tables.buckets, "block"))
        centroids, drift, total = starts.astype(np.int64), np.zeros(k), np.zeros((k, dims + 1), object)
        states = None
        for turn in range(rounds + 1):
            states = tables.write(_turn(blocks, states, centroids, drift))
            if turn == rounds:
                break
            changes = states.select(F.posexplode("moved")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")))
            for at, change in changes.collect():
                total[divmod(at, dims + 1)] += int(change)
            count = total[:, dims:]
            new = np.where(count > 0, total[:, :dims] // np.maximum(count, 1), centroids).astype(np.int64)
            steps = np.sqrt(((new - centroids).astype(np.float64) ** 2).sum(axis=1))
            drift = drift + steps + [np.delete(steps, c).max(initial=0) for c in range(k)]
            centroids = new
        return stored(_members(blocks, states, centroids, kind), "clusters"), centroids
    finally:
        tables.forget()


def _points(block: dict, dims: int) -> np.ndarray:
    return np.frombuffer(block["points"], block["kind"]).reshape(-1, dims).astype(np.int64)


def _heaps(state: dict) -> list[list]:
    """The stored heaps of a block; their order in the table is heap order."""
    pairs = list(zip(np.frombuffer(state["gaps"]).tolist(), np.frombuffer(state["members"], np.int32).tolist()))
    ends = np.cumsum(state["sizes"]).tolist()
    return [pairs[a:b] for a, b in zip([0, *ends], ends)]


def _turn(blocks: DataFrame, states: DataFrame | None, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """State of every block once its vectors are assigned to these centroids."""
    dims = centroids.shape[1]

    def state(block: dict, heaps: list[list], moved: np.ndarray) -> pa.Table:
        pairs = [pair for heap in heaps for pair in heap]
        return pa.Table.from_pylist([{
            "block": block["block"], "gaps": np.array([gap for gap, _ in pairs], np.float64).tobytes(),
            "members": np.array([row for _, row in pairs], np.int32).tobytes(), "sizes": [len(h) for h in heaps],
            "moved": moved.ravel().tolist() if moved.any() else None,
        }], pa.schema([("block", pa.int64()), ("gaps", pa.binary()), ("members", pa.binary()),
                       ("sizes", pa.list_(pa.int32())), ("moved", pa.list_(pa.int64()))]))

    def first(group: pa.Table) -> pa.Table:
        block, = group.to_pylist()
        points, heaps = _points(block, dims), [[] for _ in centroids]
        return state(block, heaps, _push(points, np.arange(len(points)), None, heaps, centroids, drift))

    def later(group: pa.Table, before: pa.Table) -> pa.Table:
        (block,), (old,) = group.to_pylist(), before.to_pylist()
        heaps = _heaps(old)
        return state(block, heaps, reassign(_points(block, dims), heaps, centroids, drift))

    by_block = blocks.select("block", "points", "kind").groupBy("block")
    if states is None:
        return by_block.applyInArrow(first, STATES)
    return by_block.cogroup(states.drop("moved").groupBy("block")).applyInArrow(later, STATES)


def _members(blocks: DataFrame, states: DataFrame, centroids: np.ndarray, kind: str) -> DataFrame:
    """Cluster and distance of every vector, by the blocks' last state."""
    dims = centroids.shape[1]

    def run(group: pa.Table, state: pa.Table) -> pa.Table:
        (block,), (last,) = group.to_pylist(), state.to_pylist()
        points = _points(block, dims)
        own = np.empty(len(points), np.int32)
        own[np.frombuffer(last["members"], np.int32)] = np.repeat(np.arange(len(centroids)), last["sizes"])
        distance = ((points - centroids[own]) ** 2).sum(axis=1)
        return pa.table({"id": group.column("ids").combine_chunks().flatten(), "cluster": own, "distance": distance})

    states = states.select("block", "members", "sizes")
    return blocks.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(
        run, f"id {kind}, cluster int, distance long")
