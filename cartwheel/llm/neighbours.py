"""Approximate nearest neighbours: a neighbour graph made by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

LISTS = "id long, near array<long>, sims array<float>"


def best(a: np.ndarray, b: np.ndarray, sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs ``a, b``, each ``a``'s ``k`` different ``b`` with the highest similarity, in order."""
    order = np.lexsort((b, a))
    a, b, sims = a[order], b[order], sims[order]
    once = np.ones(len(a), bool)
    once[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, sims = a[once], b[once], sims[once]
    order = np.lexsort((-sims, a))
    a, b, sims = a[order], b[order], sims[order]
    kept = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[kept], b[kept], sims[kept]


def as_lists(a: np.ndarray, b: np.ndarray, sims: np.ndarray) -> pa.RecordBatch:
    ids, starts = np.unique(a, return_index=True)
    offsets = pa.array(np.append(starts, len(a)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(b, pa.int64())),
                                       pa.ListArray.from_arrays(offsets, pa.array(sims, pa.float32()))], ["id", "near", "sims"])


def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and similarities of rows of ``LISTS``."""
    sizes = table.column("near").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    return (np.repeat(table.column("id").to_numpy(), sizes), table.column("near").combine_chunks().flatten().to_numpy(),
            table.column("sims").combine_chunks().flatten().to_numpy())


def by_key(df: DataFrame, keys: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str,
           order: tuple[str, ...] = (), rows: int = 20_000) -> DataFrame:
    """Apply ``work`` to stretches of about ``rows`` rows, sorted by ``keys``, that hold all rows of each key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            same = np.ones(table.num_rows, bool)
            for key in keys:
                column = table.column(key).to_numpy()
                same &= column == column[-1]
            if cut := int(np.argmax(same)):
                yield from work(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield from work(pa.Table.from_batches(held))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def vectors_of(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """Vectors from their scale and one-byte components."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, dims + 4)
    return raw[:, 4:].view(np.int8) * raw[:, :4].copy().view(np.float32)


def encode(nodes: DataFrame, dims: int, longest: float) -> DataFrame:
    """``id, code``: each vector in one byte per component.

    A further component brings all vectors to the same length, so that those
    nearest by angle are those with the largest inner product from a vector
    that lacks it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().astype(np.float64).reshape(-1, dims)
            x = np.column_stack([x, np.sqrt(np.maximum(0, longest ** 2 - (x * x).sum(axis=1)))]) / longest
            scale = (np.abs(x).max(axis=1, keepdims=True) / 127).astype(np.float32) if len(x) else x[:, :1].astype(np.float32)
            codes = np.column_stack([scale.view(np.uint8).reshape(-1, 4), np.round(x / scale).astype(np.int8).view(np.uint8)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "code"])

    return nodes.select("id", F.col("vector").cast("array<double>")).mapInArrow(run, "id long, code binary")


def first_graph(codes: DataFrame, dims: int, k: int, tables: int, block: int) -> DataFrame:
    """Neighbours within blocks of vectors that lie on the same sides of random planes."""
    planes = np.random.default_rng(11).standard_normal((tables, dims, 16))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors_of(batch.column(1), dims)
            for i in range(tables):
                sides = ((x @ planes[i] > 0) << np.arange(15, -1, -1)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i), pa.int32()), pa.array(sides, pa.int32()),
                                                  *batch.columns], ["plane", "sides", "id", "code"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(table: pa.Table) -> Iterator[pa.RecordBatch]:
            ids, x = table.column("id").to_numpy(), vectors_of(table.column("code"), dims)
            for at in range(0, len(ids), block):
                part, n = x[at:at + block], min(k, len(ids[at:at + block]) - 1)
                if n > 0:
                    sims = part @ part.T
                    np.fill_diagonal(sims, -np.inf)
                    near = np.argpartition(-sims, n - 1, axis=1)[:, :n]
                    yield as_lists(*best(np.repeat(ids[at:at + block], n), ids[at:at + block][near.ravel()],
                                         np.take_along_axis(sims, near, axis=1).ravel(), k))

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            if (whole := held.num_rows // block * block) > 2 * block:
                yield from joined(held.slice(0, whole - block))
                held = held.slice(whole - block)
        if held is not None:
            yield from joined(held)

    placed = codes.mapInArrow(place, "plane int, sides int, id long, code binary")
    ranged = placed.repartitionByRange("plane", "sides", "id").sortWithinPartitions("plane", "sides", "id")
    return merged(ranged.mapInArrow(run, LISTS), k)


def merged(lists: DataFrame, k: int) -> DataFrame:
    """One list of the ``k`` nearest for each id."""
    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield as_lists(*best(*flat(table), k))

    return by_key(lists, ["id"], work, LISTS)


def with_vectors(lists: DataFrame, codes: DataFrame, reverse: int) -> DataFrame:
    """``id, other, code``: each node's neighbours, and the ``reverse`` nearest of those that have it as neighbour."""
    pairs = lists.select("id", F.explode(F.arrays_zip("near", "sims")).alias("p")).select(
        "id", F.col("p.near").alias("other"), F.col("p.sims").alias("sim"))
    rank = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("sim"), "id"))
    back = pairs.withColumn("rank", rank).where(F.col("rank") <= reverse).select(F.col("other").alias("id"), F.col("id").alias("other"))
    return (pairs.select("id", "other").union(back).distinct()
            .join(codes.withColumnRenamed("id", "other"), "other").select("id", "other", "code"))


def descend(lists: DataFrame, codes: DataFrame, dims: int, k: int, offers: int = 10) -> DataFrame:
    """One step of NN-descent: the neighbours of each node are compared with one another,
    and each is offered the nearest others."""
    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, others = table.column("id").to_numpy(), table.column("other").to_numpy()
        x = vectors_of(table.column("code"), dims)
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        sizes = np.diff(np.append(starts, len(ids)))
        found = []
        for size in np.unique(sizes[sizes > 1]):
            rows = starts[sizes == size][:, None] + np.arange(size)
            sims = x[rows] @ x[rows].transpose(0, 2, 1)
            sims[:, np.arange(size), np.arange(size)] = -np.inf
            n = min(offers, size - 1)
            near = np.argpartition(-sims, n - 1, axis=2)[:, :, :n]
            pairs = np.take_along_axis(np.broadcast_to(others[rows][:, None, :], sims.shape), near, axis=2)
            found.append((np.repeat(others[rows].ravel(), n), pairs.ravel(), np.take_along_axis(sims, near, axis=2).ravel()))
        if found:
            yield as_lists(*best(*map(np.concatenate, zip(*found)), k))

    offered = by_key(with_vectors(lists, codes, k), ["id"], work, LISTS, rows=150_000)
    return merged(lists.union(offered), k)


def search(blocks: DataFrame, queries: DataFrame, dims: int, k: int, width: int, hops: int) -> DataFrame:
    """Greedy search: in each hop every query looks at the neighbours of its ``width`` nearest nodes not yet visited.

    ``blocks`` has ``id, near, codes`` of each node and ``queries`` the ``id,
    code`` of those to begin with, each at itself.  Returns ``LISTS`` of the
    queries.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, q in enumerate(vectors_of(batch.column("code"), dims)):
                near = batch.column("near")[i].values.to_numpy()
                x = vectors_of(batch.column("codes")[i].values, dims)
                found.append((np.full(len(near), batch.column("query")[i].as_py()), near, x[:, :-1] @ q[:-1]))
            if found:
                yield as_lists(*best(*map(np.concatenate, zip(*found)), k))

    codes = queries.withColumnRenamed("id", "query")
    visits = codes.select("query", "code", F.col("query").alias("id"))
    seen, pool = visits.select("query", "id"), None
    for hop in range(hops):
        found = visits.join(blocks, "id").select("query", "code", "near", "codes").mapInArrow(look, LISTS)
        pool = stored(merged(found if pool is None else found.union(pool), k), "found")
        if hop + 1 < hops:
            ranked = (pool.select(F.col("id").alias("query"), F.posexplode("near").alias("place", "id"))
                      .join(seen, ["query", "id"], "left_anti"))
            order = F.row_number().over(Window.partitionBy("query").orderBy("place"))
            visits = stored(ranked.withColumn("order", order).where(F.col("order") <= width)
                            .join(codes, "query").select("query", "code", "id"), "visits")
            seen = seen.union(visits.select("query", "id"))
    return pool


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, degree: int = 40, planes: int = 12, block: int = 512,
            steps: int = 3, width: int = 48, hops: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: the ``count`` rows of the largest inner product with each query.

    ``queries`` lists keys of rows of ``vectors``; a query isn't among its own
    neighbours, and of equal scores the smaller id comes first.  Scores are
    exact, in double precision.  Vectors that are null, all zero, of another
    length than most, or hold a null or non-finite component take no part,
    nor do rows without id.

    Equal vectors are one node of the graph, with their ``count + 1`` smallest
    ids, which are all that any query can return.  The graph has ``degree``
    neighbours a node: it starts from blocks of ``block`` vectors on the same
    sides of random planes, ``planes`` times, and ``steps`` steps of NN-descent
    improve it.  The search begins at the query's own node and visits up to
    ``width`` more nodes in each further hop.
    """
    x = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("id"), x.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        & F.exists("vector", lambda c: c != 0))
    length = F.aggregate("vector", F.lit(0.0), lambda t, c: t + c * c, F.sqrt)
    dims, = rows.agg(F.mode(F.size("vector"))).first()
    rows = rows.where(F.size("vector") == (dims or 0))
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    same = stored(rows.dropDuplicates(["id", "vector"]).withColumn("rank", rank).where(F.col("rank") <= count + 1)
                  .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                  .select(F.element_at("ids", 1).alias("id"), "ids", "vector"), "vectors")
    longest, = same.agg(F.max(length)).first()
    width_of = (dims or 0) + 1
    codes = stored(encode(same, dims or 0, longest or 1.0), "codes")
    graph = stored(first_graph(codes, width_of, degree, planes, block), "graph")
    for _ in range(steps):
        graph = stored(descend(graph, codes, width_of, degree), "graph")

    def gather(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, starts = np.unique(table.column("id").to_numpy(), return_index=True)
        offsets = pa.array(np.append(starts, table.num_rows).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(ids), *[pa.ListArray.from_arrays(offsets, table.column(c).combine_chunks())
                                                           for c in ("other", "code")]], ["id", "near", "codes"])

    blocks = stored(by_key(with_vectors(graph, codes, degree), ["id"], gather, "id long, near array<long>, codes array<binary>"),
                    "blocks")
    # A query whose vector others share starts at the node of all of them.
    wanted = queries.select(F.col(key).cast("long").alias("query_id")).distinct()
    asked = stored(rows.join(wanted, F.col("id") == F.col("query_id")).select("query_id", "vector")
                   .join(same.select("id", "vector"), "vector").select("query_id", "id"), "queries")
    nodes = asked.select("id").distinct()
    found = search(blocks, codes.join(nodes, "id"), width_of, 2 * max(count, width), width, hops)
    near = found.select("id", F.explode("near").alias("node")).union(nodes.select("id", F.col("id").alias("node"))).distinct()
    score = F.aggregate(F.zip_with("vector", "other", lambda a, b: a * b), F.lit(0.0), lambda t, c: t + c)
    scored = (near.join(same.select(F.col("id").alias("node"), "ids", F.col("vector").alias("other")), "node")
              .join(same.select("id", "vector"), "id").select("id", "ids", score.alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    first = (scored.select(F.col("id").alias("node"), "score", F.explode("ids").alias("id"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "id")))
             .where(F.col("rank") <= count + 1).drop("rank"))
    return (asked.withColumnRenamed("id", "node").join(first, "node").where("id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "id", "score"))
