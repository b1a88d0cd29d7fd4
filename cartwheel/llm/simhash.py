"""Near-duplicate documents by SimHash fingerprints joined on shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, utf8
from cartwheel.llm.components import components, local_roots

BITS = 64
#: Shingles hashed at a time, to bound the memory that a very long text takes.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as a signed 64-bit integer.

    Words are lower-cased in A-Z and split at ASCII white space.  A bit is set
    if more than half of the shingle hashes (XXH64, seed 42; repeats count)
    have it.  A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLE_BLOCK):
        spans = zip(starts[at:at + SHINGLE_BLOCK].tolist(), ends[at:at + SHINGLE_BLOCK].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[i:j], 42) for i, j in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, print`` of each document; a null text is an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x, shingle) for x in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(run, "id long, print long")


def block_masks(distance: int, blocks: int) -> list[int]:
    """Bit masks of which any two prints within ``distance`` bits agree on at least one.

    The bits are cut into ``blocks`` blocks.  ``distance`` differing bits touch
    at most as many blocks, so that some ``blocks - distance`` are untouched.
    """
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _close_in_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links between prints that lie in one run of equal keys."""
    links_a: list[np.ndarray] = []
    links_b: list[np.ndarray] = []
    held, root = 0, np.arange(len(prints))
    at, step = np.arange(len(prints) - 1), 1
    while len(at := at[at + step < len(prints)]) and len(at := at[keys[at] == keys[at + step]]):
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= distance]
        near = near[root[near] != root[near + step]]
        links_a.append(near)
        links_b.append(near + step)
        held += len(near)
        step += 1
        if held > len(prints):
            root = local_roots(np.concatenate(links_a), np.concatenate(links_b), len(prints))
            links_a, links_b, held = [np.arange(len(root))], [root], 0
    if not links_a:
        return prints[:0], prints[:0]
    root = local_roots(np.concatenate(links_a), np.concatenate(links_b), len(prints))
    moved = root != np.arange(len(root))
    return prints[moved], prints[root[moved]]


def links_within(prints: DataFrame, distance: int, blocks: int = 6, run_limit: int = 50_000) -> DataFrame:
    """Pairs ``a, b`` of distinct prints that span all groups linked within ``distance`` bits.

    Prints that agree on a block key meet in one task and are compared there;
    of the close pairs, only those that join two groups are returned.  A key
    of more than ``run_limit`` prints isn't compared in one task: two prints
    within ``distance`` bits have a common neighbour at half the distance, so
    the members are dealt out by all their neighbours instead.
    """
    masks = block_masks(distance, blocks)
    keyed = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks]))
                          .alias("mask", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b, mask=-1):
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                               pa.array(np.full(len(a), mask), pa.int32())], ["a", "b", "mask"])

        def work(rows):
            where = np.flatnonzero(np.diff(rows[0]) | np.diff(rows[1])) + 1
            bounds = np.concatenate(([0], where, [len(rows[0])]))
            sizes = np.diff(bounds)
            runs = np.repeat(np.arange(len(sizes)), sizes)
            small = np.repeat(sizes <= run_limit, sizes)
            yield out(*_close_in_runs(runs[small], rows[2][small], distance))
            for i in bounds[:-1][sizes > run_limit]:
                yield out(rows[1][i:i + 1], rows[1][i:i + 1], rows[0][i])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
            held = np.concatenate([held, new], axis=1)
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1]))
            if len(last) and last[-1] >= 1 << 16:
                yield from work(held[:, :last[-1] + 1])
                held = held[:, last[-1] + 1:]
        if held.shape[1]:
            yield from work(held)

    found = stored(keyed.select("mask", "key", "print").repartition("mask", "key")
                   .sortWithinPartitions("mask", "key").mapInArrow(run, "a long, b long, mask int"), "close-prints")
    links = found.where("mask < 0").select("a", "b")
    large = found.where("mask >= 0").select("mask", F.col("a").alias("key"))
    if large.isEmpty():
        return links
    half = [0] + [sum(1 << i for i in chosen) for n in range(1, (distance + 1) // 2 + 1)
                  for chosen in combinations(range(BITS), n)]
    flips = F.array(*[F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in half])
    near = (keyed.join(large, ["mask", "key"]).select("print").distinct()
            .select("print", F.explode(F.transform(flips, lambda m: F.col("print").bitwiseXOR(m))).alias("middle")))
    low = near.groupBy("middle").agg(F.min("print").alias("low"))
    stars = near.join(low, "middle").where("print != low").select("print", "low").distinct()
    return links.union(stars)


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, print, component`` of each document: documents linked through prints
    within ``distance`` bits share a component, named by its smallest id.

    Equal prints are compared once, so a text that a third of all documents
    copy costs one comparison.  A null or empty text has the print 0 and is
    linked like any other.  Repeated rows are returned as often as they occur;
    a document without id gets a component, but names none unless no other
    document is in it.  An empty table gives an empty result.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    prints = stored(fingerprints(docs, shingle, key, text), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = stored(components(links_within(nodes.select("print"), distance)), "components")
    rooted = (nodes.join(groups.withColumnRenamed("node", "print"), "print", "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return (prints.join(rooted.join(named, "root").select("print", "component"), "print")
            .select("id", "print", "component"))
