"""Vectors compressed to one codebook entry for each of their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.vectors import finite_rows, grid, sums, usable


class Codebook:
    """Finds the nearest of a few entries by bit masks of slices.

    In each dimension the entries' coordinates are sorted, and a prefix mask
    holds one bit for each entry up to a place in that order.  The entries
    whose coordinate lies in a range are then the difference of two prefix
    masks, and those in a box the AND of such differences.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries  # one row of integer coordinates per entry
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.zeros((len(entries), -(-len(entries) // 64)), np.uint64)
        at = np.arange(len(entries))
        bits[at, at // 64] = np.uint64(1) << (at % 64).astype(np.uint64)
        self.prefixes = [np.concatenate([bits[:1] * 0, np.bitwise_or.accumulate(bits[o], axis=0)]) for o in order.T]
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))
        self.by_widest = order[:, self.widest]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Mask words of the entries in the box around each point that an entry close by proves sufficient.

        That entry is the next one in the widest dimension; its distance is
        the initial radius, beyond which no nearest entry can lie.
        """
        place = np.searchsorted(self.sorted[self.widest], points[:, self.widest])
        close = self.entries[self.by_widest[np.minimum(place, len(self.entries) - 1)]]
        radius = np.sqrt(((points - close) ** 2).sum(axis=1)).astype(np.int64) + 1
        masks = np.full((len(points), self.prefixes[0].shape[1]), ~np.uint64(0))
        for line, prefix, x in zip(self.sorted, self.prefixes, points.T):
            masks &= prefix[np.searchsorted(line, x + radius, "right")] ^ prefix[np.searchsorted(line, x - radius, "left")]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry of each point; of equally near ones the first."""
        masks = self.candidates(points)
        best, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for number, entry in enumerate(self.entries):
            at = np.flatnonzero(masks[:, number // 64] >> np.uint64(number % 64) & np.uint64(1))
            found = ((points[at] - entry) ** 2).sum(axis=1)
            closer = found < distance[at]
            best[at[closer]], distance[at[closer]] = number, found[closer]
        return best, distance


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
        key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks as integers by part, entry and position.

    The components become ``floor(scale * x)``, and each vector is cut into
    equal parts.  The books start as the parts of the vectors with the
    smallest ids.  Each round assigns every part to the nearest entry and
    moves each entry to the floor of its parts' mean; an entry without parts
    stays.  Tasks send only sums for each entry to the driver.

    ``vectors`` is read once per round, so it should be a stored table.
    Vectors that are null, hold null or non-finite components, or differ in
    length from the one with the smallest id take no part.  With fewer vectors
    than entries, the books are shorter, and without any they are empty.
    Null ids count as smallest, and equal ids are taken by their components.
    """
    fit = vectors.where(usable(vector) & (F.size(vector) % parts == 0)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    first = fit.orderBy("id", "vector").first()
    if first is None:
        return np.zeros((parts, 0, 1), np.int64)
    start = fit.where(F.size("vector") == len(first.vector)).orderBy("id", "vector").limit(entries).collect()
    books = grid(np.array([r.vector for r in start]), scale).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _moved(vectors.select(vector), books, scale)
    return books


def _moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """Codebooks after one round over all vectors."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders, total = [Codebook(book) for book in books], np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = grid(finite_rows(batch.column(0), parts * width)[1], scale).reshape(-1, parts, width)
            for part, finder in enumerate(finders):
                total[part] += sums(finder.nearest(points[:, part])[0], points[:, part], entries)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"])

    total = np.zeros(parts * entries * (width + 1), object)  # sums over all vectors can exceed 64 bits
    exact = F.sum(F.col("total").cast("decimal(38,0)"))
    for slot, value in vectors.mapInArrow(add, "slot long, total long").groupBy("slot").agg(exact).collect():
        total[slot] = int(value)
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books).astype(np.int64)


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 4096, key: str = "vec_id", vector: str = "embedding",
           label: str = "label") -> DataFrame:
    """Code of each vector: ``id, label, code, error``.

    ``code`` holds the number of the nearest entry for each part and ``error``
    the squared distances to them, summed.  Vectors that ``fit`` leaves out
    have no row; equal rows have equal codes.
    """
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [Codebook(book) for book in books]
        for batch in batches:
            at, values = finite_rows(batch.column(2), parts * width)
            points = grid(values, scale).reshape(-1, parts, width)
            found = [finder.nearest(points[:, part]) for part, finder in enumerate(finders)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.int32)
            code = pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * parts, codes.ravel())
            kept = batch.select([0, 1]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*kept.columns, code, pa.array(sum(d for _, d in found))],
                                             ["id", "label", "code", "error"])

    chosen = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), vector)
    kinds = {name: kind for name, kind in chosen.dtypes}
    return chosen.where(F.lit(entries > 0)).mapInArrow(
        run, f"id {kinds['id']}, label {kinds['label']}, code array<int>, error long")
