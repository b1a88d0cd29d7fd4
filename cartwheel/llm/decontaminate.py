"""Benchmark passages in training documents, found through a positional inverted index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, utf8, words

INDEX = ("rows array<bigint>, doc_ids array<bigint>, starts array<int>, n_words array<int>, "
         "terms array<int>, counts array<int>, positions array<int>")
MATCHES = ("row long, id long, n_words long, spans array<struct<start: long, stop: long>>, "
           "items array<string>, near_items array<string>")
#: Words covered by spans that may overlap, taken in order of their start.
_COVERED = """aggregate(array_sort(spans), struct(0L AS n, 0L AS stop), (done, s) -> struct(
    done.n + greatest(0L, s.stop - greatest(s.start, done.stop)) AS n, greatest(done.stop, s.stop) AS stop), done -> done.n)"""


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], segment_words: int = 1 << 20,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional postings of the ``vocabulary``'s terms, one row per segment of documents.

    A segment holds whole documents of about ``segment_words`` words, laid end
    to end with a gap of one position.  ``positions`` has the sorted positions
    of each of its ``terms`` in turn, ``counts`` of them each.
    """
    def segment(rows: list, ids: list, codes: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(c) for c in codes], np.int32)
        starts = (np.cumsum(sizes + 1) - sizes - 1).astype(np.int32)
        line = np.concatenate([x for c in codes for x in (c, np.array([-1], np.int32))])
        order = np.argsort(line, kind="stable")
        order = order[np.searchsorted(line[order], 0):].astype(np.int32)
        terms, counts = np.unique(line[order], return_counts=True)
        columns = (np.array(rows, np.int64), pa.array(ids, pa.int64()), starts, sizes, terms, counts.astype(np.int32), order)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                                           for c in map(pa.array, columns)],
                                          [x.split()[0] for x in INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, codes, held = [], [], [], 0
        for batch in batches:
            for row, doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                         utf8(batch.column(2))):
                found = words(data)
                rows.append(row)
                ids.append(doc_id)
                codes.append(np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found)))
                held += len(found) + 1
                if held >= segment_words:
                    yield segment(rows, ids, codes)
                    rows, ids, codes, held = [], [], [], 0
        if ids:
            yield segment(rows, ids, codes)

    return (docs.select(F.monotonically_increasing_id(), F.col(key).cast("long"), F.col(text))
            .mapInArrow(run, INDEX))


class Phrases:
    """Benchmark items with, for each window, the offsets of its two rarest terms."""

    def __init__(self, items: list[tuple[str, np.ndarray]], frequency: np.ndarray, window: int, slop: int):
        self.slop, self.items = slop, []
        for name, codes in items:
            size = min(window, len(codes))
            pairs = set()
            for at in range(len(codes) - size + 1):
                rare = at + np.argsort(frequency[codes[at:at + size]], kind="stable")[:2]
                pairs.add((int(rare[0]), int(rare[-1])))
            self.items.append((name, codes, size, sorted(pairs)))

    def search(self, row: dict[str, pa.Array]) -> pa.RecordBatch:
        """Hits of all items in one segment of the index."""
        starts, sizes, positions, counts, terms = (
            row[k].to_numpy(zero_copy_only=False).astype(np.int64)
            for k in ("starts", "n_words", "positions", "counts", "terms"))
        lists = dict(zip(terms.tolist(), np.split(positions, np.cumsum(counts)[:-1])))
        line = np.full(int(starts[-1] + sizes[-1]) + 1, -1, np.int64)
        line[positions] = np.repeat(terms, counts)
        change = np.zeros(len(line) + 1, np.int64)
        exact, near = defaultdict(set), defaultdict(set)
        for name, codes, size, pairs in self.items:
            aligned = []
            for i, j in pairs:
                if (first := lists.get(int(codes[i]))) is None or (second := lists.get(int(codes[j]))) is None:
                    continue
                first, second = first - i, second - j
                nearest = np.searchsorted(second, first - self.slop)
                gap = second[np.minimum(nearest, len(second) - 1)] - first
                close = first[np.abs(gap) <= self.slop] + i
                for doc in np.unique(np.searchsorted(starts, close, "right") - 1):
                    near[doc].add(name)
                if len(close):
                    aligned.append(np.intersect1d(first, second, assume_unique=True))
            for at in _blocks(np.unique(np.concatenate(aligned)) if aligned else np.zeros(0, np.int64), len(codes)):
                where = at[:, None] + np.arange(len(codes))
                same = (where >= 0) & (where < len(line))
                same &= line[np.where(same, where, 0)] == codes
                run = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
                row_of, offset = np.nonzero(run[:, size:] - run[:, :-size] == size)
                begin = at[row_of] + offset
                np.add.at(change, begin, 1)
                np.add.at(change, begin + size, -1)
                for doc in np.unique(np.searchsorted(starts, begin, "right") - 1):
                    exact[doc].add(name)
        edges = np.diff(np.concatenate(([0], np.cumsum(change) > 0)).astype(np.int8), append=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        doc_of = np.searchsorted(starts, begin, "right") - 1
        offsets = np.searchsorted(doc_of, np.arange(len(starts) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(begin - starts[doc_of]), pa.array(end - starts[doc_of])],
                                           ["start", "stop"])
        docs = range(len(starts))
        return pa.RecordBatch.from_arrays([
            row["rows"], row["doc_ids"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), spans),
            pa.array([sorted(exact.get(d, ())) for d in docs], pa.list_(pa.string())),
            pa.array([sorted(near.get(d, set()) | exact.get(d, set())) for d in docs], pa.list_(pa.string()))],
            ["row", "id", "n_words", "spans", "items", "near_items"])


def _blocks(alignments: np.ndarray, length: int, cells: int = 1 << 21) -> Iterator[np.ndarray]:
    step = max(1, cells // max(1, length))
    for at in range(0, len(alignments), step):
        yield alignments[at:at + step]


def _search_block(docs: DataFrame, items: list[Row], window: int, slop: int, key: str, text: str) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    coded = [(r["name"] or "", np.array([vocabulary.setdefault(w, len(vocabulary)) for w in found], np.int64))
             for r in items if (found := words((r["text"] or "").encode()))]
    index = stored(build_index(docs, vocabulary, key=key, text=text), "postings")
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, n in (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                    .groupBy("t.terms").agg(F.sum("t.counts")).collect()):
        frequency[term] = n
    phrases = index.sparkSession.sparkContext.broadcast(Phrases(coded, frequency, window, slop))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].values for name in batch.schema.names}
                yield phrases.value.search(row)

    return index.mapInArrow(run, MATCHES)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 4,
                  key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                  block_chars: int = 32_000_000) -> DataFrame:
    """Benchmark passages in each document: ``id, n_words, n_hit, spans, items, near_items``.

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter one.  ``spans`` are the stretches of words inside any occurrence,
    ``n_hit`` counts these words and ``items`` lists the items that have one.
    ``near_items`` adds those of which the two rarest words of a passage stand
    at most ``slop`` words further apart or closer than in the item.

    The index holds the postings of the benchmark's words in all documents.
    A benchmark of more than ``block_chars`` characters is searched for in
    blocks of about that size, each with its own index, which bounds what the
    tasks are sent.  Null texts have no words; items without words match
    nothing, repeated item ids count once, and a null id is an empty name.
    Repeated documents are returned as often as they occur.
    """
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("text")).distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_chars))
    of_block = F.pmod(F.xxhash64("name", "text"), F.lit(blocks))
    found = [_search_block(docs, items.where(of_block == i).collect(), window, slop, key, text) for i in range(blocks)]
    if blocks > 1:
        each = reduce(DataFrame.union, found).groupBy("row", "id", "n_words")
        found = [each.agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")])
                 .withColumns({c: F.array_sort(F.array_distinct(c)) for c in ("items", "near_items")})]
    return found[0].select("id", "n_words", F.expr(_COVERED).alias("n_hit"), "spans", "items", "near_items")
