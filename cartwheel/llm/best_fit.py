"""Documents packed into as few token sequences as best-fit decreasing needs."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.common import stored

PIECES = pa.schema({"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                    "ids": pa.list_(pa.int32()), "ids_crc32": pa.int64(), "task": pa.int32(), "nth": pa.int64()})
PLACED = pa.schema([*list(PIECES)[:6], pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64())])


@lru_cache(maxsize=2)
def word_tokenizer(folder: str | None = None) -> Tokenizer:
    """The vocabulary of whole words in ``word_bpe_49k.json``, from the folder named by ``TOKENIZER_DIR`` by default."""
    return Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: Text of ASCII signs and Latin letters, and the parts that the vocabulary divides it into once it is in lower case.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of strings that texts consist of.

    The vocabulary drops white space and joins nothing across it, nor does it
    join letters with digits or signs.  A plain text's ids are therefore those
    of its parts one after another, and most parts have been seen before.  Any
    other text is divided at single spaces alone.  At most ``limit`` short
    strings are held.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 400_000):
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit
        self.older: dict[str, bytes] = {}
        letters = [c for c in map(chr, range(0xDF, 0x100)) if c != "÷"]
        self.as_bytes = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.look_up(word)
        if len(word) <= 64:
            if 2 * len(self) >= self.limit:  # strings in use come back from the older half
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def look_up(self, word: str) -> bytes:
        parts = [word] if _PARTS.fullmatch(word) else self.parts(word)
        if parts is None:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for part in parts for t in self.model.tokenize(part.translate(self.as_bytes))]).tobytes()

    @staticmethod
    def parts(text: str) -> list[str] | None:
        """The parts of a plain text; None for others and for those that may hold added tokens."""
        return _PARTS.findall(text.lower()) if _PLAIN.fullmatch(text) and "<|" not in text else None

    def encode(self, text: str) -> bytes:
        parts = self.parts(text)
        return b"".join(map(self.__getitem__, text.split(" ") if parts is None else parts))


@lru_cache(maxsize=2)
def word_ids(folder: str | None = None) -> WordIds:
    """Strings whose ids are known, shared by all tasks that a worker runs."""
    return WordIds(word_tokenizer(folder))


class OpenSequences:
    """Sequences with room left, by their room, under a segment tree that finds the least sufficient room.

    Sequences with equal room and neighbouring numbers are kept as one range,
    ``(first number, how many)``.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = bytearray(2 * self.leaves)  # whether any range lies below a node
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove a range with the least room that ``length`` fits into: ``(room, first number, how many)``."""
        node = self.leaves + length
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        found = self.ranges[room].pop()
        self._mark(room)
        return room, *found

    def _mark(self, room: int) -> None:
        node, self.filled[self.leaves + room] = self.leaves + room, bool(self.ranges[room])
        while node := node >> 1:
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]


def best_fit(lengths: dict[int, int], size: int) -> np.ndarray:
    """Best-fit decreasing for ``lengths[n]`` documents of each length ``n``.

    Equal lengths are placed together: the tightest open sequence takes as
    many of them as fit before the next one is looked for, which is what one
    at a time comes to.  Each row of the result, ``length, rank, sequence,
    each, offset``, places the documents of a length from ``rank`` on: ``each``
    in every sequence from ``sequence`` on, behind ``offset`` tokens.
    """
    free, runs, sequences = OpenSequences(size), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            found = free.take(length)
            if found is None:
                found = size, sequences, -(-left // (size // length))
                sequences += found[2]
            room, first, count = found
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if full < count else 0  # the documents of one more sequence
            runs.append((length, rank, first, each, size - room))
            free.add(room - each * length, first, full)
            free.add(room - rest * length, first + full, min(1, rest))
            free.add(room, first + full + min(1, rest), count - full - min(1, rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(runs, np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, size: int, end_id: int, keep_ids: bool, key: str, text: str,
                 tokenizers: str | None) -> DataFrame:
    """Token ids of each document with ``end_id`` behind them, in pieces of ``size``.

    ``nth`` counts the pieces of equal length within a ``task`` from 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen, task = word_ids(tokenizers), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for doc_id, value in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = words.encode(value.as_py() or "") + end_id.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[start:start + 4 * size]
                        length = len(cut) // 4
                        rows.append((doc_id, piece, start // 4, length, np.frombuffer(cut, "<i4") if keep_ids else None,
                                     zlib.crc32(cut), task, seen[length]))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(run, spark_schema(PIECES))


def spark_schema(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.list_(pa.int32()): "array<int>"}
    return ", ".join(f"`{field.name}` {names[field.type]}" for field in schema)


def pack(docs: DataFrame, size: int = 2048, end_id: int = 0, keep_ids: bool = True, key: str = "doc_id",
         text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Place of every document in sequences of at most ``size`` tokens.

    Only documents longer than ``size`` are cut, at its multiples.  What
    best-fit decreasing does depends on the number of documents of each length
    alone, so the sequences are laid out on the driver from at most ``size``
    counts, for all documents together; each document then finds its place by
    its rank among those of its length.

    Returns ``id, piece, start, length, ids, ids_crc32, sequence_id, offset``.
    ``ids`` is null unless ``keep_ids``; the checksum is that of the ids as
    little-endian 32-bit integers.  A null or empty text is its end token
    alone.  Repeated rows and rows without id are packed as often as they
    occur, an empty table gives no rows, and other columns play no part.
    """
    pieces = stored(token_pieces(docs, size, end_id, keep_ids, key, text, tokenizers), "token-pieces")
    counts = stored(pieces.groupBy("task", "length").count(), "length-counts")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    runs = best_fit({r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, size)
    starts = (runs[:, 0] << 44) + runs[:, 1]
    runs, starts = runs[order := np.argsort(starts)], starts[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first_rank, sequence, each, offset = runs[np.searchsorted(starts, (length << 44) + rank, "right") - 1].T
            nth = rank - first_rank
            columns = [*batch.columns[:6], pa.array(sequence + nth // each), pa.array(offset + nth % each * length)]
            yield pa.RecordBatch.from_arrays(columns, schema=PLACED)

    ranked = pieces.join(ranks, ["task", "length"]).select(*PIECES.names[:6], (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, spark_schema(PLACED))
