"""Documents packed into token sequences in the order of a space-filling curve."""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.secrets import vocabulary

#: Dimensions that documents are projected to, and bits of the curve's grid in each.
DIMS, GRID_BITS = 3, 10
#: Dimensions of the hashed document vectors.
HASHED = 1 << 10

#: Pieces of documents; their ids are compressed, so that storing and sorting them takes less.
PIECES = ("id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "x float, y float, z float")


class TokenCache(dict):
    """Token ids, as little-endian 32-bit integers, of words that follow a single space.

    The vocabulary never joins text across the start of such a word, so that a
    text can be encoded word by word, and most words have been seen before.
    """

    def __init__(self, encoding: tiktoken.Encoding, limit: int = 200_000):
        self.encoding, self.limit = encoding, limit
        self.added = {token: encoding.encode_single_token(token) for token in encoding.special_tokens_set}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text, in which each of the vocabulary's added tokens has the id of its own."""
        for token, name in self.added.items():
            if token in text:
                return name.to_bytes(4, "little").join(map(self.encode, text.split(token)))
        first, *rest = text.split(" ")
        try:
            return self.plain(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # white space after a space, which is encoded together
            return self.plain(text)

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace():
            return None
        ids = self.older.get(word) or self.plain(" " + word)
        if len(word) <= 64:
            if 2 * len(self) >= self.limit:  # words in use come back from the older half
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def token_pieces(docs: DataFrame, size: int, end_id: int, keep_ids: bool, key: str, text: str,
                 tokenizers: str | None) -> DataFrame:
    """Each document's token ids with ``end_id`` behind them, cut into pieces of ``size``, and its projection."""
    axes = np.random.default_rng(7).standard_normal((HASHED, DIMS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, codec = TokenCache(vocabulary(tokenizers)), pa.Codec("zstd", 1)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):  # ids take much memory
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(cache.encode(value.as_py() or "") + end_id.to_bytes(4, "little"), "<u4")
                vector = np.sqrt(np.bincount(ids % HASHED, minlength=HASHED))
                place = (vector / np.linalg.norm(vector)) @ axes
                for at in range(0, len(ids), size):
                    piece = ids[at:at + size]
                    data = piece.tobytes()
                    rows.append((doc_id, at, len(piece), codec.compress(data, asbytes=True) if keep_ids else None,
                                 zlib.crc32(data), len(ids), *place))
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2 + [pa.float32()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [x.split()[0] for x in PIECES.split(", ")])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(run, PIECES)


def with_plain_ids(pieces: pa.Table, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The table in short batches, with the ids as lists of integers."""
    codec, at = pa.Codec("zstd"), pieces.schema.get_field_index("ids")
    for batch in pieces.to_batches(max_chunksize=rows):
        ids = [packed and np.frombuffer(codec.decompress(packed, 4 * length), "<i4")
               for packed, length in zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())]
        yield batch.set_column(at, "ids", pa.array(ids, pa.list_(pa.int32())))


def hilbert_key(grid: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2 ** bits``."""
    x = grid.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the rotations from the coarsest grid down
        side, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & side) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> level & 1
    return key


def pack_lengths(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences of indexes: each length, from the longest on, goes where it leaves the least room."""
    free: list[tuple[int, int]] = []
    sequences: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(free, (lengths[i], -1))
        room, chosen = free.pop(at) if at < len(free) else (size, len(sequences))
        if chosen == len(sequences):
            sequences.append([])
        sequences[chosen].append(i)
        if room > lengths[i]:
            insort(free, (room - lengths[i], chosen))
    return sequences


def pack(docs: DataFrame, size: int = 2048, end_id: int = 1, neighbours: int = 2048, padding: float = 0.01,
         keep_ids: bool = True, key: str = "doc_id", text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    Documents longer than ``size`` are cut at its multiples; nothing else is
    cut.  Hashed token counts are projected to three dimensions, spread evenly
    by their mean and deviation, and ranged by Hilbert key, with the id as
    tie-break, so that copies of one text don't meet in one task.  Of each
    stretch of ``neighbours`` pieces along the curve, sequences that are full
    but for the share ``padding`` are kept, and the rest goes to the next.

    Returns ``id, start, length, ids, ids_crc32, doc_tokens, sequence_id,
    offset``.  ``ids`` is null unless ``keep_ids``; the checksum is that of the
    ids as little-endian 32-bit integers.  A null or empty text is its end
    token alone; repeated rows are packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, size, end_id, keep_ids, key, text, tokenizers), "pieces")
    spread = pieces.agg(*[f(c) for c in "xyz" for f in (F.avg, F.stddev_pop)]).first()

    def cell(i: int):
        z = (F.col("xyz"[i]) - F.lit(spread[2 * i] or 0.0)) / F.lit(spread[2 * i + 1] or 1.0)
        return F.floor(F.lit((1 << GRID_BITS) - 1) / (1 + F.exp(-1.702 * z))).cast("int")  # near the normal distribution

    @F.pandas_udf("long")
    def curve(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        return pd.Series(hilbert_key(np.stack([x, y, z], axis=1), GRID_BITS))

    columns = ["id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    order = ["curve", "id", "start", "ids_crc32"]
    along = (pieces.select(*columns, curve(*map(cell, range(DIMS))).alias("curve"))
             .repartitionByRange(*order).sortWithinPartitions(*order).select(*columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 33)

        def placed(held: pa.Table, last: bool) -> tuple[pa.Table, pa.Table]:
            lengths = held.column("length").to_pylist()
            taken, sequence, offset, left = [], [], [], []
            for members in pack_lengths(lengths, size):
                total = sum(lengths[i] for i in members)
                if not last and total < size * (1 - padding):
                    left += members
                    continue
                at, name = 0, next(number)
                for i in members:
                    taken.append(i)
                    sequence.append(name)
                    offset.append(at)
                    at += lengths[i]
            out = held.take(pa.array(taken, pa.int64()))
            return (out.append_column("sequence_id", pa.array(sequence, pa.int64()))
                    .append_column("offset", pa.array(offset, pa.int64())), held.take(pa.array(sorted(left), pa.int64())))

        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, neighbours):
                new = pa.Table.from_batches([batch.slice(at, neighbours)])
                held = new if held is None else pa.concat_tables([held, new])
                if held.num_rows >= neighbours:
                    # What is left can't pile up: once it fills a stretch by itself, it is placed as it is.
                    out, held = placed(held, held.num_rows - new.num_rows >= neighbours)
                    yield from with_plain_ids(out)
        if held is not None:
            yield from with_plain_ids(placed(held, True)[0])

    kept = ", ".join(PIECES.split(", ")[:len(columns)]).replace("binary", "array<int>")
    return along.mapInArrow(run, f"{kept}, sequence_id long, offset long")
