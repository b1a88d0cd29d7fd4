"""One large CSV file, read by many tasks at once.

Spark divides the file at line ends, but a quoted field may hold line ends of
its own, so a block can start inside a field.  Whether it does depends on all
text before it.  A first pass therefore notes for each block where it would
end, once if it started inside a field and once if not.  Following these notes
from block to block tells where each one really starts, and a second pass
cuts the records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import write_plain

_QUOTED = r'"(?:[^"]++|"")*+"[^,]*+'
_FIELD = rf'(?:{_QUOTED}|[^",][^,]*+|)'
# What can be read of a line from a record's start, and from inside a quoted field.
# A field whose quote isn't closed on the line ends the match before the line's end.
_FROM_START = re.compile(rf'{_FIELD}(?:,{_FIELD})*+')
_FROM_FIELD = re.compile(rf'(?:[^"]++|"")*+"[^,]*+(?:,{_FIELD})*+')


def _ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of the line."""
    if '"' not in line:
        return inside
    read = (_FROM_FIELD if inside else _FROM_START).match(line)
    return read is None or read.end() < len(line)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """``(block, line, line end)`` in file order; a carriage return ends a line too."""
    for batch in batches:
        for block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            *first, last = text.split("\r")
            for line in first:
                yield block, line, "\r"
            yield block, last, "\n"


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, for a start outside and inside a field: the state at its end and the records that start in it."""
    blocks: dict[int, list[list[int]]] = {}
    for block, line, _ in _lines(batches):
        for way in blocks.setdefault(block, [[False, 0], [True, 0]]):
            way[1] += not way[0] and line != ""
            way[0] = _ends_inside(line, way[0])
    rows = [{"block": b, "out_ends_inside": out[0], "out_records": out[1], "in_ends_inside": into[0],
             "in_records": into[1]} for b, (out, into) in blocks.items()]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([
        ("block", pa.int64()), ("out_ends_inside", pa.bool_()), ("out_records", pa.int64()),
        ("in_ends_inside", pa.bool_()), ("in_records", pa.int64())]))


@contextmanager
def _same_blocks(spark: SparkSession) -> Iterator[None]:
    """Keep Spark from dividing files differently when executors come or go between two reads."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def cut_records(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The records of the CSV file at ``path``: ``record_no`` (0 for the header) and ``raw``, the text as in the file.

    Records and fields are those of Python's ``csv`` module: only a quote at a
    field's start opens a quoted part, and blank lines are skipped.  A quote
    that is never closed makes the rest of the file one record.  The records
    are kept as Parquet in ``target``, a folder that doesn't exist yet.  One
    small row per block of the file goes through Spark's driver.
    """
    lines = (spark.read.text(path, lineSep="\n")
             .select(F.col("_metadata.file_block_start").alias("block"), "value"))
    with _same_blocks(spark):
        notes = lines.mapInArrow(_survey, "block long, out_ends_inside boolean, out_records long, "
                                          "in_ends_inside boolean, in_records long").collect()
        starts: dict[int, tuple[bool, int]] = {}
        inside, records = False, 0
        for note in sorted(notes):
            starts[note.block] = inside, records
            records += note.in_records if inside else note.out_records
            inside = note.in_ends_inside if inside else note.out_ends_inside

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kind = pa.schema([("record_no", pa.int64()), ("block", pa.int64()), ("is_whole", pa.bool_()),
                              ("raw", pa.string())])
            rows: list[tuple[int, int, bool, str]] = []
            held, size, here, is_whole, inside, number = [], 0, None, True, False, 0
            for block, line, end in _lines(batches):
                if block != here:
                    if held:  # goes on in the next block
                        rows.append((number - 1, here, False, "".join(held)))
                    inside, number = starts[block]
                    held, here, is_whole = [], block, not inside
                if not inside:
                    if line == "":
                        continue
                    number += 1
                inside = _ends_inside(line, inside)
                held.append(line)
                if inside:
                    held.append(end)
                    continue
                rows.append((number - 1, block, is_whole, "".join(held)))
                size += len(rows[-1][3])
                held, is_whole = [], True
                if len(rows) >= 10_000 or size >= 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                    rows, size = [], 0
            if held:
                rows.append((number - 1, here, False, "".join(held)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

        write_plain(lines.mapInArrow(cut, "record_no long, block long, is_whole boolean, raw string"), target)
    pieces = spark.read.schema("record_no long, block long, is_whole boolean, raw string").parquet(target)
    # Only records that cross a block's end are in pieces: at most two pieces for each block.
    joined = (pieces.where("NOT is_whole").groupBy("record_no")
              .agg(F.sort_array(F.collect_list(F.struct("block", "raw"))).alias("pieces"))
              .select("record_no", F.array_join("pieces.raw", "").alias("raw")))
    return pieces.where("is_whole").select("record_no", "raw").unionByName(joined)
