"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import run_folder

#: Lower-cases A-Z and turns every ASCII character other than letters and digits into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared storage and read it back.

    Later steps then survive the loss of any executor without running the
    steps before again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """From now on, hand Python no more than about 8 MB of rows at a time, so that long texts don't fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def fold(key: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of the key as text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow column one by one as UTF-8 bytes, null as empty."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()
