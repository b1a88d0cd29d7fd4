"""Date-partitioned staged tables: replace, append and partition listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_value(c: Column, grain: str = "DAY") -> Column:
    """Partition key of a time column: its date, or the first day of its month."""
    if grain.upper() == "DAY":
        return F.to_date(c)
    return F.trunc(F.to_date(c), "month")


def stamp_load_date(df: DataFrame, run_date, col: str = "part_dt") -> DataFrame:
    """Partition a batch by its load (run) date."""
    return df.withColumn(col, F.lit(run_date).cast("date"))


def stamp_event_date(df: DataFrame, ts_col: str, col: str = "part_dt") -> DataFrame:
    """Opt-in: partition a batch by the date of its own event time instead."""
    return df.withColumn(col, F.to_date(F.col(ts_col)))


def batch_partitions(df: DataFrame, col: str = "part_dt") -> DataFrame:
    """Partition values a batch will replace, with their row counts."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def replace_partitions(df: DataFrame, path: str, cols: Sequence[str] = ("part_dt",)) -> None:
    """Overwrite exactly the partitions present in ``df``; leave all others.

    Dynamic partition overwrite replaces each written partition in one commit
    and touches nothing when the batch is empty.  Rows are not repartitioned
    by the partition column: a daily batch holds a single value and would
    land in one task.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols)
     .parquet(path))


def append_partitions(df: DataFrame, path: str, cols: Sequence[str] = ("part_dt",)) -> None:
    """Opt-in append-only load: add the batch without deleting existing rows."""
    df.write.mode("append").partitionBy(*cols).parquet(path)


def create_partitioned(df: DataFrame, path: str, col: str, grain: str = "DAY",
                       part_col: str | None = None) -> None:
    """Write ``df`` partitioned by the day or month of ``col``, replacing those partitions.

    Rows of one partition are brought together before the write, so that not
    every task writes a file for every day; adaptive execution splits a
    partition that is too large for one task.
    """
    part_col = part_col or col
    staged = df.withColumn(part_col, partition_value(F.col(col), grain))
    replace_partitions(staged.hint("rebalance", part_col), path, [part_col])


def overwrite_table(df: DataFrame, path: str) -> None:
    """Store a derived table such as the fact, replacing its previous contents.

    The table is a single partition, which is replaced only once the new one
    is written in full: a failed write leaves the old table readable, and
    ``df`` may read the table that it replaces.  An empty ``df`` replaces nothing.
    Read the result with its schema, which leaves out the partition column.
    """
    replace_partitions(df.withColumn("snapshot", F.lit("current")), path, ["snapshot"])
