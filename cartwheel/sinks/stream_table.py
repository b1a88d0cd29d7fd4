"""Tables that a stream keeps current: the newest row of each key counts.

Each micro-batch writes its changed rows under its batch id, so a batch that
runs again replaces its own rows.  As soon as the batches since the last merge
hold at least as many rows as that merge did, the current rows are merged
again, cut into buckets by key.  A reader thus needs the last merge and fewer
new rows than it holds, however long the stream has run, and all merges
together write at most two rows for each row of the batches.

Earlier merges stay, since a batch that runs again reads the table as it was
before it.  ``<path>-merged/upto=<batch>`` may be removed once a later merge
lies behind the stream's last completed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.dedupe import first_per_key
from cartwheel.session import read_if_written
from cartwheel.sinks.partitions import replace_partitions


@dataclass
class StreamTable:
    """The table at ``path`` with one current row for each ``key`` (NULL is a key, too)."""

    spark: SparkSession
    path: str
    key: str
    buckets: int = 64

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that a batch adds or changes, and merge if it is time."""
        replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), self.path, ["batch_id"])
        upto = self.merged_upto(batch_id + 1)
        changes = self._changes(upto, batch_id + 1)
        if upto == batch_id or changes is None:
            return
        added = changes.count()
        if added and added >= (self._merged(upto).count() if upto >= 0 else 0):
            merged = self.current(batch_id + 1).withColumn("bucket", self._bucket())
            # One task writes a whole bucket.  A hint would not do: streams with state run without adaptive execution.
            replace_partitions(merged.repartition(self.buckets, "bucket"), f"{self.path}-merged/upto={batch_id}", ["bucket"])
            # Only a merge that is listed here was written in full.
            replace_partitions(self.spark.range(1).select(F.lit(batch_id).alias("batch"), F.lit(batch_id).alias("upto")),
                               f"{self.path}-merges", ["upto"])

    def current(self, before_batch: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The newest row of each key, with its ``batch_id``; None if nothing was written yet.

        ``before_batch`` gives the table as it was before that batch.  With
        ``keys``, only their rows are returned, and of the merged rows only
        the buckets that can hold them are read.
        """
        upto = self.merged_upto(before_batch)
        rows = self._changes(upto, before_batch)
        if rows is None:
            return None
        if upto >= 0:
            merged = self._merged(upto)
            if keys is not None:
                touched = [r.bucket for r in keys.select(self._bucket().alias("bucket")).distinct().collect()]
                merged = merged.where(F.col("bucket").isin(touched))
            rows = rows.unionByName(merged.drop("bucket"))
        if keys is not None:
            rows = rows.join(keys.select(self.key), self.key, "left_semi")
        return first_per_key(rows, [self.key], [F.col("batch_id").desc()])

    def written(self, batch_id: int) -> DataFrame | None:
        """The rows that a batch has stored; None if no batch has stored any."""
        return self._changes(batch_id - 1, batch_id + 1)

    def merged_upto(self, before_batch: int | None = None) -> int:
        """Last batch in the newest merge from before ``before_batch``, -1 if there is none."""
        merges = read_if_written(self.spark, f"{self.path}-merges")
        if merges is None:
            return -1
        if before_batch is not None:
            merges = merges.where(F.col("batch") < before_batch)
        newest = merges.agg(F.max("batch")).first()[0]
        return -1 if newest is None else newest

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def _merged(self, upto: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}-merged/upto={upto}")

    def _changes(self, after: int, before: int | None) -> DataFrame | None:
        changes = read_if_written(self.spark, self.path)
        if changes is None:
            return None
        changes = changes.where(F.col("batch_id") > after)
        return changes if before is None else changes.where(F.col("batch_id") < before)
