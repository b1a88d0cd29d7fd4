"""Order change stream: current version per order and status counts.

The order extract arrives as files of changed rows.  Each micro-batch's newest
version per order, by (last_updated, status, total_amount, order_date), is
compared with the current-orders table, and only versions that are newer than
the stored ones are upserted, so a late row never replaces a newer version.
The table itself is all that the stream remembers: no second copy of the
orders lies in the executors' memory.

Rows are written under their batch id (a replayed batch compares with the
table as it was before it and overwrites its own output), and the current
table is the newest batch's row per order; merges from time to time keep a
batch from reading all earlier ones.  The same sink records per-batch
status count deltas (+1 for the new status, -1 for the status the order
left), so status counts follow every version change and a restart neither
loses nor double-counts a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.orders import parse_order_ts, standard_status
from cartwheel.schemas import OMS_ORDERS
from cartwheel.session import read_or_empty
from cartwheel.sinks.partitions import replace_partitions
from cartwheel.sinks.stream_table import StreamTable

VERSION_FIELDS = ["last_updated", "status", "total_amount", "order_date", "customer_id"]
CURRENT_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "last_updated"]


def newest_versions(changes: DataFrame) -> DataFrame:
    """The newest version per order_id among the changed rows."""
    prepared = (changes.where(F.col("order_id").isNotNull())
                .withColumn("status", F.upper("status"))
                .withColumn("order_date", parse_order_ts(F.col("order_date"))))
    return prepared.groupBy("order_id").agg(F.max(F.struct(*VERSION_FIELDS)).alias("new"))


def current_table(spark: SparkSession, updates_path: str) -> DataFrame | None:
    """Current orders: the newest batch's row per order_id, None if no batch ran yet."""
    current = StreamTable(spark, updates_path, "order_id").current()
    return None if current is None else current.select(*CURRENT_COLUMNS)


def upsert_batch(updates_path: str, deltas_path: str):
    """``foreachBatch`` sink: upsert orders with a newer version and record status deltas."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark, arrived = batch.sparkSession, f"{updates_path}-arrived"
        table = StreamTable(spark, updates_path, "order_id")
        newest = newest_versions(batch).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(newest, arrived, ["batch_id"])  # read three times below
        newest = read_or_empty(spark, arrived, newest.schema).where(F.col("batch_id") == batch_id).drop("batch_id")
        previous = table.current(before_batch=batch_id, keys=newest.select("order_id"))
        if previous is None:
            changed = newest.withColumn("old", F.lit(None).cast(newest.schema["new"].dataType))
        else:
            old = previous.select("order_id", F.struct(*VERSION_FIELDS).alias("old"))
            changed = newest.join(old, "order_id", "left").where("old IS NULL OR new > old")
        table.write(changed.select("order_id", *[F.col(f"new.{c}") for c in CURRENT_COLUMNS[1:]],
                                   F.col("old").isNotNull().alias("replaces"), F.col("old.status").alias("old_status")), batch_id)

        rows = table.written(batch_id)
        if rows is not None:
            entered = rows.select(standard_status(F.col("status")).alias("status"), F.lit(1).alias("delta"))
            left = rows.where("replaces").select(standard_status(F.col("old_status")), F.lit(-1))
            replace_partitions(entered.union(left).groupBy("status").agg(F.sum("delta").alias("delta"))
                               .withColumn("batch_id", F.lit(batch_id)), deltas_path, ["batch_id"])
    return sink


def run_change_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                      max_files_per_trigger: int = 1) -> None:
    """Process every change file available now, resuming from ``checkpoint``."""
    changes = (spark.readStream.schema(OMS_ORDERS)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    query = (changes.writeStream
             .foreachBatch(upsert_batch(f"{out_root}/updates", f"{out_root}/status_deltas"))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def status_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current orders per standardised status, summed from the batch deltas."""
    deltas = spark.read.parquet(f"{out_root}/status_deltas")
    return (deltas.groupBy("status").agg(F.sum("delta").cast("bigint").alias("n_orders"))
            .where(F.col("n_orders") != 0))
