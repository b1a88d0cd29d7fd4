"""Feedback object streams: a de-duplicating load and daily rating aggregates.

Objects (one CSV file per row) arrive in upload order, either as the stored
CSV files themselves or as files of object rows.  Parsing and cleaning reuse the batch functions, which are pure
column expressions and therefore run unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import read_if_written
from cartwheel.functions.feedback import parse_feedback_date, rating_is_valid
from cartwheel.operators.feedback import clean_feedback
from cartwheel.schemas import FEEDBACK_OBJECTS
from cartwheel.sinks.stream_table import StreamTable
from cartwheel.sources.feedback_files import dated_objects, parse_feedback, read_objects

LATE_DAYS = 3


def object_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Correctly named feedback objects as a stream; other names are ignored."""
    raw = (spark.readStream.schema(FEEDBACK_OBJECTS)
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    return dated_objects(raw)


def stored_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The correctly named CSV files below ``folder`` as a stream of objects, oldest first.

    Daily files are small and each batch has fixed costs, so a batch takes
    files of up to 1 GB together, unless ``max_files_per_trigger`` is given.
    Each file is read once, whenever it turns up.  By default the source would
    pass over a file whose time lies a week or more before the newest one seen,
    such as one that a late copy kept the time of; here age never matters.
    """
    most = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", 1 << 30)
    arriving = spark.readStream.option(*most).option("maxFileAge", "36500d")
    return dated_objects(read_objects(spark, folder, "feedback_*.csv", reader=arriving))


FIRST_FIELDS = ["uploaded_at", "object_key", "row_no", "customer_id", "feedback_text", "rating",
                "feedback_date", "filename", "file_date"]


def first_rows(records: DataFrame) -> DataFrame:
    """Streaming first row per order_id in stream order (NULL ids one group).

    Objects arrive in (uploaded_at, object_key) order, so the minimum of a
    struct led by (uploaded_at, object_key, row_no) is the first row the
    stream delivered for the order.  Spark keeps that minimum in its
    checkpointed state store: one small row per order, no re-read of output.
    """
    return (records.groupBy("order_id").agg(F.min(F.struct(*FIRST_FIELDS)).alias("f"))
            .select("order_id", *[F.col(f"f.{c}").alias(c) for c in FIRST_FIELDS]))


def first_feedback_sink(kept_path: str):
    """``foreachBatch`` sink: clean the batch's new or confirmed first rows and
    write them under the batch id (a replayed batch overwrites its own rows)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = clean_feedback(batch.withColumn("part_dt", F.col("file_date")))
        StreamTable(batch.sparkSession, kept_path, "order_id").write(rows, batch_id)
    return sink


def run_feedback_stream_load(spark: SparkSession, source: str, out_root: str,
                             checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Load every available object once, resuming from ``checkpoint``."""
    load_object_stream(object_stream(spark, source, max_files_per_trigger), out_root, checkpoint)


def load_object_stream(objects: DataFrame, out_root: str, checkpoint: str) -> None:
    """Load what has arrived in a stream of dated objects, resuming from ``checkpoint``."""
    records = parse_feedback(objects, extra=["file_date", "uploaded_at"])
    query = (first_rows(records).writeStream.outputMode("update")
             .foreachBatch(first_feedback_sink(f"{out_root}/kept"))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_loaded_feedback(spark: SparkSession, out_root: str) -> DataFrame:
    """The stream-loaded feedback table: the newest batch's row per order_id."""
    return StreamTable(spark, f"{out_root}/kept", "order_id").current().select(
        "order_id", "customer_id", "feedback_text", "rating", "feedback_date", "filename", "part_dt")


def accepted_rows(records: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Rows that count for their feedback day: a readable date, and an upload at
    most ``late_days`` after the end (UTC) of that day."""
    day = parse_feedback_date(F.col("feedback_date"))
    return (records.withColumn("feedback_day", day)
            .withColumn("closes_at", F.to_timestamp(F.date_add(day, 1 + late_days)))
            .where(F.col("feedback_day").isNotNull() & (F.col("uploaded_at") <= F.col("closes_at"))))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def daily_ratings_sink(out_root: str, late_days: int = LATE_DAYS):
    """``foreachBatch`` sink of the daily rating stream.

    Each micro-batch writes, under its batch id, its per-day partial counts
    and the latest upload time it saw.  Objects arrive in upload order, so
    once the stream has seen an upload later than a day's closing time no
    later row can count for that day: the day is closed, and its final row
    is written to the ``closed`` table by the batch that closed it, exactly
    once.  Everything is keyed by batch id and read only from earlier or
    equal batches, so a replayed batch rewrites the same rows.
    """
    partials_path = f"{out_root}/partials"
    progress_path = f"{out_root}/progress"
    closed_path = f"{out_root}/closed"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        rated = rating_is_valid(F.col("rating"))
        partial = accepted_rows(batch, late_days).groupBy("feedback_day").agg(
            F.count(F.lit(1)).alias("n_feedback"),
            F.count(F.when(rated, 1)).alias("n_rated"),
            F.sum(F.when(rated, F.col("rating"))).alias("rating_sum"))
        _write_batch(partial, partials_path, batch_id)
        _write_batch(batch.agg(F.max("uploaded_at").alias("seen_until")), progress_path, batch_id)
        batch.unpersist()

        upto = F.col("batch_id") <= batch_id
        seen_until = spark.read.parquet(progress_path).where(upto).agg(F.max("seen_until")).first()[0]
        totals = daily_totals(spark.read.parquet(partials_path).where(upto))
        closing = F.to_timestamp(F.date_add(F.col("feedback_day"), 1 + late_days))
        newly = totals.where(F.lit(seen_until).isNotNull() & (closing < F.lit(seen_until)))
        closed = read_if_written(spark, closed_path)
        if closed is not None:
            earlier = closed.where(F.col("batch_id") < batch_id).select("feedback_day")
            newly = newly.join(earlier, "feedback_day", "left_anti")
        _write_batch(newly, closed_path, batch_id)
    return sink


def daily_totals(partials: DataFrame) -> DataFrame:
    """Per-day sums of the partial counts: the day's rows accepted so far."""
    return partials.groupBy("feedback_day").agg(
        F.sum("n_feedback").cast("bigint").alias("n_feedback"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).cast("double").alias("avg_rating"))


def run_feedback_daily_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                              max_files_per_trigger: int = 1, late_days: int = LATE_DAYS) -> None:
    """Aggregate every available object's rows per feedback day, resuming from ``checkpoint``."""
    records = parse_feedback(object_stream(spark, source, max_files_per_trigger),
                             extra=["uploaded_at"])
    query = (records.writeStream.foreachBatch(daily_ratings_sink(out_root, late_days))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """Days emitted once their lateness window closed, with their final counts."""
    return spark.read.parquet(f"{out_root}/closed").drop("batch_id")


def daily_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """Final per-day aggregates: closed days as emitted, open days as accepted so far."""
    return daily_totals(spark.read.parquet(f"{out_root}/partials")).select(
        "feedback_day", "n_feedback", "n_rated", "avg_rating")
