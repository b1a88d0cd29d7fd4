"""Feedback operators: windowed loads, first-row de-duplication and cleaning."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.feedback import default_text, normalize_date, null_invalid_rating
from cartwheel.operators.dedupe import first_per_key
from cartwheel.sources.feedback_files import window_start

# Order of rows within a load: file date, then object, then line.
def file_order() -> list:
    return [F.col("file_date").asc(), F.col("object_key").asc(), F.col("row_no").asc()]


def chain_watermarks(run_dates: Sequence[dt.date],
                     first_watermark: dt.date | None = None) -> list[tuple[dt.date, dt.date | None]]:
    """Runs in order, each using the previous run date as its watermark."""
    runs, mark = [], first_watermark
    for r in sorted(run_dates):
        runs.append((r, mark))
        mark = r
    return runs


def load_schedule(spark: SparkSession, runs: Sequence[tuple[dt.date, dt.date | None]],
                  max_days: int = 7) -> DataFrame:
    """(part_dt, file_date) pairs: which file dates each run's window reads.

    The table has at most ``max_days + 1`` rows per run, a calendar-sized
    bound, so it is broadcast to assign files to loads in one pass.
    """
    rows = []
    for run_date, mark in runs:
        start = window_start(run_date, mark, max_days)
        day = start
        while day <= run_date:
            rows.append((run_date, day))
            day += dt.timedelta(days=1)
    schema = T.StructType([T.StructField("part_dt", T.DateType()),
                           T.StructField("file_date", T.DateType())])
    return spark.createDataFrame(rows, schema)


def assign_loads(records: DataFrame, schedule: DataFrame) -> DataFrame:
    """Attach the load (``part_dt``) reading each record's file date."""
    return records.join(F.broadcast(schedule), "file_date", "inner")


def dedupe_first(records: DataFrame, load_keys: Sequence[str] = ()) -> DataFrame:
    """Keep the first record per order_id within each load, in file order.

    NULL order ids form one group.  The choice comes before any cleaning, so a
    kept row may carry an invalid rating.
    """
    return first_per_key(records, [*load_keys, "order_id"], file_order())


def clean_feedback(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean text, void out-of-range ratings and standardise dates; columns named in ``extra`` stay as they are."""
    return rows.select(
        "order_id", "customer_id",
        default_text(F.col("feedback_text")).alias("feedback_text"),
        null_invalid_rating(F.col("rating")).alias("rating"),
        normalize_date(F.col("feedback_date")).alias("feedback_date"),
        "filename", *extra, F.col("part_dt").cast("date").alias("part_dt"),
    )


def stage_feedback(records: DataFrame) -> DataFrame:
    """Staged feedback rows from parsed records carrying ``part_dt`` and ``file_date``."""
    return clean_feedback(dedupe_first(records, ["part_dt"]))


def latest_feedback(staged: DataFrame) -> DataFrame:
    """Current feedback per (order_id, customer_id): the newest load's row."""
    return first_per_key(staged, ["order_id", "customer_id"],
                         [F.col("part_dt").desc(), F.col("filename").asc()])
