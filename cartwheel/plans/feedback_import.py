"""First load of a shop's whole feedback history, from one very large CSV file."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.feedback import clean_feedback
from cartwheel.plans.loads import Warehouse
from cartwheel.session import run_folder
from cartwheel.sinks.partitions import replace_partitions
from cartwheel.sources.feedback_files import aligned_records, corrupt_reason, typed_columns, with_values
from cartwheel.sources.large_csv import cut_records


def first_per_order(rows: DataFrame) -> DataFrame:
    """The record of each order that comes first in the file, with the order's number of records.

    NULL order ids form one group.  Each task hands on one row per order, so a
    frequent id doesn't burden the task that joins them.
    """
    kept = [c for c in rows.columns if c != "order_id"]
    return (rows.groupBy("order_id")
            .agg(F.min_by(F.struct(*kept), "record_no").alias("first"), F.count(F.lit(1)).alias("n_records"))
            .select("order_id", "first.*", "n_records"))


def import_feedback(spark: SparkSession, wh: Warehouse, path: str, load_date: dt.date) -> DataFrame:
    """Stage the file at ``path`` as the feedback load of ``load_date`` and return the staged rows.

    The rows keep their place in the file (``record_no``, from 1 below the
    header) and the order's number of records (``n_records``).  Records that
    can't be read go to ``feedback_import_rejects`` with the reason.  A file
    without records stages nothing.
    """
    stamp = {"filename": F.lit(os.path.basename(path)), "part_dt": F.lit(load_date)}
    records = cut_records(spark, path, run_folder(spark, "feedback_import"))
    checked = with_values(aligned_records(records)).withColumns(stamp)
    replace_partitions(checked.select("filename", "record_no", corrupt_reason().alias("reason"), "raw", "part_dt")
                       .where("reason IS NOT NULL"), wh.path("feedback_import_rejects"))
    rows = first_per_order(checked.where("well_formed").select("record_no", *typed_columns())).withColumns(stamp)
    staged = clean_feedback(rows, ["record_no", "n_records"])
    replace_partitions(staged, wh.feedback)
    return (spark.read.schema(staged.schema).parquet(wh.feedback)
            .where((F.col("part_dt") == F.lit(load_date)) & F.col("record_no").isNotNull()))
