"""The three loads (orders, products, feedback) as batch builders and runs.

Batch builders are pure: raw DataFrames in, staged rows out.  Runs add the
side effects in a safe order: build the batch, write its partitions, and only
then commit the table's watermark.  A failure anywhere before the commit
leaves the state as it was, so the next attempt covers the same range.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.feedback import assign_loads, load_schedule, stage_feedback
from cartwheel.operators.orders import after_watermark, stage_order_lines, standardize_status, valid_orders
from cartwheel.operators.products import stage_products
from cartwheel.schemas import STAGED_FEEDBACK, STAGED_ORDERS, STAGED_PRODUCT
from cartwheel.session import read_or_empty
from cartwheel.sinks.partitions import replace_partitions
from cartwheel.sinks.state import commit_watermark
from cartwheel.sources.catalogue import fetch_failures
from cartwheel.sources.feedback_files import (
    checked_records,
    corrupt_records,
    dated_objects,
    file_window,
    good_records,
    parse_feedback,
)


# ----------------------------------------------------------------- batches
def orders_batch(orders: DataFrame, items: DataFrame, run_date: dt.date,
                 watermark: dt.date | None, by: str = "order_date") -> DataFrame:
    """Staged order lines of one load: validated headers after the mark × lines.

    With ``by="last_updated"`` the mark is one of update times, so that edits
    of old orders are loaded too; only rows updated before the run date are
    read then.  An increment only needs the lines of its own orders, so all
    others are dropped before the lines are shuffled and totalled.
    """
    if by == "last_updated":
        orders = orders.where(F.col(by) < F.lit(run_date).cast("timestamp_ntz"))
    elif by != "order_date":
        raise ValueError("by must be 'order_date' or 'last_updated'")
    headers = standardize_status(after_watermark(valid_orders(orders), watermark, ts_col=by))
    if watermark is not None:
        items = items.join(headers.select("order_id"), "order_id", "left_semi")
    return stage_order_lines(headers, items, run_date)


def orders_history(orders: DataFrame, items: DataFrame,
                   loads: Sequence[tuple[dt.date, dt.date | None]]) -> DataFrame:
    """Staged order history of a schedule of loads (one union branch per load)."""
    batches = [orders_batch(orders, items, r, w) for r, w in loads]
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def feedback_records(objects: DataFrame) -> DataFrame:
    """Parsed records of correctly named objects with their file date."""
    return parse_feedback(dated_objects(objects), extra=["file_date"])


def feedback_history(spark: SparkSession, objects: DataFrame,
                     runs: Sequence[tuple[dt.date, dt.date | None]],
                     max_days: int = 7) -> DataFrame:
    """Staged feedback of a schedule of loads, computed in one pass.

    Each record joins the (broadcast, calendar-sized) schedule to the loads
    whose windows read its file, then one window de-duplicates per load.
    """
    schedule = load_schedule(spark, runs, max_days)
    records = assign_loads(feedback_records(objects), schedule)
    return stage_feedback(records)


def feedback_batch(objects: DataFrame, run_date: dt.date, watermark: dt.date | None,
                   max_days: int = 7) -> DataFrame:
    """Staged feedback of one load."""
    window = file_window(objects, run_date, watermark, max_days)
    records = parse_feedback(window, extra=["file_date"]).withColumn("part_dt", F.lit(run_date))
    return stage_feedback(records)


def products_history(responses: DataFrame) -> DataFrame:
    """Staged products of every catalogue load in the responses."""
    return stage_products(responses)


# ----------------------------------------------------------------- runs
@dataclass
class Warehouse:
    """Locations of the staged tables, quarantine tables, state and fact."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def orders(self) -> str:
        return self.path("orders")

    @property
    def product(self) -> str:
        return self.path("product")

    @property
    def feedback(self) -> str:
        return self.path("feedback")

    @property
    def state(self) -> str:
        return self.path("load_state")

    @property
    def fact(self) -> str:
        return self.path("order_fact")

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))


class EmptyInput(RuntimeError):
    """A load found no input in its window."""


def write_observed(batch: DataFrame, path: str, name: str, mark: Column,
                   cols: Sequence[str] = ("part_dt",)) -> tuple[int, object]:
    """Replace the batch's partitions and return (row count, mark) of what was written.

    The count and the mark are collected by ``observe`` in the same job as the
    write, so the batch is computed once and the source read once.  An empty
    batch touches no partition.
    """
    obs = Observation(name)
    observed = batch.observe(obs, F.count(F.lit(1)).alias("n"), mark.alias("mark"))
    replace_partitions(observed, path, cols)
    got = obs.get
    return int(got["n"]), got["mark"]


def run_orders_load(spark: SparkSession, wh: Warehouse, orders: DataFrame, items: DataFrame,
                    run_date: dt.date, watermark: dt.date | None,
                    commit: bool = True, by: str = "order_date") -> dt.date | None:
    """Stage one orders load and (by default) commit its watermark.

    The new mark is the latest order day (or day of update, see
    ``orders_batch``) among the rows written; an empty batch leaves the table
    alone and keeps the previous mark, which is still recorded for this run
    date.  All loads of one warehouse must go by the same column.  Returns the
    mark.
    """
    batch = orders_batch(orders, items, run_date, watermark, by)
    n, mark = write_observed(batch, wh.orders, "orders_batch", F.max(F.to_date(by)))
    new_mark = mark if n > 0 else watermark
    if commit:
        commit_watermark(spark, wh.state, "orders", run_date, new_mark)
    return new_mark


def run_products_load(spark: SparkSession, wh: Warehouse, responses: DataFrame,
                      run_date: dt.date, commit: bool = True) -> bool:
    """Stage one catalogue snapshot; False when the run date has no responses.

    Failed fetches and unusable bodies are recorded with url, status and
    reason in a quarantine table beside the staged data.
    """
    todays = responses.where(F.col("run_date") == F.lit(run_date))
    if todays.select("response_id").isEmpty():
        return False
    replace_partitions(fetch_failures(todays).withColumn("part_dt", F.col("run_date")),
                       wh.path("product_fetch_failures"))
    replace_partitions(stage_products(todays), wh.product)
    if commit:
        commit_watermark(spark, wh.state, "products", run_date, run_date)
    return True


def write_feedback(wh: Warehouse, objects: DataFrame) -> None:
    """Stage the records of dated objects and put the corrupt ones aside.

    ``objects`` has the load of each object in ``part_dt``.  The records are
    kept between the two writes, so each file is parsed once.  Corrupt records
    are few but come from all tasks: they are brought together by load, so that
    not every task writes a file for every load.
    """
    records = checked_records(objects).persist()
    try:
        rejects = corrupt_records(records, extra=["part_dt"]).hint("rebalance", "part_dt")
        replace_partitions(rejects, wh.path("feedback_rejects"))
        replace_partitions(stage_feedback(good_records(records, extra=["file_date", "part_dt"])), wh.feedback)
    finally:
        records.unpersist()


def run_feedback_load(spark: SparkSession, wh: Warehouse, objects: DataFrame,
                      run_date: dt.date, watermark: dt.date | None, max_days: int = 7,
                      allow_empty: bool = False, commit: bool = True) -> dt.date | None:
    """Stage the feedback files of one window and move the mark to ``run_date``.

    No file in the window is an error unless ``allow_empty`` (then the mark
    stays, so a later window reads the missing day).  Unparseable records go
    to a quarantine table with their file and reason.  Returns the mark.
    """
    window = file_window(objects, run_date, watermark, max_days)
    if window.select("object_key").isEmpty():
        if allow_empty:
            return watermark
        raise EmptyInput(f"no feedback file for {run_date} (watermark {watermark})")
    write_feedback(wh, window.withColumn("part_dt", F.lit(run_date)))
    if commit:
        commit_watermark(spark, wh.state, "feedback", run_date, run_date)
    return run_date


def read_staged(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The full staged history of the three tables (empty when never loaded)."""
    return (read_or_empty(spark, wh.orders, STAGED_ORDERS), read_or_empty(spark, wh.product, STAGED_PRODUCT),
            read_or_empty(spark, wh.feedback, STAGED_FEEDBACK))
