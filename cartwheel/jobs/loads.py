"""Loading jobs: staged writes, partition layouts, state and the daily run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.feedback import rating_is_valid
from cartwheel.functions.numbers import number_value
from cartwheel.functions.orders import parse_order_ts
from cartwheel.jobs.feedback import FEEDBACK_DATE_SQL, PARSED_FEEDBACK_SQL, weekly_runs
from cartwheel.jobs.orders import FIRST_LOAD, SECOND_LOAD, SECOND_LOAD_MARK, staged_orders_sql
from cartwheel.jobs.products import STAGED_PRODUCTS_SQL
from cartwheel.operators.orders import order_rejects
from cartwheel.operators.products import validate_prices
from cartwheel.operators.quality import check_counts, scorecard
from cartwheel.plans import runs
from cartwheel.plans.loads import (
    Warehouse,
    orders_batch,
    run_feedback_load,
    run_orders_load,
    run_products_load,
)
from cartwheel.schemas import STAGED_FEEDBACK, STAGED_ORDERS, STAGED_PRODUCT, conform_types
from cartwheel.session import prepare, read_or_empty, run_folder
from cartwheel.sinks.partitions import (append_partitions, batch_partitions, create_partitioned, replace_partitions,
                                        stamp_event_date)
from cartwheel.sinks.state import effective_watermarks, marks_from_records, read_state
from cartwheel.sources import tables
from cartwheel.sources.catalogue import flatten_payloads, with_fetch_status
from cartwheel.sources.feedback_files import (
    corrupt_reason,
    dated_objects,
    split_records,
    with_values,
)


def _wh(spark: SparkSession, name: str, warehouse: str | None = None) -> Warehouse:
    """The warehouse in the folder ``warehouse``, or a new one for this run."""
    prepare(spark)
    return Warehouse(warehouse or run_folder(spark, name))


def _raw(spark: SparkSession, folder: str):
    return (tables.oms_orders(spark, folder), tables.oms_order_items(spark, folder))


def ingest_orders(spark: SparkSession, folder: str, run_date: dt.date = SECOND_LOAD,
                  watermark: dt.date | None = None) -> DataFrame:
    """Load orders incrementally into the staged table and commit the mark."""
    wh = _wh(spark, "ingest_orders")
    orders, items = _raw(spark, folder)
    run_orders_load(spark, wh, orders, items, run_date, watermark)
    return wh.read(spark, "orders", STAGED_ORDERS).select(*STAGED_ORDERS.names)


def incremental_orders_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load orders month by month by their time of update into one staged table.

    There is one run for each month with updates, on the first day of the
    next one.  Late and edited orders are loaded however old they are.  With a
    lasting ``warehouse`` folder, later calls leave out the runs recorded there.
    """
    wh = _wh(spark, "incremental_orders_load", warehouse)
    orders, items = _raw(spark, folder)
    month = F.trunc(F.to_date("last_updated"), "month")
    run_dates = orders.select(F.add_months(month, 1).alias("run_date")).where("run_date IS NOT NULL").distinct()
    done = read_state(spark, wh.state).where("table_name = 'orders'").select("run_date")
    for row in run_dates.join(done, "run_date", "left_anti").orderBy("run_date").collect():  # one row per calendar month
        runs.load_order_updates(spark, wh, orders, items, row.run_date)
    return read_or_empty(spark, wh.orders, STAGED_ORDERS)


def ingest_products(spark: SparkSession, folder: str,
                    run_date: dt.date = dt.date(2024, 1, 25)) -> DataFrame:
    """Load one catalogue snapshot into the staged product table."""
    wh = _wh(spark, "ingest_products")
    run_products_load(spark, wh, tables.product_responses(spark, folder), run_date)
    return wh.read(spark, "product", STAGED_PRODUCT).select(*STAGED_PRODUCT.names)


def ingest_feedback(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 1, 16),
                    watermark: dt.date | None = dt.date(2024, 1, 9), max_days: int = 7) -> DataFrame:
    """Load one window of feedback files into the staged feedback table."""
    wh = _wh(spark, "ingest_feedback")
    run_feedback_load(spark, wh, tables.feedback_objects(spark, folder), run_date, watermark, max_days)
    return wh.read(spark, "feedback", STAGED_FEEDBACK).select(*STAGED_FEEDBACK.names)


def _three_batches(spark: SparkSession, folder: str):
    orders, items = _raw(spark, folder)
    a = orders_batch(orders, items, FIRST_LOAD, None)
    b = orders_batch(orders, items, SECOND_LOAD, SECOND_LOAD_MARK)
    return a, b, b


def replace_load_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Write A, an empty batch, B and a rerun of B, each replacing its partitions."""
    wh = _wh(spark, "replace_load_partition")
    a, b, c = _three_batches(spark, folder)
    replace_partitions(a, wh.orders)
    replace_partitions(a.limit(0), wh.orders)
    replace_partitions(b, wh.orders)
    replace_partitions(c, wh.orders)
    return wh.read(spark, "orders", STAGED_ORDERS).select(*STAGED_ORDERS.names)


def append_load_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Append A, B and a rerun of B; the rerun's rows appear twice."""
    wh = _wh(spark, "append_load_partition")
    for batch in _three_batches(spark, folder):
        append_partitions(batch, wh.orders)
    return wh.read(spark, "orders", STAGED_ORDERS).select(*STAGED_ORDERS.names)


def _full_batch(spark: SparkSession, folder: str) -> DataFrame:
    return orders_batch(*_raw(spark, folder), SECOND_LOAD, None)


def orders_by_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines partitioned by the order's own day, one partition per day."""
    wh = _wh(spark, "orders_by_order_date")
    create_partitioned(_full_batch(spark, folder), wh.orders, "order_date", "DAY", "part_dt")
    return wh.read(spark, "orders", STAGED_ORDERS).select(*STAGED_ORDERS.names)


def orders_by_order_month(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines partitioned by the first day of the order month."""
    wh = _wh(spark, "orders_by_order_month")
    create_partitioned(_full_batch(spark, folder).drop("part_dt"), wh.orders, "order_date", "MONTH", "part_month")
    cols = [c for c in STAGED_ORDERS.names if c != "part_dt"] + ["part_month"]
    return spark.read.parquet(wh.orders).select(*cols)


def batch_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Partition dates the order-day batch will replace, with row counts."""
    return batch_partitions(stamp_event_date(_full_batch(prepare(spark), folder), "order_date"), "part_dt")


def order_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine header rows the orders load drops, beside the staged data."""
    wh = _wh(spark, "order_rejects")
    rejects = order_rejects(tables.oms_orders(spark, folder))
    rejects.write.mode("overwrite").parquet(wh.path("orders_rejects"))
    return spark.read.schema(rejects.schema).parquet(wh.path("orders_rejects"))


def read_watermark(spark: SparkSession, folder: str,
                   run_date: dt.date = dt.date(2024, 1, 26)) -> DataFrame:
    """Each table's effective watermark for ``run_date`` from recorded load marks."""
    marks = marks_from_records(tables.load_marks(prepare(spark), folder))
    return effective_watermarks(marks, run_date)


def commit_watermarks(spark: SparkSession, folder: str,
                      order_runs: Sequence[dt.date] = (FIRST_LOAD, SECOND_LOAD),
                      feedback_runs: Sequence[dt.date] | None = None) -> DataFrame:
    """Run the order and weekly feedback schedules and return the state they left."""
    wh = _wh(spark, "commit_watermarks")
    runs.run_schedule(spark, wh, tables.recorded(spark, folder), order_runs, feedback_runs or weekly_runs())
    return read_state(spark, wh.state).select("table_name", "run_date", "watermark")


def daily_sales_load(spark: SparkSession, folder: str, run_date: dt.date = dt.date(2024, 1, 25),
                     warehouse: str | None = None) -> DataFrame:
    """All three loads for one run date from the recorded marks, then the fact.

    Runs that name the same ``warehouse`` folder add to one history, each from
    the marks that those before it left there.
    """
    wh = _wh(spark, "daily_sales_load", warehouse)
    seed = marks_from_records(tables.load_marks(spark, folder))
    return runs.daily_sales_load(spark, wh, tables.recorded(spark, folder), run_date, seed)


def backfill_loads(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 1, 5),
                   last: dt.date = dt.date(2024, 4, 16), warehouse: str | None = None) -> DataFrame:
    """Replay the daily loads over a range of run dates, then the fact.

    A run that was stopped goes on where it was when it is started again with
    the same ``warehouse`` folder.
    """
    wh = _wh(spark, "backfill_loads", warehouse)
    return runs.backfill(spark, wh, tables.recorded(spark, folder), first, last)


def conform_to_warehouse_types(spark: SparkSession, folder: str) -> DataFrame:
    """All four raw tables cast to the warehouse's types, in one batch with the name of each row's table."""
    prepare(spark)
    batches = [conform_types(read(spark, folder)).withColumn("source_table", F.lit(name)) for name, read in (
        ("oms_orders", tables.oms_orders), ("oms_order_items", tables.oms_order_items),
        ("product_responses", tables.product_responses), ("feedback_objects", tables.feedback_objects))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the raw tables).

INGEST_ORDERS_SQL = staged_orders_sql("2024-04-01", None)

BATCH_PARTITIONS_SQL = f"""
SELECT CAST(order_date AS DATE) AS part_dt, COUNT(*) AS n_rows
FROM ({staged_orders_sql('2024-04-01', None)}) GROUP BY 1"""

ORDERS_BY_ORDER_DATE_SQL = f"""
SELECT * EXCLUDE (part_dt), CAST(order_date AS DATE) AS part_dt
FROM ({staged_orders_sql('2024-04-01', None)})"""

REPLACE_LOAD_PARTITION_SQL = f"""
SELECT * FROM ({staged_orders_sql('2024-02-01', None)})
UNION ALL SELECT * FROM ({staged_orders_sql('2024-04-01', '2024-01-31')})"""

APPEND_LOAD_PARTITION_SQL = f"""
{REPLACE_LOAD_PARTITION_SQL}
UNION ALL SELECT * FROM ({staged_orders_sql('2024-04-01', '2024-01-31')})"""

READ_WATERMARK_SQL = """
WITH m AS (SELECT DISTINCT lower(trim(table_name)) AS table_name, last_load_timestamp, written_at
           FROM load_marks),
b AS (SELECT table_name, written_at,
             CASE WHEN trim(last_load_timestamp) <> '' THEN try_cast(trim(last_load_timestamp) AS DATE)
             END AS watermark
      FROM m WHERE written_at < TIMESTAMPTZ '2024-01-26 00:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name
        ORDER BY written_at DESC, watermark DESC NULLS LAST) AS rn FROM b)
SELECT table_name, watermark FROM r WHERE rn = 1"""


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, failed per check and kept, for orders, items, products and feedback."""
    prepare(spark)
    orders = check_counts(tables.oms_orders(spark, folder), "orders", [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_customer_id", F.col("customer_id").isNull()),
        ("bad_order_date", parse_order_ts(F.col("order_date")).isNull())], first_failing=True)
    items = check_counts(tables.oms_order_items(spark, folder), "items", [
        ("null_order_id", F.col("order_id").isNull()),
        ("null_product_id", F.col("product_id").isNull())], first_failing=True)
    responses = tables.product_responses(spark, folder)
    fetches = check_counts(with_fetch_status(responses), "products", [
        ("failed_fetch", F.col("reason").isNotNull())])
    prices = check_counts(validate_prices(flatten_payloads(responses)), "products", [
        ("invalid_price", ~F.col("valid_price"))])
    records = with_values(split_records(dated_objects(tables.feedback_objects(spark, folder))))
    rating = number_value(F.col("v_rating"))
    feedback = check_counts(records, "feedback", [
        ("corrupt_record", corrupt_reason().isNotNull()),
        ("invalid_rating", F.col("well_formed") & rating.isNotNull() & ~rating_is_valid(rating)),
        ("missing_text", F.col("well_formed") & F.col("v_feedback_text").isNull())])
    return scorecard([orders, items, fetches, prices, feedback])

INGEST_PRODUCTS_SQL = f"SELECT * FROM ({STAGED_PRODUCTS_SQL}) WHERE part_dt = DATE '2024-01-25'"

ORDERS_BY_ORDER_MONTH_SQL = f"""
SELECT * EXCLUDE (part_dt), CAST(date_trunc('month', order_date) AS DATE) AS part_month
FROM ({staged_orders_sql('2024-04-01', None)})"""

INGEST_FEEDBACK_SQL = rf"""
WITH p AS (SELECT * FROM ({PARSED_FEEDBACK_SQL})
           WHERE file_date BETWEEN DATE '2024-01-10' AND DATE '2024-01-16'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date, object_key, row_no) AS rn
                     FROM p) WHERE rn = 1)
SELECT order_id, customer_id,
       COALESCE(regexp_replace(feedback_text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x{{85}},.]', '', 'g'),
                'No feedback provided') AS feedback_text,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
       strftime({FEEDBACK_DATE_SQL}, '%Y-%m-%d') AS feedback_date,
       filename, DATE '2024-01-16' AS part_dt
FROM d"""
