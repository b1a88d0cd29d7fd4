"""Jobs over the order database extract (headers and lines)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.orders import line_amount_or_zero, parse_order_ts, standard_status, to_utc
from cartwheel.operators import orders as ops
from cartwheel.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from cartwheel.plans.loads import orders_batch
from cartwheel.session import prepare
from cartwheel.sources import tables

FIRST_LOAD = dt.date(2024, 2, 1)
SECOND_LOAD = dt.date(2024, 4, 1)
SECOND_LOAD_MARK = dt.date(2024, 1, 31)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return tables.oms_orders(prepare(spark), folder)


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return tables.oms_order_items(prepare(spark), folder)


def extract_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers with both keys present, values and repeats unchanged."""
    return ops.require_order_keys(_orders(spark, folder)).select(*ops.ORDER_COLUMNS)


def extract_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with order and product keys present, values unchanged."""
    return ops.require_item_keys(_items(spark, folder)).select(
        "order_id", "line_no", "product_id", "quantity", "price")


def orders_after_watermark(spark: SparkSession, folder: str,
                           watermark: dt.date | None = SECOND_LOAD_MARK) -> DataFrame:
    """Incremental extract: valid headers whose order day is after the mark."""
    valid = ops.valid_orders(_orders(spark, folder))
    return ops.after_watermark(valid, watermark).select(*ops.ORDER_COLUMNS)


def orders_missing_from_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of the sources that the order fact lacks, each with the first reason that holds."""
    return ops.unstaged_orders(_orders(spark, folder), _items(spark, folder))


def orders_with_lookback(spark: SparkSession, folder: str,
                         watermark: dt.date = SECOND_LOAD_MARK, lookback_days: int = 0,
                         by: str = "order_date") -> DataFrame:
    """Incremental extract re-reading ``lookback_days`` before the mark, by
    order time or by last update (which also catches edits of old orders)."""
    keyed = ops.with_parsed_order_date(ops.require_order_keys(_orders(spark, folder)))
    if by == "order_date":
        keyed = ops.drop_invalid_dates(keyed)
    elif by != "last_updated":
        raise ValueError("by must be 'order_date' or 'last_updated'")
    return ops.after_watermark(keyed, watermark, ts_col=by,
                               lookback_days=lookback_days).select(*ops.ORDER_COLUMNS)


def parse_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of order time texts: each distinct text, how it parses, how often."""
    counts = _orders(spark, folder).groupBy("order_date").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("order_date", parse_order_ts(F.col("order_date")).alias("parsed"), "n_rows")


def status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw status texts, their upper-cased form and their row counts."""
    counts = _orders(spark, folder).groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("status", F.upper("status").alias("status_std"), "n_rows")


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order the exact line total and line count."""
    return ops.order_totals(ops.require_item_keys(_items(spark, folder)))


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid header row against its order's line total."""
    rec = ops.reconcile(ops.valid_orders(_orders(spark, folder)), _items(spark, folder))
    diff = (F.col("total_amount").cast("decimal(38,2)") - F.col("calculated_total")).cast("decimal(38,2)")
    return rec.select("order_id", "customer_id", "total_amount", "calculated_total",
                      diff.alias("difference"), "is_total_correct")


def total_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: orders checked, NULL totals, one-cent and larger mismatches."""
    rec = ops.reconcile(ops.valid_orders(_orders(spark, folder)), _items(spark, folder))
    per_pair = rec.groupBy("order_id", "total_amount").agg(
        F.min(F.to_date("order_date")).alias("order_day"),
        F.first("calculated_total").alias("calculated_total"))
    diff = F.abs(F.col("total_amount").cast("decimal(38,2)") - F.col("calculated_total"))
    return (per_pair.withColumn("__d", diff).groupBy("order_day").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(F.col("total_amount").isNull(), 1)).alias("n_null_total"),
        F.count(F.when((F.col("__d") > 0) & (F.col("__d") <= F.lit(0.01)), 1)).alias("n_cent"),
        F.count(F.when(F.col("__d") > F.lit(0.01), 1)).alias("n_larger"),
        F.coalesce(F.sum("__d"), F.lit(0)).cast("decimal(38,2)").alias("sum_abs_difference")))


def reconciled_orders_only(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in strict load: staged lines of orders whose total reconciles."""
    batch = orders_batch(_orders(spark, folder), _items(spark, folder), SECOND_LOAD, None)
    return ops.keep_total_correct(batch).select(
        "order_id", "customer_id", "order_date", "total_amount", "status", "calculated_total",
        "line_no", "product_id", "quantity", "price", "part_dt")


def next_orders_watermark(spark: SparkSession, folder: str,
                          watermark: dt.date | None = None) -> DataFrame:
    """The next orders mark: latest order day of what a load would stage."""
    batch = orders_batch(_orders(spark, folder), _items(spark, folder), SECOND_LOAD, watermark)
    return batch.agg(F.to_date(F.max("order_date")).alias("next_watermark"),
                     F.count(F.lit(1)).alias("n_rows"))


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written after a next-morning daily load by order date had run."""
    lag = F.datediff(F.to_date("last_updated"), F.to_date("order_date"))
    late = ops.valid_orders(_orders(spark, folder)).where(lag > 1)
    return (late.groupBy("order_id", "last_updated").agg(F.max("order_date").alias("order_date"))
            .select("order_id", "order_date", "last_updated", lag.cast("int").alias("lag_days")))


def order_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders seen in several versions: first and last status and total."""
    rows = _orders(spark, folder).where(F.col("order_id").isNotNull()).distinct()
    std = rows.withColumn("status", standard_status(F.col("status")))
    version = F.struct("last_updated", "status", "total_amount")
    agg = std.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(version).alias("__first"), F.max(version).alias("__last"))
    hours = (F.unix_micros(F.col("__last.last_updated").cast("timestamp"))
             - F.unix_micros(F.col("__first.last_updated").cast("timestamp"))) / F.lit(3.6e9)
    return (agg.where(F.col("n_versions") >= 2)
            .select("order_id", "n_versions",
                    F.col("__first.status").alias("first_status"),
                    F.col("__last.status").alias("last_status"),
                    F.col("__first.total_amount").alias("first_total"),
                    F.col("__last.total_amount").alias("last_total"),
                    hours.cast("double").alias("hours_between")))


def order_rejects_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows the orders load drops, with their first failing check."""
    return ops.order_rejects(_orders(spark, folder))


def order_date_to_utc(spark: SparkSession, folder: str,
                      source_tz: str = "America/New_York") -> DataFrame:
    """Valid order times read in the shop's zone and expressed in UTC."""
    valid = ops.valid_orders(_orders(spark, folder))
    return valid.select("order_id", "order_date",
                        to_utc(F.col("order_date"), source_tz).alias("order_date_utc"))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, buyers and revenue per order day over current order versions."""
    cur = ops.current_orders_for_reports(_orders(spark, folder))
    cancelled = F.col("status").eqNullSafe(F.lit("CANCELLED"))
    return cur.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("total_amount"))), F.lit(0))
        .cast("decimal(38,2)").alias("revenue"),
        F.count(F.when(cancelled, 1)).alias("cancelled"))


def status_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per day and standardised status, with the day's share."""
    cur = ops.current_orders_for_reports(_orders(spark, folder))
    counts = cur.groupBy("order_day", "status").agg(F.count(F.lit(1)).alias("n_orders"))
    day_total = F.sum("n_orders").over(Window.partitionBy("order_day"))
    return counts.select("order_day", "status", "n_orders",
                         (F.col("n_orders") / day_total).cast("double").alias("share"))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct buyers per order day."""
    cur = ops.current_orders_for_reports(_orders(spark, folder))
    return approx_distinct(cur, ["order_day"], "customer_id", out="approx_customers")


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of order totals per order month."""
    cur = ops.current_orders_for_reports(_orders(spark, folder)).where(
        F.col("total_amount").isNotNull())
    monthly = cur.withColumn("month", F.trunc("order_day", "month"))
    q = approx_quantiles(monthly, ["month"], "total_amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])
    return q.select("month", F.col("n_rows").alias("n_orders"), "p50", "p90", "p99")


def _keyed_items(spark: SparkSession, folder: str) -> DataFrame:
    return ops.require_item_keys(_items(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on more than about half a percent of all lines."""
    return heavy_hitters(_keyed_items(spark, folder), "product_id", 0.0045, out="est_lines")


def hot_product_order_share(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least 1% of orders: order share, line share and revenue."""
    items = _keyed_items(spark, folder)
    totals = items.agg(F.countDistinct("order_id").alias("o"), F.count(F.lit(1)).alias("l")).first()
    per = items.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("__orders"), F.count(F.lit(1)).alias("__lines"),
        F.sum(line_amount_or_zero(F.col("quantity"), F.col("price"))).cast("decimal(38,2)")
        .alias("revenue"))
    n_orders, n_lines = int(totals["o"] or 0), int(totals["l"] or 0)
    return (per.where(F.col("__orders") >= F.lit(min_share * n_orders))
            .select("product_id",
                    (F.col("__orders") / F.lit(max(n_orders, 1))).cast("double").alias("order_share"),
                    (F.col("__lines") / F.lit(max(n_lines, 1))).cast("double").alias("line_share"),
                    F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue")))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between standardised statuses across successive order versions.

    Versions are the distinct rows per order_id ordered by last_updated
    (ties: status, then total_amount, NULLs lowest); each consecutive pair
    whose standardised status differs is one transition.  One row per
    (from_status, to_status) with the number of moves and of orders.
    """
    rows = (_orders(spark, folder).where(F.col("order_id").isNotNull()).distinct()
            .withColumn("status", standard_status(F.col("status"))))
    w = Window.partitionBy("order_id").orderBy("last_updated", "status", "total_amount")
    moves = (rows.select("order_id", F.lag("status").over(w).alias("from_status"),
                         F.col("status").alias("to_status"),
                         F.row_number().over(w).alias("__n"))
             .where((F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_moves"), F.countDistinct("order_id").alias("n_orders"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the raw tables) stating what the
# jobs above return; the tests compare each job with its statement.

# Strict order time parse: year-month-day hour:minute:second, one space.
PARSED_ORDER_DATE_SQL = (
    r"CASE WHEN regexp_full_match(order_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') "
    r"THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END"
)

VALID_ORDERS_SQL = f"""
valid AS (
  SELECT * FROM (
    SELECT order_id, customer_id, {PARSED_ORDER_DATE_SQL} AS order_date, total_amount, status,
           last_updated
    FROM oms_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
  WHERE order_date IS NOT NULL)"""

ORDER_TOTALS_CTE_SQL = """
totals AS (
  SELECT order_id,
         CAST(SUM(COALESCE(CAST(quantity AS DECIMAL(20,0)) * price, 0)) AS DECIMAL(38,2))
           AS calculated_total,
         COUNT(*) AS n_lines
  FROM oms_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id)"""

CURRENT_ORDERS_SQL = f"""
cur AS (
  SELECT order_id, customer_id, order_date, total_amount, upper(trim(status)) AS status,
         CAST(order_date AS DATE) AS order_day
  FROM (
    SELECT order_id, customer_id, {PARSED_ORDER_DATE_SQL} AS order_date, total_amount,
           upper(status) AS status, last_updated,
           row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC,
             upper(status) DESC NULLS LAST, total_amount DESC NULLS LAST,
             {PARSED_ORDER_DATE_SQL} DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
    FROM oms_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL)"""


def staged_orders_sql(run_date: str, watermark: str | None) -> str:
    """Reference SQL of one orders load's staged rows."""
    after = f"WHERE CAST(order_date AS DATE) > DATE '{watermark}'" if watermark else ""
    return f"""
WITH {VALID_ORDERS_SQL}, {ORDER_TOTALS_CTE_SQL},
items AS (SELECT * FROM oms_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
heads AS (SELECT * FROM valid {after})
SELECT h.order_id, h.customer_id, h.order_date, h.total_amount, upper(h.status) AS status,
       h.last_updated, t.calculated_total,
       COALESCE(h.total_amount = t.calculated_total, false) AS is_total_correct,
       i.line_no, i.product_id, i.quantity, i.price, DATE '{run_date}' AS part_dt
FROM heads h JOIN totals t ON t.order_id = h.order_id JOIN items i ON i.order_id = h.order_id"""


EXTRACT_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, total_amount, status, last_updated
FROM oms_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"""

EXTRACT_ORDER_ITEMS_SQL = """
SELECT order_id, line_no, product_id, quantity, price
FROM oms_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL"""

ORDERS_AFTER_WATERMARK_SQL = f"""
WITH {VALID_ORDERS_SQL}
SELECT order_id, customer_id, order_date, total_amount, status, last_updated
FROM valid WHERE CAST(order_date AS DATE) > DATE '2024-01-31'"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_date, {PARSED_ORDER_DATE_SQL} AS parsed, COUNT(*) AS n_rows
FROM oms_orders GROUP BY order_date"""

STATUS_VALUES_SQL = """
SELECT status, upper(status) AS status_std, COUNT(*) AS n_rows FROM oms_orders GROUP BY status"""

ORDER_TOTALS_SQL = f"""
WITH {ORDER_TOTALS_CTE_SQL}
SELECT order_id, calculated_total, n_lines FROM totals"""

TOTAL_RECONCILIATION_SQL = f"""
WITH {VALID_ORDERS_SQL}, {ORDER_TOTALS_CTE_SQL}
SELECT v.order_id, v.customer_id, v.total_amount, t.calculated_total,
       CAST(v.total_amount - t.calculated_total AS DECIMAL(38,2)) AS difference,
       COALESCE(v.total_amount = t.calculated_total, false) AS is_total_correct
FROM valid v JOIN totals t ON t.order_id = v.order_id"""

TOTAL_MISMATCH_REPORT_SQL = f"""
WITH {VALID_ORDERS_SQL}, {ORDER_TOTALS_CTE_SQL},
pairs AS (
  SELECT v.order_id, v.total_amount, MIN(CAST(v.order_date AS DATE)) AS order_day,
         ANY_VALUE(t.calculated_total) AS calculated_total
  FROM valid v JOIN totals t ON t.order_id = v.order_id
  GROUP BY v.order_id, v.total_amount),
d AS (SELECT *, abs(total_amount - calculated_total) AS d FROM pairs)
SELECT order_day, COUNT(*) AS n_checked,
       COUNT(*) FILTER (WHERE total_amount IS NULL) AS n_null_total,
       COUNT(*) FILTER (WHERE d > 0 AND d <= 0.01) AS n_cent,
       COUNT(*) FILTER (WHERE d > 0.01) AS n_larger,
       CAST(COALESCE(SUM(d), 0) AS DECIMAL(38,2)) AS sum_abs_difference
FROM d GROUP BY order_day"""

RECONCILED_ORDERS_ONLY_SQL = f"""
SELECT order_id, customer_id, order_date, total_amount, status, calculated_total, line_no,
       product_id, quantity, price, part_dt
FROM ({staged_orders_sql('2024-04-01', None)}) WHERE is_total_correct"""

NEXT_ORDERS_WATERMARK_SQL = f"""
SELECT CAST(MAX(order_date) AS DATE) AS next_watermark, COUNT(*) AS n_rows
FROM ({staged_orders_sql('2024-04-01', None)})"""

LATE_ARRIVING_ORDERS_SQL = f"""
WITH {VALID_ORDERS_SQL},
pairs AS (SELECT order_id, last_updated, MAX(order_date) AS order_date FROM valid
          GROUP BY order_id, last_updated)
SELECT order_id, order_date, last_updated,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(last_updated AS DATE)) AS INTEGER)
         AS lag_days
FROM pairs
WHERE date_diff('day', CAST(order_date AS DATE), CAST(last_updated AS DATE)) > 1"""

ORDER_VERSION_CHANGES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM oms_orders WHERE order_id IS NOT NULL),
s AS (SELECT order_id, last_updated, upper(trim(status)) AS status, total_amount FROM rows),
r AS (SELECT *,
        row_number() OVER (PARTITION BY order_id ORDER BY last_updated ASC,
          status ASC NULLS FIRST, total_amount ASC NULLS FIRST) AS rf,
        row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC,
          status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rl,
        COUNT(*) OVER (PARTITION BY order_id) AS n
      FROM s)
SELECT f.order_id, f.n AS n_versions, f.status AS first_status, l.status AS last_status,
       f.total_amount AS first_total, l.total_amount AS last_total,
       CAST(epoch_us(l.last_updated) - epoch_us(f.last_updated) AS DOUBLE) / 3.6e9 AS hours_between
FROM r f JOIN r l ON f.order_id = l.order_id AND f.rf = 1 AND l.rl = 1
WHERE f.n >= 2"""

ORDER_REJECTS_SQL = f"""
SELECT order_id, customer_id, order_date, total_amount, status, last_updated,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN customer_id IS NULL THEN 'null_customer_id'
            ELSE 'bad_order_date' END AS reason
FROM oms_orders
WHERE order_id IS NULL OR customer_id IS NULL OR ({PARSED_ORDER_DATE_SQL}) IS NULL"""

DAILY_REVENUE_SQL = f"""
WITH {CURRENT_ORDERS_SQL}
SELECT order_day, COUNT(*) AS n_orders, COUNT(DISTINCT customer_id) AS n_customers,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE status IS DISTINCT FROM 'CANCELLED'), 0)
            AS DECIMAL(38,2)) AS revenue,
       COUNT(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM cur GROUP BY order_day"""

STATUS_MIX_DAILY_SQL = f"""
WITH {CURRENT_ORDERS_SQL},
c AS (SELECT order_day, status, COUNT(*) AS n_orders FROM cur GROUP BY order_day, status)
SELECT order_day, status, n_orders,
       n_orders / SUM(n_orders) OVER (PARTITION BY order_day) AS share
FROM c"""

HOT_PRODUCT_ORDER_SHARE_SQL = """
WITH items AS (SELECT * FROM oms_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
tot AS (SELECT COUNT(DISTINCT order_id) AS o, COUNT(*) AS l FROM items),
per AS (SELECT product_id, COUNT(DISTINCT order_id) AS po, COUNT(*) AS pl,
               CAST(SUM(COALESCE(CAST(quantity AS DECIMAL(20,0)) * price, 0)) AS DECIMAL(38,2)) AS revenue
        FROM items GROUP BY product_id)
SELECT product_id, po / o AS order_share, pl / l AS line_share, revenue
FROM per, tot WHERE po >= 0.01 * o"""

APPROX_TOP_PRODUCTS_SQL = """
WITH items AS (SELECT * FROM oms_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
per AS (SELECT product_id, COUNT(*) AS est_lines FROM items GROUP BY product_id)
SELECT product_id, est_lines FROM per WHERE est_lines >= 0.0045 * (SELECT COUNT(*) FROM items)"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM oms_orders WHERE order_id IS NOT NULL),
s AS (SELECT order_id, last_updated, total_amount, upper(trim(status)) AS status FROM rows),
l AS (SELECT order_id, status AS to_status,
             lag(status) OVER w AS from_status, row_number() OVER w AS n
      FROM s WINDOW w AS (PARTITION BY order_id ORDER BY last_updated ASC,
                          status ASC NULLS FIRST, total_amount ASC NULLS FIRST))
SELECT from_status, to_status, COUNT(*) AS n_moves, COUNT(DISTINCT order_id) AS n_orders
FROM l WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status"""
