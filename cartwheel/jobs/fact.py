"""Jobs over the order fact and the line-grain enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.orders import line_amount, standard_status
from cartwheel.functions.products import category_key
from cartwheel.jobs.feedback import STAGED_FEEDBACK_WEEKLY_SQL, staged_feedback_history, weekly_runs
from cartwheel.jobs.loads import incremental_orders_load
from cartwheel.jobs.orders import FIRST_LOAD, SECOND_LOAD, SECOND_LOAD_MARK, staged_orders_sql
from cartwheel.jobs.products import STAGED_PRODUCTS_SQL
from cartwheel.operators.feedback import latest_feedback
from cartwheel.operators.products import latest_product, stage_products
from cartwheel.operators.scores import rank_score
from cartwheel.plans import fact as fact_plan
from cartwheel.plans import runs
from cartwheel.plans.fact import ORDER_FACT_FROM_STAGED_SQL
from cartwheel.plans.loads import Warehouse, orders_history, read_staged
from cartwheel.plans.upkeep import BLOCK, read_fact
from cartwheel.schemas import FACT
from cartwheel.session import prepare, read_or_empty, run_folder
from cartwheel.sinks.partitions import overwrite_table, replace_partitions
from cartwheel.sinks.state import read_state
from cartwheel.sources import tables

STANDARD_ORDER_LOADS = [(SECOND_LOAD, None)]
TWO_ORDER_LOADS = [(FIRST_LOAD, None), (SECOND_LOAD, SECOND_LOAD_MARK)]


def standard_history(spark: SparkSession, folder: str, order_loads=None):
    """Staged orders, products and feedback of the standard load schedule.

    Orders load once (or per ``order_loads``), products at every catalogue
    run date, feedback weekly with the previous run date as watermark.
    """
    prepare(spark)
    orders = orders_history(tables.oms_orders(spark, folder), tables.oms_order_items(spark, folder),
                            order_loads or STANDARD_ORDER_LOADS)
    products = stage_products(tables.product_responses(spark, folder))
    feedback = staged_feedback_history(spark, folder)
    return orders, products, feedback


def order_fact_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact over the standard staged history, as one lazy plan."""
    return fact_plan.order_fact(*standard_history(spark, folder))


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the standard schedule, rebuild the fact from the stored history
    and store it, replacing the previous fact; returns the stored fact."""
    orders, products, feedback = standard_history(spark, folder)
    wh = Warehouse(run_folder(spark, "order_fact"))
    replace_partitions(orders, wh.orders)
    replace_partitions(products, wh.product)
    replace_partitions(feedback, wh.feedback)
    fact = fact_plan.order_fact(*read_staged(spark, wh))
    overwrite_table(fact, wh.fact)
    return read_or_empty(spark, wh.fact, FACT)


def order_fact_upkeep(spark: SparkSession, folder: str, warehouse: str | None = None, block: int = BLOCK) -> DataFrame:
    """Replay all loads in date order and keep the stored fact up to date after each date.

    Orders are loaded monthly by their time of update, products at every
    catalogue date and feedback weekly.  With a lasting ``warehouse`` folder,
    later calls leave out the dates recorded there and finish a stopped one.
    """
    wh = Warehouse(warehouse or run_folder(prepare(spark), "order_fact_upkeep"))
    raw = tables.recorded(spark, folder)
    month_end = F.add_months(F.trunc(F.to_date("last_updated"), "month"), 1)
    due = {"orders": {r[0] for r in raw.orders.select(month_end).distinct().collect()},  # one row per calendar month
           "products": {r[0] for r in raw.responses.select("run_date").distinct().collect()},  # and per catalogue load
           "feedback": set(weekly_runs())}
    done = {r.run_date for r in read_state(spark, wh.state).where("table_name = 'order_fact'").collect()}
    for day in sorted(set().union(*due.values()) - done - {None}):
        loads = [name for name, days in due.items() if day in days]
        mark = max((d for d in due["feedback"] if d < day), default=None)
        runs.upkeep_run(spark, wh, raw, day, loads, mark, block)
    return read_fact(spark, wh)


def order_fact_as_of(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    """The fact as it stood after ``as_of``: staged partitions up to that date."""
    orders, products, feedback = standard_history(spark, folder, TWO_ORDER_LOADS)
    upto = F.col("part_dt") <= F.lit(as_of)
    fact = fact_plan.order_fact(orders.where(upto), products.where(upto), feedback.where(upto))
    return fact.select("order_id", "customer_id", "order_date", "total_amount", "status",
                       "product_name", "category", "price", "rating", "feedback_text", "in_stock")


def order_fact_changes(spark: SparkSession, folder: str, from_date: dt.date = dt.date(2024, 3, 1),
                       to_date: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Fact rows added or changed between two refreshes, for tables that follow the fact.

    Orders are those that ``incremental_orders_load`` has staged up to each date.
    """
    if to_date < from_date:
        raise ValueError("to_date must not be before from_date")
    wh = Warehouse(run_folder(prepare(spark), "order_fact_changes"))
    incremental_orders_load(spark, folder, wh.root)
    replace_partitions(stage_products(tables.product_responses(spark, folder)), wh.product)
    replace_partitions(staged_feedback_history(spark, folder), wh.feedback)
    orders, products, feedback = read_staged(spark, wh)  # both facts are built from the same stored rows

    def fact(day: dt.date) -> DataFrame:
        upto = F.col("part_dt") <= F.lit(day)
        return fact_plan.order_fact(orders.where(upto), products.where(upto), feedback.where(upto))

    return fact_plan.fact_changes(fact(from_date), fact(to_date))


def order_fact_readme_format(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with lower-case categories and stock as 1 or 0."""
    return fact_plan.readme_format(order_fact_frame(spark, folder))


def order_lines_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of each order's current version with product and feedback."""
    orders, products, feedback = standard_history(spark, folder)
    lines = fact_plan.current_lines(orders)
    p = latest_product(products).select("product_id", F.col("name").alias("product_name"),
                                        "category")
    f = latest_feedback(feedback).select("order_id", "customer_id", "rating")
    out = lines.join(p, "product_id", "left").join(f, ["order_id", "customer_id"], "left")
    return out.select("order_id", "line_no", "product_id", "customer_id", "order_date", "status",
                      "quantity", line_amount(F.col("quantity"), F.col("price")).alias("line_amount"),
                      "product_name", "category", "rating")


def category_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Line revenue per current-catalogue category and order month."""
    lines = order_lines_enriched(spark, folder)
    keyed = lines.select(F.trunc(F.to_date("order_date"), "month").alias("month"),
                         category_key(F.col("category")).alias("category"),
                         "order_id", "quantity", "line_amount")
    return keyed.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_id").alias("n_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def top_products_monthly(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` products by line revenue per month, ties by product id."""
    lines = order_lines_enriched(spark, folder)
    per = (lines.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"), "product_id")
           .agg(F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                F.first("product_name", ignorenulls=True).alias("product_name")))
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("month", "rank", "product_id", "product_name", "revenue")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, spend, first and last order, cancellations, rating."""
    fact = order_fact_frame(spark, folder)
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).cast("double").alias("spend"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("n_cancelled"),
        F.avg("rating").cast("double").alias("avg_rating"))


def customer_ltv_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative spend of customers by the month of their first order.

    One row per cohort and month in which it ordered, with the cohort's whole
    size, its active customers, and its spend in and up to that month.
    """
    orders = order_fact_frame(spark, folder).groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("order_month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spend"))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    monthly = orders.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("spend").alias("spend"))
    # From here on there is one row per pair of months.
    cohort = Window.partitionBy("cohort_month").orderBy("order_month")
    total = F.sum("spend").over(cohort)
    size = F.first("n_active").over(cohort)
    return monthly.select("cohort_month", "order_month", size.alias("n_customers"), "n_active",
                          F.col("spend").cast("double").alias("spend"), total.cast("double").alias("cumulative_spend"),
                          (total.cast("double") / size).alias("spend_per_customer"))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's last order day, number of orders and spend, each with a score from 1 to 5 among all customers.

    Orders count in their current state, whatever their status.  The table of
    customers is stored first, as it is read for each score.
    """
    orders = fact_plan.latest_order(standard_history(spark, folder)[0])
    path = run_folder(spark, "customer_rfm_scores")
    orders.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("last_order_day"), F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(F.col("total_amount").cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias("spend"),
    ).write.parquet(path)
    customers = spark.read.parquet(path)
    return customers.select("*", rank_score(customers, "last_order_day").alias("recency_score"),
                            rank_score(customers, "n_orders").alias("frequency_score"),
                            rank_score(customers, "spend").alias("spend_score"))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each product's orders that were returned; an order counts once per product."""
    lines = order_lines_enriched(spark, folder).groupBy("product_id", "order_id").agg(
        F.max("product_name").alias("product_name"),
        F.max(F.coalesce(standard_status(F.col("status")) == "RETURNED", F.lit(False)).cast("int")).alias("returned"))
    return lines.groupBy("product_id").agg(
        F.max("product_name").alias("product_name"), F.count(F.lit(1)).alias("n_orders"), F.sum("returned").alias("n_returned"),
        F.avg("returned").alias("return_rate"))


def rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Average rating, rating count and share of fives per product category."""
    fact = order_fact_frame(spark, folder)
    keyed = fact.withColumn("category", category_key(F.col("category")))
    return keyed.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").cast("double").alias("avg_rating"),
        F.try_divide(F.count(F.when(F.col("rating") == 5, 1)), F.count("rating")).cast("double").alias("share_5"))


def latest_order(spark: SparkSession, folder: str) -> DataFrame:
    """Current staged row per order over two order loads (February, then April)."""
    orders, _, _ = standard_history(spark, folder, TWO_ORDER_LOADS)
    return fact_plan.latest_order(orders).select(
        "order_id", "customer_id", "order_date", "total_amount", "status", "last_updated",
        "line_no", "product_id", "is_total_correct", "part_dt")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) of the fact-based reports over the staged tables,
# registered as views staged_orders, staged_product and staged_feedback.

_CURRENT_PRODUCT_SQL = """
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY part_dt DESC NULLS LAST,
      price ASC NULLS FIRST, name ASC NULLS FIRST, category ASC NULLS FIRST,
      in_stock ASC NULLS FIRST) AS rn
    FROM staged_product WHERE product_id IS NOT NULL) WHERE rn = 1)"""

_CURRENT_FEEDBACK_SQL = """
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY
      part_dt DESC NULLS LAST, filename ASC NULLS FIRST) AS rn
    FROM staged_feedback) WHERE rn = 1)"""

ORDER_LINES_ENRICHED_SQL = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_date DESC NULLS LAST, part_dt DESC NULLS LAST, last_updated DESC NULLS LAST,
      line_no ASC NULLS FIRST, product_id ASC NULLS FIRST, status DESC NULLS LAST,
      total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, quantity DESC NULLS LAST,
      price DESC NULLS LAST) AS rn
    FROM staged_orders) WHERE rn = 1),
lines AS (
  SELECT s.* FROM staged_orders s JOIN cur c ON s.order_id = c.order_id
    AND s.customer_id IS NOT DISTINCT FROM c.customer_id
    AND s.order_date IS NOT DISTINCT FROM c.order_date
    AND s.total_amount IS NOT DISTINCT FROM c.total_amount
    AND s.status IS NOT DISTINCT FROM c.status
    AND s.last_updated IS NOT DISTINCT FROM c.last_updated
    AND s.part_dt IS NOT DISTINCT FROM c.part_dt),
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, line_no, product_id ORDER BY
      quantity DESC NULLS LAST, price DESC NULLS LAST) AS rn2
    FROM lines) WHERE rn2 = 1),
{_CURRENT_PRODUCT_SQL},
{_CURRENT_FEEDBACK_SQL}
SELECT one.order_id, one.line_no, one.product_id, one.customer_id, one.order_date, one.status,
       one.quantity, CAST(CAST(one.quantity AS DECIMAL(20,0)) * one.price AS DECIMAL(38,2)) AS line_amount,
       p.name AS product_name, p.category, f.rating
FROM one LEFT JOIN p ON p.product_id = one.product_id
LEFT JOIN f ON f.order_id = one.order_id AND f.customer_id = one.customer_id"""

CATEGORY_REVENUE_MONTHLY_SQL = f"""
WITH l AS ({ORDER_LINES_ENRICHED_SQL})
SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month, lower(trim(category)) AS category,
       COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS quantity,
       CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY 1, 2"""

TOP_PRODUCTS_MONTHLY_SQL = f"""
WITH l AS ({ORDER_LINES_ENRICHED_SQL}),
per AS (
  SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month, product_id,
         CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38,2)) AS revenue,
         ANY_VALUE(product_name) AS product_name
  FROM l GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id ASC)
                     AS INTEGER) AS rank FROM per)
SELECT month, rank, product_id, product_name, revenue FROM r WHERE rank <= 10"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH fact AS ({ORDER_FACT_FROM_STAGED_SQL})
SELECT customer_id, COUNT(*) AS n_orders, CAST(COALESCE(SUM(total_amount), 0) AS DOUBLE) AS spend,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order,
       COUNT(*) FILTER (WHERE status = 'CANCELLED') AS n_cancelled, AVG(rating) AS avg_rating
FROM fact GROUP BY customer_id"""

RATING_BY_CATEGORY_SQL = f"""
WITH fact AS ({ORDER_FACT_FROM_STAGED_SQL})
SELECT lower(trim(category)) AS category, COUNT(*) AS n_orders, COUNT(rating) AS n_rated,
       AVG(rating) AS avg_rating,
       CASE WHEN COUNT(rating) > 0 THEN COUNT(*) FILTER (WHERE rating = 5) / COUNT(rating) END AS share_5
FROM fact GROUP BY 1"""


# The standard staged history stated over the raw tables, and the fact-based
# queries over it (the same statements as above, with the staged tables as
# common table expressions).
def over_raw_tables(sql: str) -> str:
    """Wrap a statement over the staged views so it runs on the raw tables."""
    return (f"WITH staged_orders AS ({STAGED_ORDERS_STANDARD_SQL}), "
            f"staged_product AS ({STAGED_PRODUCTS_SQL}), "
            f"staged_feedback AS ({STAGED_FEEDBACK_WEEKLY_SQL}) "
            f"SELECT * FROM ({sql})")


STAGED_ORDERS_STANDARD_SQL = staged_orders_sql("2024-04-01", None)
ORDER_FACT_SQL = over_raw_tables(ORDER_FACT_FROM_STAGED_SQL)
ORDER_FACT_README_FORMAT_SQL = over_raw_tables(
    "SELECT order_id, customer_id, order_date, total_amount, status, product_name, lower(category) AS category, "
    f"price, CAST(in_stock AS INTEGER) AS in_stock, rating, feedback_text FROM ({ORDER_FACT_FROM_STAGED_SQL})")
ORDER_LINES_ENRICHED_RAW_SQL = over_raw_tables(ORDER_LINES_ENRICHED_SQL)
CATEGORY_REVENUE_MONTHLY_RAW_SQL = over_raw_tables(CATEGORY_REVENUE_MONTHLY_SQL)
TOP_PRODUCTS_MONTHLY_RAW_SQL = over_raw_tables(TOP_PRODUCTS_MONTHLY_SQL)
CUSTOMER_ORDER_SUMMARY_RAW_SQL = over_raw_tables(CUSTOMER_ORDER_SUMMARY_SQL)
RATING_BY_CATEGORY_RAW_SQL = over_raw_tables(RATING_BY_CATEGORY_SQL)
LATEST_PRODUCT_SQL = over_raw_tables(
    "SELECT product_id, name, category, price, in_stock, part_dt FROM (SELECT *, row_number() OVER ("
    "PARTITION BY product_id ORDER BY part_dt DESC NULLS LAST, price ASC NULLS FIRST, name ASC NULLS FIRST, "
    "category ASC NULLS FIRST, in_stock ASC NULLS FIRST) AS rn FROM staged_product WHERE product_id IS NOT NULL) "
    "WHERE rn = 1")

TWO_ORDER_LOADS_SQL = (f"SELECT * FROM ({staged_orders_sql('2024-02-01', None)}) UNION ALL "
                       f"SELECT * FROM ({staged_orders_sql('2024-04-01', '2024-01-31')})")

ORDER_FACT_AS_OF_SQL = (
    f"WITH staged_orders AS (SELECT * FROM ({TWO_ORDER_LOADS_SQL}) WHERE part_dt <= DATE '2024-02-15'), "
    f"staged_product AS (SELECT * FROM ({STAGED_PRODUCTS_SQL}) WHERE part_dt <= DATE '2024-02-15'), "
    f"staged_feedback AS (SELECT * FROM ({STAGED_FEEDBACK_WEEKLY_SQL}) WHERE part_dt <= DATE '2024-02-15') "
    "SELECT order_id, customer_id, order_date, total_amount, status, product_name, category, price, "
    f"rating, feedback_text, in_stock FROM ({ORDER_FACT_FROM_STAGED_SQL})")

LATEST_ORDER_SQL = f"""
SELECT order_id, customer_id, order_date, total_amount, status, last_updated, line_no, product_id,
       is_total_correct, part_dt
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
        order_date DESC NULLS LAST, part_dt DESC NULLS LAST, last_updated DESC NULLS LAST,
        line_no ASC NULLS FIRST, product_id ASC NULLS FIRST, status DESC NULLS LAST,
        total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, quantity DESC NULLS LAST,
        price DESC NULLS LAST) AS rn
      FROM ({TWO_ORDER_LOADS_SQL}))
WHERE rn = 1"""
