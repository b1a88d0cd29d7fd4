"""The order fact: current order, current product and latest feedback per order."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.dedupe import latest_per_key
from cartwheel.operators.feedback import latest_feedback
from cartwheel.operators.products import latest_product

def latest_order_order() -> list:
    """Newest order_date, load and update first; then lowest line and product.

    Versions written at the same instant can still differ (in status or
    total), so the greatest status, total, customer, quantity and price break
    the remaining ties, NULLs lowest, and the pick never depends on layout.
    """
    return [F.col("order_date").desc(), F.col("part_dt").desc(), F.col("last_updated").desc(),
            F.col("line_no").asc(), F.col("product_id").asc(), F.col("status").desc(),
            F.col("total_amount").desc(), F.col("customer_id").desc(),
            F.col("quantity").desc(), F.col("price").desc()]

FACT_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status",
                "product_name", "category", "price", "in_stock", "rating", "feedback_text"]


def latest_order(staged_orders: DataFrame) -> DataFrame:
    """One staged row per order_id: latest order_date, then load, then version."""
    return latest_per_key(staged_orders, ["order_id"], latest_order_order())


def join_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Left join of the current product on product_id (catalogue price as ``price``)."""
    p = products.select("product_id", F.col("name").alias("product_name"), "category",
                        F.col("price").alias("catalogue_price"), "in_stock")
    return orders.join(p, "product_id", "left")


def join_feedback(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Left join of the latest feedback on order_id and customer_id (NULL never matches)."""
    f = feedback.select("order_id", "customer_id", "rating", "feedback_text")
    return orders.join(f, ["order_id", "customer_id"], "left")


def fact_projection(df: DataFrame, *others: str) -> DataFrame:
    """The eleven fact columns, money as DOUBLE, and ``others`` behind them."""
    return df.select(
        "order_id", "customer_id", "order_date",
        F.col("total_amount").cast("double").alias("total_amount"),
        "status", "product_name", "category",
        F.col("catalogue_price").cast("double").alias("price"),
        "in_stock", "rating", "feedback_text", *others,
    )


def order_fact(staged_orders: DataFrame, staged_products: DataFrame,
               staged_feedback: DataFrame) -> DataFrame:
    """Build the fact from the full staged history of the three tables.

    No partition filter: an old load may still hold an order's current row.
    """
    orders = latest_order(staged_orders)
    enriched = join_feedback(join_product(orders, latest_product(staged_products)),
                             latest_feedback(staged_feedback))
    return fact_projection(enriched)


def fact_changes(before: DataFrame, after: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of the fact ``after`` that ``before`` lacks (``added``) or holds with other values (``changed``).

    NULL equals NULL.  Putting these rows in place of those with the same
    ``key`` turns the first fact into the second.
    """
    values = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*values).alias("old"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in values])
    change = F.when(F.col("old").isNull(), "added").when(~same, "changed")
    return (after.join(old, key, "left").withColumn("change", change).where("change IS NOT NULL")
            .select(key, "change", *values))


def readme_format(fact: DataFrame) -> DataFrame:
    """The documented presentation: lower-case category, stock as 1 or 0."""
    return fact.withColumn("category", F.lower("category")).withColumn(
        "in_stock", F.col("in_stock").cast("int")).select(*FACT_COLUMNS)


def current_lines(staged_orders: DataFrame) -> DataFrame:
    """Every staged line of each order's current version.

    The current row's order columns and load identify the version.  A window
    over order_id marks the lines equal to it (so no self-join re-reads the
    history); one row per (order_id, line_no, product_id) remains, keeping the
    greatest quantity, then price.
    """
    key_cols = ["order_id", "customer_id", "order_date", "total_amount", "status",
                "last_updated", "part_dt"]
    version = F.struct(*key_cols)
    w = (Window.partitionBy("order_id").orderBy(*latest_order_order())
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lines = (staged_orders.withColumn("__current", F.first(version).over(w))
             .where(version.eqNullSafe(F.col("__current"))).drop("__current"))
    return latest_per_key(lines, ["order_id", "line_no", "product_id"],
                          [F.col("quantity").desc(), F.col("price").desc()])


# Reference SQL (DuckDB) of the fact over the staged tables, registered as
# views staged_orders, staged_product and staged_feedback.
ORDER_FACT_FROM_STAGED_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_date DESC NULLS LAST, part_dt DESC NULLS LAST, last_updated DESC NULLS LAST,
      line_no ASC NULLS FIRST, product_id ASC NULLS FIRST, status DESC NULLS LAST,
      total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, quantity DESC NULLS LAST,
      price DESC NULLS LAST) AS rn
    FROM staged_orders) WHERE rn = 1),
p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY part_dt DESC NULLS LAST,
      price ASC NULLS FIRST, name ASC NULLS FIRST, category ASC NULLS FIRST,
      in_stock ASC NULLS FIRST) AS rn
    FROM staged_product WHERE product_id IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY
      part_dt DESC NULLS LAST, filename ASC NULLS FIRST) AS rn
    FROM staged_feedback) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.order_date, CAST(o.total_amount AS DOUBLE) AS total_amount,
       o.status, p.name AS product_name, p.category, p.price, p.in_stock, f.rating, f.feedback_text
FROM o
LEFT JOIN p ON p.product_id = o.product_id
LEFT JOIN f ON f.order_id = o.order_id AND f.customer_id = o.customer_id"""
