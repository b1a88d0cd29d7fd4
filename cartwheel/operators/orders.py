"""Order header and line operators: key checks, totals and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.orders import (
    line_amount,
    line_amount_or_zero,
    normalize_status,
    parse_order_ts,
    standard_status,
    totals_agree,
)
from cartwheel.operators.dedupe import latest_per_key

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "status", "last_updated"]
ITEM_COLUMNS = ["line_no", "product_id", "quantity", "price"]


def require_order_keys(orders: DataFrame) -> DataFrame:
    """Drop header rows with a NULL ``order_id`` or ``customer_id``."""
    return orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())


def require_item_keys(items: DataFrame) -> DataFrame:
    """Drop lines with a NULL ``order_id`` or ``product_id`` (before totals)."""
    return items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())


def with_parsed_order_date(orders: DataFrame) -> DataFrame:
    """Replace the order time text by its strictly parsed timestamp."""
    return orders.withColumn("order_date", parse_order_ts(F.col("order_date")))


def drop_invalid_dates(orders: DataFrame) -> DataFrame:
    """Drop rows whose order time did not parse."""
    return orders.where(F.col("order_date").isNotNull())


def valid_orders(orders: DataFrame) -> DataFrame:
    """Header rows with both keys and a parsed order time."""
    return drop_invalid_dates(with_parsed_order_date(require_order_keys(orders)))


def after_watermark(orders: DataFrame, watermark: dt.date | None, ts_col: str = "order_date",
                    lookback_days: int = 0) -> DataFrame:
    """Rows whose ``ts_col`` day is strictly after ``watermark - lookback_days``.

    No watermark keeps every row.  The bound is a literal date, so on a
    typed source column it reaches the scan as a range filter.
    """
    if watermark is None:
        return orders
    bound = watermark - dt.timedelta(days=lookback_days)
    return orders.where(F.to_date(F.col(ts_col)) > F.lit(bound))


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: ``calculated_total`` (exact decimal sum of quantity × price,
    a missing factor adding 0) and ``n_lines``.  Partial aggregation runs
    before the shuffle, so an order with many lines costs one row per task."""
    return (items.groupBy("order_id")
            .agg(F.sum(line_amount_or_zero(F.col("quantity"), F.col("price")))
                 .cast("decimal(38,2)").alias("calculated_total"),
                 F.count(F.lit(1)).alias("n_lines")))


def with_order_total(items: DataFrame) -> DataFrame:
    """Lines with their order's ``calculated_total`` as a window over order_id.

    The lines are shuffled once by order_id; the join to the headers that
    follows reuses that partitioning instead of joining a separate total.
    """
    w = Window.partitionBy("order_id")
    total = F.sum(line_amount_or_zero(F.col("quantity"), F.col("price"))).over(w)
    return items.withColumn("calculated_total", total.cast("decimal(38,2)"))


def flag_total_correct(df: DataFrame) -> DataFrame:
    """``is_total_correct``: recorded total equals the line sum; NULL gives false."""
    return df.withColumn("is_total_correct",
                         totals_agree(F.col("total_amount"), F.col("calculated_total")))


def keep_total_correct(df: DataFrame) -> DataFrame:
    """Opt-in strict mode: keep reconciled orders only."""
    return df.where(F.col("is_total_correct"))


def reconcile(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each header row joined to its order's line total (orders without lines drop)."""
    totals = order_totals(require_item_keys(items)).drop("n_lines")
    joined = orders.join(totals, "order_id", "inner")
    return flag_total_correct(joined)


def stage_order_lines(orders: DataFrame, items: DataFrame, run_date: dt.date | None,
                      part_col: str = "part_dt", part_value: Column | None = None) -> DataFrame:
    """Header rows × their lines with totals and the load date, in staged order.

    ``orders`` must already be validated; lines are key-checked here.  Each
    surviving header row yields one row per line; repeated rows stay.
    """
    lines = with_order_total(require_item_keys(items).select("order_id", *ITEM_COLUMNS))
    joined = orders.select(*ORDER_COLUMNS).join(lines, "order_id", "inner")
    staged = flag_total_correct(joined)
    part = part_value if part_value is not None else F.lit(run_date)
    return staged.select(
        *ORDER_COLUMNS, "calculated_total", "is_total_correct", *ITEM_COLUMNS,
        part.cast("date").alias(part_col),
    )


def standardize_status(orders: DataFrame) -> DataFrame:
    """Upper-case status as the load stages it."""
    return orders.withColumn("status", normalize_status(F.col("status")))


def current_versions(orders: DataFrame) -> DataFrame:
    """Current version per order_id of the raw extract.

    Newest ``last_updated`` wins; ties go to the greatest status, then
    total_amount, then order_date, then customer_id (NULLs lowest).  Status is
    upper-cased and
    order_date parsed (NULL when unparseable; the row is kept).
    """
    prepared = with_parsed_order_date(
        standardize_status(orders.where(F.col("order_id").isNotNull())))
    return latest_per_key(prepared, ["order_id"], [
        F.col("last_updated").desc(), F.col("status").desc(),
        F.col("total_amount").desc(), F.col("order_date").desc(), F.col("customer_id").desc(),
    ]).select(*ORDER_COLUMNS)


def current_orders_for_reports(orders: DataFrame) -> DataFrame:
    """Current versions with a customer and a parsed date; status trimmed too."""
    cur = current_versions(orders)
    return (cur.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .withColumn("status", standard_status(F.col("status")))
            .withColumn("order_day", F.to_date("order_date")))


def order_reject_reason() -> Column:
    """First failing header check, NULL when the row passes."""
    return (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
            .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
            .when(parse_order_ts(F.col("order_date")).isNull(), F.lit("bad_order_date")))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Header rows the orders load drops, each with its first failing check."""
    return (orders.select(*ORDER_COLUMNS, order_reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def unstaged_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with a header or a line of which the orders load stages nothing, and why.

    ``status`` and ``total_amount`` are those of the current version, and
    ``lines_total`` adds up the lines that have a product.  Headers and lines
    are each reduced to one row per order before they are joined.
    """
    parsed = with_parsed_order_date(standardize_status(orders.where(F.col("order_id").isNotNull())))
    customer = F.col("customer_id").isNotNull()
    version = F.struct("last_updated", "status", "total_amount", "order_date", "customer_id")
    headers = parsed.groupBy("order_id").agg(
        F.max(version).alias("current"), F.bool_or(customer).alias("has_customer"),
        F.bool_or(customer & F.col("order_date").isNotNull()).alias("is_valid"))
    amount = line_amount_or_zero(F.col("quantity"), F.col("price"))
    lines = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.when(F.col("product_id").isNotNull(), amount)).cast("decimal(38,2)").alias("lines_total"))
    reason = (F.when(F.col("current").isNull(), "no_header").when(~F.col("has_customer"), "null_customer_id")
              .when(~F.col("is_valid"), "bad_order_date").when(F.col("lines_total").isNull(), "no_lines"))
    return (headers.join(lines, "order_id", "full").withColumn("reason", reason).where("reason IS NOT NULL")
            .select("order_id", "reason", "current.status", "current.total_amount", "lines_total"))


def item_reject_reason() -> Column:
    return (F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
            .when(F.col("product_id").isNull(), F.lit("null_product_id")))


__all__ = [
    "ORDER_COLUMNS", "ITEM_COLUMNS", "after_watermark", "current_orders_for_reports",
    "current_versions", "drop_invalid_dates", "flag_total_correct", "item_reject_reason",
    "keep_total_correct", "line_amount", "order_reject_reason", "order_rejects", "order_totals",
    "reconcile", "require_item_keys", "require_order_keys", "stage_order_lines",
    "standardize_status", "unstaged_orders", "valid_orders", "with_order_total", "with_parsed_order_date",
]
