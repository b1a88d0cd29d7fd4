"""Catalogue operators: price validation, staging, current catalogue and history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.products import price_value, valid_price
from cartwheel.operators.dedupe import latest_per_key
from cartwheel.sources.catalogue import flatten_payloads, with_fetch_status


def validate_prices(records: DataFrame) -> DataFrame:
    """Add ``price`` (numeric value or NULL) and ``valid_price`` to flattened records."""
    return (records.withColumn("price", price_value(F.col("price_text")))
            .withColumn("valid_price", valid_price(F.col("price_text"))))


def latest_usable_fetch(responses: DataFrame) -> DataFrame:
    """Per (run_date, url) the newest 200 fetch whose body is usable JSON."""
    usable = with_fetch_status(responses).where(F.col("reason").isNull()).drop("reason", "shape")
    return latest_per_key(usable, ["run_date", "url"],
                          [F.col("fetched_at").desc(), F.col("response_id").desc()])


def stage_products(responses: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Staged product rows of one load (``run_date``) or of every load.

    Each page contributes its latest usable fetch; records keep only valid
    prices; ``valid_product`` is true; ``part_dt`` is the load's run_date.
    """
    if run_date is not None:
        responses = responses.where(F.col("run_date") == F.lit(run_date))
    pages = latest_usable_fetch(responses)
    records = validate_prices(flatten_payloads(pages, keep=["run_date"]))
    return keep_valid_products(records.withColumn("valid_product", F.lit(True))).select(
        "product_id", "name", "category", "price", "in_stock", "valid_product", "valid_price",
        F.col("run_date").alias("part_dt"))


def flag_product_ordered(products: DataFrame, items: DataFrame) -> DataFrame:
    """Opt-in: ``valid_product`` true when the product occurs among order lines."""
    ordered = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    counts = ordered.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return (products.join(counts, "product_id", "left")
            .withColumn("n_lines", F.coalesce(F.col("n_lines"), F.lit(0)))
            .withColumn("valid_product", F.col("n_lines") > 0))


def keep_valid_products(products: DataFrame) -> DataFrame:
    """Rows whose product and price both passed their checks."""
    return products.where(F.col("valid_product") & F.col("valid_price"))


def cheapest_per_load(staged: DataFrame) -> DataFrame:
    """One row per (part_dt, product_id): the lowest price, then lowest name."""
    return latest_per_key(staged.where(F.col("product_id").isNotNull()),
                          ["part_dt", "product_id"],
                          [F.col("price").asc(), F.col("name").asc(), F.col("category").asc(),
                           F.col("in_stock").asc()])


def latest_product(staged: DataFrame) -> DataFrame:
    """Current catalogue: per product the row of its newest load (lowest price,
    then name, when a load holds it twice)."""
    return latest_per_key(staged.where(F.col("product_id").isNotNull()), ["product_id"],
                          [F.col("part_dt").desc(), F.col("price").asc(), F.col("name").asc(),
                           F.col("category").asc(), F.col("in_stock").asc()])


def load_dates(staged: DataFrame) -> DataFrame:
    """Distinct load dates with their sequence number.

    One row per load, so the table is bounded by the calendar and is safe to
    number in a single task and to broadcast."""
    dates = staged.select("part_dt").distinct()
    return dates.withColumn("load_no", F.row_number().over(Window.orderBy("part_dt")))


def price_history(staged: DataFrame, all_load_dates: DataFrame) -> DataFrame:
    """Price intervals per product over consecutive loads with the same price.

    A different price, or a load in which the product is absent or invalid,
    starts a new interval.  Gaps-and-islands: each product's loads are
    numbered, and a run of equal prices over consecutive load numbers shares
    ``load_no - row_number``.
    """
    per_load = cheapest_per_load(staged).select("product_id", "price", "part_dt")
    numbered = per_load.join(F.broadcast(all_load_dates), "part_dt")
    w = Window.partitionBy("product_id").orderBy("load_no")
    prev_price = F.lag("price").over(w)
    prev_no = F.lag("load_no").over(w)
    starts = (~((prev_no == F.col("load_no") - 1) & (prev_price == F.col("price")))
              | prev_no.isNull())
    marked = numbered.withColumn("__start", starts.cast("int"))
    grouped = marked.withColumn("__island", F.sum("__start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    last = all_load_dates.select(
        F.col("part_dt").alias("valid_to"),
        (F.col("load_no") == F.max("load_no").over(Window.partitionBy(F.lit(1))))
        .alias("is_current"))
    intervals = (grouped.groupBy("product_id", "__island")
                 .agg(F.first("price").alias("price"), F.min("part_dt").alias("valid_from"),
                      F.max("part_dt").alias("valid_to"),
                      F.count(F.lit(1)).cast("int").alias("n_loads")))
    return (intervals.join(F.broadcast(last), "valid_to")
            .select("product_id", "price", "valid_from", "valid_to", "n_loads", "is_current"))


def catalog_changes(staged: DataFrame, all_load_dates: DataFrame) -> DataFrame:
    """Diff each load with the previous one: added, removed, price or stock."""
    per_load = cheapest_per_load(staged).select("product_id", "price", "in_stock", "part_dt")
    seq = all_load_dates.withColumn(
        "prev_dt", F.lag("part_dt").over(Window.orderBy("load_no")))
    pairs = seq.where(F.col("prev_dt").isNotNull()).select(
        F.col("part_dt").alias("run_date"), "prev_dt")
    new = per_load.join(F.broadcast(pairs), per_load.part_dt == pairs.run_date).select(
        "run_date", "product_id", F.col("price").alias("new_price"),
        F.col("in_stock").alias("new_in_stock"))
    old = per_load.join(F.broadcast(pairs), per_load.part_dt == pairs.prev_dt).select(
        "run_date", "product_id", F.col("price").alias("old_price"),
        F.col("in_stock").alias("old_in_stock"), F.lit(True).alias("__in_old"))
    new = new.withColumn("__in_new", F.lit(True))
    both = new.join(old, ["run_date", "product_id"], "full_outer")
    change = (F.when(F.col("__in_old").isNull(), F.lit("added"))
              .when(F.col("__in_new").isNull(), F.lit("removed"))
              .when(F.col("old_price") != F.col("new_price"), F.lit("price"))
              .when(~F.col("old_in_stock").eqNullSafe(F.col("new_in_stock")), F.lit("stock")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("run_date", "product_id", "change", "old_price", "new_price",
                    "old_in_stock", "new_in_stock"))


def merge_current(current: DataFrame | None, staged: DataFrame) -> DataFrame:
    """Upsert the products of one or more loads into the current-products table.

    Each product keeps the row of its newest load, of repeated ones that with
    the lowest price, then name; ``first_seen`` is its earliest load.  Products
    absent from ``staged`` keep their row.  Merging a load again yields the same
    table.  One aggregation does it, combined before the shuffle.
    """
    rows = staged.where(F.col("product_id").isNotNull()).select(
        "product_id", "name", "category", "price", "in_stock",
        F.col("part_dt").alias("first_seen"), F.col("part_dt").alias("last_seen"))
    if current is not None:
        rows = rows.unionByName(current)
    newest = F.struct((-F.unix_date("last_seen")).alias("age"), "price", "name", "category", "in_stock", "last_seen")
    return (rows.groupBy("product_id").agg(F.min(newest).alias("row"), F.min("first_seen").alias("first_seen"))
            .select("product_id", "row.name", "row.category", "row.price", "row.in_stock", "first_seen", "row.last_seen"))
