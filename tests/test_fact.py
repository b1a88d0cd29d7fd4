"""The order fact: documented sample row, key uniqueness, partition independence."""

import datetime as dt
from decimal import Decimal

import duckdb

from cartwheel.jobs import fact as fact_jobs
from cartwheel.plans.fact import ORDER_FACT_FROM_STAGED_SQL, order_fact, readme_format
from cartwheel.plans.loads import Warehouse, read_staged
from cartwheel.sinks.partitions import replace_partitions
from compare import diff
from cartwheel.schemas import STAGED_FEEDBACK, STAGED_ORDERS, STAGED_PRODUCT


def sample_history(spark):
    # Made-up staged rows built around the documented sample order.
    load = dt.date(2024, 1, 5)
    orders = spark.createDataFrame([
        (10001, 501, dt.datetime(2024, 1, 1, 14, 23), Decimal("250.50"), "SHIPPED",
         dt.datetime(2024, 1, 1, 15), Decimal("250.50"), True, 1, 1001, 2, Decimal("125.25"), load),
        (10002, 502, dt.datetime(2024, 1, 2, 9, 0), None, "PENDING",
         dt.datetime(2024, 1, 2, 9), Decimal("10.00"), False, 2, 1002, 1, Decimal("10.00"), load),
        (10002, 502, dt.datetime(2024, 1, 2, 9, 0), None, "PENDING",
         dt.datetime(2024, 1, 2, 9), Decimal("10.00"), False, 1, 1003, 1, Decimal("10.00"), load),
    ], STAGED_ORDERS)
    products = spark.createDataFrame([
        (1001, "Wireless Headphones", "Electronics", 125.25, True, True, True, load),
        (1001, "Old Name", "Electronics", 120.0, True, True, True, dt.date(2024, 1, 1)),
        (1003, "Cable", None, 3.0, None, True, True, load),
    ], STAGED_PRODUCT)
    feedback = spark.createDataFrame([
        (10001, 501, "Great product, fast shipping", 5.0, "2024-01-03", "feedback_2024_01_03.csv", load),
        (10001, 501, "older", 1.0, "2024-01-02", "feedback_2024_01_02.csv", dt.date(2024, 1, 2)),
        (10002, 999, "someone else", 2.0, "2024-01-03", "feedback_2024_01_03.csv", load),
    ], STAGED_FEEDBACK)
    return orders, products, feedback


def test_documented_sample_row(spark):
    rows = {r.order_id: r for r in order_fact(*sample_history(spark)).collect()}
    assert tuple(rows[10001]) == (10001, 501, dt.datetime(2024, 1, 1, 14, 23), 250.5, "SHIPPED",
                                  "Wireless Headphones", "Electronics", 125.25, True, 5.0,
                                  "Great product, fast shipping")
    other = rows[10002]
    assert (other.product_name, other.rating, other.total_amount) == ("Cable", None, None)
    shown = {r.order_id: r for r in readme_format(order_fact(*sample_history(spark))).collect()}
    assert (shown[10001].category, shown[10001].in_stock) == ("electronics", 1)
    assert shown[10002].in_stock is None


def test_fact_keys_unique(spark, sf0001):
    df = fact_jobs.order_fact_frame(spark, sf0001)
    assert df.count() == df.select("order_id").distinct().count()
    assert df.where("order_id IS NULL").count() == 0


def test_fact_independent_of_partition_count(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, fact_jobs.order_fact_frame(spark, sf0001).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(map(tuple, fact_jobs.order_fact_frame(spark, sf0001).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_stored_fact_equals_lazy_plan(spark, sf0001):
    stored = sorted(map(tuple, fact_jobs.order_fact(spark, sf0001).collect()), key=repr)
    lazy = sorted(map(tuple, fact_jobs.order_fact_frame(spark, sf0001).collect()), key=repr)
    assert stored == lazy


def staged_views(spark, folder, scratch):
    """Stage the standard schedule with Spark and expose it to DuckDB."""
    wh = Warehouse(scratch)
    orders, products, feedback = fact_jobs.standard_history(spark, folder)
    for df, path in ((orders, wh.orders), (products, wh.product), (feedback, wh.feedback)):
        replace_partitions(df, path)
    con = duckdb.connect()
    for view, path in (("staged_orders", wh.orders), ("staged_product", wh.product),
                       ("staged_feedback", wh.feedback)):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}/*/*.parquet', "
                    "hive_partitioning = true)")
    return wh, con


def sql_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def test_fact_and_reports_match_reference_sql(spark, sf001, scratch):
    wh, con = staged_views(spark, sf001, scratch)
    orders, products, feedback = read_staged(spark, wh)
    assert diff(order_fact(orders, products, feedback), *sql_rows(con, ORDER_FACT_FROM_STAGED_SQL)) == ""
    cases = [
        (fact_jobs.order_lines_enriched, fact_jobs.ORDER_LINES_ENRICHED_SQL),
        (fact_jobs.category_revenue_monthly, fact_jobs.CATEGORY_REVENUE_MONTHLY_SQL),
        (fact_jobs.top_products_monthly, fact_jobs.TOP_PRODUCTS_MONTHLY_SQL),
        (fact_jobs.customer_order_summary, fact_jobs.CUSTOMER_ORDER_SUMMARY_SQL),
        (fact_jobs.rating_by_category, fact_jobs.RATING_BY_CATEGORY_SQL),
    ]
    for job, sql in cases:
        assert diff(job(spark, sf001), *sql_rows(con, sql)) == "", job.__name__
