"""Approximate queries against exact answers computed from the same rows."""

import bisect

from pyspark.sql import functions as F

from cartwheel.jobs import orders as order_jobs
from cartwheel.operators.orders import current_orders_for_reports, require_item_keys
from cartwheel.sources import tables


def test_distinct_customers_within_bounds(spark, sf001):
    got = {r.order_day: r.approx_customers for r in
           order_jobs.approx_distinct_customers_daily(spark, sf001).collect()}
    cur = current_orders_for_reports(tables.oms_orders(spark, sf001))
    exact = {r.order_day: r.n for r in
             cur.groupBy("order_day").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        elif n >= 1000:
            assert abs(got[day] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {r.month: r for r in order_jobs.approx_order_value_quantiles(spark, sf001).collect()}
    cur = current_orders_for_reports(tables.oms_orders(spark, sf001)).where("total_amount IS NOT NULL")
    totals = {}
    for r in cur.select(F.trunc("order_day", "month").alias("m"), "total_amount").collect():
        totals.setdefault(r.m, []).append(float(r.total_amount))
    assert set(got) == set(totals)
    for month, values in totals.items():
        values.sort()
        n = len(values)
        assert got[month].n_orders == n
        for q, v in ((0.5, got[month].p50), (0.9, got[month].p90), (0.99, got[month].p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_band(spark, sf001):
    got = {r.product_id: r.est_lines for r in order_jobs.approx_top_products(spark, sf001).collect()}
    items = require_item_keys(tables.oms_order_items(spark, sf001))
    n = items.count()
    exact = {r.product_id: r.c for r in items.groupBy("product_id").agg(F.count("*").alias("c")).collect()}
    for pid, c in exact.items():
        if c > 0.005 * n:
            assert pid in got
        if c < 0.004 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n
