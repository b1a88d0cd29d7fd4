"""Order loads by time of update, changes of the fact, and orders that it lacks."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from cartwheel.jobs import fact as fact_jobs
from cartwheel.jobs import loads as jobs
from cartwheel.jobs import orders as order_jobs
from cartwheel.operators.orders import unstaged_orders
from cartwheel.plans.fact import fact_changes
from cartwheel.schemas import OMS_ORDER_ITEMS, OMS_ORDERS


def frame(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def header(order, updated, status="PAID", customer=7, day="2023-05-01 10:00:00", total="4.00"):
    return {"order_id": order, "customer_id": customer, "order_date": day, "total_amount": Decimal(total),
            "status": status, "last_updated": updated}


def line(order, product=1, quantity=2, price="2.00"):
    return {"order_id": order, "line_no": 1, "product_id": product, "quantity": quantity, "price": Decimal(price)}


def staged(spark, wh):
    return sorted((r.order_id, r.status, r.part_dt) for r in spark.read.parquet(wh.orders).collect())


def test_monthly_loads_stage_every_valid_row_once(spark, sf0001, scratch):
    got = jobs.incremental_orders_load(spark, sf0001, scratch)
    columns = [c for c in got.columns if c != "part_dt"]
    whole = jobs.ingest_orders(spark, sf0001).where("last_updated IS NOT NULL").select(columns)
    assert got.count() == whole.count() > 0
    assert whole.exceptAll(got.select(columns)).isEmpty()
    assert got.where("part_dt <> add_months(trunc(last_updated, 'month'), 1)").isEmpty()
    before = sorted(os.listdir(os.path.join(scratch, "orders")))
    assert jobs.incremental_orders_load(spark, sf0001, scratch).exceptAll(got).isEmpty()
    assert sorted(os.listdir(os.path.join(scratch, "orders"))) == before


def test_reasons_of_missing_orders(spark):
    day = dt.datetime(2024, 1, 5)
    orders = frame(spark, OMS_ORDERS, header(1, day), header(2, day, customer=None), header(3, day, day="2024-02-30 00:00:00"),
                   header(3, dt.datetime(2024, 1, 6), "new", customer=None, total="9.00"), header(4, day), header(5, day),
                   header(None, day))
    items = frame(spark, OMS_ORDER_ITEMS, line(1), line(2), line(2), line(4, product=None), line(6, quantity=None), line(None))
    got = {r.order_id: tuple(r)[1:] for r in unstaged_orders(orders, items).collect()}
    paid = ("PAID", Decimal("4.00"))
    assert got == {2: ("null_customer_id", *paid, Decimal("8.00")), 3: ("bad_order_date", "NEW", Decimal("9.00"), None),
                   4: ("no_lines", *paid, None), 5: ("no_lines", *paid, None), 6: ("no_header", None, None, Decimal("0.00"))}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_order_is_in_the_fact_or_missing(spark, folder, request):
    path = request.getfixturevalue(folder)
    missing = [r.order_id for r in order_jobs.orders_missing_from_fact(spark, path).collect()]
    fact = [r.order_id for r in fact_jobs.order_fact_frame(spark, path).select("order_id").collect()]
    known = order_jobs._orders(spark, path).select("order_id").union(order_jobs._items(spark, path).select("order_id"))
    assert sorted(missing + fact) == sorted(r.order_id for r in known.where("order_id IS NOT NULL").distinct().collect())


def test_changes_turn_one_fact_into_the_next(spark):
    before = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, None, 2.0)], "order_id long, status string, rating double")
    after = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, None, 2.0), (4, None, None)], before.schema)
    assert sorted(map(tuple, fact_changes(before, after).collect())) == [(2, "changed", "b", None), (4, "added", None, None)]
    assert fact_changes(after, after).isEmpty()


def test_fact_changes_between_refreshes(spark, sf0001):
    rows = fact_jobs.order_fact_changes(spark, sf0001).collect()
    assert {r.change for r in rows} == {"added", "changed"}
    assert len({r.order_id for r in rows}) == len(rows)


def test_both_facts_are_read_from_stored_rows(spark, sf0001):
    files = fact_jobs.order_fact_changes(spark, sf0001).inputFiles()
    assert files and not [f for f in files if sf0001 in f]
