"""The stream of order changes, on made-up rows."""

import datetime as dt
import os
from decimal import Decimal

from cartwheel.schemas import OMS_ORDERS
from cartwheel.streaming import orders


def change(order_id, hour, status):
    made_up = {"order_id": order_id, "customer_id": 7, "order_date": "2024-01-01 10:00:00", "total_amount": Decimal(5),
               "status": status, "last_updated": dt.datetime(2024, 1, 1, hour)}
    return tuple(made_up.get(name) for name in OMS_ORDERS.names)


def test_newer_versions_move_orders_and_late_ones_do_not(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("source", "out", "checkpoint"))

    def arrive(*rows):
        spark.createDataFrame(rows, OMS_ORDERS).coalesce(1).write.mode("append").parquet(source)
        orders.run_change_stream(spark, source, out, checkpoint)
        return {r.status: r.n_orders for r in orders.status_counts(spark, out).collect()}

    assert arrive(change(1, 9, "paid"), change(1, 8, "new"), change(2, 9, None), change(None, 9, "new")) == {"PAID": 1, None: 1}
    assert arrive(change(1, 7, "new"), change(2, 9, "new"), change(3, 1, "new")) == {"PAID": 1, "NEW": 2}  # the first is late
    assert arrive(change(1, 7, "new")) == {"PAID": 1, "NEW": 2}
    assert arrive(change(1, 10, " shipped"), change(2, 9, "new")) == {"SHIPPED": 1, "NEW": 2}
    current = orders.current_table(spark, f"{out}/updates").collect()
    assert {(r.order_id, r.status, r.last_updated.hour) for r in current} == {(1, " SHIPPED", 10), (2, "NEW", 9), (3, "NEW", 1)}
    assert not os.path.exists(os.path.join(checkpoint, "state"))  # the table is the only copy of the orders
