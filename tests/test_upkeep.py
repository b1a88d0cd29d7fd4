"""The fact kept up to date load after load."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import rows_of

from cartwheel.jobs import fact as jobs
from cartwheel.plans import fact as fact_plan
from cartwheel.plans.fact import FACT_COLUMNS
from cartwheel.plans.loads import Warehouse, read_staged


def day(n):
    return dt.date(2024, 1, n)


def files(wh):
    return {block: sorted(os.listdir(os.path.join(wh.fact, block))) for block in os.listdir(wh.fact) if "=" in block}


def test_replayed_loads_leave_the_fact_of_a_rebuild(spark, odd, scratch):
    fact = jobs.order_fact_upkeep(spark, odd, scratch, block=500)
    rebuilt = fact_plan.order_fact(*read_staged(spark, Warehouse(scratch)))
    rows = fact.collect()
    assert rows and rows_of(rows, FACT_COLUMNS) == rows_of(rebuilt.collect(), FACT_COLUMNS)
    assert any(r.changed_on > r.added_on for r in rows) and all(r.changed_on >= r.added_on for r in rows)
