"""Physical plans: top-1 pushed before the shuffle, filters at the scan, no Python."""

from cartwheel.jobs import fact as fact_jobs
from cartwheel.jobs import orders as order_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_uses_group_limit(spark, sf0001):
    text = plan(fact_jobs.order_fact_frame(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_key_filters_reach_the_scan(spark, sf0001):
    text = plan(order_jobs.extract_orders(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)]" in text


def test_no_python_in_the_fact(spark, sf0001):
    text = plan(fact_jobs.order_fact_frame(spark, sf0001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text
