"""Cohort and return reports against plain Python over the fact and its lines."""

import random
from bisect import bisect_left
from collections import defaultdict

import pytest

from cartwheel.jobs import fact as jobs
from cartwheel.operators.scores import rank_score


def test_cohorts(spark, sf0001):
    spend, months = defaultdict(float), defaultdict(set)
    for r in jobs.order_fact_frame(spark, sf0001).collect():
        month = r.order_date.date().replace(day=1)
        spend[r.customer_id, month] += r.total_amount or 0.0
        months[r.customer_id].add(month)
    groups = defaultdict(list)
    for (customer, month), amount in spend.items():
        groups[min(months[customer]), month].append(amount)
    got = jobs.customer_ltv_cohorts(spark, sf0001).collect()
    assert {(r.cohort_month, r.order_month): r.n_active for r in got} == {k: len(v) for k, v in groups.items()}
    assert len(got) == len(groups) > 0
    for r in got:
        up_to = sum(sum(v) for (cohort, month), v in groups.items() if cohort == r.cohort_month and month <= r.order_month)
        size = len(groups[r.cohort_month, r.cohort_month])
        assert r.n_customers == size and r.spend == pytest.approx(sum(groups[r.cohort_month, r.order_month]))
        assert r.cumulative_spend == pytest.approx(up_to) and r.spend_per_customer == pytest.approx(up_to / size)


def test_return_rate(spark, sf0001):
    orders, returned = defaultdict(set), defaultdict(set)
    for r in jobs.order_lines_enriched(spark, sf0001).collect():
        orders[r.product_id].add(r.order_id)
        if (r.status or "").strip().upper() == "RETURNED":
            returned[r.product_id].add(r.order_id)
    got = {r.product_id: (r.n_orders, r.n_returned, r.return_rate)
           for r in jobs.product_return_rate(spark, sf0001).collect()}
    assert got == {p: (len(o), len(returned[p]), pytest.approx(len(returned[p]) / len(o))) for p, o in orders.items()}
    assert any(returned.values())


def scores(values):
    ordered = sorted(values)
    return [1 + 5 * bisect_left(ordered, v) // len(ordered) for v in values]


def test_scores_equal_a_sorted_list(spark):
    rng = random.Random(4)
    for values in ([rng.choice([1, 1, 1, rng.randrange(900)]) for _ in range(1000)], [7] * 20, [3, 1, 2], list(range(10)), []):
        df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
        got = df.select("v", rank_score(df, "v", buckets=7).alias("score")).collect()
        assert sorted(map(tuple, got)) == sorted(zip(values, scores(values)))


def test_customer_scores(spark, sf0001):
    orders = defaultdict(list)
    for r in jobs.order_fact_frame(spark, sf0001).collect():
        orders[r.customer_id].append((r.order_date.date(), round(100 * (r.total_amount or 0))))
    want = {c: (max(day for day, _ in o), len(o), sum(cents for _, cents in o)) for c, o in orders.items()}
    ranks = zip(*[scores(column) for column in zip(*want.values())])
    got = {r.customer_id: tuple(r)[1:] for r in jobs.customer_rfm_scores(spark, sf0001).collect()}
    assert {c: (day, n, round(100 * spend), *rest) for c, (day, n, spend, *rest) in got.items()} == {
        c: (*values, *rank) for (c, values), rank in zip(want.items(), ranks)}
