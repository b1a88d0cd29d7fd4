"""Catalogue bodies: the Spark flattening against Python's json module."""

import datetime as dt
import json
from collections import Counter

import pytest

from cartwheel.operators.products import stage_products
from cartwheel.sources import tables
from cartwheel.sources.catalogue import fetch_failures, flatten_payloads

FIELDS = ["product_id", "name", "category", "price", "in_stock"]
RESP_SCHEMA = ("response_id bigint, run_date date, fetched_at timestamp, url string, "
               "http_status int, body string")


def price_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def python_flatten(rows):
    out = Counter()
    for r in rows:
        if r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except (TypeError, ValueError):
            continue
        if isinstance(body, list):
            recs = [x if isinstance(x, dict) else {} for x in body]
        elif isinstance(body, dict) and any(isinstance(body.get(c), dict) for c in FIELDS):
            keys = []
            for c in FIELDS:
                for k in (body.get(c) or {}) if isinstance(body.get(c), dict) else {}:
                    if k not in keys:
                        keys.append(k)
            recs = [{c: body[c].get(k) for c in FIELDS if isinstance(body.get(c), dict)} for k in keys]
        elif isinstance(body, dict):
            recs = [body]
        else:
            continue
        for rec in recs:
            pid = rec.get("product_id")
            stock = rec.get("in_stock")
            out[(r["response_id"], pid if isinstance(pid, int) and not isinstance(pid, bool) else None,
                 rec.get("name"), rec.get("category"), price_text(rec.get("price")),
                 stock if isinstance(stock, bool) else None)] += 1
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_flatten_matches_python_json(spark, folder_name, sf001):
    folder = sf001.replace("sf0.01", folder_name)
    responses = tables.product_responses(spark, folder)
    got = Counter((r.response_id, r.product_id, r.name, r.category, r.price_text, r.in_stock)
                  for r in flatten_payloads(responses).collect())
    assert got == python_flatten([r.asDict() for r in responses.collect()])


def made_up_responses(spark):
    # Made-up API responses for the test: the three body shapes, a truncated
    # body followed by a good retry, an error status and an HTML page.
    t = lambda m: dt.datetime(2024, 1, 5, 0, m)
    day = dt.date(2024, 1, 5)
    rows = [
        (1, day, t(1), "u1", 200, '[{"product_id": 1, "name": "A", "price": 4.99, "in_stock": true},'
                                  ' {"product_id": 2, "name": "B", "price": "free", "in_stock": "yes"}'),
        (2, day, t(2), "u1", 200, '[{"product_id": 1, "name": "A", "price": 4.99, "in_stock": true},'
                                  ' {"product_id": 2, "name": "B", "price": "3.50", "in_stock": 0}]'),
        (3, day, t(1), "u2", 200, '{"product_id": {"0": 5, "1": 6}, "name": {"0": "E", "1": "F"},'
                                  ' "price": {"0": -1.0, "1": 0}, "in_stock": {"0": false, "1": null}}'),
        (4, day, t(1), "u3", 503, '{"error": "upstream timeout"}'),
        (5, day, t(1), "u4", 200, '{"product_id": 9, "name": "I", "price": true}'),
        (6, day, t(2), "u5", 200, "<html>busy</html>"),
    ]
    return spark.createDataFrame(rows, RESP_SCHEMA)


def test_made_up_shapes_and_staging(spark):
    responses = made_up_responses(spark)
    flat = {(r.response_id, r.product_id): r for r in flatten_payloads(responses).collect()}
    assert (1, 1) not in flat
    assert flat[(3, 5)].price_text == "-1.0" and flat[(3, 5)].in_stock is False
    assert flat[(3, 6)].price_text == "0" and flat[(3, 6)].in_stock is None
    assert flat[(2, 2)].in_stock is None and flat[(5, 9)].price_text == "true"
    staged = {r.product_id: r for r in stage_products(responses, dt.date(2024, 1, 5)).collect()}
    assert sorted(staged) == [1, 2, 6]
    assert staged[2].price == 3.5 and staged[6].price == 0.0
    failures = {r.response_id: (r.reason, r.recovered) for r in fetch_failures(responses).collect()}
    assert failures == {1: ("bad_json", True), 4: ("http_503", False), 6: ("bad_json", False)}


def test_bodies_with_several_values_or_repeated_keys(spark):
    # Made up for the test: only a body that is one JSON value is usable.
    bodies = ['{"product_id": 1}\n{"product_id": 2}', '[{"product_id": 1}][{"product_id": 2}]',
              '{"product_id": 1} done', '{"product_id": 1},{"product_id": 2}', "", None,
              ' [{"product_id": 7, "name": "]["}] \n',
              '{"product_id": {"0": 8, "1": 9, "2": 10, "3": 11}, "name": {"0": "old"}, "name": {"0": "new"},'
              ' "in_stock": {"0": true, "1": "true", "2": 1, "3": false}}']
    t = dt.datetime(2024, 1, 5)
    responses = spark.createDataFrame([(i, t.date(), t, f"u{i}", 200, b) for i, b in enumerate(bodies)], RESP_SCHEMA)
    got = sorted((r.response_id, r.product_id, r.name, r.in_stock) for r in flatten_payloads(responses).collect())
    assert got == [(6, 7, "][", None), (7, 8, "new", True), (7, 9, None, None), (7, 10, None, None),
                   (7, 11, None, False)]
    assert {r.response_id for r in fetch_failures(responses).collect()} == set(range(6))
