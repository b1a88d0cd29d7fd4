"""Values and records that must not be read as something else; all rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.functions.feedback import parse_feedback_date
from cartwheel.functions.orders import parse_order_ts
from cartwheel.functions.products import valid_price
from cartwheel.schemas import conform_types
from cartwheel.sources.catalogue import flatten_payloads, with_fetch_status
from cartwheel.sources.feedback_files import corrupt_feedback, file_date, parse_feedback

HEADER = "order_id,customer_id,feedback_text,rating,feedback_date\n"


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_trailing_line_breaks_and_number_suffixes_are_refused(spark):
    assert one(spark, "2024-01-05 10:00:00", parse_order_ts) == dt.datetime(2024, 1, 5, 10)
    assert one(spark, "2024-01-05 10:00:00\n", parse_order_ts) is None
    assert one(spark, "2024-01-05\n", parse_feedback_date) is None
    assert one(spark, "feedback_2024_01_05.csv\n", file_date) is None
    assert [one(spark, v, valid_price) for v in ("4", " 4.50 ", "1e2", ".5", "4d", "3f", "0x1p1", "Infinity", "1e999", "", None)] == [
        True, True, True, True, False, False, False, False, False, False, False]


def feedback(spark, body):
    return spark.createDataFrame([("k", "feedback_2024_01_05.csv", HEADER + body)], "object_key string, file_name string, content string")


def test_short_records_are_quarantined_and_stray_quotes_kept(spark):
    body = '1,10\n2,20,5" screen,5,2024-01-01\n3,30,"a ""b""\nc",4d,2024-01-01\r\n4,40,"x"y,3,x\n5,50,"open,2,z'
    objects = feedback(spark, body)
    rows = {r.order_id: (r.feedback_text, r.rating) for r in parse_feedback(objects).collect()}
    assert rows == {2: ('5" screen', 5.0), 3: ('a "b"\nc', None), 4: ("xy", 3.0), 5: ('"open', 2.0)}
    bad = sorted((r.row_no, r.reason, r.raw) for r in corrupt_feedback(objects).collect())
    assert [(n, reason) for n, reason, _ in bad] == [(1, "field_count"), (3, "bad_rating")]
    assert bad[0][2] == "1,10"


def test_catalogue_bodies_with_repeated_keys_and_prices_as_written(spark):
    bodies = ['[{"product_id": 1, "name": "a", "price": 1.10, "price": 1e2}]', '{"product_id": 2, "price": 1.10}',
              '{"product_id": {"0": 3}, "price": {"0": 2.50}, "in_stock": {"0": true}}', '[{"product_id": 4}', "[] x", '"text"']
    rows = [(i, dt.date(2024, 1, 5), 200, b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "response_id long, run_date date, http_status int, body string")
    assert {r.response_id: r.reason for r in with_fetch_status(frame).collect()} == {
        0: None, 1: None, 2: None, 3: "bad_json", 4: "bad_json", 5: "bad_json"}
    assert {r.product_id: r.price_text for r in flatten_payloads(frame).collect()} == {1: "1e2", 2: "1.10", 3: "2.50"}


def test_batches_land_in_the_five_types_of_the_warehouse(spark):
    frame = spark.sql("SELECT 1 a, 2L b, 1.5BD c, 1.5F d, 'x' e, true f, DATE'2024-01-05' g, "
                      "TIMESTAMP_NTZ'2024-01-05 01:02:03' h, array(1) i, X'41' j, CAST(1 AS TINYINT) k")
    types = dict(conform_types(frame).dtypes)
    assert types == {"a": "bigint", "b": "bigint", "c": "double", "d": "double", "e": "string", "f": "boolean",
                     "g": "timestamp", "h": "timestamp", "i": "string", "j": "string", "k": "bigint"}
