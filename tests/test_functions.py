import datetime as dt

from pyspark.sql import functions as F

from cartwheel.functions import (
    clean_text,
    default_text,
    normalize_date,
    null_invalid_rating,
    parse_order_ts,
    price_value,
    script_of,
    to_utc,
    valid_price,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_order_ts_strict(spark):
    got = one_col(spark, [
        "2024-01-05 03:04:05", "2024-1-5 3:4:5", "2024-02-30 10:00:00", "0000-00-00 00:00:00",
        "2024-01-05", "2024-01-05T03:04:05", " 2024-01-05 03:04:05", "2024-01-05 24:00:00",
        "2024-01-05 03:04:60", "not-a-date", None, "2024-01-05  03:04:05"], parse_order_ts)
    assert got[0] == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert got[1] == dt.datetime(2024, 1, 5, 3, 4, 5)
    assert got[2:] == [None] * 10


def test_clean_text_examples_and_idempotence(spark):
    texts = ["Très bien 👍", "好评！", "late - 2/5 #sad", "a\tb\nc", "", None, "Zażółć gęślą, jaźń."]
    once = one_col(spark, texts, clean_text)
    assert once[0] == "Très bien "
    assert once[1] == "好评"
    assert once[2] == "late  25 sad"
    assert once[3] == "a\tb\nc"
    assert once[4] == ""
    assert once[5] is None
    assert once[6] == "Zażółć gęślą, jaźń."
    twice = one_col(spark, once, clean_text)
    assert twice == once


def test_default_text(spark):
    assert one_col(spark, [None, "👍👍", "ok!"], default_text) == ["No feedback provided", "", "ok"]


def test_normalize_date(spark):
    got = one_col(spark, ["2024-01-05", "2024/1/5", "1/5/2024", "2024-01-05 10:11:12", "unknown",
                          "2024-02-30", " 2024-01-05", "", None, "05-01-2024"], normalize_date)
    assert got == ["2024-01-05", "2024-01-05", "2024-01-05", "2024-01-05",
                   None, None, None, None, None, None]


def test_ratings(spark):
    got = one_col(spark, [1.0, 4.5, 5.0, 0.0, 6.0, None], null_invalid_rating, "double")
    assert got == [1.0, 4.5, 5.0, None, None, None]


def test_price_rules(spark):
    texts = ["4.99", "0", "-1.0", "free", "NaN", "true", None, "12"]
    assert one_col(spark, texts, valid_price) == [True, True, False, False, False, False, False, True]
    assert one_col(spark, texts, price_value) == [4.99, 0.0, -1.0, None, None, None, None, 12.0]


def test_script_of(spark):
    got = one_col(spark, ["好评", "ok", "Привет", "123", "カタカナ ok"], script_of)
    assert got == ["cjk", "latin", "other", "none", "cjk"]


def test_to_utc_dst(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 12, 0),), (dt.datetime(2024, 3, 10, 2, 30),),
                                (dt.datetime(2024, 11, 3, 1, 30),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(to_utc(F.col("t"), "America/New_York")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5, 17, 0)
    assert got[1] == dt.datetime(2024, 3, 10, 7, 30)
    assert got[2] == dt.datetime(2024, 11, 3, 5, 30)
