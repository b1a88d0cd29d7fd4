"""CSV objects: the Spark parser against Python's csv module."""

import csv
import datetime as dt
import io
import os
import re

import pytest

from cartwheel.sources import tables
from cartwheel.sources.feedback_files import (
    FILE_NAME_PATTERN,
    MISSING_TOKENS,
    corrupt_feedback,
    dated_objects,
    file_window,
    parse_feedback,
    read_objects,
    split_records,
)

OBJ_SCHEMA = "object_key string, file_name string, uploaded_at timestamp, content string"


def python_records(rows):
    out = {}
    for r in rows:
        if not re.match(FILE_NAME_PATTERN, r["file_name"]):
            continue
        text = r["content"][1:] if r["content"].startswith("\ufeff") else r["content"]
        recs = [x for x in csv.reader(io.StringIO(text, newline="")) if x != []]
        header = [h.strip() for h in recs[0]] if recs else []
        for i, fields in enumerate(recs[1:], start=1):
            out[(r["object_key"], i)] = (header, fields)
    return out


def python_parse(rows):
    def as_int(v):
        return int(v) if v is not None and re.fullmatch(r"\s*[+-]?\d+\s*", v) else None

    def as_num(v):
        try:
            return float(v) if v is not None else None
        except ValueError:
            return None

    parsed = {}
    for key, (header, fields) in python_records(rows).items():
        if len(fields) != len(header):
            continue
        vals = {}
        for c in ["order_id", "customer_id", "feedback_text", "rating", "feedback_date"]:
            v = fields[header.index(c)] if c in header else None
            vals[c] = None if v in MISSING_TOKENS else v
        parsed[key] = (as_int(vals["order_id"]), as_int(vals["customer_id"]), vals["feedback_text"],
                       as_num(vals["rating"]), vals["feedback_date"])
    return parsed


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_records_match_python_csv(spark, folder_name, sf001):
    folder = sf001.replace("sf0.01", folder_name)
    objects = tables.feedback_objects(spark, folder)
    got = {(r.object_key, r.row_no): list(r.fields)
           for r in split_records(dated_objects(objects)).select("object_key", "row_no", "fields").collect()}
    want = {k: f for k, (_, f) in python_records(objects.collect()).items()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parse_matches_python(spark, folder_name, sf001):
    folder = sf001.replace("sf0.01", folder_name)
    objects = tables.feedback_objects(spark, folder)
    got = {(r.object_key, r.row_no): (r.order_id, r.customer_id, r.feedback_text, r.rating, r.feedback_date)
           for r in parse_feedback(objects).collect()}
    assert got == python_parse(objects.collect())


def made_up_objects(spark):
    # Made-up file contents for the test: BOM, reordered header, quoted
    # commas and line breaks, doubled quotes, missing tokens, a bad id and a
    # record with one field too many.
    files = [
        ("f/feedback_2024_01_02.csv", "\ufefforder_id,customer_id,feedback_text,rating,feedback_date\r\n"
         '1,10,"Great, really",5,2024-01-02\r\n'
         '2,20,"line one\nline two",4.5,2024/01/02\r\n'
         '#3,30,"He said ""wow""",x,unknown\r\n'
         "4,40,N/A,,\r\n"
         "5,50,too,many,fields,here\r\n"),
        ("f/feedback_2024_01_03.csv", "rating,feedback_date,order_id,channel\n3,1/3/2024,6,web\n"),
        ("f/feedback_2024-01-04.csv", "order_id\n7\n"),
        ("f/feedback_2024_01_05.csv.tmp", "order_id\n8\n"),
        ("f/_SUCCESS", ""),
    ]
    rows = [(k, k.split("/")[-1], dt.datetime(2024, 1, 6), c) for k, c in files]
    return spark.createDataFrame(rows, OBJ_SCHEMA)


def test_made_up_files(spark):
    objects = made_up_objects(spark)
    rows = {(r.object_key, r.row_no): r for r in parse_feedback(objects).collect()}
    a = "f/feedback_2024_01_02.csv"
    assert rows[(a, 1)].feedback_text == "Great, really"
    assert rows[(a, 2)].feedback_text == "line one\nline two" and rows[(a, 2)].rating == 4.5
    assert rows[(a, 3)].order_id is None and rows[(a, 3)].feedback_text == 'He said "wow"'
    assert rows[(a, 3)].rating is None
    assert rows[(a, 4)].feedback_text is None and rows[(a, 4)].rating is None
    assert (a, 5) not in rows
    b = rows[("f/feedback_2024_01_03.csv", 1)]
    assert (b.order_id, b.customer_id, b.rating, b.feedback_date) == (6, None, 3.0, "1/3/2024")
    assert {k[0] for k in rows} == {a, "f/feedback_2024_01_03.csv"}
    bad = {(r.row_no, r.reason) for r in corrupt_feedback(objects).collect()}
    assert bad == {(3, "bad_order_id"), (5, "field_count")}


def test_file_window(spark):
    objects = made_up_objects(spark)
    names = lambda df: sorted(r.file_name for r in df.collect())
    assert names(file_window(objects, dt.date(2024, 1, 3), None, 7)) == [
        "feedback_2024_01_02.csv", "feedback_2024_01_03.csv"]
    assert names(file_window(objects, dt.date(2024, 1, 3), dt.date(2024, 1, 2), 7)) == [
        "feedback_2024_01_03.csv"]
    assert names(file_window(objects, dt.date(2024, 1, 10), None, 7)) == ["feedback_2024_01_03.csv"]


def test_files_on_storage_parse_like_objects(spark, scratch):
    objects = made_up_objects(spark)
    for r in objects.collect():
        target = os.path.join(scratch, r.file_name)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.content)
    from_files = parse_feedback(read_objects(spark, scratch))
    from_table = parse_feedback(objects)
    strip = lambda df: sorted((r.filename, r.row_no, r.order_id, r.feedback_text, r.rating)
                              for r in df.collect())
    assert strip(from_files) == strip(from_table)


def test_window_glob_reads_only_window_files(spark, scratch):
    from cartwheel.sources.feedback_files import window_glob

    for day in range(1, 12):
        with open(os.path.join(scratch, f"feedback_2024_01_{day:02d}.csv"), "w") as fh:
            fh.write("order_id\n%d\n" % day)
    glob = window_glob(dt.date(2024, 1, 10), dt.date(2024, 1, 7), 7)
    assert glob == "feedback_{2024_01_08,2024_01_09,2024_01_10}.csv"
    names = sorted(r.file_name for r in read_objects(spark, scratch, glob).collect())
    assert names == ["feedback_2024_01_08.csv", "feedback_2024_01_09.csv", "feedback_2024_01_10.csv"]


def test_a_record_does_not_carry_its_file(spark):
    files = [("empty", ""), ("header", "order_id\n"), ("two", "order_id,rating\n1,2\n\n3,4")]  # made up
    objects = spark.createDataFrame([(k, "feedback_2024_01_05.csv", None, text) for k, text in files], OBJ_SCHEMA)
    records = split_records(objects)
    assert sorted((r.object_key, r.row_no, r.header, r.fields) for r in records.collect()) == [
        ("two", 1, ["order_id", "rating"], ["1", "2"]), ("two", 2, ["order_id", "rating"], ["3", "4"])]
    plan = records._jdf.queryExecution().executedPlan().toString()
    carried = re.search(r"Generate posexplode\(records#\d+\), \[(.*?)\]", plan).group(1)
    assert "header#" in carried and "records#" not in carried
