"""One CSV file cut into many blocks, against Python's csv module."""

import csv
import datetime as dt
import io
import os
import random

import pytest

from cartwheel.plans.feedback_import import import_feedback
from cartwheel.plans.loads import Warehouse
from cartwheel.sources.feedback_files import aligned_records
from cartwheel.sources.large_csv import cut_records

BLOCK_BYTES = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(params=["64", "1000", "100000000"])
def blocks(spark, request):
    """Blocks of this many bytes at most, for the time of a test."""
    names = {BLOCK_BYTES: request.param, "spark.sql.files.openCostInBytes": "1"}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield request.param
    for name in names:
        spark.conf.unset(name)


def made_up_file(n, seed):
    """Made up for the test: quoted line ends, texts that look like records, quotes within fields, blank lines."""
    rng = random.Random(seed)
    texts = ["good", "", '"so, so"', '"he said ""no"""', '"two\nlines"', '"1,2,looks like a record,5,x\n3,4,again,1,y"',
             '5" screen', '"closed" then more', '"\r\n\n"', "äöü 很好", '"' + "long\n" * 60 + '"', '""', '"""\n"""']
    lines = ["order_id,customer_id,feedback_text,rating,feedback_date"]
    for i in range(n):
        lines.append("" if rng.random() < 0.05 else f"{rng.randrange(n // 2)},{i},{rng.choice(texts)},{rng.randrange(7)},2024-01-02")
    return "\ufeff" + "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)


def stored(scratch, text):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_records_equal_those_of_python_at_any_block_size(spark, scratch, blocks):
    text = made_up_file(150, 3)
    want = [r for r in csv.reader(io.StringIO(text[1:], newline="")) if r]
    records = cut_records(spark, stored(scratch, text), os.path.join(scratch, "records"))
    got = {r.record_no: r.fields for r in aligned_records(records).collect()}
    assert got == dict(enumerate(want[1:], 1))
    assert len(want) > 120


def test_stored_records_take_the_room_of_their_text(spark, scratch):
    text = "order_id,feedback_text\n" + "1,the same words each time\n" * 20_000
    folder = os.path.join(scratch, "records")
    cut_records(spark, stored(scratch, text), folder)
    assert sum(os.path.getsize(os.path.join(folder, name)) for name in os.listdir(folder)) > len(text)


def test_import_keeps_the_first_record_of_each_order(spark, scratch, blocks):
    # Made up for the test: an order with two records, records without id and one with a field too many.
    text = ('rating,order_id,feedback_text,customer_id\n9,1,"first,\nnot this: 5,1,x,2\n",10\n4,1,second,10\n'
            '3,,none,\n2,x,"bad, id!",7\n1,2,too,many,fields\n5,3,,8')
    wh = Warehouse(os.path.join(scratch, "warehouse"))
    got = import_feedback(spark, wh, stored(scratch, text), dt.date(2024, 1, 1)).collect()
    rows = {r.order_id: (r.customer_id, r.feedback_text, r.rating, r.feedback_date, r.record_no, r.n_records) for r in got}
    assert rows == {1: (10, "first,\nnot this 5,1,x,2\n", None, None, 1, 2), None: (None, "none", 3.0, None, 3, 2),
                    3: (8, "No feedback provided", 5.0, None, 6, 1)}
    bad = wh.read(spark, "feedback_import_rejects").collect()
    assert {(r.record_no, r.reason) for r in bad} == {(4, "bad_order_id"), (5, "field_count")}


def test_empty_file_stages_nothing(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "warehouse"))
    assert import_feedback(spark, wh, stored(scratch, ""), dt.date(2024, 1, 1)).count() == 0
