"""Feedback reports against plain Python over the parsed records."""

import datetime as dt
import re
from collections import Counter

import pytest

from cartwheel.jobs import feedback as jobs
from cartwheel.sources import tables
from cartwheel.sources.feedback_files import FILE_NAME_PATTERN, parse_feedback

DATE_FORMS = [(r"(\d{4})-(\d{1,2})-(\d{1,2})", (0, 1, 2)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (0, 1, 2)),
              (r"(\d{1,2})/(\d{1,2})/(\d{4})", (2, 0, 1)),
              (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", (0, 1, 2))]


def py_date(text):
    if text is None:
        return None
    for pattern, (y, m, d) in DATE_FORMS:
        g = re.fullmatch(pattern, text)
        if g and text.isascii():
            v = [int(x) for x in g.groups()]
            try:
                if len(v) == 6:
                    dt.datetime(*v)
                return dt.date(v[y], v[m], v[d])
            except ValueError:
                return None
    return None


def file_day(name):
    g = re.match(FILE_NAME_PATTERN, name)
    try:
        return dt.date(*map(int, g.groups())) if g else None
    except ValueError:
        return None


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


def records(spark, folder):
    return parse_feedback(tables.feedback_objects(spark, folder), extra=["file_date", "uploaded_at"]).collect()


def test_duplicate_report(spark, folder):
    by = {}
    for r in records(spark, folder):
        if r.order_id is not None:
            by.setdefault(r.order_id, []).append(r)
    want = {}
    for oid, rs in by.items():
        if len(rs) >= 2:
            same = Counter((r.customer_id, r.feedback_text, r.rating, r.feedback_date) for r in rs)
            want[oid] = (oid, len(rs), len({r.object_key for r in rs}), len({r.feedback_text for r in rs}),
                         max(same.values()) >= 2, min(r.filename for r in rs), max(r.filename for r in rs))
    got = {r.order_id: tuple(r) for r in jobs.duplicate_feedback_report(spark, folder).collect()}
    assert got == want


def test_customer_mismatch(spark, folder):
    customers = {}
    for o in tables.oms_orders(spark, folder).collect():
        if o.order_id is not None and o.customer_id is not None:
            customers.setdefault(o.order_id, set()).add(o.customer_id)
    want = {(r.object_key, r.row_no): (r.order_id, r.customer_id, min(customers[r.order_id]))
            for r in records(spark, folder)
            if r.order_id in customers and r.customer_id not in customers[r.order_id]}
    got = {(r.object_key, r.row_no): (r.order_id, r.feedback_customer, r.order_customer)
           for r in jobs.feedback_customer_mismatch(spark, folder).collect()}
    assert got == want


def test_late_rows(spark, folder):
    want = {}
    for r in records(spark, folder):
        fd = py_date(r.feedback_date)
        up = r.uploaded_at.astimezone(dt.timezone.utc).date() if r.uploaded_at.tzinfo else r.uploaded_at.date()
        if (fd is not None and fd < r.file_date) or up > r.file_date:
            want[(r.object_key, r.row_no)] = (r.file_date, fd, (r.file_date - fd).days if fd else None,
                                              (up - r.file_date).days)
    got = {(r.object_key, r.row_no): (r.file_date, r.feedback_date, r.days_late, r.upload_days_late)
           for r in jobs.late_feedback_rows(spark, folder).collect()}
    assert got == want


def test_rating_check(spark, folder):
    want = {}
    for r in records(spark, folder):
        n = want.setdefault(r.object_key, [0, 0, 0, 0])
        n[0] += 1
        if r.rating is None:
            n[3] += 1
        elif 1 <= r.rating <= 5:
            n[1] += 1
        else:
            n[2] += 1
    got = {r.object_key: [r.n_rows, r.n_valid, r.n_voided, r.n_missing]
           for r in jobs.feedback_rating_check(spark, folder).collect()}
    assert got == want


def test_skipped_files(spark, folder):
    runs = [dt.date(2024, 1, 9), dt.date(2024, 2, 1)]
    windows = [(dt.date(2024, 1, 2), runs[0]), (dt.date(2024, 1, 25), runs[1])]
    want = {}
    for o in tables.feedback_objects(spark, folder).select("object_key", "file_name").collect():
        day = file_day(o.file_name)
        if day is None:
            want[o.object_key] = "bad_name"
        elif any(a <= day <= b for a, b in windows):
            continue
        else:
            want[o.object_key] = "after_last_run" if day > runs[-1] else "too_old"
    got = {r.object_key: r.reason for r in jobs.skipped_feedback_files(spark, folder).collect()}
    assert got == want
