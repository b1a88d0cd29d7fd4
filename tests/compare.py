"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["oms_orders", "oms_order_items", "product_responses", "feedback_objects", "load_marks"]


def norm(v):
    """A value in a form both engines agree on."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def diff(spark_df, expected_cols, expected_rows) -> str:
    """Empty when the Spark rows equal the expected rows as multisets."""
    got = rows_of([r.asDict() for r in spark_df.collect()], expected_cols)
    want = rows_of(expected_rows, expected_cols)
    if got == want:
        return ""
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return f"{sum((want - got).values())} missing e.g. {missing}; {sum((got - want).values())} extra e.g. {extra}"
