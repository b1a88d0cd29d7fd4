import hashlib
import os

from cartwheel.llm.warc import read_archives, write_archives

LONG = "<p>" + "é" * 60 + "</p>"
ROWS = [(5, "http://a/ b\r\nX: y", LONG), (3, None, LONG), (9, "u", LONG), (9, "u", LONG), (3, "v", LONG),
        (1, "u", "short"), (2, "u", "short"), (4, "u", None), (6, "u", ""), (None, "u", LONG),
        (7, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" * 9), (8, "u", "\r\n\r\n" * 40), (10, "u", "\r\n\r\n" * 40),
        (11, "u", "x\r\n" * 70_000), (12, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: x\r\n\r\n" * 9)]
# Payloads and addresses that end in a part of what separates records.
SEPARATOR = "\r\n\r\nWARC/1.1\r\n"
ROWS += [(20 + i, f"http://a/{SEPARATOR.strip()}" if i % 2 else "u", f"{i} " * 60 + SEPARATOR[:i]) for i in range(len(SEPARATOR) + 1)]


def test_pages_come_back_and_repeats_point_to_the_first(spark, scratch):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").selectExpr("*", "1 AS digest", "2 AS id")
    write_archives(pages.repartition(3), path := os.path.join(scratch, "archive"))
    rows = read_archives(spark, path).collect()
    want = []
    for page_id, _, html in ROWS:
        data = (html or "").encode()
        first = min(i for i, _, h in ROWS if i is not None and (h or "") == (html or ""))
        refers = first if len(data) >= 100 and page_id is not None and page_id != first else None
        want.append((page_id or 0, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers or 0,
                     None if refers else html or ""))
    got = [(r.id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to or 0, r.payload) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    write_archives(pages.where("false"), path := os.path.join(scratch, "empty"))
    assert read_archives(spark, path).count() == 0
