"""Tables kept current by a stream, against a plain dictionary; all rows are made up for the tests."""

import os
import random

from cartwheel.sinks.stream_table import StreamTable


def as_dict(rows):
    return {} if rows is None else {r.id: r.value for r in rows.collect()}


def test_current_rows_through_merges_and_repeated_batches(spark, tmp_path):
    rng = random.Random(3)
    table = StreamTable(spark, str(tmp_path / "table"), "id", buckets=4)
    assert table.current() is None and table.merged_upto() == -1
    want, before = {}, []
    for batch in range(9):
        before.append(dict(want))
        changes = {rng.choice([None, *range(30)]): f"{batch}-{i}" for i in range(12)} if batch != 4 else {}
        frame = spark.createDataFrame(list(changes.items()), "id long, value string")
        table.write(frame, batch)
        want |= changes
        assert as_dict(table.current()) == want
        if batch == 6:
            table.write(frame, batch)  # as after a restart
            assert as_dict(table.current()) == want
    for batch in (0, 1, 5, 8):
        assert as_dict(table.current(before_batch=batch)) == before[batch]
    some = spark.createDataFrame([(3,), (4,), (99,)], "id long")
    assert as_dict(table.current(keys=some)) == {k: v for k, v in want.items() if k in (3, 4)}
    merges = [name for name in os.listdir(tmp_path / "table-merged") if name.startswith("upto=")]
    assert 2 <= len(merges) < 8 and table.merged_upto() > 0


def test_an_unfinished_merge_is_not_read(spark, tmp_path):
    table = StreamTable(spark, str(tmp_path / "table"), "id")
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "id long, value string")
    table.write(frame, 0)
    frame.limit(1).selectExpr("*", "1 AS batch_id", "0 AS bucket").write.partitionBy("bucket").parquet(
        str(tmp_path / "table-merged/upto=1"))
    assert table.merged_upto() == 0 and as_dict(table.current()) == {1: "a", 2: "b"}
    table.write(spark.createDataFrame([(2, "c"), (3, "d")], "id long, value string"), 1)
    assert table.merged_upto() == 1 and as_dict(table.current()) == {1: "a", 2: "c", 3: "d"}


def test_a_merge_writes_each_bucket_once_without_adaptive_execution(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        StreamTable(spark, str(tmp_path / "table"), "id", buckets=3).write(spark.range(1000), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    buckets = list((tmp_path / "table-merged" / "upto=0").glob("bucket=*"))
    assert len(buckets) == 3 and all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)
