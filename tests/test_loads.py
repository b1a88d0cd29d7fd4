"""Partition writes, watermark state and resumable schedules."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cartwheel.jobs.fact import order_fact
from cartwheel.plans.loads import Warehouse, write_feedback
from cartwheel.sinks.partitions import append_partitions, overwrite_table, replace_partitions
from cartwheel.sources import tables


def batch(spark, day, ids):
    return spark.createDataFrame([(i, f"v{i}", day) for i in ids], "id bigint, v string, part_dt date")


def contents(spark, path):
    return sorted((r.id, r.part_dt) for r in spark.read.parquet(path).collect())


def test_replace_only_batch_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    replace_partitions(batch(spark, d1, [1, 2]).unionByName(batch(spark, d2, [3])), path)
    replace_partitions(batch(spark, d2, [4, 5]), path)
    replace_partitions(batch(spark, d2, [4, 5]), path)
    replace_partitions(batch(spark, d2, []), path)
    assert contents(spark, path) == [(1, d1), (2, d1), (4, d2), (5, d2)]


def test_append_keeps_rerun_duplicates(spark, scratch):
    path = os.path.join(scratch, "t")
    d1 = dt.date(2024, 1, 1)
    append_partitions(batch(spark, d1, [1]), path)
    append_partitions(batch(spark, d1, [1]), path)
    assert contents(spark, path) == [(1, d1), (1, d1)]


def test_failed_refresh_keeps_the_old_table(spark, scratch):
    path = os.path.join(scratch, "fact")
    overwrite_table(spark.range(3), path)
    with pytest.raises(Exception):
        overwrite_table(spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id"))), path)
    assert spark.read.parquet(path).count() == 3
    overwrite_table(spark.read.schema("id long").parquet(path).where("id > 0").select("id"), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_corrupt_records_of_many_tasks_share_a_file_per_load(spark, scratch):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    text = "order_id,customer_id,feedback_text,rating,feedback_date\n1,2,good,5,2024-01-01\nbroken\n"  # corrupted for the test
    rows = [(f"{i}/{d}", f"{i}.csv", text, d, d) for i in range(8) for d in days]
    objects = spark.createDataFrame(rows, "object_key string, file_name string, content string, file_date date, part_dt date")
    wh = Warehouse(scratch)
    write_feedback(wh, objects.repartition(8))
    rejects = spark.read.parquet(wh.path("feedback_rejects"))
    assert rejects.count() == 16 and rejects.select("object_key").distinct().count() == 16
    for day in days:
        names = os.listdir(os.path.join(wh.path("feedback_rejects"), f"part_dt={day}"))
        assert len([n for n in names if n.endswith(".parquet")]) == 1
