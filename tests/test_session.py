"""Session settings that keep single tasks small, whatever the input's size."""

import pytest
from pyspark.sql import functions as F

from cartwheel.session import prepare

ADAPTIVE = "spark.sql.adaptive."


@pytest.fixture()
def small_tasks(spark):
    """A prepared session in which a few kilobytes are already a large task."""
    prepare(spark)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", f"{ADAPTIVE}autoBroadcastJoinThreshold": "-1",
                f"{ADAPTIVE}advisoryPartitionSizeInBytes": "16k", f"{ADAPTIVE}coalescePartitions.minPartitionSize": "1k",
                f"{ADAPTIVE}skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_more_rows_make_more_tasks(small_tasks):
    few, many = (small_tasks.range(n).repartition("id").rdd.getNumPartitions() for n in (10_000, 200_000))
    assert int(small_tasks.conf.get("spark.sql.shuffle.partitions")) < many and few < many


def test_a_hot_key_is_split_though_it_is_grouped_next(small_tasks):
    lines = small_tasks.range(0, 200_000, numPartitions=8).selectExpr("IF(id % 2 = 0, 1, id) AS product_id", "xxhash64(id) AS order_id")
    unknown = lines.join(small_tasks.range(500, 600).toDF("product_id"), "product_id", "left_anti")
    counts = unknown.groupBy("product_id").agg(F.count("*").alias("n_lines"), F.max("order_id"))
    assert max(r.n_lines for r in counts.collect()) == 100_001
    assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()
