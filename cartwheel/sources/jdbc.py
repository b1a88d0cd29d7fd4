"""Parallel extraction from the order database over JDBC.

Spark splits a numeric key range into ``num_partitions`` strides, one query
per stride, run by the executors in parallel.  The first stride also takes
NULL keys and the last everything above the upper bound, so every row is
read exactly once.  Filters written on the result (key checks, the
watermark's date range) are pushed into each stride's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.schemas import OMS_ORDER_ITEMS, OMS_ORDERS


def custom_schema(schema: T.StructType) -> str:
    """JDBC ``customSchema`` text declaring the column types to read."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, computed by the database (one small query)."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
           .options(**properties).load().first())
    lo, hi = (row["lo"], row["hi"]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def jdbc_options(url: str, table: str, column: str, lower: int, upper: int,
                 num_partitions: int, schema: T.StructType | None,
                 properties: dict[str, str]) -> dict[str, str]:
    """Options of a range-partitioned JDBC read."""
    opts = {
        "url": url, "dbtable": table, "partitionColumn": column,
        "lowerBound": str(lower), "upperBound": str(upper + 1),
        "numPartitions": str(max(1, num_partitions)), "fetchsize": "10000",
        **properties,
    }
    if schema is not None:
        opts["customSchema"] = custom_schema(schema)
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, split_col: str, num_partitions: int,
              schema: T.StructType | None = None, properties: dict[str, str] | None = None,
              bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a whole table in parallel key ranges with declared column types."""
    props = dict(properties or {})
    lower, upper = bounds or key_bounds(spark, url, table, split_col, props)
    opts = jdbc_options(url, table, split_col, lower, upper, num_partitions, schema, props)
    df = spark.read.format("jdbc").options(**opts).load()
    return df.select(*schema.names) if schema is not None else df


def extract_orders(spark: SparkSession, url: str, num_partitions: int = 64,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Order headers from the database, split by order_id."""
    return jdbc_scan(spark, url, "orders", "order_id", num_partitions, OMS_ORDERS, properties)


def extract_order_items(spark: SparkSession, url: str, num_partitions: int = 64,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Order lines from the database, split by order_id."""
    return jdbc_scan(spark, url, "order_items", "order_id", num_partitions, OMS_ORDER_ITEMS,
                     properties)
