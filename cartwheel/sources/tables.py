"""Readers for the raw input tables, always with a declared schema."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import RAW_TABLES


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the schema declared for it."""
    path = os.path.join(folder, f"{name}.parquet")
    return spark.read.schema(RAW_TABLES[name]).parquet(path)


def oms_orders(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, "oms_orders")


def oms_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, "oms_order_items")


def product_responses(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, "product_responses")


def feedback_objects(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, "feedback_objects")


def load_marks(spark: SparkSession, folder: str) -> DataFrame:
    return raw_table(spark, folder, "load_marks")


@dataclass
class RawTables:
    """What the loads read, from recorded tables or straight from the sources.

    ``orders`` and ``items`` come from the order database (``sources.jdbc``),
    ``responses`` from the catalogue API (``sources.rest``) and ``objects``
    from feedback files (``sources.feedback_files.read_objects``).
    """

    orders: DataFrame
    items: DataFrame
    responses: DataFrame
    objects: DataFrame


def recorded(spark: SparkSession, folder: str) -> RawTables:
    """The raw tables stored in ``folder``."""
    return RawTables(oms_orders(spark, folder), oms_order_items(spark, folder),
                     product_responses(spark, folder), feedback_objects(spark, folder))
