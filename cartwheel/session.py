"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Order times carry no zone, so the session zone is pinned to UTC and the
    wall-clock values survive every conversion.  Adaptive execution stays on
    so that joins on the hot product or guest customer are split at run time,
    even where the rows must then be shuffled again to be grouped by that key.
    Shuffles start with many partitions, which adaptive execution joins to
    ones of moderate size, so that a task's memory doesn't grow with the input.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64m")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged tables, state and lineage cuts of the multi-step jobs live here.
    Only a local session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cartwheel-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_plain(df: DataFrame, path: str) -> None:
    """Store long texts for the next step without compression.

    Spark divides a table among tasks by its stored size.  Texts that repeat
    themselves would shrink to little, and one task would then hold many times
    that size.
    """
    df.write.option("compression", "uncompressed").option("parquet.enable.dictionary", "false").parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; any other fault is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return df if schema is None else df.select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path`` with these columns; empty where nothing was written yet."""
    df = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if df is None else df
