"""Top-1-per-key selection used by every current-state view.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key: a key holding a third of all rows
does not land whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (NULL keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1)
            .drop("__rn"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Current row per key: ``order`` lists the newest-first sort, ties last."""
    return first_per_key(df, keys, order)
