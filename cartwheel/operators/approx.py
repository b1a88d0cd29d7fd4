"""Approximate aggregates that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, log_entries: int = 14,
                    out: str = "approx_count") -> DataFrame:
    """Distinct non-null values per group, from one Theta sketch of ``2 ** log_entries`` entries each.

    The sketches are merged from one partial sketch per task and group.  They
    are exact until they are full, and off by about 1 % beyond.
    """
    sketch = F.theta_sketch_agg(F.col(col), F.lit(log_entries))
    return df.groupBy(*group).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, group: Sequence[str], col: str,
                     probs: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Per-group approximate percentiles (rank error about 1/accuracy) and exact count."""
    q = F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy)
    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("__q"))
    return agg.select(*group, "n_rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, out: str = "est_count") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counts come from one grouped aggregation with map-side partial counts, so
    a key on a tenth of all rows costs one partial row per task; the result is
    exact, which is within any error bound.  The overall row count is a single
    scalar brought to the driver.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = df.count()
    return counts.where(F.col(out) >= F.lit(min_share * total))
