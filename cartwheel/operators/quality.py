"""Data-quality scorecard: rows read, failed per check, per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_counts(df: DataFrame, source: str, checks: Sequence[tuple[str, Column]],
                 first_failing: bool = False) -> DataFrame:
    """One row per check: ``n_failed`` and ``n_total`` over the same units.

    With ``first_failing`` a unit counts only under the first check it fails.
    All checks are counted in one aggregation pass over the source.
    """
    aggs, prior = [], F.lit(False)
    for name, failed in checks:
        cond = (failed & ~prior) if first_failing else failed
        aggs.append(F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(name))
        prior = prior | F.coalesce(failed, F.lit(False))
    counted = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    names = [n for n, _ in checks]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return counted.select(
        F.lit(source).alias("source"),
        F.expr(f"stack({len(names)}, {stacked}) AS (check, n_failed)"),
        F.col("__total").alias("n_total"))


def scorecard(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "check", F.col("n_failed").cast("bigint"),
                      F.col("n_total").cast("bigint"))
