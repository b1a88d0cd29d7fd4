"""Scores from 1 up that rank all rows of a table together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_score(df: DataFrame, value: str, groups: int = 5, buckets: int = 200) -> Column:
    """``1 + floor(groups * smaller / all)``, where ``smaller`` counts the rows with a smaller ``value``.

    The distinct values are ranked in ``buckets`` ranges at once, each in a task
    of its own.  Only the smallest value of each score comes to the driver, so
    scoring the rows needs no join.  ``value`` holds no NULLs.
    """
    counts = df.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    edges = counts.agg(F.percentile_approx("value", [i / buckets for i in range(1, buckets)])).first()[0] or []
    limits = F.array(*map(F.lit, sorted(set(edges))))
    ranged = counts.withColumn("bucket", F.size(F.filter(limits, lambda edge: edge < F.col("value"))))
    before, offsets = 0, [0] * (buckets + 1)
    for bucket, n in sorted(map(tuple, ranged.groupBy("bucket").agg(F.sum("n")).collect())):
        offsets[bucket], before = before, before + n
    if not before:
        return F.lit(1)
    earlier = Window.partitionBy("bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.element_at(F.lit(offsets), F.col("bucket") + 1) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    starts = (ranged.select("value", F.floor(smaller * groups / before).cast("int").alias("score"))
              .groupBy("score").agg(F.min("value").alias("value")).collect())
    return F.greatest(F.lit(1), *[F.when(F.col(value) >= F.lit(s.value), s.score + 1) for s in starts])
