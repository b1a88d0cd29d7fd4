"""Connected components, inside one task and over a whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest reachable index of each of ``n`` nodes under the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node, root`` with the smallest node as root.

    ``links`` holds pairs ``a, b`` of integers.  Each pass hangs the larger
    neighbours of every node, and then the smaller ones, on its smallest
    neighbour, until only stars are left.  The passes grow with the logarithm
    of the number of links; a node with very many neighbours only takes part
    in a minimum and in a join that adaptive execution splits.  The roots
    themselves are not listed, nor are links of a node to itself.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, seen = stored(links.distinct(), "links"), None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b != low").select("b", "low")
        links = stored(smaller.union(low).toDF("a", "b").distinct(), "links")
