"""Which nodes links hold together: across a cluster, and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.session import store


def merge(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """The smallest node that the links ``a[i]``-``b[i]`` lead to from each of ``nodes`` nodes."""
    least = np.arange(nodes)
    while len(a):
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        a, b = least[a], least[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return least


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node of ``links``
    (``a``, ``b``).

    Every node points at a smaller one of its component. In each round a node learns where its
    neighbours' pointers lead in two steps, and both it and the node it points at take the
    smallest of these. So whole groups move at once, and the rounds grow with the logarithm of
    the longest chain. Each round is written below ``folder``.
    """

    def kept(rows: DataFrame, name: str) -> DataFrame:
        return store(rows, f"{folder}/{name}")

    def two_steps(points: DataFrame) -> DataFrame:
        onward = points.select(F.col("node").alias("to"), F.col("to").alias("end"))
        return points.join(onward, "to")

    links = kept(links.union(links.select("b", "a")).distinct(), "links")
    first = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("to"))
    now = kept(two_steps(first.withColumn("moved", F.lit(True))), "0")
    rounds = 0
    while not now.filter("moved").isEmpty():
        rounds += 1
        ends = now.select(F.col("node").alias("b"), "end")
        near = links.join(ends, "b").groupBy(F.col("a").alias("node")).agg(F.min("end").alias("near"))
        met = now.join(near, "node").withColumn("near", F.least("near", "end"))
        offers = F.array(
            F.struct("node", F.col("to").alias("was"), F.least("to", "near").alias("to")),
            F.struct(F.col("to").alias("node"), F.lit(None).cast("long").alias("was"), F.col("near").alias("to")),
        )
        points = (
            met.select(F.inline(offers))
            .groupBy("node")
            .agg(F.min("to").alias("to"), F.max("was").alias("was"))
            .select("node", "to", (F.col("to") != F.col("was")).alias("moved"))
        )
        now = kept(two_steps(points), str(rounds))
    return now.select("node", F.col("to").alias("component"))
