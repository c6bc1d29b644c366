"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.session import stored_table

#: Edges per task; the graph is often far smaller than the table it comes from.
EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the smallest node reachable.

    Two steps repeat until nothing changes: every node ties its larger
    neighbours to its smallest one, then every node ties its smaller
    neighbours to the smallest. The number of edges never grows, the number of
    repetitions grows with the logarithm of the graph's size, and a node with
    very many neighbours only meets partial minima and splittable joins: the
    minima are written before they are joined, because adaptive execution does
    not split a join whose other side is still being aggregated.
    """
    links = stored_table(edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    tasks = math.ceil((links.count() + 1) / EDGES_PER_TASK)
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = stored_table(both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
                              .coalesce(tasks), "lowest")
        large = both.where("root > node").join(lowest, "node").select(
            F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        large = stored_table(large.coalesce(tasks), "large-star")
        lowest = stored_table(large.groupBy("node").agg(F.min("root").alias("low")).coalesce(tasks), "lowest")
        small = large.join(lowest, "node").where("root != low").select(
            F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored_table(small.unionByName(lowest.withColumnRenamed("low", "root")).distinct()
                             .coalesce(tasks), "links")
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            roots = links.select(F.col("root").alias("node"), "root").distinct()
            return links.unionByName(roots)
