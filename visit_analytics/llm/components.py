"""Connected components of a graph given as links, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visit_analytics.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id it is connected with) for every end of a link.

    ``links`` has bigint columns ``a`` and ``b``. Each round links the neighbours
    of every node to the smallest of them, first the larger ones, then the
    smaller ones (alternating large and small stars). The number of links never
    grows, and the rounds grow with the logarithm of the nodes. A node's
    neighbours are never gathered in one row: the smallest is found by a partial
    aggregation and joined back.
    """

    def star(edges: DataFrame, large: bool) -> DataFrame:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        if large:
            both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
        else:
            both = both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        joined = both.join(low, "u")
        if large:
            moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
                low.select(F.col("u").alias("a"), F.col("m").alias("b"))
            )
        return moved.where("a <> b").distinct()

    edges = materialize(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        edges = materialize(star(star(edges, True), False))
        # Finished when every node hangs on a root only; the sums tell a change.
        row = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    leaves = edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct()
    return leaves.unionByName(roots)
