"""Connected components of a table of links, by rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: (node, component).

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not matter. Each round first
    hangs the larger neighbours of a node on its smallest neighbour, then does the same with the
    smaller ones, until every link leads to the smallest node of its component. The number of rounds
    grows with the logarithm of the longest chain. Each round is a written table, so no node's
    neighbours are gathered in a task and lineage stays short.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("high"), F.col("least").alias("low")).where("high <> low").distinct())
        hung = written(hung, "links")
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        joined = hung.join(lowest, "high")
        edges = written(
            joined.select("high", F.col("least").alias("low"))
            .unionByName(joined.select(F.col("low").alias("high"), F.col("least").alias("low")))
            .where("high <> low").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
