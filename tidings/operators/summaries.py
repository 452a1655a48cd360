"""Aggregate reports over posts, search documents and labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.labels import NEGATIVE, NEUTRAL, POSITIVE
from tidings.functions.text import folded_hashtags


def label_split(label_col: str = "sentiment") -> list:
    """positive / negative / neutral counts of a label column."""
    c = F.col(label_col)
    return [F.count_if(c == POSITIVE).cast("bigint").alias("positive"),
            F.count_if(c == NEGATIVE).cast("bigint").alias("negative"),
            F.count_if(c == NEUTRAL).cast("bigint").alias("neutral")]


def post_tags(posts: DataFrame) -> DataFrame:
    """One row per post and distinct lower-cased hashtag it carries."""
    return posts.select("*", F.explode(folded_hashtags(F.col("text"))).alias("tag"))


def top_hashtags(posts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` tags carried by most posts (ties by tag), ``rank`` from 1.

    Counting is a partial-then-final aggregate, so a hot tag costs one row per task; the ordering
    is a distributed top-``n``.
    """
    counts = post_tags(posts.select("post_id", "text")).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    top = counts.orderBy(F.col("posts").desc(), F.col("tag").asc()).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("posts").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", F.col("posts").cast("bigint"))


def hashtag_reach(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per tag and UTC day (HyperLogLog++, relative error ``rsd``)."""
    rows = posts.where(F.col("ts").isNotNull() & F.col("author").isNotNull()).select("post_id", "text", "author", "ts")
    return (post_tags(rows).groupBy("tag", F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("author", rsd).cast("bigint").alias("authors")))


def geo_grid(posts: DataFrame, labels: DataFrame, cell: int = 10) -> DataFrame:
    """Posts per ``cell``-degree map cell, split by label (``labels``: post_id, label)."""
    located = posts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("post_id", "lon", "lat")
    return (located.join(labels, "post_id")
            .groupBy((F.floor(F.col("lon") / cell) * cell).cast("int").alias("cell_lon"),
                     (F.floor(F.col("lat") / cell) * cell).cast("int").alias("cell_lat"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("posts"), *label_split("label")))
