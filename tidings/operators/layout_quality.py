"""How well a two-dimensional layout keeps similar posts together."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import StepStore

# Posts per cell at the start, on average.
CELL_POSTS = 4
# Similarities this close count as equal.
SAME = 1e-9


def nearest_points(points: DataFrame, k: int = 10) -> DataFrame:
    """``post_id, near_id`` for the ``k`` nearest other points by (x, y), ties by smaller id; exact.

    Points are compared with those of their own and the eight surrounding grid cells. Who has ``k`` of them
    within one cell's width is done, as nothing nearer can lie outside; the others look again in cells
    twice as wide, until a cell holds the whole layout.
    """
    store = StepStore(points.sparkSession, "nearest_points")
    points = store.save(points.select("post_id", "x", "y"), "points")
    n, x0, x1, y0, y1 = points.agg(F.count("*"), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    found = []
    if not n:
        return points.select("post_id", F.col("post_id").alias("near_id"))
    extent = max(x1 - x0, y1 - y0, 1e-9)
    width, left = extent / max(math.sqrt(n / CELL_POSTS), 1.0), points
    order = Window.partitionBy("post_id").orderBy("apart", "near_id")
    while True:
        cx, cy = F.floor((F.col("x") - x0) / width), F.floor((F.col("y") - y0) / width)
        around = F.explode(F.array(*[F.struct((cx + i).alias("cx"), (cy + j).alias("cy")) for i in (-1, 0, 1) for j in (-1, 0, 1)]))
        others = points.select(F.col("post_id").alias("near_id"), F.col("x").alias("nx"), F.col("y").alias("ny"),
                               F.struct(cx.alias("cx"), cy.alias("cy")).alias("cell"))
        dx, dy = F.col("x") - F.col("nx"), F.col("y") - F.col("ny")
        ranked = (left.select("post_id", "x", "y", around.alias("cell")).join(others, "cell").where("post_id <> near_id")
                  .select("post_id", "near_id", F.sqrt(dx * dx + dy * dy).alias("apart"))
                  .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))
        ranked = store.save(ranked, f"ranked-{len(found)}")
        if width >= extent * 1.0001:  # everything is in the cells around
            return _union([*found, ranked]).select("post_id", "near_id")
        done = ranked.where((F.col("place") == k) & (F.col("apart") <= width)).select("post_id")
        found.append(ranked.join(done, "post_id", "left_semi"))
        left = store.save(left.join(done, "post_id", "left_anti"), f"left-{len(found)}")
        if left.isEmpty():
            return _union(found).select("post_id", "near_id")
        width *= 2


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def kept_neighbors(points: DataFrame, vectors: DataFrame, neighbors: DataFrame, k: int = 10) -> DataFrame:
    """``post_id, kept``: how many of a post's ``k`` nearest points are among its ``k`` most similar posts.

    ``neighbors`` ranks other posts by similarity. A point as similar as the ``k``-th of them counts too.
    Posts with fewer than ``k`` similar others have no row.
    """
    least = neighbors.where(F.col("rank") == k).select("post_id", F.col("similarity").alias("least"))
    pairs = nearest_points(points, k).join(least, "post_id")
    own = vectors.select("post_id", "term", F.col("weight").alias("own"))
    other = vectors.select(F.col("post_id").alias("near_id"), "term", F.col("weight").alias("other"))
    alike = (pairs.join(own, "post_id").join(other, ["near_id", "term"])
             .groupBy("post_id", "near_id", "least").agg(F.sum(F.col("own") * F.col("other")).alias("similarity"))
             .where(F.col("similarity") >= F.col("least") - SAME).groupBy("post_id").count())
    return least.join(alike, "post_id", "left").select("post_id", F.coalesce("count", F.lit(0)).cast("int").alias("kept"))
