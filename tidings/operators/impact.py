"""How the mood of an index changes around given moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.labels import NEGATIVE, POSITIVE

DAY = 86_400
SUMS = ["docs", "balance"]


def sums_before(documents: DataFrame, moments: DataFrame) -> DataFrame:
    """Documents of an index before each moment, and their positive less their negative ones.

    ``documents`` has ``index_name``, ``second`` and ``sentiment``, ``moments`` distinct (``index_name``, ``second``). Both
    are reduced to one row per index and second before they are ordered, so a day of the busiest index is at
    most 86,400 rows in a task; the sums of earlier days are added from a table with one row per day.
    """
    balance = (F.when(F.col("sentiment") == POSITIVE, 1).when(F.col("sentiment") == NEGATIVE, -1).otherwise(0))
    counted = (documents.select("index_name", "second", F.lit(1).alias("docs"), balance.alias("balance"), F.lit(False).alias("asked"))
               .unionByName(moments.select("index_name", "second", F.lit(0).alias("docs"), F.lit(0).alias("balance"),
                                           F.lit(True).alias("asked")))
               .groupBy("index_name", F.floor(F.col("second") / DAY).alias("day"), "second")
               .agg(*[F.sum(c).alias(c) for c in SUMS], F.max("asked").alias("asked")))
    days = counted.groupBy("index_name", "day").agg(*[F.sum(c).alias(c) for c in SUMS])

    def earlier(window: Window, name: str) -> list:
        upto = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(f"{name}_{c}") for c in SUMS]

    within = counted.select("index_name", "day", "second", "asked",
                            *earlier(Window.partitionBy("index_name", "day").orderBy("second"), "day"))
    before = days.select("index_name", "day", *earlier(Window.partitionBy("index_name").orderBy("day"), "past"))
    return (within.where("asked").join(before, ["index_name", "day"])
            .select("index_name", "second", *[(F.col(f"day_{c}") + F.col(f"past_{c}")).alias(c) for c in SUMS]))


def mood_shift(posts: DataFrame, documents: DataFrame, span_seconds: int = DAY) -> DataFrame:
    """Documents and mean mood of an index in the ``span_seconds`` before and after each post about it.

    ``posts`` has distinct (``post_id``, ``index_name``) with ``account`` and ``second``, the time of posting;
    ``documents`` has distinct (``index_name``, ``doc_id``) with ``second`` and ``sentiment``. A document that is the post
    itself does not count. Moods are null without documents. No post is paired with the documents around it:
    each side is the difference of two running sums.
    """
    edges = posts.select("*", F.explode(F.array(*[F.lit(k * span_seconds) for k in (-1, 0, 1)])).alias("edge")) \
        .withColumn("at", F.col("second") + F.col("edge"))
    sums = sums_before(documents, edges.select("index_name", F.col("at").alias("second")).distinct())
    at = {name: F.col("edge") == k * span_seconds for name, k in (("start", -1), ("post", 0), ("end", 1))}
    totals = (edges.join(sums.withColumnRenamed("second", "at"), ["index_name", "at"])
              .groupBy("post_id", "index_name", "account", "second")
              .agg(*[F.max(F.when(here, F.col(c))).alias(f"{name}_{c}") for name, here in at.items() for c in SUMS]))
    own = documents.select("index_name", F.col("doc_id").alias("post_id"), F.col("second").alias("own_second"),
                           F.when(F.col("sentiment") == POSITIVE, 1).when(F.col("sentiment") == NEGATIVE, -1)
                           .otherwise(0).alias("own_balance"))
    away = F.col("own_second") - F.col("second")
    itself = {"before": away.between(-span_seconds, -1), "after": away.between(0, span_seconds - 1)}

    def side(name: str, start: str, end: str) -> list:
        return [(F.col(f"{end}_{c}") - F.col(f"{start}_{c}") - F.when(itself[name], own_part).otherwise(0))
                .cast("bigint").alias(f"{c}_{name}") for c, own_part in (("docs", F.lit(1)), ("balance", F.col("own_balance")))]

    sides = totals.join(own, ["index_name", "post_id"], "left").select(
        "post_id", "index_name", "account", *side("before", "start", "post"), *side("after", "post", "end"))
    return (sides.withColumns({f"mood_{s}": F.try_divide(f"balance_{s}", f"docs_{s}") for s in ("before", "after")})
            .select("post_id", "index_name", "account", "docs_before", "docs_after", "mood_before", "mood_after",
                    (F.col("mood_after") - F.col("mood_before")).alias("shift")))
