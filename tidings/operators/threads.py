"""Reply threads: which post a chain of replies started from, and how its mood differs from the replies'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import StepStore


def thread_tops(posts: DataFrame) -> DataFrame:
    """The top post above every reply: ``id, top, depth`` (steps from the reply to the top).

    ``posts`` has one row per ``id`` with ``in_reply_to_status_id``; only a smaller id counts as a post replied
    to, so there are no circles. Each round lets a reply jump to where the post above it has got to, which
    doubles the length of its jump: a chain of a million replies takes 20 rounds. Replies that have reached
    their top are not joined again. Each round is a written table, so lineage stays short.
    """
    store = StepStore(posts.sparkSession, "threads")
    jumps = store.save(posts.where("in_reply_to_status_id < id")
                       .select("id", F.col("in_reply_to_status_id").alias("top"), F.lit(1).alias("depth"),
                               F.lit(False).alias("done")))
    while not jumps.where("NOT done").isEmpty():
        above = jumps.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                             F.col("done").alias("ended"))
        moved = (jumps.where("NOT done").join(above, "top", "left")
                 .select("id", F.coalesce("next", "top").alias("top"),
                         (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("ended", F.lit(True)).alias("done")))
        jumps = store.save(jumps.where("done").unionByName(moved))
    return jumps.select("id", "top", "depth")


def reply_threads(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per thread with a reply: its size, accounts, depth, and the mood of its top post and of its replies.

    ``posts`` has one row per ``id`` with ``account`` and ``in_reply_to_status_id``; ``scores`` has ``post_id`` and
    ``compound``. Posts are first summed up per thread and account, so a thread of any size is no single group.
    """
    depth = F.coalesce("depth", F.lit(0))
    members = (posts.select("id", "account").join(thread_tops(posts), "id", "left")
               .join(scores.select(F.col("post_id").alias("id"), "compound"), "id", "left")
               .select(F.coalesce("top", "id").alias("thread_id"), "account", depth.alias("depth"), "compound"))
    is_reply = F.col("depth") > 0
    per_account = members.groupBy("thread_id", "account").agg(
        F.count_if(is_reply).alias("replies"), F.max("depth").alias("depth"),
        F.max(F.when(~is_reply, F.col("compound"))).alias("top_compound"),
        F.sum(F.when(is_reply, F.col("compound"))).alias("compounds"),
        F.count(F.when(is_reply, F.col("compound"))).alias("scored"))
    return (per_account.groupBy("thread_id")
            .agg(F.sum("replies").alias("replies"), F.count("account").alias("accounts"), F.max("depth").alias("depth"),
                 F.max("top_compound").alias("top_compound"),
                 F.try_divide(F.sum("compounds"), F.sum("scored")).alias("replies_compound"))
            .where("replies > 0"))
