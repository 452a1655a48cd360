"""Fetched account timelines: merging fetches, recency ranks and the latest posts of target accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.sizing import broadcast_if_small
from tidings.functions.text import account_key, parse_post_time
from tidings.operators.series import ranked

CURRENT_FIELDS = ["account", "created_at", "text", "lang", "retweet_count", "favorite_count",
                  "in_reply_to_status_id"]


def upsert_timeline(fetches: DataFrame) -> DataFrame:
    """One current row per post id: the values of its latest fetch plus its fetch history.

    Exact copies of a fetch share its ``fetched_at``, so applying a fetch twice changes nothing and
    the result does not depend on the order in which fetches arrive.
    """
    latest = F.max_by(F.struct(*CURRENT_FIELDS), F.col("fetched_at"))
    return (fetches.groupBy("id")
            .agg(latest.alias("cur"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.size(F.collect_set("fetched_at")).cast("bigint").alias("fetches"))
            .select("id", *[F.col(f"cur.{c}").alias(c) for c in CURRENT_FIELDS],
                    "first_fetched_at", "last_fetched_at", "fetches"))


def merge_timeline(current: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge new fetches into a table produced by :func:`upsert_timeline_state`."""
    return merge_states(current.unionByName(upsert_timeline_state(fetches)))


def merge_states(states: DataFrame) -> DataFrame:
    """One row per post from any number of tables produced by :func:`upsert_timeline_state`.

    The state keeps the set of fetch times of each post, so a repeated fetch is a no-op.
    """
    latest = F.max_by(F.struct(*CURRENT_FIELDS), F.col("last_fetched_at"))
    return (states.groupBy("id")
            .agg(latest.alias("cur"),
                 F.array_distinct(F.flatten(F.collect_list("fetch_times"))).alias("fetch_times"))
            .select("id", *[F.col(f"cur.{c}").alias(c) for c in CURRENT_FIELDS],
                    F.array_min("fetch_times").alias("first_fetched_at"),
                    F.array_max("fetch_times").alias("last_fetched_at"),
                    F.size("fetch_times").cast("bigint").alias("fetches"),
                    "fetch_times"))


def upsert_timeline_state(fetches: DataFrame) -> DataFrame:
    """:func:`upsert_timeline` plus the ``fetch_times`` array that makes later merges idempotent."""
    latest = F.max_by(F.struct(*CURRENT_FIELDS), F.col("fetched_at"))
    return (fetches.groupBy("id")
            .agg(latest.alias("cur"), F.array_sort(F.collect_set("fetched_at")).alias("fetch_times"))
            .select("id", *[F.col(f"cur.{c}").alias(c) for c in CURRENT_FIELDS],
                    F.array_min("fetch_times").alias("first_fetched_at"),
                    F.array_max("fetch_times").alias("last_fetched_at"),
                    F.size("fetch_times").cast("bigint").alias("fetches"),
                    "fetch_times"))


def account_posts(fetches: DataFrame) -> DataFrame:
    """Distinct (account, id) with created_at, text and the parsed time ``ts``."""
    return (fetches.groupBy("account", "id")
            .agg(F.min_by(F.struct("created_at", "text"), F.col("fetched_at")).alias("p"))
            .select("account", F.col("id").alias("post_id"), "p.created_at", "p.text",
                    parse_post_time(F.col("p.created_at")).alias("ts")))


def _recency_order():
    return [F.col("ts").desc_nulls_last(), F.col("post_id").desc()]


def timeline_recency(fetches: DataFrame) -> DataFrame:
    """Every distinct (account, post) with its recency rank in the account and the account's post count.

    A dominant account is spread over many tasks, also when its posts share a day or have no date.
    """
    posts = account_posts(fetches)
    ranks = ranked(posts, ["account"], _recency_order(), rank_col="posts_ago")
    totals = posts.groupBy("account").agg(F.count(F.lit(1)).alias("posts"))
    return ranks.join(totals, "account").select("account", "post_id", "posts_ago", F.col("posts").cast("bigint"))


def target_keys(targets: DataFrame) -> DataFrame:
    """Distinct normalised handles of the target accounts."""
    return targets.select(account_key(F.col("account")).alias("target")).where(F.col("target") != "").distinct()


def latest_per_account(fetches: DataFrame, targets: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent distinct posts of each target account, ``posts_ago`` from 1.

    The top-``n`` filter on ``row_number`` lets Spark keep only ``n`` rows per account in each task
    before the shuffle, so the size of the busiest account does not matter.
    """
    keyed = fetches.withColumn("target", account_key(F.col("account")))
    keyed = keyed.join(broadcast_if_small(target_keys(targets)), "target", "left_semi")
    posts = (keyed.groupBy("target", "id")
             .agg(F.min_by(F.struct("account", "created_at", "text"), F.col("fetched_at")).alias("p"))
             .select("target", F.col("id").alias("post_id"), "p.account", "p.created_at", "p.text",
                     parse_post_time(F.col("p.created_at")).alias("ts")))
    w = Window.partitionBy("target").orderBy(*_recency_order())
    return (posts.withColumn("posts_ago", F.row_number().over(w))
            .where(F.col("posts_ago") <= n)
            .select("account", "post_id", "created_at", "text", F.col("posts_ago").cast("int")))


def distinct_posts(fetches: DataFrame) -> DataFrame:
    """One (post_id, text) per distinct timeline id; all copies of an id carry the same text."""
    return (fetches.groupBy("id")
            .agg(F.min_by("text", F.col("fetched_at")).alias("text"))
            .select(F.col("id").alias("post_id"), "text"))


def union_timelines(*frames: DataFrame) -> DataFrame:
    """Concatenate timeline fetches kept as separate inputs, by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
