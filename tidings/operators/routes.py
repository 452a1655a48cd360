"""Per-hashtag routing: filter terms, topic and index names, and the fan-out of posts to topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import TEXT_TOPIC, index_name, topic_name, track_term
from tidings.functions.sizing import broadcast_if_small
from tidings.functions.text import folded_hashtags
from tidings.operators.ingest import valid_post_messages


def hashtag_routes(tracked: DataFrame) -> DataFrame:
    """Filter term, topic and index name of every tracked hashtag."""
    h = F.col("hashtag")
    return tracked.select(h, track_term(h).alias("track"), topic_name(h).alias("topic"),
                          index_name(h).alias("index_name"))


def fanout(posts: DataFrame, tracked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (post, tracked hashtag it carries as a whole tag, any case): ``topic, post_id, value`` and ``keep``.

    Each post's distinct folded tags are exploded and equi-joined with the folded tracked hashtags,
    so 'spark' and 'Spark' both receive a '#spark' post.
    """
    tags = posts.select("post_id", "value", *keep, F.explode(folded_hashtags(F.col("text"))).alias("tag"))
    routes = broadcast_if_small(tracked.select(F.lower(F.col("hashtag")).alias("tag"), "hashtag"))
    return tags.join(routes, "tag").select(topic_name(F.col("hashtag")).alias("topic"), "post_id", "value", *keep)


def missing_messages(messages: DataFrame, tracked: DataFrame) -> DataFrame:
    """Posts that are not on the topic of a tracked hashtag they carry: ``topic, post_id, value``.

    The topics a post is on are gathered with its first message, so messages are parsed and shuffled once.
    """
    position = F.struct("timestamp", "topic", "partition", "offset")
    posts = (valid_post_messages(messages).groupBy("post_id")
             .agg(F.min_by(F.struct("value", "text"), position).alias("p"), F.collect_set("topic").alias("present"))
             .select("post_id", "p.value", "p.text", "present"))
    wanted = fanout(posts, tracked, keep=["present"])
    return wanted.where(~F.array_contains("present", F.col("topic"))).select("topic", "post_id", "value")


def geo_english_messages(posts: DataFrame) -> DataFrame:
    """Text of located English posts as plain-text topic messages: ``post_id, topic, value``."""
    from tidings.operators.filters import in_bbox

    return (posts.where((F.col("lang") == "en") & in_bbox(F.col("lon"), F.col("lat")))
            .select("post_id", F.lit(TEXT_TOPIC).alias("topic"), F.encode(F.col("text"), "UTF-8").alias("value")))
