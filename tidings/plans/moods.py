"""Jobs that follow the mood on tracked hashtags: around posts of followed accounts, and hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.labels import NEGATIVE, index_name
from tidings.functions.sizing import broadcast_if_small
from tidings.functions.text import account_key, folded_hashtags, parse_post_time
from tidings.operators import alerts, impact, timelines
from tidings.plans import posts, timeline
from tidings.session import StepStore, new_state_dir
from tidings.sources import sinks
from tidings.sources.schemas import ENVELOPE
from tidings.sources.tables import read_table, stream_table
from tidings.streaming import jobs
from tidings.streaming.jobs import StreamDirs


def followed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Dated posts of target accounts with each index they concern: ``post_id, account, second, index_name``."""
    targets = broadcast_if_small(timelines.target_keys(read_table(spark, root, "target_accounts")))
    tracked = read_table(spark, root, "tracked_hashtags").select(
        F.lower("hashtag").alias("tag"), index_name(F.col("hashtag")).alias("index_name")).distinct()
    return (timelines.upsert_timeline(timeline.fetches(spark, root))
            .withColumn("target", account_key(F.col("account"))).join(targets, "target", "left_semi")
            .select(F.col("id").alias("post_id"), "account", F.unix_seconds(parse_post_time(F.col("created_at"))).alias("second"),
                    F.explode(folded_hashtags(F.col("text"))).alias("tag"))
            .where(F.col("second").isNotNull())
            .join(broadcast_if_small(tracked), "tag").select("post_id", "account", "second", "index_name").distinct())


def post_impact(spark: SparkSession, root: str, span_seconds: int = 86_400) -> DataFrame:
    """How the mood on a hashtag changed after a followed account posted about it."""
    dated = (posts.hashtag_documents(spark, root)
             .select("index_name", "doc_id", F.unix_seconds(parse_post_time(F.col("date"))).alias("second"), "sentiment")
             .where(F.col("second").isNotNull()))
    documents = StepStore(spark, "post_impact").save(dated)  # labelled once, read for the sums and for the posts themselves
    return impact.mood_shift(followed_posts(spark, root), documents, span_seconds)


def sentiment_alerts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Watch the hashtag topics for hours with far more negative posts than the day before.

    Streams the topics until they are drained (restart with the same ``base`` to resume) and returns every hour
    with its verdict. New alerts are added to ``<base>/alerts``, each once however often the job runs. Late posts
    count in the hour of their own date.
    """
    base = base or new_state_dir(spark, "sentiment_alerts")
    dirs = StreamDirs.under(base)
    jobs.land_documents(stream_table(spark, root, "post_messages", ENVELOPE), posts.tracked_topics(spark, root),
                        read_table(spark, root, "polarity_lexicon"), read_table(spark, root, "sentiment_modifiers"), dirs)
    hourly = (jobs.landed_documents(spark, dirs).withColumn("hour", F.date_trunc("hour", parse_post_time(F.col("date"))))
              .where(F.col("hour").isNotNull()).groupBy("index_name", "hour")
              .agg(F.count(F.lit(1)).alias("docs"), F.count_if(F.col("sentiment") == NEGATIVE).alias("negative")))
    judged = StepStore(spark, "sentiment_alerts").save(alerts.negative_hours(hourly))
    sinks.publish_once(judged.where("alert"), f"{base}/alerts", ["index_name", "hour"], buckets=1)
    return judged
