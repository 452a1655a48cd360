"""Jobs over the raw post topics: landing, quarantine, selections, routing, publishing and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import parse_post_time
from tidings.operators import clusters, documents, filters, ingest, routes, scoring, summaries, wordcount
from tidings.session import new_state_dir
from tidings.sources import sinks
from tidings.sources.tables import read_table

WHOLE_WORLD = filters.WHOLE_WORLD


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_messages", spread=True)


def posts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.land_posts(messages(spark, root))


def land_posts(spark: SparkSession, root: str) -> DataFrame:
    """The typed posts table, one row per post id."""
    return posts(spark, root)


def quarantine_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that are not valid posts, with the reason and the bytes unchanged."""
    return ingest.quarantine(messages(spark, root))


def filter_hashtag(spark: SparkSession, root: str, tag: str = "spark") -> DataFrame:
    """Posts carrying ``tag`` as a whole hashtag in any case."""
    return filters.filter_hashtag(posts(spark, root), tag).select("post_id", "text")


def filter_keyword(spark: SparkSession, root: str, keywords: tuple[str, ...] = ("love", "hate")) -> DataFrame:
    """Posts containing any of ``keywords`` as a whole word, one row per (post, keyword)."""
    return filters.filter_keywords(posts(spark, root), keywords)


def filter_bbox(spark: SparkSession, root: str, bbox: tuple[float, float, float, float] = WHOLE_WORLD) -> DataFrame:
    """Posts inside ``bbox`` (west, south, east, north); the default box keeps located posts."""
    return filters.filter_bbox(posts(spark, root), bbox).select("post_id", "lon", "lat")


def filter_language(spark: SparkSession, root: str) -> DataFrame:
    """English posts, each flagged with whether it has a location."""
    return filters.filter_language(posts(spark, root)).select("post_id", "located")


def geo_english_feed(spark: SparkSession, root: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the text of located English posts to the plain-text topic, once per post.

    Messages are appended to the topic folder ``topic_dir`` (a fresh one under the state folder by
    default) keyed by post id; the rows returned are those the folder holds after the run.
    """
    topic_dir = topic_dir or new_state_dir(spark, "geo_english_feed")
    out = routes.geo_english_messages(ingest.raw_posts(messages(spark, root)))
    sinks.publish_once(out, topic_dir, ["post_id"])
    return spark.read.parquet(topic_dir).select("post_id", "topic", "value")


def hashtag_fanout_publish(spark: SparkSession, root: str, topic_dir: str | None = None) -> DataFrame:
    """Route each raw post unchanged to the topic of every tracked hashtag it carries, once per pair."""
    topic_dir = topic_dir or new_state_dir(spark, "hashtag_fanout")
    out = routes.fanout(ingest.raw_posts(messages(spark, root)), read_table(spark, root, "tracked_hashtags"))
    sinks.publish_once(out, topic_dir, ["topic", "post_id"])
    return spark.read.parquet(topic_dir).select("topic", "post_id", "value")


def backfill_hashtag_topics(spark: SparkSession, root: str, topic_dir: str | None = None) -> DataFrame:
    """Publish posts that carry a tracked hashtag but never reached its topic, once per pair.

    A post caught for one hashtag only is missing on the topics of its other ones. Posts that their authors
    deleted are not brought back. Returns the messages that ``topic_dir`` holds after the run.
    """
    topic_dir = topic_dir or new_state_dir(spark, "backfill_hashtag_topics")
    received = messages(spark, root)
    missing = routes.missing_messages(received, read_table(spark, root, "tracked_hashtags"))
    kept = missing.join(ingest.delete_notices(received), "post_id", "left_anti")
    sinks.publish_once(kept, topic_dir, ["topic", "post_id"])
    return spark.read.parquet(topic_dir).select("topic", "post_id", "value")


def hashtag_routes(spark: SparkSession, root: str) -> DataFrame:
    """Filter term, topic and index name of each tracked hashtag."""
    return routes.hashtag_routes(read_table(spark, root, "tracked_hashtags"))


def topic_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition of both topics: offset range, distinct messages, rows and time range."""
    cols = ["topic", "partition", "offset", "timestamp"]
    both = read_table(spark, root, "post_messages").select(*cols).unionByName(
        read_table(spark, root, "text_messages").select(*cols))
    per_offset = both.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).cast("bigint").alias("messages"), F.sum("copies").cast("bigint").alias("rows"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The 20 case-folded hashtags carried by the most posts."""
    return summaries.top_hashtags(posts(spark, root), 20)


def hashtag_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors per hashtag and day."""
    return summaries.hashtag_reach(posts(spark, root))


def hashtag_word_trend(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative word-list counts per hashtag topic and hour of posting."""
    per_topic = ingest.topic_posts(messages(spark, root)).where(F.col("ts").isNotNull())
    cleaned = per_topic.select("topic", F.date_trunc("hour", "ts").alias("hour"),
                               F.regexp_replace("text", r"[^\x00-\x7F]", "").alias("content"))
    wl = wordcount.load_wordlists(read_table(spark, root, "word_lists"))
    polar = wordcount.polar_tokens(cleaned, wl, keep=["topic", "hour"])
    return wordcount.polar_counts(polar, ["topic", "hour"])


def cluster_map(spark: SparkSession, root: str) -> DataFrame:
    """Scatter-map rows of located posts: x, y from the location, cluster from the language rank."""
    located = posts(spark, root).where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("lang").isNotNull())
    points = clusters.rank_values(located.select("post_id", "lang", F.col("lon").alias("x"), F.col("lat").alias("y")),
                                  "lang", "cluster")
    return clusters.cluster_map(points.select("post_id", "cluster", "x", "y"))


# --- search index of hashtag topics -------------------------------------------------------------

def tracked_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic and index name of each tracked hashtag."""
    return documents.indexed_topics(read_table(spark, root, "tracked_hashtags"))


def tracked_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages on the topics of tracked hashtags."""
    return messages(spark, root).join(tracked_topics(spark, root), "topic", "left_semi")


def hashtag_documents(spark: SparkSession, root: str) -> DataFrame:
    """Index documents of every tracked hashtag's topic: one per (index, post id), labelled by polarity."""
    return documents.search_documents(messages(spark, root), tracked_topics(spark, root),
                                      read_table(spark, root, "polarity_lexicon"),
                                      read_table(spark, root, "sentiment_modifiers")).drop("position")


def hashtag_sentiment_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build and export the per-hashtag search documents; returns the documents as written.

    Writes a Parquet copy of the documents and bulk-load files partitioned by index name whose
    ``_id`` is the post id, so loading them again adds no duplicates. Messages that are not valid posts
    go to ``<out_dir>/quarantine``.
    """
    out_dir = out_dir or new_state_dir(spark, "hashtag_sentiment_index")
    ingest.quarantine(tracked_messages(spark, root)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    docs = hashtag_documents(spark, root)
    docs.write.mode("overwrite").partitionBy("index_name").parquet(f"{out_dir}/documents")
    written = spark.read.schema(docs.schema).parquet(f"{out_dir}/documents")
    sinks.write_bulk_index(written, f"{out_dir}/bulk", "index_name", F.col("doc_id"),
                           ["author", "date", "message", "sentiment"])
    return written.select("index_name", "doc_id", "author", "date", "message", "sentiment")


def purge_deleted_posts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Honour delete notices: the documents to remove from the search indexes, with the time of the notice.

    Writes the posts table without the deleted posts to ``<out_dir>/posts``, by day, and delete actions
    for each index to ``<out_dir>/bulk``. A notice holds for copies of the post that arrive later too.
    """
    out_dir = out_dir or new_state_dir(spark, "purge_deleted_posts")
    notices = ingest.delete_notices(messages(spark, root))
    notices.write.mode("overwrite").parquet(f"{out_dir}/notices")
    notices = spark.read.schema(notices.schema).parquet(f"{out_dir}/notices")
    (posts(spark, root).join(notices, "post_id", "left_anti").withColumn("day", F.to_date("ts"))
     .write.mode("overwrite").partitionBy("day").parquet(f"{out_dir}/posts"))
    removed = (ingest.valid_post_messages(tracked_messages(spark, root)).select("topic", "post_id")
               .join(notices, "post_id").join(tracked_topics(spark, root), "topic")
               .groupBy("index_name", F.col("post_id").alias("doc_id")).agg(F.min("deleted_at").alias("deleted_at")))
    removed.write.mode("overwrite").parquet(f"{out_dir}/removed")
    removed = spark.read.schema(removed.schema).parquet(f"{out_dir}/removed")
    sinks.write_bulk_deletes(removed, f"{out_dir}/bulk", "index_name", F.col("doc_id"))
    return removed


def hashtag_sentiment_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Documents per index and posting hour, by sentiment."""
    docs = hashtag_documents(spark, root).withColumn("ts", parse_post_time(F.col("date"))).where(F.col("ts").isNotNull())
    return (docs.groupBy("index_name", F.date_trunc("hour", "ts").alias("hour"))
            .agg(*summaries.label_split("sentiment")))


def author_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Documents per index and author, by sentiment."""
    docs = hashtag_documents(spark, root).where(F.col("author").isNotNull())
    return (docs.groupBy("index_name", "author")
            .agg(F.count(F.lit(1)).cast("bigint").alias("docs"), *summaries.label_split("sentiment")))


def geo_sentiment_grid(spark: SparkSession, root: str) -> DataFrame:
    """Located posts per 10-degree cell, by polarity label."""
    p = posts(spark, root).where("lon IS NOT NULL AND lat IS NOT NULL")  # others need no score
    pol = scoring.mean_polarity(p.select("post_id", "text"), read_table(spark, root, "polarity_lexicon"),
                                read_table(spark, root, "sentiment_modifiers"))
    return summaries.geo_grid(p, pol.select("post_id", "label"))



def ingest_posts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Continuous form of ``land_posts``: stream the post topic into a day-partitioned posts table.

    Runs until the topic is drained (restart with the same ``base`` to resume) and returns the posts
    table, merged by post id; rejected messages are under ``<base>/output/quarantine``.
    """
    from tidings.sources.schemas import ENVELOPE
    from tidings.sources.tables import stream_table
    from tidings.streaming import jobs
    from tidings.streaming.jobs import StreamDirs

    dirs = StreamDirs.under(base or new_state_dir(spark, "ingest_posts"))
    jobs.land_posts(stream_table(spark, root, "post_messages", ENVELOPE), dirs)
    return jobs.landed_posts(spark, dirs)
