"""Search documents of the tracked hashtags' topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import index_name, topic_name
from tidings.functions.sizing import broadcast_if_small
from tidings.operators import ingest, scoring


def indexed_topics(tracked: DataFrame) -> DataFrame:
    """Topic and index name of each tracked hashtag."""
    return broadcast_if_small(tracked.select(topic_name(F.col("hashtag")).alias("topic"),
                                             index_name(F.col("hashtag")).alias("index_name")))


def search_documents(messages: DataFrame, topics: DataFrame, polarity_lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One document per index and post on the topics of :func:`indexed_topics`, labelled by polarity.

    Columns: ``index_name, doc_id, author, date, message, sentiment`` and ``position``, the place of the
    post's first message in the index, by which documents of several inputs can be merged.
    """
    rows = ingest.valid_post_messages(messages.join(topics, "topic", "left_semi")).join(topics, "topic")
    position = F.struct("timestamp", "topic", "partition", "offset")
    docs = (rows.groupBy("index_name", "post_id")
            .agg(F.min_by(F.struct("author", "created_at", "text"), position).alias("p"), F.min(position).alias("position"))
            .select("index_name", F.col("post_id").alias("doc_id"), F.col("p.author").alias("author"),
                    F.col("p.created_at").alias("date"), F.col("p.text").alias("message"), "position"))
    # A post may read differently in two indexes, if its messages differ; equal texts are scored once.
    docs = docs.withColumn("text_id", F.struct("doc_id", F.xxhash64("message")))
    texts = docs.select("text_id", "message").dropDuplicates(["text_id"])
    pol = scoring.mean_polarity(texts, polarity_lexicon, modifiers, id_col="text_id", text_col="message")
    return (docs.join(pol.select("text_id", F.col("label").alias("sentiment")), "text_id")
            .select("index_name", "doc_id", "author", "date", "message", "sentiment", "position"))


def merge_documents(documents: DataFrame, fields: list[str]) -> DataFrame:
    """One row per index and document with the ``fields`` of its first message, over any number of inputs."""
    return (documents.groupBy("index_name", "doc_id").agg(F.min_by(F.struct(*fields), "position").alias("d"))
            .select("index_name", "doc_id", *[F.col(f"d.{f}").alias(f) for f in fields]))
