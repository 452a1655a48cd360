"""Streaming jobs over topic messages.

Every job takes a streaming DataFrame with the message envelope (from a Kafka source, or a folder of
message files), removes redelivered copies of a (topic, partition, offset), and writes through a sink
that a re-run of the same micro-batch leaves unchanged.

De-duplication is exact by default: the keys seen so far live in the state store (the session
defaults to the RocksDB provider, which keeps them on local disk and in the checkpoint), so the
result is the same however the input is cut into files and batches. A job may instead pass a
``dedupe_delay``: state then only spans that much event time, and rows older than the watermark are
dropped. A Kafka source never re-reads a committed offset, so for it ``dedupe_delay`` costs nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.labels import LIVE_INDEX, sentiment_label
from tidings.functions.text import decode_utf8, strip_non_ascii
from tidings.operators import documents, ingest, scoring, timelines, wordcount
from tidings.sources import sinks
from tidings.sources.schemas import ENVELOPE, TIMELINE
from tidings.streaming import offsets
from tidings.streaming.runner import run

TOTALS = T.StructType([T.StructField("label", T.StringType()), T.StructField("total", T.LongType()),
                       T.StructField("batch_id", T.LongType())])


@dataclass
class StreamDirs:
    """Where a streaming job keeps its checkpoint and its output table."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, base: str) -> "StreamDirs":
        return cls(f"{base}/checkpoint", f"{base}/output")


def dedupe(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Drop redelivered copies of a message: exactly, or within ``delay`` of event time when given."""
    if delay is None:
        return messages.dropDuplicates(ingest.MESSAGE_KEY)
    return (messages.withWatermark("timestamp", delay)
            .dropDuplicatesWithinWatermark(ingest.MESSAGE_KEY))


def contents(messages: DataFrame) -> DataFrame:
    """Valid UTF-8 messages with their ASCII-only text as ``content``."""
    return (messages.select("topic", "partition", "offset", "timestamp",
                            strip_non_ascii(decode_utf8(F.col("value"))).alias("content"))
            .where(F.col("content").isNotNull()))


def _echo(df: DataFrame, enabled: bool) -> None:
    if enabled:
        df.show(truncate=False)


def word_trend(messages: DataFrame, wordlist: DataFrame, dirs: StreamDirs, width: str = "10 seconds",
               echo: bool = False, until_drained: bool = True, seconds: float | None = None) -> None:
    """Positive and negative word counts per window; after each micro-batch the complete window table
    is written to ``dirs.output`` (replacing the previous one) and the running totals can be printed."""
    polar = wordcount.polar_tokens(contents(dedupe(messages)), wordlist, keep=["timestamp"])
    counts = wordcount.windowed_polar_counts(polar, width)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dirs.output)
        _echo(batch.agg(F.sum("positive").alias("positive_total"), F.sum("negative").alias("negative_total")), echo)

    run(counts.writeStream.outputMode("complete").foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def running_totals(messages: DataFrame, wordlist: DataFrame, dirs: StreamDirs, echo: bool = False,
                   until_drained: bool = True, seconds: float | None = None) -> None:
    """Running total of positive and negative words, kept across restarts.

    Each micro-batch adds its own counts to the totals after the batch before and stores them under its id, so
    a retried batch comes to the same totals; :func:`latest_totals` reads them. The state holds intervals of seen
    offsets, not messages.
    """
    decoded = messages.select("topic", "partition", "offset", strip_non_ascii(decode_utf8(F.col("value"))).alias("content"))
    fresh = offsets.first_deliveries(decoded).where(F.col("content").isNotNull())

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (wordcount.polar_tokens(batch, wordlist, keep=[]).groupBy("label")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("total")))
        before = sinks.read_if_exists(batch.sparkSession, dirs.output, TOTALS)
        if before is not None:
            counts = counts.unionByName(before.where(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        sinks.write_batch_partition(counts.groupBy("label").agg(F.sum("total").alias("total")), dirs.output, batch_id)
        _echo(latest_totals(batch.sparkSession, dirs), echo)

    run(fresh.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def latest_totals(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """``label, total`` after the last micro-batch of :func:`running_totals`; no rows before the first polar word."""
    totals = sinks.read_if_exists(spark, dirs.output, TOTALS)
    if totals is None:
        return spark.createDataFrame([], "label string, total bigint")
    return totals.groupBy("label").agg(F.max_by("total", "batch_id").alias("total"))


def batch_history(messages: DataFrame, wordlist: DataFrame, dirs: StreamDirs,
                  until_drained: bool = True, seconds: float | None = None) -> None:
    """Each micro-batch's own positive and negative counts, stored by batch id (not running totals)."""
    polar_input = contents(dedupe(messages))
    wl = wordlist

    def write(batch: DataFrame, batch_id: int) -> None:
        polar = wordcount.polar_tokens(batch, wl, keep=[])
        counts = polar.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        sinks.write_batch_partition(counts, dirs.output, batch_id)

    run(polar_input.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def label_counts(messages: DataFrame, lexicon: DataFrame, modifiers: DataFrame, dirs: StreamDirs,
                 width: str = "30 seconds", until_drained: bool = True, seconds: float | None = None) -> None:
    """Messages per valence label and window. Scoring runs on each micro-batch as a batch job; the
    per-batch window counts are stored by batch id and summed when read."""
    stream = contents(dedupe(messages))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # scored and joined back
        scores = scoring.valence_scores(batch.select(F.struct("topic", "partition", "offset").alias("mid"), "content"),
                                        lexicon, modifiers, id_col="mid", text_col="content")
        labelled = batch.select(F.struct("topic", "partition", "offset").alias("mid"), "timestamp").join(scores, "mid")
        counts = (labelled.groupBy(F.window("timestamp", width).start.alias("window_start"))
                  .agg(*[F.count_if(sentiment_label(F.col("compound")) == lab).cast("bigint").alias(lab)
                         for lab in ("positive", "negative", "neutral")]))
        sinks.write_batch_partition(counts, dirs.output, batch_id)
        batch.unpersist()

    run(stream.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def enrich(batch: DataFrame, lexicon: DataFrame, modifiers: DataFrame, keyword: str = "BLM",
           tag: str = "#BLM") -> DataFrame:
    """Search documents of text messages: valence label, keyword tag (null when absent) and content."""
    from tidings.functions.labels import keyword_tag

    mid = F.struct("topic", "partition", "offset")
    scores = scoring.valence_scores(batch.select(mid.alias("mid"), "content"), lexicon, modifiers,
                                    id_col="mid", text_col="content")
    return (batch.select(mid.alias("mid"), "topic", "partition", "offset", "content").join(scores, "mid")
            .select("topic", "partition", "offset", keyword_tag(F.col("content"), keyword, tag).alias("hashTag"),
                    sentiment_label(F.col("compound")).alias("sentiment"), "content"))


def live_enrich(messages: DataFrame, lexicon: DataFrame, modifiers: DataFrame, dirs: StreamDirs,
                topic_map=None, keyword: str = "BLM", tag: str = "#BLM",
                until_drained: bool = True, seconds: float | None = None) -> None:
    """Label, tag and index each micro-batch; optionally feed the same enriched batch to ``topic_map``.

    The batch is enriched once and persisted; the documents go to a Parquet table and bulk-load files
    (``_id`` from topic, partition and offset) under the batch id, and ``topic_map(docs, batch_id)``
    reuses the persisted rows instead of recomputing them.
    """
    stream = contents(dedupe(messages))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # scored and joined back
        docs = enrich(batch, lexicon, modifiers, keyword, tag).persist()
        try:
            sinks.write_batch_partition(docs, f"{dirs.output}/documents", batch_id)
            doc_id = F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
            sinks.write_bulk_index(docs.withColumn("index_name", F.lit(LIVE_INDEX)),
                                   f"{dirs.output}/bulk/batch_id={batch_id}", "index_name", doc_id,
                                   ["hashTag", "sentiment", "content"])
            if topic_map is not None and not docs.isEmpty():
                topic_map(docs, batch_id)
        finally:
            docs.unpersist()
            batch.unpersist()

    run(stream.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def watermarked_trend(messages: DataFrame, wordlist: DataFrame, dirs: StreamDirs, width: str = "10 seconds",
                      delay: str = "1 hour", until_drained: bool = True, seconds: float | None = None) -> None:
    """Word trend with a watermark: window state is dropped ``delay`` after the latest event time seen,
    rows older than that are dropped, and each window is appended once when it closes."""
    marked = messages.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(ingest.MESSAGE_KEY)
    polar = wordcount.polar_tokens(contents(marked), wordlist, keep=["timestamp"])
    counts = wordcount.polar_counts(polar, [F.window("timestamp", width).alias("window")]) \
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "positive", "negative")
    run(counts.writeStream.outputMode("append").format("parquet").option("path", dirs.output),
        dirs.checkpoint, until_drained, seconds)


def read_output(spark: SparkSession, dirs: StreamDirs, schema: str | None = None) -> DataFrame:
    """The rows a job has written; jobs that may write none need their ``schema``."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(dirs.output)


def land_posts(messages: DataFrame, dirs: StreamDirs, until_drained: bool = True,
               seconds: float | None = None) -> None:
    """Continuous ingestion of raw post messages.

    Each micro-batch: messages that are not valid posts, or have no id, go to ``<output>/quarantine``
    under the batch id (so ingestion carries on past them); the other posts are reduced to one row per post id and
    written to ``<output>/posts`` under the UTC day of ``ts`` and the batch id. A retried batch
    replaces its own rows, and the checkpoint makes a restart resume after the last committed batch.
    Posts that several batches carry are merged by :func:`landed_posts`, so no batch reads the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_messages(batch).drop("json_text").persist()  # parsed once for both tables
        try:
            sinks.write_batch_partition(ingest.parsed_rejects(parsed), f"{dirs.output}/quarantine", batch_id)
            sinks.write_batch_partition(ingest.positioned(ingest.parsed_posts(parsed)).withColumn("day", F.to_date("ts")),
                                        f"{dirs.output}/posts", batch_id, within=["day"])
        finally:
            parsed.unpersist()

    run(messages.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def landed_posts(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The posts that :func:`land_posts` has written, one row per post id over all batches."""
    schema = ingest.positioned_posts(spark.createDataFrame([], ENVELOPE)).schema
    return ingest.first_messages(spark.read.schema(schema).parquet(f"{dirs.output}/posts")).drop("position")


def land_documents(messages: DataFrame, topics: DataFrame, polarity_lexicon: DataFrame, modifiers: DataFrame,
                   dirs: StreamDirs, until_drained: bool = True, seconds: float | None = None) -> None:
    """Continuous labelling of the posts on ``topics`` (topic, index_name): date and sentiment of each document.

    A retried batch replaces its own rows; :func:`landed_documents` merges what several batches say of a post.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        found = documents.search_documents(batch, topics, polarity_lexicon, modifiers)
        sinks.write_batch_partition(found.select("index_name", "doc_id", "date", "sentiment", "position"), dirs.output, batch_id)

    run(messages.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def landed_documents(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """Date and sentiment of each document that :func:`land_documents` has stored."""
    schema = ("index_name string, doc_id bigint, date string, sentiment string, "
              "position struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>")
    return documents.merge_documents(spark.read.schema(schema).parquet(dirs.output), ["date", "sentiment"])


def land_fetches(fetches: DataFrame, dirs: StreamDirs, until_drained: bool = True, seconds: float | None = None) -> None:
    """Continuous merging of timeline fetches: each micro-batch adds one row per post to the stored table.

    A retried batch replaces its own rows; :func:`landed_timeline` merges the rows of a post.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_partition(timelines.upsert_timeline_state(batch), dirs.output, batch_id)

    run(fetches.writeStream.foreachBatch(write), dirs.checkpoint, until_drained, seconds)


def landed_timeline(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The current row of each post that :func:`land_fetches` has stored."""
    schema = timelines.upsert_timeline_state(spark.createDataFrame([], TIMELINE)).schema
    return timelines.merge_states(spark.read.schema(schema).parquet(dirs.output)).drop("fetch_times")


def land_texts(messages: DataFrame, dirs: StreamDirs, width_seconds: int) -> None:
    """Store the text of each message with ``batch_start``, the start of its time slice.

    The slice follows from the message's own timestamp, so a late message joins the slice it belongs to.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / width_seconds) * width_seconds)
    texts = contents(dedupe(messages)).select("topic", "partition", "offset", start.alias("batch_start"), "content")

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch_partition(batch, dirs.output, batch_id)

    run(texts.writeStream.foreachBatch(write), dirs.checkpoint)
