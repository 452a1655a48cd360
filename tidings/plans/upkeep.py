"""Upkeep of the stored posts, timeline and search documents: lasting deletions and tables that read plainly.

Ingestion appends: each micro-batch adds files, and a post that several batches bring has several rows.
Upkeep merges them into a snapshot with one row per key and few files per day, without the posts that
their authors deleted. Delete notices are kept for good beside the tables, so a deleted post that is
delivered again stays out of every later snapshot. A snapshot counts once it is listed, after all of its
tables are written; readers of an earlier one are not disturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import parse_post_time
from tidings.operators import ingest
from tidings.plans import posts, timeline
from tidings.session import new_state_dir
from tidings.sources.sinks import read_if_exists

TABLES = ["posts", "timeline", "documents"]
SNAPSHOT = "snapshot string, number long"


def kept_notices(spark: SparkSession, root: str, base: str) -> DataFrame:
    """All posts ever named by a delete notice: ``post_id, deleted_at``. New notices are added to those kept."""
    path = f"{base}/notices"
    found = ingest.delete_notices(posts.messages(spark, root))
    known = read_if_exists(spark, path, found.schema)
    if known is not None:
        found = found.join(known, ["post_id", "deleted_at"], "left_anti")
    found.write.mode("append").parquet(path)
    return spark.read.schema(found.schema).parquet(path).groupBy("post_id").agg(F.min("deleted_at").alias("deleted_at"))


def current_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The latest snapshot of one of TABLES: a plain read, partitioned by ``day``."""
    latest = spark.read.schema(SNAPSHOT).parquet(f"{base}/snapshots").orderBy(F.desc("number")).first()
    return spark.read.parquet(f"{base}/{latest['snapshot']}/{name}")


def maintain_stored_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Bring the stored tables up to date; returns how many rows each kept and lost to deletions, by day.

    With the same ``base`` a later run ingests only what is new. ``day`` is the UTC day of the post's
    creation, null when that does not parse; a search document has the day of its post.
    """
    base = base or new_state_dir(spark, "maintain_stored_tables")
    # Each table is merged once, for its snapshot and for the counts; the days of the posts serve the documents too.
    landed = posts.ingest_posts(spark, root, f"{base}/ingested-posts").withColumn("day", F.to_date("ts")).persist()
    fetched = (timeline.upsert_timeline(spark, root, f"{base}/ingested-timeline")
               .withColumn("day", F.to_date(parse_post_time(F.col("created_at")))).persist())
    days = landed.select(F.col("post_id").alias("doc_id"), "day")
    documents = posts.hashtag_documents(spark, root).join(days, "doc_id", "left").persist()
    notices = kept_notices(spark, root, base).select("post_id", F.lit(True).alias("deleted"))
    snapshot, counts = f"tables-{uuid.uuid4().hex[:12]}", None
    for name, rows, key in zip(TABLES, (landed, fetched, documents), ("post_id", "id", "doc_id")):
        marked = rows.join(notices.withColumnRenamed("post_id", key), key, "left").withColumn("deleted", F.coalesce("deleted", F.lit(False)))
        # Rebalancing puts a day into one file, or into several where it is large.
        (marked.where(~F.col("deleted")).drop("deleted").hint("rebalance", "day")
         .write.partitionBy("day").parquet(f"{base}/{snapshot}/{name}"))
        count = (marked.groupBy(F.lit(name).alias("table_name"), "day")
                 .agg(F.count_if(~F.col("deleted")).alias("kept"), F.count_if("deleted").alias("removed")))
        counts = count if counts is None else counts.unionByName(count)
    counts.write.parquet(f"{base}/{snapshot}/counts")
    for rows in (documents, fetched, landed):
        rows.unpersist()
    listed = read_if_exists(spark, f"{base}/snapshots", spark.createDataFrame([], SNAPSHOT).schema)
    number = listed.count() if listed is not None else 0
    spark.createDataFrame([(snapshot, number)], SNAPSHOT).write.mode("append").parquet(f"{base}/snapshots")
    return spark.read.schema(counts.schema).parquet(f"{base}/{snapshot}/counts")
