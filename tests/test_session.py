"""What jobs leave on disk, and how often they do the same work."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from tidings.operators import ingest
from tidings.plans import posts
from tidings.session import StepStore
from tidings.sources.schemas import ENVELOPE


def test_a_written_step_leaves_no_shuffle_files(spark):
    disks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {file for disk in disks for file in Path(disk).rglob("shuffle_*.data")}

    before, setting = shuffled(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    step = StepStore(spark, "steps").save(spark.range(50_000).groupBy((F.col("id") % 1000).alias("k")).count())
    assert step.count() == 1000
    step = StepStore(spark, "steps").save(step.repartition(5, "k"))
    assert step.agg(F.sum("count")).first()[0] == 50_000
    left = shuffled() - before
    assert sum(file.stat().st_size for file in left if file.exists()) < 2_000  # the two sums above, a few bytes each
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting


def test_ingestion_parses_each_message_once(spark, scratch, monkeypatch):
    # Made-up messages: two posts, one of them delivered again, and a broken one that comes twice.
    sent = [(0, b'{"id": 1, "text": "a"}'), (1, b'{"id": 2, "text": "b"}'), (2, b'{"id": 2, "text": "b"}'), (3, b"{"), (3, b"{")]
    rows = [(None, value, "posts", 0, offset, datetime(2026, 3, 1), 0) for offset, value in sent]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/post_messages.parquet")
    parsed = []
    monkeypatch.setattr(ingest, "parse_messages", lambda messages, parse=ingest.parse_messages: parsed.append(1) or parse(messages))
    stored = posts.ingest_posts(spark, scratch, f"{scratch}/state")
    assert len(parsed) == 2  # for the only batch, and for the columns of the stored table
    assert sorted(r["post_id"] for r in stored.collect()) == [1, 2]
    assert [r["offset"] for r in spark.read.parquet(f"{scratch}/state/output/quarantine").collect()] == [3]
