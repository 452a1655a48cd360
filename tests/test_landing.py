"""Continuous post ingestion lands each post once, across batch cuts, restarts and repeated batches."""

import os

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows
from tidings.operators import ingest
from tidings.plans import posts
from tidings.sources.tables import read_table, stream_folder
from tidings.streaming import jobs
from tidings.streaming.jobs import StreamDirs


def test_landing_stream_equals_table(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    table = pq.read_table(os.path.join(root, "post_messages.parquet"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in reversed(range(3)):  # the earliest messages come in a later batch
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(inbox, f"part-{2 - i}.parquet"))
    # The last file repeats the first rows, as a producer retry would.
    pq.write_table(table.slice(0, min(50, n)), os.path.join(inbox, "part-3.parquet"))
    dirs = StreamDirs.under(os.path.join(scratch, "state"))
    jobs.land_posts(stream_folder(spark, inbox, max_files_per_trigger=2), dirs)
    jobs.land_posts(stream_folder(spark, inbox, max_files_per_trigger=2), dirs)  # restart: nothing new
    landed = jobs.landed_posts(spark, dirs)
    assert landed.count() == landed.select("post_id").distinct().count()
    want = ingest.land_posts(read_table(spark, root, "post_messages"))
    got = landed.select(*want.columns)
    assert_same_rows(got.toPandas(), want.toPandas())
    rejects = spark.read.parquet(f"{dirs.output}/quarantine").drop("batch_id").dropDuplicates(
        ["topic", "partition", "offset"])
    assert_same_rows(rejects.toPandas(), ingest.quarantine(read_table(spark, root, "post_messages")).toPandas())


def test_landing_an_empty_topic_gives_no_posts(spark, data_dir, scratch):
    table = pq.read_table(os.path.join(data_dir, "odd", "post_messages.parquet"))
    pq.write_table(table.slice(0, 0), os.path.join(scratch, "post_messages.parquet"))
    landed = posts.ingest_posts(spark, scratch, os.path.join(scratch, "state"))
    assert landed.columns == ["post_id", *ingest.POST_FIELDS, "arrived_at"]
    assert landed.count() == 0
