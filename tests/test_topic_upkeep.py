"""Deleted posts, lexicon candidates, topic profiles, time slices of the live map and the stored timeline."""

import json
import os
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.scorers_by_hand import valence
from tidings.operators import ingest
from tidings.plans import posts
from tidings.sources.schemas import ENVELOPE
from tidings.sources.tables import read_table, table_path


def test_deleted_posts_leave_the_table_and_the_indexes(spark, scratch):
    def post(n):
        return json.dumps({"id": n, "text": f"post {n}"})

    def notice(n):
        return json.dumps({"delete": {"status": {"id": n}}})

    # Made-up messages: a notice before its post, repeated ones, one as text, one for a post in no index.
    topic = "twitter_stream_Spark"
    sent = [(topic, notice(1)), (topic, post(1)), (topic, post(2)), ("other", notice(2)), (topic, notice(2)), (topic, post(2)),
            (topic, post(3)), (topic, notice("3")), ("other", post(4)), ("other", notice(4)), (topic, notice(9)),
            (topic, '{"delete":5}'), (topic, "not json")]
    rows = [(None, value.encode(), name, 0, n, datetime(2026, 3, 1, 0, 0, n, tzinfo=timezone.utc), 0)
            for n, (name, value) in enumerate(sent)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(table_path(scratch, "post_messages"))
    spark.createDataFrame([("Spark",), ("spark",)], "hashtag string").write.parquet(table_path(scratch, "tracked_hashtags"))
    out = os.path.join(scratch, "out")
    for _ in range(2):  # a second run changes nothing
        removed = posts.purge_deleted_posts(spark, scratch, out).toPandas()
        assert sorted(zip(removed["index_name"], removed["doc_id"], removed["deleted_at"].dt.second)) == [
            ("tweet_es_spark_index", 1, 0), ("tweet_es_spark_index", 2, 3)]
        assert [r["post_id"] for r in spark.read.parquet(f"{out}/posts").collect()] == [3]
        actions = [json.loads(r["value"]) for r in spark.read.text(f"{out}/bulk").collect()]
        assert sorted(a["delete"]["_id"] for a in actions) == ["1", "2"]


def test_fields_of_another_type_are_null_and_posts_without_id_are_rejected(spark):
    values = ['{"id":"7","text":"a"}', '{"id":7,"text":"a","lang":5,"user":{"id":"3","screen_name":4}}', '{"text":"a"}']
    rows = [(None, v.encode(), "t", 0, n, datetime(2026, 3, 1), 0) for n, v in enumerate(values)]
    messages = spark.createDataFrame(rows, ENVELOPE)
    landed = ingest.land_posts(messages).collect()
    assert [(r["post_id"], r["lang"], r["user_id"], r["author"]) for r in landed] == [(7, None, None, None)]
    assert sorted((r["offset"], r["reason"]) for r in ingest.rejects(messages).collect()) == [(0, "no_id"), (2, "no_id")]
    assert ingest.quarantine(messages).count() == 0
