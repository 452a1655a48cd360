"""Operators checked against brute-force answers on small rows built here, odd rows included."""

import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tidings.operators import  timelines
from tidings.sources import sinks
from tidings.sources.schemas import SCORE_EXPORT
from tidings.sources.tables import read_table


def test_csv_round_trip_keeps_odd_values(spark, scratch):
    # Values made up for the test: quotes with a newline, empty string, null, padding, NA, back-slash.
    texts = ['a,"b"\nc', "", None, " pad ", "NA", "back\\slash"]
    rows = [("@acct", i, "Sun Mar 01 15:54:44 +0000 2026", t, 0.5, 0.1, 0.2, 0.7, i + 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCORE_EXPORT)
    path = os.path.join(scratch, "scores")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, SCORE_EXPORT)
    assert sorted(back.collect()) == sorted(df.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("account,post_id,date,text")


def test_publish_once_is_idempotent(spark, scratch):
    # Made-up messages for the test, one of them repeated.
    df = spark.createDataFrame([(1, "t", b"a"), (2, "t", b"b"), (2, "t", b"b")], "post_id long, topic string, value binary")
    path = os.path.join(scratch, "topic")
    assert sinks.publish_once(df, path, ["post_id"]) == 2
    assert sinks.publish_once(df, path, ["post_id"]) == 0
    assert spark.read.parquet(path).count() == 2


def test_batch_partition_rewrite_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "hist")
    df = spark.createDataFrame([("positive", 3)], "label string, n long")
    sinks.write_batch_partition(df, path, 0)
    sinks.write_batch_partition(df, path, 1)
    sinks.write_batch_partition(df, path, 1)
    assert spark.read.parquet(path).count() == 2


def test_bulk_index_lines_keep_nulls(spark):
    # A made-up document for the test, with a null author.
    df = spark.createDataFrame([("idx", 7, None, "positive")], "index_name string, doc_id long, author string, sentiment string")
    line = sinks.bulk_index_lines(df, "index_name", F.col("doc_id"), ["author", "sentiment"]).first().value
    action, doc = line.split("\n")
    assert action == '{"index":{"_index":"idx","_id":"7"}}'
    assert doc == '{"author":null,"sentiment":"positive"}'


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timeline_merge_is_order_free_and_idempotent(spark, data_dir, folder):
    fetches = read_table(spark, os.path.join(data_dir, folder), "timeline_posts")
    times = sorted(r.fetched_at for r in fetches.select("fetched_at").distinct().collect())
    cut = times[len(times) // 2]
    early, late = fetches.where(F.col("fetched_at") < cut), fetches.where(F.col("fetched_at") >= cut)
    state = timelines.upsert_timeline_state(late)
    state = timelines.merge_timeline(state, early)
    state = timelines.merge_timeline(state, late)
    want = timelines.upsert_timeline(fetches)
    assert sorted(state.drop("fetch_times").collect()) == sorted(want.collect())


def test_union_and_preview(spark):
    from tidings.operators.timelines import union_timelines

    a = spark.createDataFrame([(1, "x")], "id long, text string")
    b = spark.createDataFrame([(1, "x"), (0, "y")], "id long, text string")
    both = union_timelines(a, b)
    assert both.count() == 3
    assert [r.id for r in sinks.preview(both, "id", 2).collect()] == [0, 1]


def test_publishing_reads_only_the_buckets_of_its_keys(spark, scratch):
    path = f"{scratch}/topic"
    posts = spark.range(200).selectExpr("'t' AS topic", "id AS post_id", "encode('x', 'UTF-8') AS value")
    assert sinks.publish_once(posts, path, ["post_id"], buckets=8) == 200
    held = sinks.held_keys(spark.read.parquet(path), [3], ["post_id"])
    scan = held._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in scan and "ReadSchema: struct<post_id:bigint>" in scan
    assert 0 < held.count() < 60
    assert sinks.publish_once(posts.where("post_id < 3"), path, ["post_id"], buckets=8) == 0


def test_a_topic_without_messages_has_its_columns(spark, scratch):
    path = f"{scratch}/topic"
    posts = spark.range(3).selectExpr("'t' AS topic", "id AS post_id")
    assert sinks.publish_once(posts.limit(0), path, ["post_id"]) == 0
    assert spark.read.parquet(path).select("topic", "post_id").count() == 0
    assert sinks.publish_once(posts, path, ["post_id"]) == 3
    assert spark.read.parquet(path).count() == 3
