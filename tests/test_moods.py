"""Threads, mood shifts, alerts and topic repair against plain-Python answers from the raw tables."""

import os
import re
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from math import comb
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.scorers_by_hand import polarity, valence
from tests.test_reports import _label, _time, _valid_posts
from tests.test_scoring import _lookups
from tidings.operators import alerts, ingest, routes, threads
from tidings.plans import moods, posts
from tidings.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, *_lookups(spark, root)


def _tags(text):
    return {t.lower() for t in re.findall(r"(?<!\w)#(\w+)", text or "")}


def _documents(root, plex, mods):
    """(index name, post id) -> (time or None, sentiment), from the first message of the post in the index."""
    tracked = pd.read_parquet(f"{root}/tracked_hashtags.parquet").hashtag.tolist()
    first = {}
    for topic, _ts, _part, _off, obj in sorted(_valid_posts(root), key=lambda v: (v[1], v[0], v[2], v[3])):
        for h in tracked:
            if topic == "twitter_stream_" + h:
                first.setdefault((f"tweet_es_{h.lower()}_index", obj["id"]), obj)
    return {key: (_time(obj.get("created_at")), _label(round(polarity(obj["text"], plex, mods.get("polarity", {})), 12)))
            for key, obj in first.items()}


def _current(root):
    """The latest fetch of each timeline post."""
    fetched = sorted(pq.read_table(f"{root}/timeline_posts.parquet").to_pylist(), key=lambda r: r["fetched_at"])
    return [SimpleNamespace(**r) for r in {r["id"]: r for r in fetched}.values()]


def test_long_chains_end_at_their_top(spark):
    """A chain of 1,000 replies, one below a post that was not fetched, and values that are no replies."""
    rows = [(i, i - 1) for i in range(2, 1001)] + [(1, None), (5000, 4000), (6000, 6000), (6001, 7000)]
    tops = threads.thread_tops(spark.createDataFrame(rows, "id long, in_reply_to_status_id long"))
    assert {(r.id, r.top, r.depth) for r in tops.collect()} == {(i, 1, i - 1) for i in range(2, 1001)} | {(5000, 4000, 1)}


def test_post_impact(spark, world):
    root, _lex, plex, mods = world
    docs = _documents(root, plex, mods)
    tracked = pd.read_parquet(f"{root}/tracked_hashtags.parquet").hashtag.tolist()

    def key(account):
        return (account or "").strip().removeprefix("@").lower()

    targets = {key(a) for a in pd.read_parquet(f"{root}/target_accounts.parquet").account if isinstance(a, str)} - {""}
    want = {}
    for r in _current(root):
        t = _time(r.created_at)
        if key(r.account) in targets and t:
            for index in {f"tweet_es_{h.lower()}_index" for h in tracked if h.lower() in _tags(r.text)}:
                sides = []
                for start, end in ((t - timedelta(days=1), t), (t, t + timedelta(days=1))):
                    near = [s for (i, d), (at, s) in docs.items() if i == index and d != r.id and at and start <= at < end]
                    mood = (near.count("positive") - near.count("negative")) / len(near) if near else None
                    sides.append((len(near), mood))
                want[(r.id, index)] = (r.account, *sides)
    got = {(r.post_id, r.index_name): r for r in moods.post_impact(spark, root).collect()}
    assert got.keys() == want.keys() and want
    for k, (account, (n0, m0), (n1, m1)) in want.items():
        r = got[k]
        assert (r.account, r.docs_before, r.docs_after) == (account, n0, n1)
        assert (r.mood_before, r.mood_after) == (pytest.approx(m0), pytest.approx(m1))
        assert r["shift"] == (None if m0 is None or m1 is None else pytest.approx(m1 - m0))


def test_a_post_does_not_count_as_its_own_effect(spark):
    from tidings.operators.impact import mood_shift

    asked = spark.createDataFrame([(1, "i", "a", 100_000), (2, "i", "a", 100_000), (3, "j", "a", 5)],
                                  "post_id long, index_name string, account string, second long")
    docs = spark.createDataFrame([("i", 1, 100_000, "positive"), ("i", 8, 100_000 - 86_400, "negative"),
                                  ("i", 9, 100_000 + 86_400, "negative")],
                                 "index_name string, doc_id long, second long, sentiment string")
    got = {r.post_id: tuple(r)[3:] for r in mood_shift(asked, docs).collect()}
    assert got == {1: (1, 0, -1.0, None, None), 2: (1, 1, -1.0, 1.0, 2.0), 3: (0, 0, None, None, None)}


def test_chance_is_the_binomial_tail():
    cases = [(k, n, Fraction(a, 97)) for n in (1, 2, 7, 40, 300) for a in (1, 30, 96) for k in range(0, n + 1, max(1, n // 9))]
    exact = [float(sum(comb(n, i) * q**i * (1 - q) ** (n - i) for i in range(k, n + 1))) for k, n, q in cases]
    k, n, q = zip(*cases)
    assert alerts.at_least(np.array(k), np.array(n), np.array([float(x) for x in q])) == pytest.approx(exact, rel=1e-9, abs=1e-300)


def test_sentiment_alerts(spark, world, scratch):
    root, _lex, plex, mods = world
    hours = defaultdict(lambda: [0, 0])
    for (index, _), (at, sentiment) in _documents(root, plex, mods).items():
        if at:
            hour = hours[(index, at.replace(minute=0, second=0))]
            hour[0] += 1
            hour[1] += sentiment == "negative"
    rows = moods.sentiment_alerts(spark, root, scratch).collect()
    assert {(r.index_name, r.hour): [r.docs, r.negative] for r in rows} == dict(hours)
    for r in rows:
        before = [hours.get((r.index_name, r.hour - timedelta(hours=h)), (0, 0)) for h in range(1, 25)]
        base, negative = (sum(b[i] for b in before) for i in (0, 1))
        q = (negative + 1) / (base + 2)
        chance = sum(comb(r.docs, i) * q**i * (1 - q) ** (r.docs - i) for i in range(r.negative, r.docs + 1))
        assert (r.base_docs, r.base_negative, r.chance) == (base, negative, pytest.approx(chance))
        assert r.alert == (r.chance < 0.001)
    again = moods.sentiment_alerts(spark, root, scratch)
    assert again.count() == len(rows)
    assert spark.read.parquet(f"{scratch}/alerts").count() == sum(r.alert for r in rows)


def test_an_hour_of_bad_news_raises_an_alert(spark):
    hourly = spark.sql("""SELECT 'i' AS index_name, timestamp'2024-01-01 00:00:00' + make_dt_interval(0, id) AS hour,
                          40L AS docs, if(id = 30, 20L, 2L) AS negative FROM range(40)""")
    assert [r.hour.hour for r in alerts.negative_hours(hourly).where("alert").collect()] == [6]


def test_backfill_repairs_the_topics(spark, world, scratch):
    root = world[0]
    tracked = pd.read_parquet(f"{root}/tracked_hashtags.parquet").hashtag.tolist()
    valid = sorted(_valid_posts(root), key=lambda v: (v[1], v[0], v[2], v[3]))
    first, on_topic = {}, {(v[0], v[4]["id"]) for v in valid}
    for v in valid:
        first.setdefault(v[4]["id"], v[4])
    deleted = {r.post_id for r in ingest.delete_notices(read_table(spark, root, "post_messages")).collect()}
    want = {("twitter_stream_" + h, i) for i, obj in first.items() for h in tracked if h.lower() in _tags(obj["text"])}
    want = {pair for pair in want - on_topic if pair[1] not in deleted}
    rows = posts.backfill_hashtag_topics(spark, root, f"{scratch}/topics").collect()
    assert {(r.topic, r.post_id) for r in rows} == want and len(rows) == len(want)
    assert posts.backfill_hashtag_topics(spark, root, f"{scratch}/topics").count() == len(rows)
    received = read_table(spark, root, "post_messages").select("topic", "partition", "offset", "timestamp", "value")
    sent = spark.read.parquet(f"{scratch}/topics").selectExpr(
        "topic", "99 AS partition", "post_id AS offset", "timestamp'2100-01-01' AS timestamp", "value")
    left = routes.missing_messages(received.unionByName(sent), read_table(spark, root, "tracked_hashtags"))
    assert {r.post_id for r in left.collect()} <= deleted
