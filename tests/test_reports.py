"""Report jobs built on the scorers, against plain-Python answers computed from the raw tables."""

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

from tests.scorers_by_hand import polarity, valence
from tests.test_scoring import _lookups
from tidings.plans import posts



def _time(created_at):
    if not isinstance(created_at, str) or not re.fullmatch(
            r"[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}", created_at):
        return None
    try:
        return datetime.strptime(created_at[4:], "%b %d %H:%M:%S %z %Y").astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _valid_posts(root):
    """(topic, timestamp, partition, offset, post) for every message that is a valid post."""
    out = []
    for r in pd.read_parquet(f"{root}/post_messages.parquet").itertuples():
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict) and isinstance(obj.get("text"), str) and obj.get("id") is not None:
            out.append((r.topic, r.timestamp, r.partition, r.offset, obj))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    lex, plex, mods = _lookups(spark, root)
    return root, lex, plex, mods, _valid_posts(root)


def _label(x):
    return "positive" if x > 0 else "negative" if x < 0 else "neutral"


def test_hashtag_index_and_reports(spark, world, scratch):
    root, lex, plex, mods, valid = world
    tracked = pd.read_parquet(f"{root}/tracked_hashtags.parquet").hashtag.tolist()
    first = {}
    for topic, ts, part, off, obj in sorted(valid, key=lambda v: (v[1], v[0], v[2], v[3])):
        for h in tracked:
            if topic == "twitter_stream_" + h:
                key = ("tweet_es_" + h.lower() + "_index", obj["id"])
                first.setdefault(key, obj)
    want = []
    for (index, pid), obj in first.items():
        user = obj.get("user") or {}
        want.append((index, pid, user.get("screen_name"), obj.get("created_at"), obj["text"],
                     _label(polarity(obj["text"], plex, mods.get("polarity", {})))))
    got = posts.hashtag_sentiment_index(spark, root, out_dir=os.path.join(scratch, "index"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)

    hourly = Counter()
    for index, _pid, _a, date, _m, sentiment in want:
        t = _time(date)
        if t is not None:
            hourly[(index, t.replace(minute=0, second=0), sentiment)] += 1
    got_hourly = {(r.index_name, r.hour): (r.positive, r.negative, r.neutral)
                  for r in posts.hashtag_sentiment_hourly(spark, root).collect()}
    keys = {(i, h) for i, h, _ in hourly}
    assert set(got_hourly) == keys
    for i, h in keys:
        assert got_hourly[(i, h)] == tuple(hourly[(i, h, s)] for s in ("positive", "negative", "neutral"))

    authors = defaultdict(Counter)
    for index, _pid, author, _d, _m, sentiment in want:
        if author is not None:
            authors[(index, author)][sentiment] += 1
    got_authors = {(r.index_name, r.author): (r.docs, r.positive, r.negative, r.neutral)
                   for r in posts.author_sentiment_summary(spark, root).collect()}
    assert got_authors == {k: (sum(c.values()), c["positive"], c["negative"], c["neutral"]) for k, c in authors.items()}


def test_geo_grid(spark, world):
    root, lex, plex, mods, valid = world
    by_id = {}
    for topic, ts, part, off, obj in sorted(valid, key=lambda v: (v[1], v[0], v[2], v[3])):
        by_id.setdefault(obj["id"], obj)
    cells = defaultdict(Counter)
    for obj in by_id.values():
        coords = (obj.get("coordinates") or {}).get("coordinates")
        if not coords or coords[0] is None or coords[1] is None:
            continue
        lon, lat = coords[0], coords[1]
        key = (int((lon // 10) * 10), int((lat // 10) * 10))
        cells[key][_label(polarity(obj["text"], plex, mods.get("polarity", {})))] += 1
    got = {(r.cell_lon, r.cell_lat): (r.posts, r.positive, r.negative, r.neutral)
           for r in posts.geo_sentiment_grid(spark, root).collect()}
    assert got == {k: (sum(c.values()), c["positive"], c["negative"], c["neutral"]) for k, c in cells.items()}
