"""More jobs against plain-Python answers: approximate reach, streamed label counts, per-topic k-means."""

import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from tests.scorers_by_hand import valence
from tests.test_reports import _time, _valid_posts
from tidings.plans import posts



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_within_error_bounds(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    by_id = {}
    for topic, ts, part, off, obj in sorted(_valid_posts(root), key=lambda v: (v[1], v[0], v[2], v[3])):
        by_id.setdefault(obj["id"], obj)
    exact = defaultdict(set)
    for obj in by_id.values():
        t = _time(obj.get("created_at"))
        author = (obj.get("user") or {}).get("screen_name")
        if t is None or author is None:
            continue
        text = obj["text"]
        for m in re.finditer(r"(?<![\w])#(\w+)", text):
            exact[(m.group(1).lower(), t.date())].add(author)
    got = {(r.tag, r.day): r.authors for r in posts.hashtag_reach_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, authors in exact.items():
        n = len(authors)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)
