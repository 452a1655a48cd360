"""Mined negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidings.llm import hard_negatives
from tidings.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def plain_search(rows, every):
    items = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            items[vec_id] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for anchor, (label, vector) in items.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, other_label == label)
                        for i, (other_label, other) in items.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 80 * -top <= 100 * -s[0] <= 100 * -top]
            found |= {(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(window[:5], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: many equal vectors, so many ties, and vectors that take no part.
    random.seed(5)
    found = [(n - 100, [random.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)], random.randrange(3), "") for n in range(900)]
    found += [(5000 + n, [0.5] * 6, n % 2, "") for n in range(300)]
    return found + [(None, [1.0], 1, ""), (9000, None, 1, ""), (9010, [1.0, None], 1, ""), (9020, [float("nan")], 1, ""),
                    (9030, [float("inf")], 1, ""), (9040, [1.0] * 6, None, ""), (9050, [], 1, ""), (9060, [1.0], 1, "")]


def test_same_as_a_search_over_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ITEMS", 300)
    table = spark.createDataFrame(rows + rows[:50], SCHEMA)
    mined = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(mined) == len(set(mined))
    assert set(mined) == plain_search(rows, 10)


def test_few_items(spark, rows):
    few = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.9], 2, "")], SCHEMA)
    assert [tuple(r)[:4] for r in mine_hard_negatives(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert mine_hard_negatives(few, F.col("vec_id") == 7).count() == 0
    assert mine_hard_negatives(few.limit(0), F.lit(True)).count() == 0
