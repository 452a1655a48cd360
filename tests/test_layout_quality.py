"""The account map's quality figures against a plain search, and the law of the layout on real posts."""

import os

import numpy as np
import pytest
from tidings.operators.layout_quality import nearest_points


def plain_nearest(points, k):
    """The k nearest other points of each, ties by id."""
    return {(a, b) for a, x, y in points
            for _, b in sorted((((x - u) ** 2 + (y - v) ** 2) ** 0.5, b) for b, u, v in points if b != a)[:k]}


def test_nearest_points_are_exact(spark):
    rng = np.random.default_rng(4)
    spots = np.concatenate([rng.normal(0, 0.01, (150, 2)), rng.normal(5, 2, (60, 2)), [[900.0, -900.0]], np.zeros((15, 2))])
    points = [(n, float(x), float(y)) for n, (x, y) in enumerate(spots)]
    found = nearest_points(spark.createDataFrame(points, "post_id long, x double, y double")).collect()
    assert len(found) == 10 * len(points) and {tuple(r) for r in found} == plain_nearest(points, 10)
    few = spark.createDataFrame(points[:3], "post_id long, x double, y double")
    assert nearest_points(few).count() == 6 and nearest_points(few.limit(0)).count() == 0
