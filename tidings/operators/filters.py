"""Selections of posts: by whole hashtag, keyword, bounding box and language."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import hashtags, words

WHOLE_WORLD = (-180.0, -90.0, 180.0, 90.0)


def has_hashtag(text: Column, tag: str) -> Column:
    """True when one of the text's whole hashtags equals ``tag`` ignoring case."""
    wanted = tag.lstrip("#").lower()
    return F.exists(hashtags(text), lambda t: F.lower(t) == F.lit(wanted))


def filter_hashtag(posts: DataFrame, tag: str) -> DataFrame:
    """Posts carrying ``tag`` (given without '#') as a whole tag, in any case."""
    return posts.where(has_hashtag(F.col("text"), tag))


def filter_keywords(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """One row per post and keyword it contains as a whole word, in any case: ``post_id, keyword``."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    present = F.filter(wanted, lambda k: F.array_contains(words(F.col("text")), k))
    return posts.select("post_id", F.explode(present).alias("keyword"))


def in_bbox(lon: Column, lat: Column, bbox: Sequence[float] = WHOLE_WORLD) -> Column:
    """West <= lon <= east and south <= lat <= north; false when a coordinate is missing."""
    west, south, east, north = bbox
    return F.coalesce(lon.between(west, east) & lat.between(south, north), F.lit(False))


def filter_bbox(posts: DataFrame, bbox: Sequence[float] = WHOLE_WORLD) -> DataFrame:
    return posts.where(in_bbox(F.col("lon"), F.col("lat"), bbox))


def filter_language(posts: DataFrame, langs: Sequence[str] = ("en",)) -> DataFrame:
    """Posts whose ``lang`` is one of ``langs`` exactly, with ``located`` for the whole-world box."""
    return (posts.where(F.col("lang").isin(*langs))
            .withColumn("located", in_bbox(F.col("lon"), F.col("lat"))))
