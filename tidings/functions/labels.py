"""Labels and names derived from scores and hashtags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"
# Name parts of the per-hashtag routes: filter term '#<tag>', topic and search index.
TRACK_PREFIX = "#"
TOPIC_PREFIX = "twitter_stream_"
INDEX_PREFIX, INDEX_SUFFIX = "tweet_es_", "_index"
# The index of the live enrichment job and its keyword tag.
LIVE_INDEX = "hash_tags_sentiment_analysis"
TEXT_TOPIC = "twitterstream"


def sentiment_label(score: Column) -> Column:
    """'positive' above 0, 'negative' below 0, 'neutral' at exactly 0; null or NaN stays null."""
    clean = F.when(~F.isnan(score), score)
    return (F.when(clean > 0, F.lit(POSITIVE))
            .when(clean < 0, F.lit(NEGATIVE))
            .when(clean == 0, F.lit(NEUTRAL)))


def track_term(hashtag: Column) -> Column:
    return F.concat(F.lit(TRACK_PREFIX), hashtag)


def topic_name(hashtag: Column) -> Column:
    """Topic of a hashtag, case kept: 'spark' and 'Spark' are two topics."""
    return F.concat(F.lit(TOPIC_PREFIX), hashtag)


def index_name(hashtag: Column) -> Column:
    """Search index of a hashtag, lower-cased: 'spark' and 'Spark' share one index."""
    return F.concat(F.lit(INDEX_PREFIX), F.lower(hashtag), F.lit(INDEX_SUFFIX))


def keyword_tag(text: Column, keyword: str, tag: str) -> Column:
    """``tag`` when the lower-cased text contains the lower-cased keyword anywhere, else null."""
    return F.when(F.lower(text).contains(keyword.lower()), F.lit(tag))
