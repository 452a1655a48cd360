"""Which messages are valid posts, and jobs over empty topics."""

import pytest

from tidings.operators import ingest
from tidings.plans import posts
from tidings.sources.schemas import ENVELOPE
from tidings.sources.tables import table_path

# Made-up messages: (value, reason, text, author, lon).
MESSAGES = [
    ('{"id":1,"text":"a","user":{"screen_name":"bo","id":3}}', None, "a", "bo", None),
    (' {"id":1,"text":""} ', None, "", None, None),
    ('{"id":1,"text":5}', "no_text", None, None, None),
    ('{"id":1,"text":true}', "no_text", None, None, None),
    ('{"id":1,"text":{"a":1}}', "no_text", None, None, None),
    ('{"id":1,"text":null}', "no_text", None, None, None),
    ("{}", "no_text", None, None, None),
    ("{'text':'a'}", "malformed_json", None, None, None),
    ('{"text":"a","x":NaN}', "malformed_json", None, None, None),
    ('{"text":"a"} more', "malformed_json", None, None, None),
    ('{"text":"a"},{"text":"b"}', "malformed_json", None, None, None),
    ('[{"text":"a"}]', "malformed_json", None, None, None),
    ('{"id":2,"text":"a"}] tail', "malformed_json", None, None, None),
    ('{"id":4,"text":"a"}]', "malformed_json", None, None, None),
    ('{"id":18,"text":"a"}],[{"id":1}', "malformed_json", None, None, None),
    ('{"id":2,"text":"a"},{}]', "malformed_json", None, None, None),
    ('{"id":1,"text":"a"}}', "malformed_json", None, None, None),
    ('{"id":1,"text":"a","x":[{"y":[1]}]}', None, "a", None, None),
    ("null", "malformed_json", None, None, None),
    ("", "malformed_json", None, None, None),
    ('{"text":"a"', "malformed_json", None, None, None),
    ('{"id":1,"text":"a","text":"b"}', None, "b", None, None),
    ('{"id":1,"text":"a","user":"bo"}', None, "a", None, None),
    ('{"id":1,"text":"a","user":{"id":"x","screen_name":"bo"}}', None, "a", "bo", None),
    ('{"id":1,"text":"a","coordinates":{"coordinates":["x",2]}}', None, "a", None, None),
    ('{"id":1,"text":"a","coordinates":{"coordinates":[1.5,2]}}', None, "a", None, 1.5),
]


def test_valid_posts(spark):
    rows = [(None, value.encode(), "t", 0, n, None, 0) for n, (value, *_) in enumerate(MESSAGES)]
    rows.append((None, b"\xff", "t", 0, len(rows), None, 0))
    parsed = ingest.parse_messages(spark.createDataFrame(rows, ENVELOPE)).select(
        "offset", "reason", "post.text", "post.author", "post.lon").orderBy("offset").collect()
    assert [tuple(r)[1:] for r in parsed[:-1]] == [m[1:] for m in MESSAGES]
    assert parsed[-1]["reason"] == "invalid_utf8"


@pytest.mark.parametrize("job", [
                                 posts.hashtag_sentiment_index, posts.geo_english_feed, posts.hashtag_fanout_publish])
def test_empty_topics_give_no_rows(spark, data_dir, scratch, job):
    for name in ("post_messages", "text_messages", "tracked_hashtags", "word_lists", "valence_lexicon",
                 "polarity_lexicon", "sentiment_modifiers"):
        table = spark.read.parquet(table_path(f"{data_dir}/sf0.001", name))
        (table.limit(0) if name.endswith("messages") else table).coalesce(1).write.parquet(table_path(scratch, name))
    assert job(spark, scratch).count() == 0
