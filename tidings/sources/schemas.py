"""Declared schemas of the inputs. Every reader binds columns by these names instead of inferring."""

from pyspark.sql import types as T

# Kafka's record envelope, as a message reader returns it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The fields of a raw post that the jobs read, of whatever type they are sent with; every other field is ignored.
POST_JSON = T.StructType([T.StructField(name, T.VariantType()) for name in
                          ("created_at", "id", "text", "lang", "user", "coordinates")])
# A notice that a post was deleted.
DELETE_JSON = T.StructType([T.StructField("delete", T.VariantType())])

TIMELINE = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# Score table exported as CSV by the account scoring job.
SCORE_EXPORT = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("compound", T.DoubleType()),
    T.StructField("positive", T.DoubleType()),
    T.StructField("negative", T.DoubleType()),
    T.StructField("neutral", T.DoubleType()),
    T.StructField("posts_ago", T.IntegerType()),
])
