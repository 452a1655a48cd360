"""Topic messages to typed rows: de-duplication, decoding, post parsing, quarantine and landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from tidings.functions.text import decode_utf8, parse_post_time, strip_non_ascii
from tidings.sources.schemas import DELETE_JSON, POST_JSON

MESSAGE_KEY = ["topic", "partition", "offset"]
INVALID_UTF8, MALFORMED_JSON, NO_TEXT, NO_ID = "invalid_utf8", "malformed_json", "no_text", "no_id"
# Parser options that hold JSON to its standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# What a field may be sent as to count as one of these types.
SENT_AS = {"string": "^STRING$", "bigint": "^BIGINT$", "double": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"}


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are computed once, where they stand in the plan.

    A filter on a plain derived column is pushed below an earlier repartition, which would evaluate
    the expression (a JSON parse, a decode) both in the scan tasks and again after the shuffle. Columns
    produced by a one-element generator are not inlined into pushed-down filters.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies of a message are exact copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_text_messages(messages: DataFrame) -> DataFrame:
    """Decode plain-text messages: validity flag, text (null when invalid) and its ASCII-only form."""
    text = decode_utf8(F.col("value"))
    return (distinct_messages(messages)
            .select("topic", "partition", "offset", text.alias("text"))
            .select("topic", "partition", "offset",
                    F.col("text").isNotNull().alias("valid"),
                    "text",
                    strip_non_ascii(F.col("text")).alias("ascii_text")))


def text_contents(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid text messages with ``content``: the decoded text without non-ASCII characters.

    With ``dedupe=False`` redelivered copies stay; callers then remove them on smaller derived rows
    keyed by the message position, which keeps raw message bytes out of the shuffle.
    """
    source = distinct_messages(messages) if dedupe else messages
    keyed = source.select("topic", "partition", "offset", "timestamp", "value")
    return (with_computed(keyed, content=strip_non_ascii(decode_utf8(F.col("value"))))
            .where(F.col("content").isNotNull())
            .drop("value"))


def _field(value: Column, path: str, kind: str) -> Column:
    """A part of a JSON value in its declared type; null when it is sent as another type."""
    part = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(part).rlike(SENT_AS[kind]), F.try_variant_get(part, "$", kind))


def _typed_post(raw: Column) -> Column:
    """The fields of a post in their declared types."""
    return F.struct(
        _field(raw["id"], "$", "bigint").alias("id"),
        _field(raw["created_at"], "$", "string").alias("created_at"),
        _field(raw["text"], "$", "string").alias("text"),
        _field(raw["lang"], "$", "string").alias("lang"),
        _field(raw["user"], "$.screen_name", "string").alias("author"),
        _field(raw["user"], "$.id", "bigint").alias("user_id"),
        _field(raw["coordinates"], "$.coordinates[0]", "double").alias("lon"),
        _field(raw["coordinates"], "$.coordinates[1]", "double").alias("lat"))


def _json_objects(text: Column, schema: StructType) -> Column:
    """The JSON objects of a text as an array: one element for a text that is a single object, else none or several.

    The text is parsed as the inside of an array, so anything after the object shows. A last element
    with the text's hash must come out again, else the text has closed the array itself.
    """
    seal = F.xxhash64(text).cast("string")
    sealed = StructType([*schema.fields, StructField("seal", VariantType())])
    inside = F.from_json(F.concat(F.lit("["), text, F.lit(',{"seal":"'), seal, F.lit('"}]')), ArrayType(sealed), STRICT_JSON)
    last = F.try_variant_get(F.get(inside, F.size(inside) - 1)["seal"], "$", "string")
    return F.when(last == seal, F.slice(inside, F.lit(1), F.size(inside) - 1))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``json_text`` (decoded bytes), ``post`` (typed fields) and ``reason`` (null for a valid post).

    A valid post is valid UTF-8 holding one JSON object whose ``text`` is a non-null string; the type
    of its other fields does not matter.
    """
    decoded = decode_utf8(F.col("value"))
    parsed = with_computed(messages, json_text=decoded, objects=_json_objects(decoded, POST_JSON))
    only = F.get("objects", F.lit(0))
    typed = parsed.withColumn("post", F.when((F.size("objects") == 1) & only.isNotNull(), _typed_post(only)))
    reason = (F.when(F.col("json_text").isNull(), F.lit(INVALID_UTF8))
              .when(F.col("post").isNull(), F.lit(MALFORMED_JSON))
              .when(F.col("post.text").isNull(), F.lit(NO_TEXT)))
    return typed.drop("objects").withColumn("reason", reason)


def quarantine(messages: DataFrame) -> DataFrame:
    """Every distinct message that is not a valid post, with the first reason it fails and its bytes."""
    return (parse_messages(distinct_messages(messages))
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "value"))


def rejects(messages: DataFrame) -> DataFrame:
    """Every distinct message that gives no row of the posts table: :func:`quarantine` and posts without an id."""
    return parsed_rejects(parse_messages(messages))


def parsed_rejects(parsed: DataFrame) -> DataFrame:
    """:func:`rejects` of messages that :func:`parse_messages` has parsed; only rejects are compared for copies."""
    reason = F.coalesce("reason", F.when(F.col("post.id").isNull(), F.lit(NO_ID)))
    return distinct_messages(parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
                             .select("topic", "partition", "offset", "reason", "value"))


def delete_notices(messages: DataFrame) -> DataFrame:
    """Posts that their authors deleted, with the time of the first notice: ``post_id, deleted_at``."""
    objects = _json_objects(decode_utf8(F.col("value")), DELETE_JSON)
    named = _field(F.get("objects", F.lit(0))["delete"], "$.status.id", "bigint")
    return (with_computed(messages.select("timestamp", "value"), objects=objects)
            .where(F.size("objects") == 1)
            .select(named.alias("post_id"), "timestamp").where(F.col("post_id").isNotNull())
            .groupBy("post_id").agg(F.min("timestamp").alias("deleted_at")))


def _post_columns() -> list[Column]:
    return [F.col("post.id").alias("post_id"), F.col("post.created_at").alias("created_at"),
            parse_post_time(F.col("post.created_at")).alias("ts"),
            *[F.col(f"post.{name}").alias(name) for name in ("author", "user_id", "lang", "text", "lon", "lat")]]


def valid_post_messages(messages: DataFrame) -> DataFrame:
    """One row per message that carries a valid post, with its envelope and typed post fields."""
    return parsed_posts(parse_messages(messages))


def parsed_posts(parsed: DataFrame) -> DataFrame:
    """:func:`valid_post_messages` of messages that :func:`parse_messages` has parsed."""
    return (parsed.where(F.col("reason").isNull() & F.col("post.id").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "value", *_post_columns()))


POST_FIELDS = ["created_at", "ts", "author", "user_id", "lang", "text", "lon", "lat"]


def first_messages(posts: DataFrame) -> DataFrame:
    """One row per post id with the fields of its first message by ``position`` and the earliest ``arrived_at``.

    Results of several inputs can be put together and reduced again by the same function.
    """
    return (posts.groupBy("post_id")
            .agg(F.min_by(F.struct(*POST_FIELDS), "position").alias("p"), F.min("arrived_at").alias("arrived_at"),
                 F.min("position").alias("position"))
            .select("post_id", *[F.col(f"p.{c}").alias(c) for c in POST_FIELDS], "arrived_at", "position"))


def positioned_posts(messages: DataFrame) -> DataFrame:
    """The posts table with the ``position`` (timestamp, topic, partition, offset) of each post's first message."""
    return positioned(valid_post_messages(messages))


def positioned(valid: DataFrame) -> DataFrame:
    """:func:`positioned_posts` of the rows of :func:`valid_post_messages`."""
    return first_messages(valid.withColumns({
        "arrived_at": F.col("timestamp"), "position": F.struct("timestamp", "topic", "partition", "offset")}))


def land_posts(messages: DataFrame) -> DataFrame:
    """The posts table: one row per post id over all topics, retries and redeliveries.

    Fields come from the post's first message by (timestamp, topic, partition, offset), so the
    choice is deterministic; ``arrived_at`` is the earliest envelope timestamp of its messages.
    """
    return positioned_posts(messages).drop("position")


def topic_posts(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (topic, post id): a post counts once on each topic that carries it."""
    rows = valid_post_messages(messages)
    keep = POST_FIELDS + (extra or [])
    position = F.struct("timestamp", "partition", "offset")
    return (rows.groupBy("topic", "post_id")
            .agg(F.min_by(F.struct(*keep), position).alias("p"))
            .select("topic", "post_id", *[F.col(f"p.{c}").alias(c) for c in keep]))


def raw_posts(messages: DataFrame) -> DataFrame:
    """One row per valid post id with the message bytes exactly as received (from its first message)."""
    rows = valid_post_messages(messages)
    position = F.struct("timestamp", "topic", "partition", "offset")
    return (rows.groupBy("post_id")
            .agg(F.min_by(F.struct("value", *POST_FIELDS), position).alias("p"))
            .select("post_id", "p.value", *[F.col(f"p.{c}").alias(c) for c in POST_FIELDS]))
