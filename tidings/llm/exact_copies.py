"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal digest.

Only documents that share length and beginning with another one have their whole content hashed.
Which ones do is told to all tasks by a bit map of fixed size, so no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import one_space, written

PREFIX_CHARS = 256
# Bits of the map of shared beginnings, 1 MB in all. A full map costs needless hashing, never a wrong result.
MAP_BITS = 1 << 23


def shared_beginnings(docs: DataFrame, text: str) -> DataFrame:
    """Bit map of the (length, beginning) pairs that two or more documents have: (bucket, bits)."""
    whole = one_space(text)
    sizes = docs.select(F.length(whole).alias("length"), F.xxhash64(whole.substr(1, PREFIX_CHARS)).alias("beginning"))
    pairs = sizes.groupBy("length", "beginning").count().where("count > 1")
    bit = F.pmod(F.xxhash64("length", "beginning"), F.lit(MAP_BITS))
    return (pairs.select(bit.alias("bit"))
            .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))


def with_content_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``digest`` (SHA-256 of the text with single spaces) where another document may be equal, else null.

    The input's columns are in a struct ``doc``, the normalised text is in ``whole``.
    """
    whole = one_space(text)
    bit = F.pmod(F.xxhash64(F.length(whole), F.xxhash64(whole.substr(1, PREFIX_CHARS))), F.lit(MAP_BITS))
    marked = docs.select(F.struct("*").alias("doc"), whole.alias("whole"), bit.alias("bit"))
    beginnings = F.broadcast(written(shared_beginnings(docs, text), "beginnings"))  # at most MAP_BITS / 32768 rows
    at = F.bitmap_bit_position("bit")
    byte = F.conv(F.hex(F.substring(F.col("bits"), 1, 4096).substr((at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(F.expr("shiftright(byte, CAST(place % 8 AS INT)) & 1") == 1, F.lit(False))
    return (marked.join(beginnings, F.bitmap_bucket_number("bit") == F.col("bucket"), "left")
            .withColumns({"byte": byte, "place": at})
            .select("doc", "whole", F.when(shared, F.sha2("whole", 256)).alias("digest")))


def group_copies(rows: DataFrame, order: Column | str) -> DataFrame:
    """Add ``first`` (order value and row number of the copy that stays) and ``copies`` to rows with ``digest``.

    ``rows`` is a written table with ``row``, ``digest`` (null: no copies) and ``key`` (never null and
    equal to the digest where there is one). The smallest order value stays, nulls last; ties go to
    the smallest row number.
    """
    order = F.col(order) if isinstance(order, str) else order
    rank = F.struct(order.isNull().alias("missing"), order.alias("id"), F.col("row"))
    # Grouped by digest and its first letter: the join then deals both sides anew, and a hot digest can be split.
    groups = (rows.where(F.col("digest").isNotNull())
              .groupBy(F.col("digest").alias("key"), F.substring("digest", 1, 1).alias("letter"))
              .agg(F.min(rank).alias("first"), F.count("*").alias("copies")).drop("letter"))
    return rows.join(groups, "key", "left").withColumns({
        "first": F.coalesce("first", rank), "copies": F.coalesce("copies", F.lit(1))})


def find_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after replacing runs of white space by one space; null
    counts as empty. The smallest id of a group stays, null ids come last, and of equal ids one row
    stays. Other columns are ignored, an empty table gives no rows.
    """
    digests = with_content_digest(docs, text)
    # The digest of a text without copies is only for the report; each text is hashed once.
    rows = written(digests.select(F.col("doc")[doc_id].alias("doc_id"), "digest",
                                  F.coalesce("digest", F.sha2("whole", 256)).alias("key"),
                                  F.monotonically_increasing_id().alias("row")), "digests")
    return group_copies(rows, "doc_id").select(
        "doc_id", F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"), F.col("key").alias("text_sha256"))
