"""Placing documents on shards through a lookup table filled by the shards' preference orders.

Each shard has its own permutation of the slots of a prime-sized table. The shards take turns, each
claiming the first slot of its order that is still free. The shards end up with equal numbers of
slots, and when one is added or leaves, few other slots change hands.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # a prime, and the number of rows sent to every task


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number that owns each slot; ``slots`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) >= slots:
        raise ValueError("give at least one shard, no name twice, and more slots than shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def place_documents(docs: DataFrame, shards: list[str], doc_id: str = "doc_id", text: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """Each document's columns in a struct ``doc`` beside its ``slot`` and ``shard``.

    The slot is a hash of the id. Documents without an id are placed by their text, so that they do
    not all meet on one shard; without a text either, they share the slot of the empty text. Repeated
    rows get the same shard; an empty table gives no rows.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot, shards[owner]) for slot, owner in enumerate(claim_slots(shards, slots))],
                                  "slot long, shard string")
    key = F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.coalesce(text, F.lit(""))))
    return (docs.select(F.struct("*").alias("doc"), F.pmod(key, F.lit(slots)).alias("slot"))
            .join(F.broadcast(table), "slot").select("doc", "slot", "shard"))
