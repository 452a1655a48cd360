"""Near duplicates by SimHash fingerprints, searched in vantage-point trees.

A fingerprint is 64 bits; two documents are linked when theirs differ in at most two. Then at least
one 32-bit half differs in at most one bit, so each half has a tree that is searched at radius 1.
Level i of a tree branches on the Hamming distance to its vantage point i, and a shard is a path of
such distances. Being within 1 bit of a fingerprint moves each distance by at most 1, and all of
them together only as one of its 32 single-bit changes does. So a search visits its own shard and at
most 32 neighbouring ones at any depth, and every other branch is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import written
from tidings.llm.components import connected_components

MAX_BITS = 2  # the search covers links of up to two differing bits
SHINGLE_WORDS = 3
HASH_SEED = 42
# Vantage points of both trees: fixed random halves. Ten levels split billions of fingerprints finely.
VANTAGE_POINTS = np.random.default_rng(7).integers(0, 1 << 32, 10, dtype=np.uint64)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set when more than half of the shingle hashes have it; a text without words gives 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # lower-cases A to Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[: len(words) - wide].tolist(), ends[wide:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.unpackbits(hashes[at: at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def shard_paths(halves: np.ndarray) -> np.ndarray:
    """The path of distances to the vantage points, six bits each."""
    path = np.zeros(len(halves), np.int64)
    for point in VANTAGE_POINTS:
        path = path * 64 + np.bitwise_count(halves ^ point)
    return path


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards each fingerprint lives in and those it has to search.

    Of two fingerprints one bit apart, the one with the bit clear searches the other's shard.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            prints = batch.column(0).slice(start, 20_000).to_numpy(zero_copy_only=False)
            for side in (0, 1):
                halves = (prints.view(np.uint64) >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF)
                rows, homes = [prints], [halves]
                for bit in range(32):
                    clear = (halves >> np.uint64(bit)) & np.uint64(1) == 0
                    rows.append(prints[clear])
                    homes.append(halves[clear] | np.uint64(1 << bit))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard_paths(np.concatenate(homes)) * 2 + side), pa.array(np.concatenate(rows))],
                    ["shard", "fingerprint"])


def link_shard(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the near fingerprints of one shard, one fewer than the members of each cluster.

    Work grows with the square of the shard, memory and links only with its size.
    """
    left = np.unique(prints)
    links = []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):  # spread from the first fingerprint through all it reaches
            seed, front = front[0], front[1:]
            near = np.bitwise_count((left ^ seed).view(np.uint64)) <= MAX_BITS
            links += [(int(seed), int(other)) for other in left[near]]
            front, left = np.concatenate([front, left[near]]), left[~near]
    return links


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the runs of equal shards of a sorted partition; a run may go on in the next batch."""
    held_shards, held_prints = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def linked(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1]])) if len(shards) else np.zeros(0, int)
        ends = np.append(starts[1:], len(shards))
        several = np.flatnonzero(ends - starts > 1)
        links = [link for k in several for link in link_shard(prints[starts[k]: ends[k]])]
        columns = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])

    for batch in batches:
        shards = np.concatenate([held_shards, batch.column(0).to_numpy()])
        prints = np.concatenate([held_prints, batch.column(1).to_numpy()])
        last = np.searchsorted(shards, shards[-1]) if len(shards) else 0
        yield linked(shards[:last], prints[:last])
        held_shards, held_prints = shards[last:], prints[last:]
    yield linked(held_shards, held_prints)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other; ``prints`` has distinct ones."""
    visits = prints.select("fingerprint").mapInArrow(_visits, "shard long, fingerprint long")
    return (visits.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(_link_batches, "a long, b long").distinct())


def group_near_copies(rows: DataFrame) -> DataFrame:
    """Add ``first`` to rows with (doc_id, row, fingerprint): the smallest id, then row, within reach.

    ``rows`` is a written table. Null ids come last.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col("row"))
    prints = written(rows.groupBy("fingerprint").agg(F.min(rank).alias("first")), "fingerprints")
    components = written(connected_components(near_links(prints)), "components")
    known = prints.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first")
    firsts = known.groupBy("component").agg(F.min("first").alias("first"))
    found = written(known.drop("first").join(firsts, "component").select("fingerprint", "first"), "firsts")
    return rows.join(found, "fingerprint")


def find_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each row: doc_id, fingerprint (16 hex digits) and component_id, the smallest id it can reach.

    Links lead over any number of documents. Null and empty texts have fingerprint zero and are
    linked like any other. Null ids keep their rows but never name a component that has another id.
    Repeated rows appear as often as in the input, other columns are ignored, and an empty table
    gives no rows.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                               fingerprint_column(text, shingle_words).alias("fingerprint")), "simhash")
    return group_near_copies(rows).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"))
