"""Hard negatives: for an anchor and each of its positives, the best-scored items of other labels.

Anchors and items are scored against each other in blocks of bounded size. A block passes on only what
can be in the result: first its best positives, then, once those of all blocks are known, its best
negatives below each positive. The pairs that are left are packed into (anchor, descending score, id)
keys and sorted by the shuffle, so that one pass over each partition opens a window at every positive
and fills it with the negatives that follow, holding no more than an anchor's open windows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.common import written

POSITIVES = NEGATIVES = 5
# A negative scores from LEAST_PERCENT of the positive's score up to that score.
LEAST_PERCENT = 80
# Vectors are rounded down to steps of 1 / SCALE, which makes scores whole numbers, the same on every machine.
SCALE = 256
# Anchors and items of one block; it has 8 bytes a pair.
BLOCK_ANCHORS, BLOCK_ITEMS = 1024, 4096

PAIRS = "anchor long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
# Numbers as unsigned ones in the same order, so that packed keys sort like the numbers.
BIAS = 1 << 63
KEY = struct.Struct(">QQBQ")


def usable_items(items: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector), one row per id, without items that lack a label or a whole finite vector."""
    value = F.transform(vector, lambda x: x.cast("double"))
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (items.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~broken)
            .groupBy(F.col(vec_id).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"))).alias("item"))
            .select("id", "item.*"))


def whole_steps(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of whole steps; shorter vectors end with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return np.floor(SCALE * rows)


def block_scores(anchors: pd.DataFrame, items: pd.DataFrame) -> np.ndarray:
    """Inner products of all anchors (rows) with all items (columns), exact."""
    width = max(map(len, [*anchors["vector"], *items["vector"]]), default=0)
    a, b = whole_steps(anchors["vector"], width), whole_steps(items["vector"], width)
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= 2 ** 53:  # beyond what doubles hold exactly
        a, b = a.astype(np.int64), b.astype(np.int64)
    return (a @ b.T).astype(np.int64)


def best_positives(anchors: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """The POSITIVES best items of each anchor's own label in one block."""
    items = items.sort_values("id", ignore_index=True)
    scores, found = block_scores(anchors, items), []
    ids, labels = items["id"].to_numpy(), items["label"].to_numpy()
    for anchor, label, row in zip(anchors["id"], anchors["label"], scores):
        own = np.flatnonzero((labels == label) & (ids != anchor))
        found += [(anchor, ids[i], row[i]) for i in own[np.argsort(-row[own], kind="stable")[:POSITIVES]]]
    return pd.DataFrame(found, columns=["anchor", "id", "score"])


def best_negatives(anchors: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """Items of one block that may follow one of the anchor's positives: the NEGATIVES best in each window."""
    items = items.sort_values("id", ignore_index=True)
    scores, found = block_scores(anchors, items), []
    ids, labels = items["id"].to_numpy(), items["label"].to_numpy()
    for anchor, label, positives, row in zip(anchors["id"], anchors["label"], anchors["positives"], scores):
        tops = np.array([int(p) for p in positives], np.int64)
        inside = (labels != label) & (row <= tops.max()) & (100 * row >= LEAST_PERCENT * tops.min())
        other = np.flatnonzero(inside)
        other = other[np.argsort(-row[other], kind="stable")]
        starts = np.searchsorted(-row[other], -tops)  # the first that scores no more than the positive
        places = np.unique((starts[:, None] + np.arange(NEGATIVES)).ravel())
        found += [(anchor, ids[i], row[i]) for i in other[places[places < len(other)]]]
    return pd.DataFrame(found, columns=["anchor", "id", "score"])


def in_blocks(anchors: DataFrame, items: DataFrame, n_anchors: int, n_items: int, task) -> DataFrame:
    """Apply ``task`` to every block of anchors with every block of items."""
    slabs, chunks = -(-n_anchors // BLOCK_ANCHORS), -(-n_items // BLOCK_ITEMS)

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(max(count, 1)))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(count, 1) - 1).cast("long")))

    left = anchors.select("*", part(slabs).alias("slab")).select("*", every(chunks).alias("chunk"))
    right = items.select("*", part(chunks).alias("chunk")).select("*", every(slabs).alias("slab"))
    return left.groupBy("slab", "chunk").cogroup(right.groupBy("slab", "chunk")).applyInPandas(task, PAIRS)


def pack_key(anchor: int, score: int, is_negative: bool, item: int) -> bytes:
    """Sorts by anchor, then by descending score, positives before negatives of the same score, then by id."""
    return KEY.pack(anchor + BIAS, BIAS - 1 - score, is_negative, item + BIAS)


def open_windows(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
    """Result rows from the sorted keys of one partition."""
    current, windows = None, []
    for key, _ in keys:
        anchor, score, is_negative, item = KEY.unpack(key)
        anchor, score, item = anchor - BIAS, BIAS - 1 - score, item - BIAS
        if anchor != current:
            current, windows = anchor, []
        if not is_negative:
            windows.append([item, score, 0])
            continue
        for window in windows:
            positive, top, taken = window
            if taken < NEGATIVES and 100 * score >= LEAST_PERCENT * top:
                window[2] += 1
                yield anchor, positive, taken + 1, item, top, score


def mine_hard_negatives(items: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """Rows of MINED: per anchor and positive, up to NEGATIVES negatives ranked from 1.

    ``is_anchor`` picks the anchors by columns of ``items``. An anchor's positives are the POSITIVES
    best-scored other items of its label; ties go to the smaller id. Items without id, label or vector, or
    with a null or non-finite component, take no part. Of rows that repeat an id the first by label and
    vector counts; shorter vectors are filled up with zeros. Vectors that many items share are ranked by
    id like any tie. Other columns are ignored, and an empty table gives no rows.
    """
    spark = items.sparkSession
    marked = items.withColumn(label, F.when(F.col(label).isNotNull(), F.struct(F.col(label), F.coalesce(is_anchor, F.lit(False)))))
    usable = written(usable_items(marked, vec_id, vector, label).select("id", "label.*", "vector")
                     .toDF("id", "label", "is_anchor", "vector"), "items")
    n_items, n_anchors = usable.count(), usable.where("is_anchor").count()
    anchors, items = written(usable.where("is_anchor").drop("is_anchor"), "anchors"), usable.drop("is_anchor")
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    positives = written(in_blocks(anchors, items, n_anchors, n_items, best_positives)
                        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES), "positives")
    tops = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("positives"))
    negatives = in_blocks(written(anchors.join(tops, "id"), "tops"), items, n_anchors, n_items, best_negatives)
    pairs = positives.select("anchor", "score", F.lit(False), "id").union(
        negatives.select("anchor", "score", F.lit(True), "id"))
    keys = pairs.rdd.map(lambda row: (pack_key(*row), None))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mined = (keys.repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(key[:8]))
             .mapPartitions(open_windows))
    return spark.createDataFrame(mined, MINED)
