"""Exact removal of redelivered messages with small state: the intervals of offsets seen so far.

A topic partition hands out its offsets in order and, but for a few gaps, without holes. So what has been seen
is kept as intervals, which grow together as gaps fill, rather than as one key per message.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets of a partition that share one state row: a busy partition spreads over many tasks, and a row holds half
# as many intervals at most.
OFFSET_BLOCK = 100_000


def is_seen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the sorted, disjoint intervals (both ends included)."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    place = np.searchsorted(starts, offsets, side="right") - 1
    return (place >= 0) & (offsets <= ends[place])


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals after adding distinct offsets that none of them holds; neighbours grow together."""
    order = np.argsort(np.concatenate([starts, offsets]))
    first, last = np.concatenate([starts, offsets])[order], np.concatenate([ends, offsets])[order]
    apart = first[1:] > last[:-1] + 1
    return first[np.concatenate([[True], apart])[:len(first)]], last[np.concatenate([apart, [True]])[-len(last):]]


def _keep_new(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(side, np.int64) for side in (state.get if state.exists else ([], [])))
    for chunk in chunks:
        chunk = chunk.drop_duplicates("offset")
        new = chunk[~is_seen(chunk["offset"].to_numpy(), starts, ends)]
        if len(new):
            starts, ends = add_offsets(starts, ends, new["offset"].to_numpy())
            yield new[["content"]]
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """``content`` of each streamed message once, however often its (topic, partition, offset) is delivered.

    Messages whose content is null must be passed too: without them the offsets would have holes.
    """
    return (messages.select("topic", "partition", F.floor(F.col("offset") / OFFSET_BLOCK).alias("block"), "offset", "content")
            .groupBy("topic", "partition", "block")
            .applyInPandasWithState(_keep_new, "content string", "starts array<bigint>, ends array<bigint>", "append",
                                    GroupStateTimeout.NoTimeout))
