"""Size-checked broadcast of small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (word lists, lexicons, modifiers, stop words, tracked hashtags, cluster anchors) are
# broadcast only when their row count is at most this; above it the join stays a shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``row_limit`` rows; counts at most ``row_limit + 1`` rows."""
    return df.limit(row_limit + 1).count() <= row_limit


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking its row count, else leave it to a shuffle join.

    The count is one cheap job over a small reference table; it keeps a lookup that has grown
    beyond what executors can hold from being shipped to every task.
    """
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Apply a broadcast decision taken once with :func:`fits_broadcast`."""
    return F.broadcast(df) if small else df
