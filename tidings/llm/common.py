"""Word and row helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.session import new_state_dir

# White space of the corpus operators: the space and the control characters U+0009 to U+000D.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"
# A table of at most this many short rows may be sent to every task.
SMALL_TABLE_ROWS = 100_000


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared state folder and scan it from there.

    The plan of what follows starts at the written table, so a lost executor costs a re-read, not a
    recomputation, and generated row numbers stay what they were.
    """
    path = new_state_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, limit: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark a written table for broadcast when it has at most ``limit`` rows, else leave it to a shuffle join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: str | Column = "text") -> Column:
    """Number of words of a text; 0 for null."""
    bare = F.regexp_replace(text_or_empty(text), WORDS, "x")
    return F.length(F.regexp_replace(bare, SPACES, "")).cast("long")


def one_space(text: str | Column = "text") -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def identified(docs: DataFrame, job: str) -> DataFrame:
    """The documents as one struct column ``doc`` beside ``row``, which tells rows apart.

    Document ids may be null or repeated, and other columns may have any name. Rows of a file scan
    are named by file and place, which costs nothing. Others are numbered and written once, so that
    the numbers stay what they are.
    """
    doc = F.struct("*").alias("doc")
    try:
        return docs.select(doc, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("place")).alias("row"))
    except AnalysisException:  # not a scan of files that know their rows' places
        number = F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("place"))
        return written(docs.select(doc, number.alias("row")), job)


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` (see :func:`identified`) but for those whose ``row`` is in ``dropped``."""
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")
