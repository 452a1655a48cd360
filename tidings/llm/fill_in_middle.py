"""Fill-in-the-middle training texts: a document is cut in three and its parts are put in another order.

One match of a repeated unit over the whole text keeps the end of every repetition, so the number of
units and both cuts are read off the match without walking the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# A unit is a word with the white space before it, or white space that no word follows.
UNITS = regex.compile(r"((?>[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+))*")
WORD_END = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
# The matcher's memory grows with the text, so a longer one is matched in parts that end with a word.
PART_CHARS = 4_000_000
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents, how many are cut; of 100 cut ones, how many start with the suffix.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80


def unit_ends(text: str) -> list[int]:
    """Where the units end, in characters; 0 comes first."""
    ends = [0]
    while ends[-1] < len(text):
        cut = WORD_END.search(text, ends[-1] + PART_CHARS) if len(text) - ends[-1] > PART_CHARS else None
        ends += UNITS.fullmatch(text, ends[-1], cut.start() if cut else len(text)).ends(1)
    return ends


@F.pandas_udf(StructType().add("n", LongType()).add("first", LongType()).add("second", LongType()))
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, draws, other_draws in batches:
        rows = []
        for text, a, b in zip(texts, draws, other_draws):
            ends = unit_ends(text)
            rows.append((len(ends) - 1, *sorted((ends[a % len(ends)], ends[b % len(ends)]))))
        yield pd.DataFrame(rows, columns=["n", "first", "second"])


def draw(doc_id: str, seed: int, place: int) -> Column:
    """A 32-bit number that depends on the seed, the id and ``place`` (0 to 7) alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def to_fill_in_middle(docs: DataFrame, seed: int = 42, text: str = "text", doc_id: str = "doc_id",
                      cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``form`` is 'plain' (the text as it is), 'psm' (prefix, suffix, middle) or 'spm' (suffix, prefix,
    middle). Empty texts and those that hold one of the marks stay plain, so :func:`restored_text` always
    gives back the exact text. A null text counts as empty, a null id as an empty one; documents that
    repeat an id are cut by the same draws, equal rows alike. Texts may have any length. Other columns are
    ignored, and an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = F.col("text")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (draw("doc_id", seed, 2) % 100 >= cut_percent), "plain")
            .when(draw("doc_id", seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = rows.select("doc_id", "text", form.alias("form"),
                      _cuts("text", draw("doc_id", seed, 0), draw("doc_id", seed, 1)).alias("cuts"))
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), whole.substr(F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), whole.substr(second + 1, F.length("text")))
    middle = F.concat(F.lit(MIDDLE), whole.substr(first + 1, second - first))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(whole))
    is_cut = F.col("form") != "plain"
    return cut.select("doc_id", F.col("cuts.n").alias("n"), "form",
                      F.when(is_cut, F.col("cuts.first")).alias("prefix_chars"),
                      F.when(is_cut, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
                      output.alias("output"))


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`to_fill_in_middle` was made from."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
