"""Quality rules: word and repetition limits, then perplexity bands per language.

The language model is a modified Kneser-Ney model over the bytes of the UTF-8 texts. Nothing is folded,
so it grows with what the corpus holds. Spark counts the n-grams of all texts. A model of more than
PART_NGRAMS n-grams is estimated and looked up in parts: all n-grams with the same two symbols before
the last one are in one part, which is all that their estimate needs beside a few shared facts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import one_space, text_or_empty, written

SYMBOLS = 256
ORDER = 5
# N-grams of the model that a task holds at once, on average.
PART_NGRAMS = 4_000_000
NOISE_MARKS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A document is rejected when its log perplexity lies further outside the quartiles of its language
# than this many times the distance between them.
BAND_WIDTH = 3.0
# Characters joined before they are counted or scored in one go.
BLOCK_CHARS = 1_000_000


def symbols(text: str) -> np.ndarray:
    """The bytes of a text in UTF-8."""
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def packed_ngrams(syms: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each symbol, packed into one integer; the text is preceded by spaces."""
    padded = np.concatenate([np.full(order - 1, ord(" "), np.int64), syms.astype(np.int64)])
    packed = padded[: len(syms)].copy()
    for k in range(1, order):
        packed *= SYMBOLS
        packed += padded[k: k + len(syms)]
    return packed


def blocks(texts: list[str]) -> Iterator[tuple[list[str], str]]:
    """Texts gathered into blocks of about BLOCK_CHARS characters, each text followed by spaces."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield held, (" " * (ORDER - 1)).join([*held, ""])
            held, chars = [], 0
    if held:
        yield held, (" " * (ORDER - 1)).join([*held, ""])


def added_up(ngrams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in ascending order, and the sum of their counts (without counts, each counts once)."""
    if counts is None:
        ngrams = np.sort(ngrams)
    else:
        order = np.argsort(ngrams, kind="stable")
        ngrams, counts = ngrams[order], counts[order]
    first = np.flatnonzero(np.diff(ngrams, prepend=-1))
    return ngrams[first], np.diff(first, append=len(ngrams)) if counts is None else np.add.reduceat(counts, first)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row_batch() -> pa.RecordBatch:
        ngrams, counts = added_up(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(ngrams), pa.array(counts)], ["ngram", "n"])

    held, size = [], 0
    for batch in batches:
        for _, joined in blocks([t for t in batch.column(0).to_pylist() if t]):
            held.append(added_up(packed_ngrams(symbols(joined))))
            size += len(held[-1][0])
            if size > PART_NGRAMS:
                held = [added_up(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > PART_NGRAMS // 2:  # few of them repeat here, so Spark adds up the rest
                    yield row_batch()
                    held, size = [], 0
    if held:
        yield row_batch()


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each n-gram over all whole texts: (ngram, n)."""
    return (docs.select(text).mapInArrow(_count_batches, "ngram long, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n")))


def part_of(ngram: Column | np.ndarray, parts: int) -> Column | np.ndarray:
    """The part of the model that holds an n-gram; it follows from the two symbols before the last one."""
    return (ngram % SYMBOLS ** 3 - ngram % SYMBOLS) / SYMBOLS * 7919 % 65537 % parts


@dataclass
class LanguageModel:
    """Per order, packed n-grams in ascending order with natural-log probabilities; contexts with back-off weights.

    A model in ``parts`` has the n-grams of one ``part`` only.
    """

    ngrams: list[np.ndarray]
    log_probs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    part: int = 0
    parts: int = 1

    @cached_property
    def places(self) -> tuple[np.ndarray, np.uint64]:
        """A likely place for each hash of a longest n-gram, and the bits by which hashes are shifted."""
        bits = (8 * len(self.ngrams[-1])).bit_length()
        places = np.zeros(2 ** bits, np.int32)
        places[hashed(self.ngrams[-1], np.uint64(64 - bits))] = np.arange(len(self.ngrams[-1]))
        return places, np.uint64(64 - bits)

    def score(self, packed: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each full-length n-gram, backing off where it is unseen.

        N-grams of other parts of the model get 0.
        """
        places, shift = self.places
        at = places[hashed(packed, shift)]
        seen = self.ngrams[-1][at] == packed
        out = np.where(seen, self.log_probs[-1][at], np.float32(0))
        left = np.flatnonzero(~seen)
        if self.parts > 1:
            left = left[part_of(packed[left], self.parts) == self.part]
        for order in range(len(self.ngrams), 0, -1):
            keys = packed[left] % SYMBOLS ** order
            at = np.minimum(np.searchsorted(self.ngrams[order - 1], keys), len(self.ngrams[order - 1]) - 1)
            seen = self.ngrams[order - 1][at] == keys
            out[left[seen]] += self.log_probs[order - 1][at[seen]]
            left, keys = left[~seen], keys[~seen]
            if not len(left) or order == 1:
                break
            contexts = keys // SYMBOLS
            at = np.minimum(np.searchsorted(self.contexts[order - 1], contexts), len(self.contexts[order - 1]) - 1)
            known = self.contexts[order - 1][at] == contexts
            out[left[known]] += self.backoffs[order - 1][at[known]]
        return out


def hashed(ngrams: np.ndarray, shift: np.uint64) -> np.ndarray:
    return (ngrams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift


def discounts(n: list[float]) -> np.ndarray:
    """Discounts of n-grams counted 0, 1, 2 and 3 or more times, from how many are counted 1, 2, 3 and 4 times."""
    if min(n) == 0:  # too few rare n-grams to estimate from
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *(min(max(d, 0.05), k) for k, d in zip((0.95, 1.95, 2.95), raw))])


@dataclass
class Shared:
    """What all parts of a model need: the discounts of each order, and all n-grams of the orders 1 and 2 with counts."""

    discounts: dict[int, np.ndarray]
    shortest: dict[int, tuple[np.ndarray, np.ndarray]]


def estimate(ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER, shared: Shared | None = None) -> LanguageModel:
    """Interpolated modified Kneser-Ney estimate from the counts of the longest n-grams, in ascending order.

    Shorter n-grams count the different symbols seen before them. Every single symbol gets an entry.
    The n-grams of one part of a model need the facts ``shared`` by all parts.
    """
    levels = {order: (ngrams.astype(np.int64), counts)}
    for k in range(order - 1, 0, -1):
        levels[k] = shared.shortest[k] if shared and k <= 2 else added_up(levels[k + 1][0] % SYMBOLS ** k)
    model = LanguageModel([], [], [], [])
    for k in range(1, order + 1):
        keys, n = levels[k]
        rare = shared.discounts[k] if shared else discounts([float((n == c).sum()) for c in range(1, 5)])
        cut = rare[np.minimum(n, 3)]
        seen, context = np.unique(keys // SYMBOLS, return_inverse=True)
        total = np.bincount(context, n, len(seen))
        spare = np.bincount(context, cut, len(seen)) / total
        if k == 1:  # all symbols, seen or not
            probs = np.full(SYMBOLS, (spare[0] if len(seen) else 1.0) / SYMBOLS)
            probs[keys] += (n - cut) / max(n.sum(), 1)
            keys = np.arange(SYMBOLS)
        else:
            probs = (n - cut) / total[context] + spare[context] * lower[np.searchsorted(shorter, keys % SYMBOLS ** (k - 1))]
        shorter, lower = keys, probs
        model.ngrams.append(keys if len(keys) else np.full(1, -1))
        model.log_probs.append(np.log(np.maximum(probs if len(keys) else np.ones(1), 1e-12)).astype(np.float32))
        model.contexts.append(seen if len(seen) else np.full(1, -1))
        model.backoffs.append(np.log(np.maximum(spare if len(seen) else np.ones(1), 1e-12)).astype(np.float32))
    return model


def shared_facts(counts: DataFrame) -> Shared:
    """Discounts and the shortest n-grams, at most SYMBOLS ** 2, from the counts (ngram, n) of the longest."""
    shared = Shared({}, {})
    for k in range(ORDER, 0, -1):
        if k < ORDER:
            counts = written(counts.groupBy((F.col("ngram") % SYMBOLS ** k).alias("ngram"))
                             .agg(F.count(F.lit(1)).alias("n")), "ngrams")
        rare = dict(counts.where("n <= 4").groupBy("n").count().toArrow().to_pandas().to_numpy().tolist())
        shared.discounts[k] = discounts([float(rare.get(c, 0)) for c in range(1, 5)])
        if k <= 2:
            shared.shortest[k] = in_order(counts)
    return shared


def in_order(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counts.select("ngram", "n").toArrow()
    return added_up(found["ngram"].to_numpy(), found["n"].to_numpy())


def fit(docs: DataFrame, text: str = "text") -> Iterator[LanguageModel]:
    """Count all texts with Spark and estimate the model, one part after another."""
    counts = written(count_ngrams(docs, text), "ngrams")
    parts = max(1, -(-counts.count() // PART_NGRAMS))
    shared = shared_facts(counts) if parts > 1 else None
    for part in range(parts):
        model = estimate(*in_order(counts.where(part_of(F.col("ngram"), parts) == part) if shared else counts), shared=shared)
        model.part, model.parts = part, parts
        yield model


def text_facts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, noise marks, repeated lines and words in repeated three-word windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = text.split("\n")
    repeated_lines = 0
    if len(set(lines)) < len(lines):
        seen = set()
        for line in lines:
            repeated_lines += line in seen and bool(line.strip(" \t\v\f\r"))
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    repeated_words = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        covered = 0  # words before this position are counted already
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated_words += at + 3 - max(covered, at)
                covered = at + 3
    return len(words), len(text) - spaces, sum(map(text.count, NOISE_MARKS)), repeated_lines, repeated_words


FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, loss double"


def losses(texts: list[str], model: LanguageModel) -> np.ndarray:
    """The negative log probability of each text, as far as ``model`` holds its n-grams."""
    found = [np.zeros(0)]
    for held, joined in blocks(texts):
        logs = np.concatenate([[0.0], np.cumsum(model.score(packed_ngrams(symbols(joined))), dtype=float)])
        sizes = np.array([len(t) if t.isascii() else len(symbols(t)) for t in held])
        ends = np.cumsum(sizes + ORDER - 1) - (ORDER - 1)
        found.append(logs[ends - sizes] - logs[ends])
    return np.concatenate(found)


def facts_column(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct column of FACTS for each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(FACTS)
    def facts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            out = pd.DataFrame([text_facts(t) for t in texts],
                               columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
            out["loss"] = losses(texts, shared.value)
            yield out

    return facts(F.col(text))


def loss_column(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """The :func:`losses` of each whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def loss(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(losses([t or "" for t in batch], shared.value))

    return loss(F.col(text))


def language_key(lang: str = "lang") -> Column:
    """The two-letter language of a tag such as 'en' or 'pt-BR'; all other tags share the empty key.

    There are at most 677 keys, so a table with one row for each is small.
    """
    return F.coalesce(F.lower(F.regexp_extract(lang, r"^([A-Za-z]{2})(?:[-_].*)?$", 1)), F.lit("")).alias("language")


def perplexity_bands(scored: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Lowest and highest accepted log perplexity of each language: (language, lowest, highest).

    Quartiles come from the different texts that pass the word limits, counted in steps of 0.001. A text
    counts once however many copies it has, else one much-copied text could set both quartiles.
    """
    texts = (scored.where(~F.col("base_failed") & F.col("log_perplexity").isNotNull())
             .groupBy("language", "text_hash").agg(F.min("log_perplexity").alias("log_perplexity")))
    steps = texts.groupBy("language", F.round("log_perplexity", 3).alias("step")).count()
    quartiles = steps.groupBy("language").agg(F.percentile("step", F.array(F.lit(0.25), F.lit(0.75)), F.col("count")).alias("q"))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01))
    return quartiles.select("language", (F.col("q")[0] - width * spread).alias("lowest"),
                            (F.col("q")[1] + width * spread).alias("highest"))


def apply_quality_rules(docs: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang",
                        width: float = BAND_WIDTH) -> DataFrame:
    """Judge every document: a struct ``doc`` of its columns (or of those in ``keep``), its facts and ``kept``.

    A document fails the base rules with fewer than MIN_WORDS words or when more than half of its
    words lie in repeated three-word windows. Of the rest, those outside the perplexity band of
    their language are rejected. A null text counts as empty and fails. A null or odd language
    shares one band with the others of its kind. Repeated rows are judged alike, an empty table
    gives no rows, and columns of any name are carried in ``doc``.
    """
    models = fit(docs, text)
    digest = F.md5(text_or_empty(text)).alias("digest")
    judged = docs.select(F.struct(*(keep or ["*"])).alias("doc"), language_key(lang), F.xxhash64(one_space(text)).alias("text_hash"),
                         digest, F.length(text).alias("chars"), facts_column(docs, next(models), text).alias("facts")
                         ).select("doc", "language", "text_hash", "digest", "chars", "facts.*")
    # What the other parts of a large model say of each different text.
    others = [docs.select(digest, F.lit(m.part).alias("part"), loss_column(docs, m, text).alias("more")) for m in models]
    if others:
        more = reduce(DataFrame.unionAll, others).groupBy("digest", "part").agg(F.min("more").alias("more"))
        judged = (judged.join(more.groupBy("digest").agg(F.sum("more").alias("more")), "digest")
                  .withColumn("loss", F.col("loss") + F.col("more")).drop("more"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = written(judged.withColumn("log_perplexity", F.when(F.col("n_words") > 0, F.col("loss") / F.col("chars")))
                     .withColumn("base_failed", failed).drop("digest", "chars", "loss"), "quality")
    bands = perplexity_bands(scored, width)
    inside = F.col("log_perplexity").between(F.col("lowest"), F.col("highest"))
    return (scored.join(F.broadcast(bands), "language", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .drop("lowest", "highest", "text_hash"))
