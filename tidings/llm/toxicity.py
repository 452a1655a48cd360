"""Toxicity: misspelled abuse found by edit distance, weighed by whether it is used or quoted.

A lexicon of telling words and word beginnings is learned from labelled documents. Its trie is
walked together with a Levenshtein automaton, so a word is matched against all entries at once,
allowing one edit. What stands around a match tells abuse from quotation. A logistic model turns the
counts of each kind of match into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the model is fitted on at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
# An entry is in this many labelled documents at least, and nearly all of them are toxic.
LEAST_DOCUMENTS, LEAST_PRECISION = 4, 0.9
BEGINNINGS = range(4, 8)  # lengths of the word beginnings considered
EDITED_LENGTH = 5  # shorter entries must match exactly
CONTEXT_CHARS = 60
LETTERS = re.compile(r"[^\W_]+")
MARKS = re.compile(r"[\"'“”„«»‘’]")
REPORTING = re.compile(r"\b(?:said|says|called|quoted?|wrote|word|term|dit|mot|sagte|wort|dijo|palabra)\b")
KINDS = ["used", "used_misspelled", "quoted", "quoted_misspelled"]


class Lexicon:
    """Entries as a trie, walked by a Levenshtein automaton that allows one edit.

    ``words`` must match whole words, ``beginnings`` the start of a word. A state of the automaton is
    the set of (trie node, edits) pairs that the letters so far lead to. States are numbered and
    their steps worked out when first needed, so a word costs a few look-ups, most often two or three
    until no entry is near.
    """

    def __init__(self, words: list[str], beginnings: list[str]):
        self.words, self.beginnings = words, beginnings
        self.trie: list[dict[str, int]] = [{}]
        self.word_ends, self.beginning_ends, exact_only = set(), set(), set()
        for entries, ends in ((words, self.word_ends), (beginnings, self.beginning_ends)):
            for entry in entries:
                node = 0
                for char in entry:
                    if char not in self.trie[node]:
                        self.trie.append({})
                        self.trie[node][char] = len(self.trie) - 1
                    node = self.trie[node][char]
                ends.add(node)
                if len(entry) < EDITED_LENGTH:
                    exact_only.add(node)
        self.exact_only = exact_only
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.begun: list[int | None] = []  # edits of an entry that a word in this state begins with
        self.ended: list[int | None] = []  # edits of an entry that a word ending in this state matches
        self.number({})  # state 0: no entry is near
        self.start = self.number({0: 0})

    def number(self, reached: dict[int, int]) -> int:
        """The number of a state, after adding what leaving out one letter of an entry leads to."""
        for node, edits in list(reached.items()):
            if edits == 0:
                for child in self.trie[node].values():
                    reached.setdefault(child, 1)
        state = frozenset(reached.items())
        if state not in self.numbers:
            def least(ends: set[int]) -> int | None:
                return min((e for n, e in state if n in ends and (e == 0 or n not in self.exact_only)), default=None)

            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.begun.append(least(self.beginning_ends))
            self.ended.append(least(self.word_ends | self.beginning_ends))
        return self.numbers[state]

    def step(self, state: int, char: str) -> int:
        """The state after one more letter: it fits, stands for another one, or is one too many."""
        after: dict[int, int] = {}
        for node, edits in self.states[state]:
            if char in self.trie[node]:
                child = self.trie[node][char]
                after[child] = min(after.get(child, 1), edits)
            if edits == 0:
                for other in (node, *self.trie[node].values()):
                    after.setdefault(other, 1)
        self.steps[state][char] = self.number(after)
        return self.steps[state][char]

    def match(self, word: str) -> int | None:
        """Edits between a word and its nearest entry (0 or 1), None when no entry is near."""
        state, best, steps, begun = self.start, None, self.steps, self.begun
        for char in word:
            after = steps[state].get(char)
            state = self.step(state, char) if after is None else after
            if not state:
                return best
            edits = begun[state]
            if edits is not None:
                if edits == 0:
                    return 0
                best = 1
        return best if self.ended[state] is None else self.ended[state]


def is_quoted(before: str, after: str) -> bool:
    """Whether a term stands between quotation marks or shortly after a word of reporting."""
    return bool(MARKS.search(before[-2:]) and MARKS.search(after[:2])) or bool(REPORTING.search(before))


def count_terms(text: str, lexicon: Lexicon) -> list[int]:
    """Matches of each of KINDS in a whole text, then its number of words."""
    lower, counts = text.lower(), [0, 0, 0, 0]
    words = LETTERS.findall(lower)
    near = {word: edits for word in set(words) if (edits := lexicon.match(word)) is not None}
    if near:
        for found in LETTERS.finditer(lower):
            if found[0] in near:
                quoted = is_quoted(lower[max(0, found.start() - CONTEXT_CHARS): found.start()],
                                   lower[found.end(): found.end() + 2])
                counts[2 * quoted + near[found[0]]] += 1
    return [*counts, len(words)]


def features(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the counts and of the rate of matches, with a constant."""
    rate = 100 * counts[:, :4].sum(axis=1) / np.maximum(counts[:, 4], 1)
    return np.column_stack([np.ones(len(counts)), np.log1p(counts[:, :4]), np.log1p(rate)])


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        counts = np.array([count_terms(t, self.lexicon) for t in texts], float).reshape(-1, 5)
        return 1 / (1 + np.exp(-features(counts) @ self.weights))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Newton's method on the penalised likelihood; without both labels only the constant is fitted."""
    weights = np.zeros(x.shape[1])
    base = (y.sum() + 0.5) / (len(y) + 1)
    weights[0] = np.log(base / (1 - base))
    if len(np.unique(y)) < 2:
        return weights
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve(x.T * (p * (1 - p) + 1e-9) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and word beginnings of each document, once each, counted by label over the batch."""
    for batch in batches:
        counts: dict[tuple[str, bool], list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(LETTERS.findall((text or "").lower()))
            for term in {(w, True) for w in words} | {(w[:n], False) for w in words for n in BEGINNINGS if len(w) >= n}:
                counts.setdefault(term, [0, 0])[int(toxic)] += 1
        yield pd.DataFrame([(t, whole, *n) for (t, whole), n in counts.items()],
                           columns=["term", "whole", "clean", "toxic"])


def merge_terms(terms: list[tuple[str, bool]]) -> tuple[list[str], list[str]]:
    """Words and beginnings to keep of (term, is a whole word), most telling first.

    A term adds nothing when an earlier beginning covers it, or when it is itself how an earlier term begins.
    """
    words, beginnings, begun = [], set(), set()
    for term, whole in terms:
        starts = [term[:n] for n in range(1, len(term) + 1)]
        if term not in begun and beginnings.isdisjoint(starts):
            begun.update(starts)
            if whole:
                words.append(term)
            else:
                beginnings.add(term)
    return words, sorted(beginnings)


def learn_lexicon(training: DataFrame) -> Lexicon:
    """All words and beginnings that are telling in ``training``, whose size :func:`fit` bounds."""
    n = F.col("clean") + F.col("toxic")
    terms = (training.mapInPandas(_terms, "term string, whole boolean, clean long, toxic long")
             .groupBy("term", "whole").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((n >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_PRECISION * n))
             .orderBy(F.desc("toxic"), F.desc(F.length("term")), F.desc("whole"), "term").select("term", "whole").collect())
    return Lexicon(*merge_terms([tuple(row) for row in terms]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> ToxicityModel:
    """Fit lexicon and weights on at most TRAINING_DOCUMENTS of the rows of ``labels`` (doc_id, toxic)."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.max("toxic").cast("boolean").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    training = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    lexicon = learn_lexicon(training)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([count_terms(t or "", lexicon) for t in batch["text"]], columns=[*KINDS, "words"])
            yield counts.assign(toxic=batch["toxic"].to_numpy())

    schema = ", ".join(f"{kind} double" for kind in [*KINDS, "words"]) + ", toxic boolean"
    counted = training.mapInPandas(count, schema).toPandas().sort_values([*KINDS, "words", "toxic"])
    return ToxicityModel(lexicon, fit_logistic(features(counted[[*KINDS, "words"]].to_numpy(float).reshape(-1, 5)),
                                               counted["toxic"].to_numpy(float)))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score of each whole text, 0 to 1. A null or empty text gets the score of a text without matches."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t or "" for t in texts]))

    return score(F.col(text))
