"""The Spark scorers against hand-worked cases and a plain-Python statement of the same rules."""

import math
import os

import pytest

from tests.scorers_by_hand import polarity, valence
from tidings.operators import scoring, timelines
from tidings.sources.tables import read_table

# Hand-worked cases with a four-word lexicon, one booster and one negator; texts made up for the test.
VALENCE_CASES = [
    ("good game", 0.4588, 0.75, 0.25, 0.0),
    ("bad service", -0.4588, 0.0, 0.25, 0.75),
    ("not good", -0.357, 0.0, 0.287, 0.713),
    ("very good", 0.5095, 0.767, 0.233, 0.0),
    ("GREAT day", 0.694, 0.826, 0.174, 0.0),
    ("great!!", 0.6792, 1.0, 0.0, 0.0),
    ("good but awful", -0.6705, 0.235, 0.118, 0.647),
    ("good bad", 0.0, 0.5, 0.0, 0.5),
    ("just news", 0.0, 0.0, 1.0, 0.0),
]

POLARITY_CASES = [
    ("very good", 0.75, "positive"),
    ("very great", 1.0, "positive"),
    ("not good", -0.25, "negative"),
    ("good but awful", -0.25, "negative"),
    ("good bad", 0.0, "neutral"),
    ("just news", 0.0, "neutral"),
]

# Odd texts, made up for the test: nothing, only spaces, emoticons, shouting, repeated punctuation, 'but' in capitals,
# look-back past the start and a negator before a booster.
ODD_TEXTS = [None, "", "   ", ":) :(", "GOOD GAME", "good!!!!!! ???", "BUT good", "not very good",
             "good, bad; awful.", "\tgood\nbad ", "very very very good", "ok!! ok?"]


@pytest.fixture(scope="module")
def small_lexicons(spark):
    valence_lex = spark.createDataFrame([("good", 2.0), ("great", 3.0), ("bad", -2.0), ("awful", -3.0)],
                                        "word string, valence double")
    polarity_lex = spark.createDataFrame([("good", 0.5, 1), ("great", 0.75, 1), ("bad", -0.5, 1), ("awful", -1.0, 1)],
                                         "word string, polarity double, sense int")
    mods = spark.createDataFrame([("valence", "very", "booster", 0.293), ("valence", "not", "negator", -0.74),
                                  ("polarity", "very", "intensifier", 1.5), ("polarity", "not", "negator", -0.5)],
                                 "scorer string, word string, kind string, weight double")
    return valence_lex, polarity_lex, mods


def test_valence_hand_cases(spark, small_lexicons):
    lex, _, mods = small_lexicons
    docs = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(VALENCE_CASES)], "post_id long, text string")
    got = {r.post_id: r for r in scoring.valence_scores(docs, lex, mods).collect()}
    for i, (text, compound, pos, neu, neg) in enumerate(VALENCE_CASES):
        r = got[i]
        assert (r.compound, r.positive, r.neutral, r.negative) == pytest.approx((compound, pos, neu, neg), abs=1e-9), text


def test_polarity_hand_cases(spark, small_lexicons):
    _, lex, mods = small_lexicons
    docs = spark.createDataFrame([(i, t) for i, (t, _p, _l) in enumerate(POLARITY_CASES)], "post_id long, text string")
    got = {r.post_id: r for r in scoring.mean_polarity(docs, lex, mods).collect()}
    for i, (text, value, label) in enumerate(POLARITY_CASES):
        assert got[i].polarity == pytest.approx(value), text
        assert got[i].label == label, text


def _lookups(spark, root):
    lex = {r.word.lower(): r.valence for r in read_table(spark, root, "valence_lexicon").collect()}
    senses = {}
    for r in read_table(spark, root, "polarity_lexicon").dropDuplicates(["word", "sense"]).collect():
        senses.setdefault(r.word.lower(), []).append(r.polarity)
    plex = {w: sum(v) / len(v) for w, v in senses.items()}
    mods = {}
    for r in read_table(spark, root, "sentiment_modifiers").collect():
        mods.setdefault(r.scorer, {}).setdefault(r.word.lower(), (r.kind, r.weight))
    return lex, plex, mods


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scorers_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    lex, plex, mods = _lookups(spark, root)
    docs = timelines.distinct_posts(read_table(spark, root, "timeline_posts"))
    extra = spark.createDataFrame([(-(i + 1), t) for i, t in enumerate(ODD_TEXTS)], "post_id long, text string")
    docs = docs.unionByName(extra)
    texts = {r.post_id: r.text for r in docs.collect()}
    vmods, pmods = mods.get("valence", {}), mods.get("polarity", {})
    val = scoring.valence_scores(docs, read_table(spark, root, "valence_lexicon"),
                                 read_table(spark, root, "sentiment_modifiers")).collect()
    pol = scoring.mean_polarity(docs, read_table(spark, root, "polarity_lexicon"),
                                read_table(spark, root, "sentiment_modifiers")).collect()
    assert len(val) == len(texts) == len(pol)
    for r in val:
        want = valence(texts[r.post_id] or "", lex, vmods) if texts[r.post_id] else (0.0, 0.0, 0.0, 0.0)
        got = (r.compound, r.positive, r.neutral, r.negative)
        assert got == pytest.approx(want, abs=1e-9), texts[r.post_id]
    for r in pol:
        want = polarity(texts[r.post_id], plex, pmods)
        assert math.isclose(r.polarity, want, abs_tol=1e-12), texts[r.post_id]
        assert r.label == ("positive" if want > 0 else "negative" if want < 0 else "neutral")
