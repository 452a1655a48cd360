"""Rule-based sentiment scorers over one row per document.

Both scorers work the same way on Spark: tokens are exploded with their position and the three
preceding tokens (taken from the row's own token array, so no window or shuffle is needed), each
token and its predecessors are looked up in one small broadcast vocabulary (lexicon value plus
modifier kind and weight), the per-token value is computed with column expressions, and a single
aggregation per document sums them. Tokens of a document never leave its partition before the
partial aggregate, so the shuffle carries one row per document and partition.

Valence (a compound score in [-1, 1] and positive/neutral/negative shares):
  * tokens: split on white space, outer punctuation stripped unless two characters or fewer remain;
  * v is the lexicon valence of the lower-cased token, else 0;
  * an all-capital lexicon token in a text that is not all capitals moves 0.733 away from 0;
  * each of the three preceding non-lexicon tokens, scaled 1, 0.95 and 0.9: a booster or dampener
    moves a non-zero v by its weight times the scale away from (towards) 0; a negator multiplies v
    by its weight;
  * v before the first 'but' is halved, after it multiplied by 1.5;
  * emphasis e is 0.292 per '!' (at most 4) plus 0.18 per '?' when there are 2 or 3, or 0.96 for more;
  * S = sum(v) + sign(sum(v)) * e, compound = S / sqrt(S^2 + 15) rounded to 4 places;
  * P = sum(v + 1) over v > 0, N = sum(1 - v) over v < 0, Z counts v = 0; e is added to the larger of
    P and N when they differ; the shares are P, N and Z over P + N + Z, rounded to 3 places.

Polarity (the mean of the opinion words' polarity in [-1, 1]):
  * a word's polarity is the mean over its senses;
  * an intensifier right before a lexicon word multiplies it by the intensifier's weight, clamped to
    [-1, 1]; a negator right before the word, or right before its intensifier, then multiplies by the
    negator's weight;
  * the score is the mean over lexicon-word occurrences, 0 when there is none, rounded to 12 places
    so that summation noise cannot move an exact 0 off zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.labels import sentiment_label
from tidings.functions.sizing import fits_broadcast, maybe_broadcast
from tidings.functions.text import char_count, is_all_caps, scoring_tokens

# Constants of the valence method: capital-letter emphasis, look-back scales, 'but' weights,
# punctuation emphasis and the normalisation constant of the compound score.
CAPS_BOOST = 0.733
LOOKBACK_SCALES = (1.0, 0.95, 0.9)
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MAX = 0.18, 0.96
COMPOUND_ALPHA = 15.0
POLARITY_PLACES = 12

VALENCE_SCORER, POLARITY_SCORER = "valence", "polarity"
BOOSTER, DAMPENER, NEGATOR, INTENSIFIER = "booster", "dampener", "negator", "intensifier"


def _vocabulary(lexicon: DataFrame, value_col: str, modifiers: DataFrame, scorer: str) -> DataFrame:
    """word -> (lexicon value or null, modifier kind or null, modifier weight or null).

    A word with several senses gets the mean value of its senses.
    """
    if "sense" in lexicon.columns:
        lexicon = lexicon.dropDuplicates(["word", "sense"])
    lex = lexicon.groupBy(F.lower(F.col("word")).alias("w")).agg(F.avg(value_col).alias("lex"))
    mods = (modifiers.where(F.col("scorer") == scorer)
            .groupBy(F.lower(F.col("word")).alias("w"))
            .agg(F.first("kind").alias("kind"), F.first("weight").alias("weight")))
    return lex.join(mods, "w", "full")


def _token_rows(docs: DataFrame, id_col: str, text_col: str, lookback: int) -> DataFrame:
    """One row per token: ``_id, pos, tok, p1..p{lookback}`` plus the document-level columns.

    The look-back tokens and the document-level facts (first 'but', shouting, emphasis) are taken
    from the token array before it is exploded, so a token row carries a few short strings and
    never the whole text: a long text costs time linear in its length.
    """
    text = F.col("_text")
    toks = F.col("_toks")
    bangs = F.least(char_count(text, "!"), F.lit(EXCLAMATION_MAX))
    qmarks = char_count(text, "?")
    emphasis = (bangs * EXCLAMATION_STEP
                + F.when(qmarks > 3, F.lit(QUESTION_MAX)).when(qmarks > 1, qmarks * QUESTION_STEP).otherwise(0.0))

    def with_context(t: Column, i: Column) -> Column:
        return F.struct(t.alias("tok"), *[F.get(toks, i - j).alias(f"p{j}") for j in range(1, lookback + 1)])

    base = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .withColumn("_toks", scoring_tokens(text)))
    per_doc = base.select(
        "_id",
        F.coalesce(emphasis, F.lit(0.0)).alias("e"),
        F.coalesce(is_all_caps(text), F.lit(False)).alias("caps_text"),
        F.array_position(F.transform(toks, lambda t: F.lower(t)), "but").alias("but_at"),
        F.transform(toks, with_context).alias("_ctx"))
    exploded = per_doc.select("_id", "e", "caps_text", "but_at", F.posexplode_outer("_ctx").alias("pos", "c"))
    return exploded.select("_id", "e", "caps_text", "but_at", "pos", "c.*")


def _attach(rows: DataFrame, vocab: DataFrame, small: bool, token: str, suffix: str) -> DataFrame:
    side = maybe_broadcast(vocab.select(F.col("w").alias(f"w{suffix}"), F.col("lex").alias(f"lex{suffix}"),
                                        F.col("kind").alias(f"kind{suffix}"), F.col("weight").alias(f"weight{suffix}")),
                           small)
    return rows.join(side, F.lower(F.col(token)) == F.col(f"w{suffix}"), "left").drop(f"w{suffix}")


def _sign(c: Column) -> Column:
    return F.signum(c)


def valence_scores(docs: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                   id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """Valence scores of one row per document: ``id_col, compound, positive, neutral, negative``."""
    vocab = _vocabulary(lexicon, "valence", modifiers, VALENCE_SCORER)
    small = fits_broadcast(vocab)
    rows = _token_rows(docs, id_col, text_col, 3)
    rows = _attach(rows, vocab, small, "tok", "0")
    for j in (1, 2, 3):
        rows = _attach(rows, vocab, small, f"p{j}", str(j))

    is_lex = F.col("lex0").isNotNull()
    v = F.coalesce(F.col("lex0"), F.lit(0.0))
    caps = is_lex & is_all_caps(F.col("tok")) & ~F.col("caps_text") & (v != 0)
    v = F.when(caps, v + _sign(v) * CAPS_BOOST).otherwise(v)
    for j, scale in zip((1, 2, 3), LOOKBACK_SCALES):
        active = is_lex & F.col(f"p{j}").isNotNull() & F.col(f"lex{j}").isNull()
        kind, weight = F.col(f"kind{j}"), F.col(f"weight{j}")
        v = (F.when(active & kind.isin(BOOSTER, DAMPENER) & (v != 0), v + _sign(v) * weight * F.lit(scale))
             .when(active & (kind == NEGATOR), v * weight)
             .otherwise(v))
    but_at, here = F.col("but_at"), F.col("pos") + 1
    v = (F.when((but_at > 0) & (here < but_at), v * BEFORE_BUT)
         .when((but_at > 0) & (here > but_at), v * AFTER_BUT)
         .otherwise(v))

    scored = rows.select("_id", "tok", v.alias("v"), "e")
    agg = scored.groupBy("_id").agg(
        F.sum("v").alias("sv"),
        F.max("e").alias("e"),
        F.sum(F.when(F.col("v") > 0, F.col("v") + 1).otherwise(0.0)).alias("P"),
        F.sum(F.when(F.col("v") < 0, 1 - F.col("v")).otherwise(0.0)).alias("N"),
        F.count_if(F.col("tok").isNotNull() & (F.col("v") == 0)).alias("Z"),
        F.count("tok").alias("ntok"))
    s = F.col("sv") + _sign(F.col("sv")) * F.col("e")
    compound = F.when(F.col("ntok") > 0, F.round(s / F.sqrt(s * s + COMPOUND_ALPHA), 4)).otherwise(0.0)
    p = F.col("P") + F.when(F.col("P") > F.col("N"), F.col("e")).otherwise(0.0)
    n = F.col("N") + F.when(F.col("N") > F.col("P"), F.col("e")).otherwise(0.0)
    total = p + n + F.col("Z")

    def share(x: Column) -> Column:
        return F.when(total > 0, F.round(x / total, 3)).otherwise(0.0)

    return agg.select(F.col("_id").alias(id_col), compound.cast("double").alias("compound"),
                      share(p).alias("positive"), share(F.col("Z").cast("double")).alias("neutral"),
                      share(n).alias("negative"))


def mean_polarity(docs: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """Mean polarity of one row per document: ``id_col, polarity, label``."""
    vocab = _vocabulary(lexicon, "polarity", modifiers, POLARITY_SCORER)
    small = fits_broadcast(vocab)
    rows = _token_rows(docs, id_col, text_col, 2)
    rows = _attach(rows, vocab, small, "tok", "0")
    for j in (1, 2):
        rows = _attach(rows, vocab, small, f"p{j}", str(j))
    p = F.col("lex0")
    intensified = F.col("kind1") == INTENSIFIER
    # greatest/least skip nulls, so the clamp must only see lexicon words.
    p = F.when(p.isNotNull() & intensified,
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), p * F.col("weight1")))).otherwise(p)
    p = (F.when(F.col("kind1") == NEGATOR, p * F.col("weight1"))
         .when(intensified & (F.col("kind2") == NEGATOR), p * F.col("weight2"))
         .otherwise(p))
    agg = rows.select("_id", p.alias("p")).groupBy("_id").agg(F.avg("p").alias("polarity"))
    # Rounded to 12 places so that float noise of summing in another order (for example
    # -0.15 + 0.77 - 0.62) cannot turn an exact 0 into a positive or negative label.
    polarity = F.round(F.coalesce(F.col("polarity"), F.lit(0.0)), POLARITY_PLACES)
    return agg.select(F.col("_id").alias(id_col), polarity.alias("polarity"), sentiment_label(polarity).alias("label"))
