"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is a run of letters, digits and underscores after a '#' that starts the text or follows
# a character outside that class; so '#sparkle' is the tag 'sparkle' and 'x#spark' carries no tag.
HASHTAG_PATTERN = r"(?<![\p{L}\p{N}_])#([\p{L}\p{N}_]+)"
# A word is a maximal run of letters, digits and underscores.
WORD_PATTERN = r"([\p{L}\p{N}_]+)"
# A term for TF-IDF is such a run of two or more characters.
TERM_PATTERN = r"([\p{L}\p{N}_]{2,})"
# White space as Python's str.split() sees it: Unicode White_Space plus the four ASCII separators.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
OUTER_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# ASCII punctuation, the characters stripped from the ends of a scoring token.
PUNCTUATION_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""
# Post time as the posting API sends it, e.g. 'Sun Mar 01 15:54:44 +0000 2026'.
POST_TIME_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def strip_non_ascii(text: Column) -> Column:
    """Delete every character above U+007F, with no transliteration."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def space_tokens(text: Column) -> Column:
    """Split on the single space character only; empty tokens stay and other white space does not split."""
    return F.split(text, " ", -1)


def hashtags(text: Column) -> Column:
    """Array of the whole hashtags of a text, as written (case kept), without the '#'."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)


def folded_hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text."""
    return F.array_distinct(F.transform(hashtags(text), lambda t: F.lower(t)))


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits and underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 1)


def terms(text: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores; a null text has no terms."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 1)


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of white space, dropping the empty ends."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE_RUN, -1), lambda t: t != F.lit(""))


def strip_outer_punctuation(token: Column) -> Column:
    """Strip punctuation from both ends unless two characters or fewer would remain (keeps ':)')."""
    stripped = F.regexp_replace(token, f"^{PUNCTUATION_CLASS}+|{PUNCTUATION_CLASS}+$", "")
    return F.when(F.length(stripped) <= 2, token).otherwise(stripped)


def scoring_tokens(text: Column) -> Column:
    """Tokens of the rule-based scorers: white-space split, outer punctuation stripped."""
    return F.transform(whitespace_tokens(text), strip_outer_punctuation)


def is_all_caps(text: Column) -> Column:
    """True when the text has a cased letter and no lower-case one."""
    return (text == F.upper(text)) & (text != F.lower(text))


def char_count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def parse_post_time(created_at: Column) -> Column:
    """'Www Mmm dd HH:mm:ss +zzzz yyyy' to a UTC timestamp; null for null or any other form."""
    return F.when(
        created_at.rlike(POST_TIME_SHAPE),
        F.try_to_timestamp(F.substring(created_at, 5, 100), F.lit(POST_TIME_FORMAT)),
    )


def account_key(account: Column) -> Column:
    """Account handle for matching: trimmed, without a leading '@', lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(account, OUTER_WHITESPACE, ""), r"^@", ""))
