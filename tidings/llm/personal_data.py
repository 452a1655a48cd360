"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words decide the doubtful ones.

Everything is a column expression. Patterns start only where a run of their characters starts and
never give characters back, so long runs cost linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import text_or_empty

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Length of an IBAN by country; what follows that many characters is not part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
        + "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                   for length, codes in IBAN_COUNTRIES.items()) + r")(?![A-Za-z0-9])")
SECRET = r"(?<![A-Za-z0-9])(?=[A-Za-z]{0,40}[0-9])[A-Za-z0-9]{16,}+"
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words that make a number or code nearby likelier to be personal, by kind.
CONTEXT = {"iban": r"(?i)iban|account|bank|konto|compte|cuenta",
           "secret": r"(?i)password|passwd|secret|token|api[_ -]?key|credential"}
CONTEXT_CHARS = 40
# Scores of a proposal: its pattern alone, a right checksum, a context word. Accepted from ACCEPT on.
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE, ACCEPT = 0.3, 0.4, 0.4, 0.6

SPANS = "array<struct<start:int,end:int,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` with their code point positions (end exclusive).

    Splitting at the pattern gives the gaps between the matches; lengths of gaps and matches add up
    to the positions.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.filter(F.aggregate(parts, start, step, lambda s: s["spans"]), lambda s: s["value"].isNotNull())


def digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """From the right, every second digit counts double, less 9 when above 9; the sum ends in 0."""
    doubled = F.translate(number, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda acc, i: acc + F.substr(
        F.when((F.length(number) - i) % 2 == 1, doubled).otherwise(number), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """The first four characters go last, letters count from 10, and the number leaves 1 when divided by 97."""
    bare = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(bare.substr(F.lit(5), F.length(bare)), bare.substr(1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def is_card(value: Column) -> Column:
    return F.length(digits(value)).between(13, 19) & passes_luhn(digits(value))


def accepted(text: Column, kind: str, checksum: Callable[[Column], Column] | None = None) -> Callable[[Column], Column]:
    """Whether pattern, checksum and the words shortly before a span add up to ACCEPT."""
    def test(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = text.substr(begin + 1, span["start"] - begin)
        score = F.lit(PATTERN_SCORE) + F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
        if checksum:
            score = score + F.when(checksum(span["value"]), CHECKSUM_SCORE).otherwise(-CHECKSUM_SCORE)
        return score >= ACCEPT
    return test


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one array column per kind to the documents, under a struct ``found``.

    ``email``, ``ip`` (parts up to 255), ``card`` (13 to 19 digits with a right check digit) and
    ``phone`` (9 to 15 digits) are kept whatever stands around them; ``iban`` needs a right checksum
    and ``secret`` (a long code with digits) a word such as 'password' before it. A null or empty
    text has empty arrays. Every row is treated alone, so repeated rows, null ids and empty tables
    need no care. The result has the input's columns in a struct ``doc`` beside ``found``.
    """
    whole = text_or_empty(text)
    none = F.array().cast(SPANS)
    digit = whole.rlike("[0-9]")

    def spans(needs: Column, pattern: str, valid: Callable[[Column], Column] | None = None) -> Column:
        every = located(whole, pattern)
        return F.when(needs, F.filter(every, valid) if valid else every).otherwise(none)

    return docs.select(F.struct("*").alias("doc"), F.struct(
        spans(whole.contains("@"), EMAIL).alias("email"),
        spans(digit, IP, lambda s: s["value"].rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")).alias("ip"),
        spans(digit, CARD, lambda s: is_card(s["value"])).alias("card"),
        spans(whole.contains("+") & digit, PHONE, lambda s: F.length(digits(s["value"])).between(9, 15)).alias("phone"),
        spans(digit, IBAN, accepted(whole, "iban", passes_mod97)).alias("iban"),
        spans(digit, SECRET, accepted(whole, "secret")).alias("secret")).alias("found"))


def span_list(found: Column, kinds: list[str]) -> Column:
    """'kind:start:end' of each span by kind, then start, joined by commas."""
    def labels(kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"),
                                                              s["end"].cast("string")))

    return F.concat_ws(",", *map(labels, kinds))
