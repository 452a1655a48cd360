"""Plain-Python statements of the two scoring rules, used as brute-force references in the tests."""

from __future__ import annotations

import math
import string
from decimal import ROUND_HALF_UP, Decimal

PUNCT = string.punctuation


def round_half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def tokens(text: str | None) -> list[str]:
    out = []
    for w in (text or "").split():
        s = w.strip(PUNCT)
        out.append(w if len(s) <= 2 else s)
    return out


def is_upper(s: str) -> bool:
    return s == s.upper() and s != s.lower()


def sign(x: float) -> float:
    return (x > 0) - (x < 0)


def valence(text, lex: dict, mods: dict):
    toks = tokens(text)
    if not toks:
        return 0.0, 0.0, 0.0, 0.0
    lower = [t.lower() for t in toks]
    but_at = lower.index("but") if "but" in lower else None
    caps_text = is_upper(text)
    vs = []
    for i, t in enumerate(toks):
        low = t.lower()
        if low not in lex:
            vs.append(0.0)
            continue
        v = lex[low]
        if v != 0 and is_upper(t) and not caps_text:
            v += sign(v) * 0.733
        for j, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - j < 0:
                break
            p = lower[i - j]
            if p in lex:
                continue
            kind, w = mods.get(p, (None, None))
            if kind in ("booster", "dampener") and v != 0:
                v += sign(v) * w * scale
            elif kind == "negator":
                v *= w
        if but_at is not None:
            if i < but_at:
                v *= 0.5
            elif i > but_at:
                v *= 1.5
        vs.append(v)
    e = min(text.count("!"), 4) * 0.292
    q = text.count("?")
    e += 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
    sv = sum(vs)
    s = sv + sign(sv) * e
    compound = round_half_up(s / math.sqrt(s * s + 15), 4)
    p = sum(v + 1 for v in vs if v > 0)
    n = sum(1 - v for v in vs if v < 0)
    z = sum(1 for v in vs if v == 0)
    if p > n:
        p += e
    elif n > p:
        n += e
    total = p + n + z
    return (compound, round_half_up(p / total, 3), round_half_up(z / total, 3), round_half_up(n / total, 3))


def polarity(text, lex: dict, mods: dict) -> float:
    toks = [t.lower() for t in tokens(text)]
    values = []
    for i, t in enumerate(toks):
        if t not in lex:
            continue
        p = lex[t]
        k1, w1 = mods.get(toks[i - 1], (None, None)) if i >= 1 else (None, None)
        k2, w2 = mods.get(toks[i - 2], (None, None)) if i >= 2 else (None, None)
        if k1 == "intensifier":
            p = max(-1.0, min(1.0, p * w1))
        if k1 == "negator":
            p *= w1
        elif k1 == "intensifier" and k2 == "negator":
            p *= w2
        values.append(p)
    return round_half_up(sum(values) / len(values), 12) if values else 0.0
