"""Secrets in texts: known formats, and credential values that are hard to guess."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from admart.llm.quality_rules import STOP_WORDS

BASE_KINDS = ("assign", "access", "hex")
GUESSED = "guess"
KINDS = (*BASE_KINDS, GUESSED)
MIN_GUESSES = 12.0  # powers of ten
PLACEHOLDER = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# A credential's name, also as the end of a longer one, a separator and its value, which may hold any signs but white space and quotes.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?\s*(?:[:=]|(?<=\s)is\s)\s*["']?([^\s"']{6,})""",
    re.I | re.A,
)
_AROUND = "()[]{}<>,;.:"  # punctuation of the sentence, which makes a value no harder to guess
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "auth", "key")

# Words that people often build passwords from, the most frequent first.
COMMON_WORDS = (
    "password", "love", "iloveyou", "dragon", "monkey", "letmein", "football", "baseball", "master", "welcome",
    "shadow", "sunshine", "princess", "admin", "login", "secret", "hello", "summer", "winter", "spring",
    "autumn", "superman", "batman", "michael", "jordan", "charlie", "thomas", "daniel", "ashley", "jessica",
    "freedom", "whatever", "trustno", "starwars", "computer", "internet", "cheese", "pepper", "ginger", "cookie",
    "killer", "soccer", "hockey", "tigger", "purple", "orange", "flower", "silver", "golden", "diamond",
    "test", "guest", "user", "root", "default", "changeme", "example", "sample", "token", "pass",
    "money", "music", "happy", "lucky", "angel", "baby", "blue", "green", "black", "white",
    "house", "horse", "correct", "battery", "staple", "apple", "banana", "coffee", "chocolate", "matrix",
)
_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_WALK_STEPS = {pair for row in _KEY_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_SWAPS = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"(?<![^\W\d_])(?:[A-Z]?[a-z]{3,20}|[A-Z]{3,20})(?![^\W\d_])")
_ANY_WORD = 4.0  # powers of ten
_PAIRS = Counter(a + b for word in (*COMMON_WORDS, *STOP_WORDS) for a, b in zip(word, word[1:]))
_FIRSTS = Counter(pair[0] for pair in _PAIRS.elements())
_UNSEEN = 0.3  # added to the count of every pair
_DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])?(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")


def like_a_word(letters: str) -> bool:
    """Whether lower-case letters follow one another as in frequent words rather than by chance."""
    ratio = 1.0
    for a, b in zip(letters, letters[1:]):
        ratio *= 26 * (_PAIRS[a + b] + _UNSEEN) / (_FIRSTS[a] + 26 * _UNSEEN)
    return ratio > 1


def guess_cost(value: str) -> float:
    """The power of ten of the guesses that find ``value``, by its cheapest segmentation.

    A segment is a common word (its rank, twice that with capitals, thrice
    with signs for letters), any other run of letters in the case and with the
    letter pairs of a word (one of 10,000), a date, one character repeated, a walk along a row of keys
    or the alphabet, or single characters tried by brute force.
    The guesses of the segments multiply, and each further segment doubles
    them for the choice of its kind.
    """
    lower, size = value.lower(), len(value)
    if len(lower) != size:
        lower = value
    plain = lower.translate(_SWAPS)
    signs = sum(n for n, has in ((10, r"\d"), (26, "[a-z]"), (26, "[A-Z]"), (33, r"[^\da-zA-Z]")) if re.search(has, value))
    single, split = math.log10(max(signs, 2)), math.log10(2)
    ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
    for start in range(size):
        for end in range(start + 3, min(size, start + _LONGEST_WORD) + 1):
            rank = _RANKS.get(plain[start:end])
            if rank:
                changed = 1 + (value[start:end] != lower[start:end]) + 2 * (plain[start:end] != lower[start:end])
                ends[end].append((start, math.log10(rank * changed + 1)))
        word = _WORD.match(value, start)
        if word and like_a_word(word[0].lower()):
            ends[word.end()].append((start, _ANY_WORD))
        date = _DATE.match(value, start)
        if date:
            ends[date.end()].append((start, math.log10(100 if date.end() - start == 4 else 36_500)))
    best, repeat, walk = [0.0], 0, 0
    for end in range(1, size + 1):
        repeat = repeat if end > 1 and value[end - 1] == value[end - 2] else end - 1
        walk = walk if end > 1 and lower[end - 2 : end] in _WALK_STEPS else end - 1
        cost = best[end - 1] + single
        for start, guesses in ends[end]:
            cost = min(cost, best[start] + guesses + split)
        for start in (repeat, walk):
            if end - start >= 3:
                cost = min(cost, best[start] + single + math.log10(end - start) + split)
        best.append(cost)
    return best[size]


def secret_spans(text: str, min_guesses: float = MIN_GUESSES) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, in code points, by start and kind.

    ``assign``: a credential's name with a value of six characters or more;
    ``access``: an access key id; ``hex``: 24 or more hexadecimal digits;
    ``guess``: a value beside a credential's name that takes at least
    10 ** ``min_guesses`` guesses.  Texts of any length are searched whole.
    """
    found = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in _CONTEXT_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(*m.span(1), GUESSED) for m in _CONTEXT.finditer(text) if guess_cost(m[1].strip(_AROUND)) >= min_guesses]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


@F.pandas_udf(ArrayType(StringType()))
def find_secrets(texts: pd.Series) -> pd.Series:
    """The spans of each text as ``kind:start:end``, in order.  A NULL text has none; repeated rows give repeated results."""
    return pd.Series([[f"{kind}:{a}:{b}" for a, b, kind in secret_spans(t or "")] for t in texts], dtype=object)


@F.pandas_udf(StringType())
def mask_secrets(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced by a placeholder; overlapping spans become one.  NULL stays NULL."""
    return pd.Series([mask(t) if t else t for t in texts], dtype=object)


def mask(text: str) -> str:
    parts, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            parts += text[at:start], PLACEHOLDER
        at = max(at, end)
    return "".join([*parts, text[at:]])


def of_kind(spans: str, *kinds: str) -> Column:
    """The spans of a column made by ``find_secrets`` that are of the given kinds."""
    return F.filter(spans, lambda span: F.substring_index(span, ":", 1).isin(*kinds))
