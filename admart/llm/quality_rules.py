"""Quality rules for documents: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
LETTERS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Frequent function words in lower case of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish and Polish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "der", "die", "das", "und", "ist", "den", "von", "zu", "nicht", "ein",
    "le", "la", "les", "et", "des", "un", "une", "est", "que", "pour",
    "el", "los", "las", "de", "en", "y", "por", "con", "se", "del",
    "il", "di", "che", "e", "per", "non", "sono", "della", "una", "si",
    "o", "a", "os", "do", "da", "em", "um", "uma", "para", "não",
    "het", "een", "van", "niet", "dat", "op", "te", "zijn", "met", "voor",
    "och", "att", "det", "som", "på", "är", "av", "inte", "till", "har",
    "w", "i", "na", "z", "że", "nie", "jest", "się", "od", "jak",
)
_STOP_FORMS = tuple(dict.fromkeys([*STOP_WORDS, *(word.capitalize() for word in STOP_WORDS), *(word.upper() for word in STOP_WORDS)]))


class Rule(NamedTuple):
    """Keep a document if ``low <= measure <= high`` (None: no bound; a NULL measure passes)."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.4),
    Rule("upper_ratio", None, 0.5),
)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("bigint")


def _split_words(text: Column) -> Column:
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[\\x20\\x09-\\x0D]+"))


def sorted_runs(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """The hash and place of every run of ``window`` words, with equal runs side by side."""
    places = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    return F.sort_array(
        F.transform(places, lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(window))).alias("run"), i.alias("place")))
    )


def repeated_words(runs: str, window: int = REPEAT_WINDOW) -> Column:
    """The number of words in runs found twice or more, from a column made by ``sorted_runs``."""
    twice = F.filter(
        runs,
        lambda r, i: (r["run"] == F.get(runs, i + 1)["run"]) | (r["run"] == F.get(runs, i - 1)["run"]),
    )
    return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda r: F.array(*(r["place"] + k for k in range(window))))))).cast("bigint")


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, counts and ratios) of every document, computed with built-in functions only.

    Words are separated by white space.  A NULL text counts as empty: its
    counts are 0 and its ratios NULL.  The share of stop words is NULL as well
    where fewer than half of the characters are A-Z, as no stop words are known
    in other scripts.  Repeated rows give repeated results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    one_row = docs.select(F.col(id_col), text.alias("text")).select(
        id_col,
        "text",
        _split_words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0).alias("lines"),
    )
    counted = one_row.select("*", sorted_runs(F.col("words")).alias("runs")).select(
        id_col,
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", SPACE, "")).cast("bigint").alias("word_chars"),
        count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words("runs").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*_STOP_FORMS))).alias("n_stop_words"),
        *(count_of(F.col("text"), letters).alias(name) for name, letters in zip(("n_upper", "n_lower"), LETTERS)),
    )
    per = lambda count, total: F.try_divide(F.col(count), F.col(total))
    return counted.select(
        "*",
        per("word_chars", "n_words").alias("mean_word_chars"),
        per("n_symbols", "word_chars").alias("symbol_ratio"),
        F.when(2 * (F.col("n_upper") + F.col("n_lower")) >= F.col("word_chars"), per("n_stop_words", "n_words")).alias("stop_word_ratio"),
        per("n_dup_lines", "n_lines").alias("dup_line_ratio"),
        per("n_upper", "word_chars").alias("upper_ratio"),
    )


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """The rule table as one boolean expression over measure columns."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= F.coalesce(F.col(rule.measure) >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict &= F.coalesce(F.col(rule.measure) <= rule.high, F.lit(True))
    return verdict
