"""Language identification by word frequencies, with a back-off to character n-grams for unseen words."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.text import bound_batches

UNDETERMINED = "und"
TRAINING_ROWS = 1000
MIN_COUNT = 3
LONGEST_GRAM = 5
CACHE_WORDS = 150_000
# Word characters less digits: letters, and now and then a sign that stands for a number, such as a fraction.
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Per-language log frequencies of words and of character n-grams, one row each."""

    def __init__(self, languages: list[str], words: dict[str, dict[str, int]], grams: dict[str, dict[str, int]]):
        self.languages = sorted(languages)
        self.words = self._log_frequencies(words)
        self.grams = self._log_frequencies(grams)
        self.rows: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def _log_frequencies(self, counts: dict[str, dict[str, int]]) -> dict[str, np.ndarray]:
        table = np.array([[by.get(lang, 0) for lang in self.languages] for by in counts.values()], np.float64)
        table = table.reshape(len(counts), len(self.languages)) + 0.5
        return dict(zip(counts, np.log(table / table.sum(0)).astype(np.float32)))

    def word_score(self, word: str) -> np.ndarray:
        """The word's own row, or the mean over its places of the longest n-gram known there."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked, found = f" {word} ", []
        for start in range(len(marked) - 1):
            for end in range(min(len(marked), start + LONGEST_GRAM), start, -1):
                row = self.grams.get(marked[start:end])
                if row is not None:
                    found.append(row)
                    break
        return np.mean(found, 0) if found else np.zeros(len(self.languages), np.float32)

    def predict(self, text: str) -> tuple[str, float]:
        words = _WORD.findall(text.lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if len(self.rows) > CACHE_WORDS:
            self.rows, self.scores = {}, self.scores[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if not all(map(str.isalpha, new)):
            return self.predict("".join(c if c.isalpha() else " " for c in text))
        if new:
            self.rows |= {w: i for i, w in enumerate(new, len(self.rows))}
            if len(self.rows) > len(self.scores):
                larger = np.empty((2 * len(self.rows), len(self.languages)), np.float32)
                larger[: len(self.scores)] = self.scores
                self.scores = larger
            self.scores[len(self.rows) - len(new) : len(self.rows)] = [self.word_score(w) for w in new]
        places = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        mean = self.scores[places].mean(0, dtype=np.float64)
        share = np.exp(mean - mean.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    training_rows: int = TRAINING_ROWS,
    min_count: int = MIN_COUNT,
) -> LanguageModel:
    """Count words and n-grams per language on a sample of about ``training_rows`` rows of each.

    The sample is drawn by a hash of the id, so a table gives the same model on
    every run, and bounds the model.  Rows without a language or text are left
    out; repeated rows count each time.  The model keeps every word and n-gram
    that was counted ``min_count`` times or more; n-grams are counted once for
    each distinct word, as unseen words are rare.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {})
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_rows / n))))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("key")).groupBy("key", "lang").count()
    )
    marked = F.concat(F.lit(" "), "key", F.lit(" "))
    grams = words.select(
        "lang",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.lit(LONGEST_GRAM)),
                    lambda n: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda i: F.substring(marked, i, n)
                    ),
                )
            )
        ).alias("key"),
    )
    return LanguageModel(list(sizes), _frequent(words, min_count), _frequent(grams.groupBy("key", "lang").count(), min_count))


def _frequent(counts: DataFrame, min_count: int) -> dict[str, dict[str, int]]:
    table = counts.groupBy("key").agg(
        F.sum("count").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by")
    )
    return {r["key"]: r["by"] for r in table.where(F.col("total") >= min_count).select("key", "by").collect()}


def language_udf(docs: DataFrame, model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to struct(lang_pred string, score double), evaluated with ``model``.

    ``score`` is the best language's share of the likelihood, averaged over the
    words of the whole text.  A text that is NULL or has no letters is ``und``
    with score 0.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t or "") for t in texts], columns=["lang_pred", "score"])

    # Its fields are used in several places, for which Spark would repeat a deterministic function.
    return predict.asNondeterministic()
