"""Benchmark decontamination with suffix arrays over shards of the training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.sources.tables import stored
from admart.llm.text import LETTERS, bound_batches, word_pieces

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
RESULT = "n_words bigint, spans array<array<bigint>>, items array<string>"


class TestWindows:
    """The distinct windows of a block of benchmark items, as rows of word numbers.

    Word numbers start at 1; 0 stands for every word that no item has and for
    the padding of windows that are a short item's whole text.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(LETTERS).split()]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                found[tuple(words[start : start + window])] |= {item} - {None}
        self.items = [sorted(i) for i in found.values()]
        self.lengths = np.array([len(w) for w in found], np.int64)
        self.rows = np.zeros((len(found), window), np.int64)
        for row, words in zip(self.rows, found):
            row[: len(words)] = words

    def locate(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, window number) of every occurrence of a window in a shard, by binary search in its suffix array."""
        width = self.rows.shape[1]
        order = suffix_array(words, width)
        padded = np.concatenate([words, np.zeros(width, np.int64)])
        low, high = (self._bound(order, padded, after) for after in (False, True))
        counts = high - low
        window = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
        return order[low[window] + within], window

    def _bound(self, order: np.ndarray, padded: np.ndarray, after: bool) -> np.ndarray:
        """For each window, how many suffixes sort before it (``after``: or begin with it)."""
        columns = np.arange(self.rows.shape[1])
        low, high = np.zeros(len(self.rows), np.int64), np.full(len(self.rows), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
            differs = (suffix != self.rows) & (columns < self.lengths[:, None])
            first = differs.argmax(1)[:, None]
            smaller = np.take_along_axis(suffix, first, 1)[:, 0] < np.take_along_axis(self.rows, first, 1)[:, 0]
            right = open_ & np.where(differs.any(1), smaller, after)
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``words`` in the order of the ``depth`` words (at least) that follow from there, by prefix doubling."""
    order, rank, length = np.argsort(words, kind="stable"), words, 1
    while length < depth:
        rank = np.unique(rank, return_inverse=True)[1] + 1
        key = rank * (len(words) + 2)
        key[:-length] += rank[length:]
        order, rank, length = np.argsort(key, kind="stable"), key, 2 * length
    return order


def _scan(texts: pd.Series, windows: TestWindows) -> pd.DataFrame:
    """Search the shard that a batch of documents makes."""
    shortest, width = int(windows.lengths.min(initial=1 << 62)), windows.rows.shape[1]
    totals, runs, places, owners = np.zeros(len(texts), np.int64), [], [], []
    for doc, text in enumerate(texts):
        overlap = 0
        for words in word_pieces((text or b"").translate(LETTERS), width - 1):
            numbers = np.fromiter(map(windows.numbers.get, words, repeat(0)), np.int64, len(words))
            start = totals[doc] - overlap
            totals[doc] += len(words) - overlap
            overlap = min(len(words), width - 1)
            # Only runs of benchmark words that are long enough for a window can hold one.
            edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers != 0, [0]])))
            for a, b in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= shortest].tolist():
                runs += numbers[a:b], [0]
                places.append(np.arange(start + a, start + b + 1))
                owners.append(np.full(b - a + 1, doc))
    spans: list[list] = [[] for _ in range(len(texts))]
    items: list[set] = [set() for _ in range(len(texts))]
    if runs:
        found, window = windows.locate(np.concatenate(runs).astype(np.int64))
        owner, place = np.concatenate(owners)[found], np.concatenate(places)[found]
        for doc, w in set(zip(owner.tolist(), window.tolist())):
            items[doc].update(windows.items[w])
        for i in np.lexsort((place, owner)).tolist():
            doc, a, b = int(owner[i]), int(place[i]), int(place[i] + windows.lengths[window[i]])
            if spans[doc] and a <= spans[doc][-1][1]:
                spans[doc][-1][1] = max(b, spans[doc][-1][1])
            else:
                spans[doc].append([a, b])
    return pd.DataFrame({"n_words": totals, "spans": spans, "items": [sorted(i) for i in items]})


def _matches_udf(windows: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(RESULT)
    def matches(texts: pd.Series) -> pd.DataFrame:
        return _scan(texts, windows.value)

    return matches


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(id, n_words, spans, items) for every document: what it shares verbatim with the benchmark.

    Words are runs of letters and digits, A-Z in lower case.  Every run of
    ``window`` words of an item is searched, or the whole of a shorter item.
    ``spans`` holds the matched word ranges [start, end), joined where they
    touch, so one can run over passages of several items; ``items`` the ids, as
    strings, of the items matched.  NULL texts have no words.  Items without an
    id are matched too, but not listed.  Repeated rows give repeated results.

    Each batch of documents is a shard with a suffix array of its own.  The
    benchmark is broadcast in blocks of at most ``block_bytes`` of text (or
    one item).  With more than one block the rows are numbered and stored, read
    once for each block, and what is found in a row is put together.
    """
    bound_batches(docs.sparkSession)
    from_items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    size = from_items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.monotonically_increasing_id().alias("row"))
    if blocks > 1:
        texts = stored(texts)
    parts = []
    for block in range(blocks):
        rows = from_items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        windows = TestWindows([(r["item"], bytes(r["text"])) for r in rows], window)
        matches = _matches_udf(docs.sparkSession.sparkContext.broadcast(windows))
        parts.append(texts.select("id", "row", matches("text").alias("found")).select("id", "row", "found.*"))
    if blocks == 1:
        return parts[0].drop("row").withColumnRenamed("id", id_col)
    together = parts[0]
    for part in parts[1:]:
        together = together.union(part)
    joined = together.groupBy("row").agg(
        F.first("id").alias(id_col),
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("row")
    return joined.withColumn("spans", _join_touching("spans"))


def _join_touching(spans: str) -> Column:
    empty = F.array().cast("array<array<bigint>>")

    def add(done, span):
        last = F.element_at(done, -1)
        touches = (F.size(done) > 0) & (F.get(span, F.lit(0)) <= F.get(last, F.lit(1)))
        longer = F.array(F.get(last, F.lit(0)), F.greatest(F.get(last, F.lit(1)), F.get(span, F.lit(1))))
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(spans, empty, add)


def words_hit(spans: str = "spans") -> Column:
    """The number of words inside the spans of a row."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + F.get(s, F.lit(1)) - F.get(s, F.lit(0)))
