"""Exact search for the highest inner products with trees of metric pages."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.vectors import complete_vectors, integer_matrix
from admart.sources.tables import stored

SCALE = 256
TOP = 5
PAGE_ENTRIES = 128
TREE_ROWS = 8192
QUERY_BYTES = 1 << 24
SCORES = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Page:
    """Entries of a tree: vectors in a leaf, and centres of further pages above.

    For each entry: its vector and squared length, its distance to the centre
    of this page, and for a further page the distance (``radius``) and the
    squared length that no vector below it exceeds.
    """

    vectors: np.ndarray
    squares: np.ndarray
    to_centre: np.ndarray
    radius: np.ndarray
    longest: np.ndarray
    ids: np.ndarray | None = None
    pages: list[Page] | None = None


def build_tree(ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray) -> Page:
    """A page around ``centre`` for all ``vectors``: a leaf, or one further page for each of up to 128 centres among them."""
    if len(ids) <= PAGE_ENTRIES:
        squares = (vectors**2).sum(1)
        return Page(vectors, squares, _distances(vectors, centre), np.zeros(len(ids)), squares, ids=ids)
    wanted = min(PAGE_ENTRIES, -(-len(ids) // PAGE_ENTRIES) * 2)
    centres = vectors[np.linspace(0, len(ids) - 1, wanted).astype(int)]
    nearest = ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)
    if (nearest == nearest[0]).all():  # copies of one vector
        nearest = np.arange(len(ids)) * wanted // len(ids)
    members = [np.flatnonzero(nearest == c) for c in range(wanted)]
    centres, members = centres[[len(m) > 0 for m in members]], [m for m in members if len(m)]
    return Page(
        centres,
        (centres**2).sum(1),
        _distances(centres, centre),
        np.array([_distances(vectors[m], c).max() for m, c in zip(members, centres)]),
        np.array([(vectors[m] ** 2).sum(1).max() for m in members]),
        pages=[build_tree(ids[m], vectors[m], c) for m, c in zip(members, centres)],
    )


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(1))


def search(tree: Page, centre: np.ndarray, query_id: int, query: np.ndarray, best: dict[int, int], top: int) -> None:
    """Add to ``best`` (score by id, the ``top`` highest) what the tree has.

    Of two vectors at distance d, the inner product is half of their squared
    lengths less d squared.  A page is put off until no other one can hold a
    higher score, and the search ends when none can reach the lowest score in
    ``best``.  What the triangle inequality rules out by the stored distance to
    the page's centre is never multiplied with the query.
    """
    square = query @ query
    highest = lambda longest, distance: (square + longest - np.maximum(distance, 0) ** 2) / 2 + 0.5  # 0.5: scores are whole
    least = min(best.values()) if len(best) == top else -np.inf
    order = count()
    waiting = [(-np.inf, next(order), tree, float(np.sqrt(((query - centre) ** 2).sum())))]
    while waiting and -waiting[0][0] >= least:
        _, _, page, distance = heapq.heappop(waiting)
        near = np.flatnonzero(highest(page.longest, np.abs(distance - page.to_centre) - page.radius) >= least)
        scores = page.vectors[near] @ query
        if page.pages is None:
            for i in np.flatnonzero(scores >= least).tolist():
                vec_id = int(page.ids[near[i]])
                if vec_id != query_id:
                    best[vec_id] = max(int(scores[i]), best.get(vec_id, int(scores[i])))
            if len(best) > top:
                for vec_id in sorted(best, key=lambda v: (-best[v], v))[top:]:
                    del best[vec_id]
            least = min(best.values()) if len(best) == top else -np.inf
        else:
            away = np.sqrt(np.maximum(square + page.squares[near] - 2 * scores, 0))
            bounds = highest(page.longest[near], away - page.radius[near])
            for i in np.flatnonzero(bounds >= least).tolist():
                heapq.heappush(waiting, (-bounds[i], next(order), page.pages[near[i]], away[i]))


def search_all(query_ids: np.ndarray, queries: np.ndarray, top: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from (id, vector) rows to the highest scores of every query among them."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[dict[int, int]] = [{} for _ in query_ids]
        for ids, vectors in _trees(batches, scale):
            centre = vectors[0]
            tree = build_tree(ids, vectors, centre)
            for query_id, query, found in zip(query_ids.tolist(), queries, best):
                search(tree, centre, query_id, query, found, top)
        rows = [(q, v, s) for q, found in zip(query_ids.tolist(), best) for v, s in found.items()]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return scores


def _trees(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors, from 8,192 rows at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append((batch["id"].to_numpy(), integer_matrix(batch["vector"], scale)))
        rows += len(batch)
        if rows >= TREE_ROWS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, rows = [], 0
    if rows:
        yield tuple(map(np.concatenate, zip(*held)))


def highest_products(
    queries: DataFrame, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP, scale: int = SCALE
) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query, the ``top`` vectors with the highest inner product, exactly.

    Components count as floor(``scale`` * x).  Ties go to the smaller id; a
    query is not compared with vectors of its own id.  Vectors that are NULL,
    empty or hold NULL or non-finite components take no part, nor do rows
    without an id.  Ids are whole numbers.  Of repeated ids, the highest score
    counts, and the least vector as query.

    Every task builds trees of 8,192 vectors and carries each query's lowest
    score from one to the next, so later trees are cut short sooner.  Queries
    go to the tasks 16 MB at a time, each time over all vectors.
    """
    spark = vectors.sparkSession
    rows = lambda df: complete_vectors(df.where(F.col(id_col).isNotNull()), vector_col).select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    asked = stored(rows(queries).groupBy("id").agg(F.min("vector").alias("vector")))
    size = asked.agg(F.sum(F.size("vector"))).first()[0] or 0
    # Blocks by hash differ a little in size, so they are planned half full.
    blocks = -(-2 * 8 * size // QUERY_BYTES)
    found = [spark.createDataFrame([], SCORES)]
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(part):
            block_ids, block_vectors = part["id"].to_numpy(), integer_matrix(part["vector"].combine_chunks(), scale)
            found.append(stored(rows(vectors).mapInArrow(search_all(block_ids, block_vectors, top, scale), SCORES)))
    scores = found[0]
    for part in found[1:]:
        scores = scores.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = scores.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
