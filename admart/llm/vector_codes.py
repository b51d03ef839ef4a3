"""Vectors compressed to a byte for each part, by codebooks that are fitted to all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.llm.vectors import complete_vectors, integer_matrix
from admart.sources.tables import discard, stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4


def nearest_entries(
    part: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray | None, distance: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Each vector part's nearest entry of a codebook (the lower index of equals) and its squared distance.

    ``code`` and ``distance`` are those from before the entries in ``moved``
    changed.  Where a part's own entry stayed, all others that stayed are no
    nearer still, so only those that moved are compared with it.
    """
    if code is None:
        return _scan(part, book)
    code, distance = code.copy(), distance.copy()
    lost = moved[code]
    changed = np.flatnonzero(moved)
    if len(changed) and not lost.all():
        stayed = np.flatnonzero(~lost)
        other, length = _scan(part[stayed], book[changed])
        other = changed[other]
        better = (length < distance[stayed]) | ((length == distance[stayed]) & (other < code[stayed]))
        code[stayed[better]], distance[stayed[better]] = other[better], length[better]
    if lost.any():
        code[lost], distance[lost] = _scan(part[lost], book)
    return code, distance


def _scan(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rest = (entries**2).sum(1) - 2 * part @ entries.T
    code = rest.argmin(1)
    return code, (rest[np.arange(len(part)), code] + (part**2).sum(1)).astype(np.int64)


def assign(books: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that renews the codes and distances of a batch after entries moved; NULL ones are found by a full scan."""

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = _parts(batch["vector"], len(books))
            codes = distances = [None] * len(books)
            if not batch["codes"].null_count:
                codes, distances = (pc.list_flatten(batch[c]).to_numpy().reshape(-1, len(books)).T for c in ("codes", "distances"))
            found = [nearest_entries(*row) for row in zip(parts, books, moved, codes, distances)]
            columns = {c: _lists(np.stack([f[i] for f in found], 1)) for i, c in enumerate(("codes", "distances"))}
            yield pa.RecordBatch.from_pydict({c: columns.get(c, batch[c]) for c in batch.schema.names})

    return renew


def _parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """(part, vector, component) of stored integer vectors."""
    return integer_matrix(vectors, 1).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, width), pa.int32()), pa.array(rows.reshape(-1).astype(np.int64)))


def add_up(parts: int, entries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from coded vectors to (part, entry, n, sums): how many parts each entry has, and their componentwise sum."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sizes = None, np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            codes = pc.list_flatten(batch["codes"]).to_numpy().reshape(-1, parts)
            split = _parts(batch["vector"], parts)
            if total is None:
                total = np.zeros((parts, entries, split.shape[2]), np.int64)
            for i in range(parts):
                sizes[i] += np.bincount(codes[:, i], minlength=entries)
                np.add.at(total[i], codes[:, i], split[i].astype(np.int64))
        if total is not None:
            part, entry = np.nonzero(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(sizes[part, entry]), _lists(total[part, entry])],
                ["part", "entry", "n", "sums"],
            )

    return sums


def _fitted(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry that is in use replaced by the mean of its parts, rounded down."""
    width = books.shape[2]
    totals = (
        coded.select("vector", "codes").mapInArrow(add_up(*books.shape[:2]), "part int, entry int, n bigint, sums array<bigint>")
        .groupBy("part", "entry")
        .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))
    )
    books = books.copy()
    for part, entry, n, sums in totals.collect():  # as many rows as the codebooks have entries
        books[part, entry] = np.array(sums, np.int64) // n
    return books


def compress_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's codes, and the codebooks (part, entry, component) that they index.

    The rows are (id, the columns in ``keep``, codes, error): one entry number
    a part, and the squared distance between the vector and its entries,
    components counted as floor(``scale`` * x).  Vectors are cut into ``parts``
    equal pieces.  Each piece has a codebook that starts with the vectors of
    the ``entries`` smallest ids and is fitted to all vectors in ``rounds``
    rounds of assigning and averaging.

    Vectors that are NULL, empty or hold NULL or non-finite components have no
    row.  Rows of one id count in the order of their vectors, those without an id last.
    Fewer rows than entries give smaller codebooks, an empty table none.

    Codes and distances are written with the vectors after every round, so each
    needs only the entries that moved, and the folder before is removed.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType([
        T.StructField("id", fields[id_col]),
        *(T.StructField(f"kept_{i}", fields[c]) for i, c in enumerate(keep)),
        *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("vector", "codes", "distances")),
    ])
    whole = lambda x: F.floor(x.cast("double") * scale)
    vectors = complete_vectors(df, vector_col).select(
        F.col(id_col).alias("id"),
        *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)),
        F.transform(vector_col, whole).alias("vector"),
        *(F.lit(None).cast("array<bigint>").alias(c) for c in ("codes", "distances")),
    )
    first = vectors.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    names = [F.col("id").alias(id_col), *(F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep))]
    result = lambda coded: coded.select(*names, "codes", F.aggregate("distances", F.lit(0).cast("bigint"), lambda a, d: a + d).alias("error"))
    if not len(first):
        return result(vectors), np.empty((parts, 0, 0), np.int64)
    start = integer_matrix(first, 1)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    coded = stored(vectors.mapInArrow(assign(books, np.ones(books.shape[:2], bool)), schema))
    for _ in range(rounds):
        fitted = _fitted(coded, books)
        moved = (fitted != books).any(2)
        if not moved.any():
            break
        before, books = coded, fitted
        coded = stored(before.mapInArrow(assign(books, moved), schema))
        discard(before)
    return result(coded), books.astype(np.int64)
