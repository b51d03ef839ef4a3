"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.components import connected_components
from admart.llm.joins import with_group_values
from admart.sources.tables import stored
from admart.llm.text import bound_batches, word_pieces

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    A-Z count as lower case.  Each run of ``shingle`` white-space separated
    words is hashed with XXH64, repeats included, and a bit is set when more
    than half of the hashes have it.  A text with fewer words is one shingle;
    a NULL text and one without words have fingerprint 0.
    """
    total, counts, words = 0, np.zeros(BITS, np.int64), []
    for words in word_pieces((text or b"").lower(), shingle - 1):
        if len(words) >= shingle:
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = [0, *(ends[: len(words) - shingle] + 1).tolist()]
            digests = [xxhash.xxh64_digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[shingle - 1 :].tolist())]
            counts += _bit_counts(digests)
            total += len(digests)
    if not total and words:
        counts, total = _bit_counts([xxhash.xxh64_digest(b" ".join(words), HASH_SEED)]), 1
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def _bit_counts(digests: list[bytes]) -> np.ndarray:
    """How many digests have each bit: one byte a bit, summed eight bits at a time in runs too short to overflow."""
    lanes = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).view(np.uint64).reshape(-1, BITS // 8)
    return np.add.reduceat(lanes, np.arange(0, len(lanes), 255)).view(np.uint8).sum(0, np.int64)


def simhash_udf(shingle: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A vectorised function from a binary text column to its fingerprint (bigint)."""

    @F.pandas_udf("bigint")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return fingerprints


def similar_fingerprints(prints: DataFrame, column: str = "fingerprint", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_distance`` bits.

    The 64 bits are cut into so few segments that, of two such fingerprints,
    one segment differs in at most one bit.  Every fingerprint is indexed
    under each segment with each of its bits deleted in turn: 64 variants,
    whatever the distance.  Candidates are those with equal variants, and the
    join itself verifies the full distance.  Both sides are shuffled: the index
    has 64 rows for each fingerprint, but its size is estimated from the
    fingerprints alone, so that Spark would broadcast it.
    """
    segments = max_distance // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(bounds, bounds[1:]):
        segment = sum(1 << bit for bit in range(low, high))
        for bit in range(low, high):
            keep = segment & ~(1 << bit)
            variants.append((bit, bit == low, keep - (1 << BITS) if keep >> (BITS - 1) else keep))
    table = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(first).alias("first"), F.lit(keep).alias("keep")) for bit, first, keep in variants))
    index = (
        prints.select(F.col(column).alias("print")).where(F.col("print").isNotNull()).distinct()
        .select("print", F.explode(table).alias("v"))
        .select("print", F.col("v.bit").alias("bit"), F.col("v.first").alias("first"), F.col("print").bitwiseAND(F.col("v.keep")).alias("kept"))
    )
    a, b = index.alias("a"), index.drop("first").hint("merge").alias("b")
    differing = F.col("a.print").bitwiseXOR(F.col("b.print"))
    # Equal segments agree in all their variants; only the first of these counts.
    once = F.col("a.first") | F.expr("getbit(a.print ^ b.print, a.bit) = 1")
    return (
        a.join(
            b,
            (F.col("a.bit") == F.col("b.bit")) & (F.col("a.kept") == F.col("b.kept"))
            & (F.col("a.print") < F.col("b.print")) & (F.bit_count(differing) <= max_distance) & once,
        )
        .select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that can be
    reached over links, the document itself included.  Texts without words
    share fingerprint 0 and are linked like any other.  Repeated rows give
    repeated results.  A NULL id is carried along and never names a component
    (a component of only such rows has component NULL).

    Copies share one fingerprint, so that links are sought between distinct
    fingerprints only, however large a group of copies is.
    """
    bound_batches(docs.sparkSession)
    prints = stored(
        docs.select(F.col(id_col).alias("id"), simhash_udf(shingle)(F.col(text_col).cast("binary")).alias("fingerprint"))
    )
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(similar_fingerprints(prints, max_distance=max_distance))
    members = first.join(groups, first["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = with_group_values(members, "component", component_id=F.min("first_id")).select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
