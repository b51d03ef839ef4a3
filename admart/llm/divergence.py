"""How far the sources of each language differ in the words they use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.llm.text import bound_batches
from admart.sources.tables import stored

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE_STEPS, STEP = 3, 1000
PIECE_BYTES = 1 << 24
MATRIX_CELLS = 1 << 21
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
COUNTS = "lang string, source string, term string, n bigint, docs bigint"
DIVERGENCES = "lang string, source string, part string, item string, value bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each group of (lang, source, text) rows has each term, and in how many rows, for about 16 MB at a time."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES)))
            yield from _term_counts(batch.slice(start, stop - start))
            start = stop


def _term_counts(texts: pa.RecordBatch) -> list[pa.RecordBatch]:
    split = pc.split_pattern_regex(pc.ascii_lower(texts["text"]), BETWEEN_TERMS)
    terms = pc.list_flatten(split).dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
    in_rows = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
    lang, source = (texts[c].dictionary_encode() for c in ("lang", "source"))
    groups = pa.table({"lang": lang.indices.take(in_rows["row"]), "source": source.indices.take(in_rows["row"])})
    counts = (
        groups.append_column("term", in_rows["term"]).append_column("n", in_rows["count_all"])
        .group_by(["lang", "source", "term"], use_threads=False)
        .aggregate([("n", "sum"), ("n", "count")])
    )
    named = pa.table({
        "lang": lang.dictionary.take(counts["lang"]),
        "source": source.dictionary.take(counts["source"]),
        "term": terms.dictionary.take(counts["term"]),
        "n": counts["n_sum"],
        "docs": counts["n_count"],
    })
    return named.filter(pc.not_equal(named["term"], "")).to_batches()


def shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), three digits at a time, so that it is exact in 64 bits."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * STEP, total)
        share = share * STEP + digits
    return share + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Language:
    """The sources of one language, in order, with the number of kept terms and of their occurrences."""

    def __init__(self, totals: dict[str, int], terms: int):
        self.sources = sorted(totals)
        self.places = pa.array(self.sources, pa.string())
        self.totals = np.array([totals[s] for s in self.sources], np.int64) + terms
        self.total = sum(totals.values()) + terms


def compare_sources(languages: dict[str, Language]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from rows (lang, term, sources, counts) to the divergences that these terms add."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                known, rows = languages[lang], batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, MATRIX_CELLS // len(known.sources))
                for start in range(0, len(rows), step):
                    shard = rows.slice(start, step)
                    counts = np.zeros((len(shard), len(known.sources)), np.int64)
                    places = pc.index_in(pc.list_flatten(shard["sources"]), known.places).to_numpy()
                    counts[pc.list_parent_indices(shard["sources"]).to_numpy(), places] = pc.list_flatten(shard["counts"]).to_numpy()
                    p = shares(counts, known.totals)
                    sums = np.stack([excess(p, p[:, [other]]).sum(0) for other in range(len(known.sources))], 1)
                    pairs[lang] = pairs.get(lang, 0) + sums
                    overall = shares(counts.sum(1), known.total)[:, None]
                    term, source = np.nonzero((counts > 0) & (p > overall))
                    yield _divergences(lang, known.places.take(source), "term", shard["term"].take(term), excess(p, overall)[term, source])
        for lang, sums in pairs.items():
            source, other = np.nonzero(~np.eye(len(sums), dtype=bool))
            places = languages[lang].places
            yield _divergences(lang, places.take(source), "pair", places.take(other), sums[source, other])

    return compare


def _divergences(lang: str, source: pa.Array, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    same = lambda text: pa.array([text], pa.string()).take(np.zeros(len(value), np.int64))
    return pa.RecordBatch.from_arrays([same(lang), source, same(part), item, pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergences(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source's words differ from those of its language.

    Terms are runs of letters (ASCII letters, lower-cased, and all characters
    beyond ASCII) that occur in ``min_documents`` rows of a language or more.
    A term's share p in a source is 1 + floor(10^9 (count + 1) / (N + V)), with N
    occurrences of V kept terms, and it differs from a share q by
    floor((p - q)^2 / q).  Part ``pair`` compares a source with each other one
    of its language, summed over all terms; part ``term`` lists the
    ``top_terms`` terms that it uses more than its language does.  Ranks go
    from the largest value, ties in the order of the item.

    NULL counts as an empty text, language or source.  Repeated rows count each
    time.  Sources without terms are compared too; an empty table has no rows.

    Counts are added up before every shuffle, so a hot source or word sends one
    row from each batch.  The driver and the tasks hold one number for each
    source of a language, of which the result has every pair.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counts = texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(
        counts.groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "n")).alias("found"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= min_documents)
        .select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts"))
    )
    sources = stored(texts.select("lang", "source").distinct())
    used = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("u")).groupBy("lang", F.col("u.sources").alias("source")).agg(F.sum("u.counts").alias("n"))
    kept = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    totals: dict[str, dict[str, int]] = {}
    for r in sources.join(used, ["lang", "source"], "left").collect():
        totals.setdefault(r["lang"], {})[r["source"]] = r["n"] or 0
    languages = {lang: Language(of, kept.get(lang, 0)) for lang, of in totals.items()}

    found = stored(terms.mapInArrow(compare_sources(languages), DIVERGENCES))
    others = sources.withColumnRenamed("source", "item")
    unlike = sources.join(others, "lang").where(F.col("source") != F.col("item")).select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    pairs = unlike.union(found.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = found.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).union(ranked)
