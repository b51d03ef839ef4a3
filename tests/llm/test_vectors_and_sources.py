"""Nearest vectors, vector codes and source divergences against plain versions of the same."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from admart.llm import nearest
from admart.llm.divergence import shares, source_divergences
from admart.llm.nearest import highest_products
from admart.llm.vector_codes import compress_vectors

ODD = [(900, None), (901, []), (902, [0.5, None, 0.0, 0.0]), (903, [float("nan"), 0.0, 0.0, 0.0]), (904, [float("inf"), 0.0, 0.0, 0.0])]


def _vectors(seed: int, rows: int = 700) -> list[tuple[int, list[float]]]:
    """Clusters, a large group of copies, ties and a zero vector."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(4)] for _ in range(9)]
    found = [(i, [c + draw.gauss(0, 0.1) for c in draw.choice(centres)]) for i in range(rows)]
    return found + [(1000 + i, [0.25, -0.5, 0.75, 1.0]) for i in range(400)] + [(2000, [0.0] * 4)]


def _plain_nearest(rows, queries, top):
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows}
    best = {q: sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:top] for q in queries}
    return {(q, rank, i, -score) for q, found in best.items() for rank, (score, i) in enumerate(found, 1)}


@pytest.mark.parametrize("query_bytes", [1 << 24, 1 << 10])
def test_nearest_vectors(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(nearest, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(nearest, "PAGE_ENTRIES", 8)
    monkeypatch.setattr(nearest, "TREE_ROWS", 300)
    rows = _vectors(3)
    df = spark.createDataFrame([(*r, 1) for r in rows + ODD], "vec_id int, embedding array<double>, score int").repartition(3)
    found = highest_products(df.where("vec_id % 50 = 0"), df)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    got = [tuple(r) for r in found.collect()]
    expected = _plain_nearest(rows, [i for i, _ in rows if i % 50 == 0], 5)
    assert set(got) == expected and len(got) == len(expected)


def test_nearest_of_few_repeated_and_no_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in highest_products(df, df).collect()} == {(1, 1, 2, 65536), (2, 1, 1, 65536)}
    assert highest_products(df.limit(0), df).count() == 0 and highest_products(df, df.limit(0)).count() == 0


def _plain_codes(rows, parts, entries, rounds):
    whole = np.stack([np.floor(1024 * np.array(v)) for _, v in sorted(rows)]).astype(int).reshape(len(rows), parts, -1)
    books = whole[:entries].copy()
    for i in range(rounds + 1):
        distances = ((whole[:, None] - books[None]) ** 2).sum(3)
        codes = distances.argmin(1)
        for part in range(parts) if i < rounds else ():
            for entry in set(codes[:, part].tolist()):
                books[entry, part] = whole[codes[:, part] == entry, part].sum(0) // (codes[:, part] == entry).sum()
    return {i: (c.tolist(), int(e)) for (i, _), c, e in zip(sorted(rows), codes, distances.min(1).sum(1))}, books.transpose(1, 0, 2)


@pytest.mark.parametrize("entries", [16, 256, 5000])
def test_vector_codes(spark, entries):
    rows = _vectors(5)
    df = spark.createDataFrame([(*r, "x", 1.5) for r in rows + ODD], "vec_id int, embedding array<double>, codes string, distances double").repartition(3)
    coded, books = compress_vectors(df, keep=("distances",), parts=2, entries=entries)
    found = coded.collect()
    expected, plain_books = _plain_codes(rows, 2, entries, 4)
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found} == expected and len(found) == len(rows)
    assert np.array_equal(books, plain_books) and {r["distances"] for r in found} == {1.5}


def test_vector_codes_of_an_empty_table_and_of_uneven_vectors(spark):
    df = spark.createDataFrame(ODD, "vec_id int, embedding array<double>")
    coded, books = compress_vectors(df)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id int, embedding array<double>"))


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([0, 7, 10**14, 3 * 10**15]), 3 * 10**15 + 1
    assert shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // total for c in counts.tolist()]


def _plain_divergences(docs, top):
    by_lang, by_source, texts = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        by_lang[lang or ""].update(terms)
        by_source[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    found = set()
    for lang, source in by_source:
        kept = [t for t, n in texts[lang].items() if n >= 3]
        share = lambda counts: [1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept]
        p = share(by_source[lang, source])
        others = {o: sum((x - y) ** 2 // y for x, y in zip(p, share(by_source[lang, o]))) for g, o in by_source if g == lang and o != source}
        terms = {t: (x - y) ** 2 // y for t, x, y in zip(kept, p, share(by_lang[lang])) if x > y and by_source[lang, source][t]}
        for part, values, most in (("pair", others, None), ("term", terms, top)):
            ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
            found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


def test_source_divergences(spark):
    draw = random.Random(11)
    words = ["The", "the", "straße", "STRASSE", "Éa", "éa", "x1y", "don't", "日本", "a", "b-c", "\U0001f600"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(" ".join(draw.choices(words, k=draw.randrange(40))), draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "é", None])) for _ in range(120)]
    docs += [(None, "en", "empty"), ("12 34", "xx", "s1"), ("", "xx", "s2"), ("once only", "yy", "s1"), ("the " * 5000, "en", "s1")] + [docs[0]] * 5
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, term int").repartition(4)
    got = [tuple(r) for r in source_divergences(df, top_terms=7).collect()]
    expected = _plain_divergences(docs, 7)
    assert set(got) == expected and len(got) == len(expected)
    assert source_divergences(df.limit(0)).count() == 0
