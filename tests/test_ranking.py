"""Global numbering and top-k against a brute-force sort, with ties, NULLs and many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from admart.operators.ranking import global_row_number, top_k


def _rows(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        cost = None if rng.random() < 0.1 else float(rng.choice([0, 5, 5, 10, rng.randint(0, 1000)]))
        out.append((rng.choice(["facebook", "google", "tiktok"]), f"c{i % 97}", f"name {i}", cost))
    return out


def _expected(rows):
    def key(r):
        source, cid, name, cost = r
        return (cost is None, -(cost or 0.0), source, cid, name)
    return [r + (i + 1,) for i, r in enumerate(sorted(rows, key=key))]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_global_row_number_matches_sorted_order(spark, partitions):
    rows = _rows(500, partitions)
    df = spark.createDataFrame(rows, "source string, campaign_id string, campaign_name string, total_cost double")
    df = df.repartition(partitions)
    order = [F.col("total_cost").desc_nulls_last(), F.col("source").asc_nulls_first(),
             F.col("campaign_id").asc_nulls_first(), F.col("campaign_name").asc_nulls_first()]
    got = sorted(tuple(r) for r in global_row_number(df, order).collect())
    assert got == sorted(_expected(rows))


def test_top_k_takes_the_first_k(spark):
    rows = _rows(200, 7)
    df = spark.createDataFrame(rows, "source string, campaign_id string, campaign_name string, total_cost double")
    order = [F.col("total_cost").desc_nulls_last(), F.col("source"), F.col("campaign_id"), F.col("campaign_name")]
    got = [tuple(r) for r in top_k(df, order, 10).orderBy("rank").collect()]
    want = [(e[-1],) + e[:-1] for e in _expected(rows)[:10]]
    assert got == want
