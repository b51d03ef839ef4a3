"""Small daily summaries that answer for any range of days: distinct ad groups and quantiles of CPA.

A sketch has a bounded size however many rows it stands for, and sketches of
several days merge into that of their rows together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^13 registers: a standard error of about 0.9 % of the distinct ad groups.
DISTINCT_BITS = 13
# Ranks are off by about 0.3 % of the rows; up to this many values are kept as they are.
QUANTILE_SIZE = 1000


def daily_sketches(mart: DataFrame) -> DataFrame:
    """(date, source, ad_groups, cpa_rows, cpas): one summary for each platform day."""
    rows = mart.where(F.col("date").isNotNull())
    return rows.groupBy("date", "source").agg(
        F.hll_sketch_agg("ad_group_id", DISTINCT_BITS).alias("ad_groups"),
        F.count("cpa").alias("cpa_rows"),
        F.kll_sketch_agg_double("cpa", QUANTILE_SIZE).alias("cpas"),
    )


def _merged(over: Window | None = None) -> dict[str, Column]:
    merged = {"ad_groups": F.hll_union_agg("ad_groups"), "cpa_rows": F.sum("cpa_rows"), "cpas": F.kll_merge_agg_double("cpas", QUANTILE_SIZE)}
    return {name: (c.over(over) if over is not None else c) for name, c in merged.items()}


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = ("date", "source")) -> DataFrame:
    """One summary for each platform day out of several."""
    return sketches.groupBy(*keys).agg(*(c.alias(name) for name, c in _merged().items()))


def stats_by_range(sketches: DataFrame, days: Sequence[int] = (7, 30)) -> DataFrame:
    """Distinct ad groups, CPA rows, and the median and 90th percentile of CPA over the last 7 and 30 calendar days of each day."""
    found = None
    for size in days:
        recent = Window.partitionBy("source").orderBy(F.unix_date("date")).rangeBetween(1 - size, 0)
        ranges = sketches.select("source", "date", F.lit(size).alias("days"), *(c.alias(name) for name, c in _merged(recent).items()))
        quantile = lambda q: F.when(F.col("cpa_rows") > 0, F.kll_sketch_get_quantile_double("cpas", F.lit(q)))
        stats = ranges.select("source", "date", "days", F.hll_sketch_estimate("ad_groups").alias("ad_groups"), "cpa_rows",
                              quantile(0.5).alias("cpa_median"), quantile(0.9).alias("cpa_p90"))
        found = stats if found is None else found.union(stats)
    return found
