"""Ordering operators: bounded top-k and a distributed global row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.sources.tables import stored


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in that order.

    ``orderBy().limit()`` plans as a per-partition top-k merged into ``k``
    rows, so only ``k`` rows per partition ever move; numbering then runs on
    those ``k`` rows alone.  ``order`` should be total for a stable result.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), "*")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned on ``order`` (each partition holds a contiguous
    slice of the ordering), numbered within their slice, and stored once, so
    that slices and their sizes always agree.  Each number is then shifted by
    the rows in all earlier slices.  The offsets table has one row per
    partition, a size bounded by the partition count, so broadcasting it is
    safe at any data size.  ``order`` should be total (ties broken by a key).
    """
    ranged = df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    local = stored(ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_slice").orderBy(*order))))
    sizes = local.groupBy("_slice").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    numbered = local.join(F.broadcast(sizes.select("_slice", before.alias("_before"))), "_slice")
    rank = (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint")
    return numbered.select(*df.columns, rank.alias(name))
