"""Streaming jobs pick up new export files after a restart and count each row once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from admart.operators.aggregate import REPORT_MEASURES, campaign_summary
from admart.operators.changes import campaign_changes
from admart.schemas import RAW_TABLES
from admart.sources.tables import Warehouse
from admart.streaming import jobs


def _land(spark, source, landing, part, half):
    """Copy each raw export into ``landing`` as one of two files, split by export time."""
    for table in RAW_TABLES.values():
        raw = spark.read.parquet(f"{source}/{table}.parquet")
        cut = raw.agg(F.percentile_approx("extracted_at", 0.5)).first()[0]
        rows = raw.where(F.col("extracted_at") <= cut) if half == 0 else raw.where(F.col("extracted_at") > cut)
        tmp = f"{landing}/_tmp_{table}_{part}"
        rows.coalesce(1).write.mode("overwrite").parquet(tmp)
        name = next(p for p in spark.read.parquet(tmp).inputFiles())
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(tmp).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        fs.rename(jvm.org.apache.hadoop.fs.Path(name), jvm.org.apache.hadoop.fs.Path(f"{landing}/{table}-{part}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_retried_batch_counts_once(spark, sf001, warehouse):
    wh = Warehouse(spark, warehouse)
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "key string, n int")
    for batch, n in ((0, 1), (0, 1), (1, 2), (1, 3)):
        jobs._add_batch(wh, "t", rows.where("key = 'a'").withColumn("n", F.lit(n)) if batch else rows, batch, ["key"])
    found = jobs.latest_versions(wh.read("t"), ["key"], "batch")
    assert {(r["key"], r["n"]) for r in found.collect()} == {("a", 2), ("b", 1)} and wh.read("t").count() == 3


def test_only_a_campaigns_last_change_carries_its_days(spark):
    day = lambda d: dt.date(2025, 3, d)
    columns = ["source", "campaign_id", "campaign_name", "date", "extracted_at", *REPORT_MEASURES.values()]
    schema = "source string, campaign_id string, campaign_name string, date date, extracted_at timestamp, " + ", ".join(
        f"{c} bigint" for c in columns[5:])
    row = lambda reported, exported: ("google", "1", None, reported and day(reported), dt.datetime(2025, 3, exported, 12), *[1] * 9)
    found = lambda changes: [(r.export_date, r.active_days, r.total_clicks, r.days and sorted(r.days)) for r in changes.orderBy("export_date").collect()]
    first = campaign_changes(spark.createDataFrame([row(1, 2), row(2, 3), row(1, 3), row(None, 4)], schema), None)
    assert found(first) == [(day(2), 1, 1, None), (day(3), 2, 3, None), (day(4), 2, 4, [day(1), day(2)])]
    # Exported late, before the last stored export day: it counts on that day.
    later = campaign_changes(spark.createDataFrame([row(2, 3), row(5, 3), row(6, 7)], schema), first.where("days IS NOT NULL"))
    assert found(later) == [(day(4), 3, 6, None), (day(7), 4, 7, [day(1), day(2), day(5), day(6)])]
