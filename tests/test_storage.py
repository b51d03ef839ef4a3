"""Published tables stay whole when several writers publish at once, and in few folders after many loads."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from admart.plans import maintenance
from admart.plans.publish import publish_dashboard
from admart.schemas import RAW_TABLES
from admart.sources.tables import Version, Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_of_several_writers_gets_a_number(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    with ThreadPoolExecutor(8) as writers:
        won = list(writers.map(lambda i: wh.publish("t", Version(marks={"writer": i}), after=0), range(8)))
        assert won.count(True) == 1 and wh.latest("t") == (1, Version(marks={"writer": won.index(True)}))
        list(writers.map(lambda i: wh.update("t", lambda v: Version(marks=v.marks | {str(i): i})), range(8)))
    number, version = wh.latest("t")
    assert number == 9 and {str(i) for i in range(8)} < version.marks.keys()


def test_many_loads_are_read_from_few_folders(spark, warehouse):
    wh = Warehouse(spark, warehouse)
    for i in range(40):
        run = wh.write_run(spark.range(i, i + 1), "t")
        files = wh.write_run(spark.range(i, i + 1), "t")
        wh.update("t", lambda v: Version(v.runs | {run: None}, inputs=[*v.inputs, files]))
        wh.pack("t", most=5)
        _, version = wh.latest("t")
        assert len(version.runs) <= 5 and len(version.inputs) <= 5
    expected = list(range(40))
    assert sorted(r.id for r in wh.read("t").collect()) == sorted(r.id for r in wh.inputs("t").collect()) == expected
    assert wh.expire("t", keep=0) == []
    kept = {p.name for p in Path(warehouse, "t").iterdir()}
    assert kept == {"_versions", *version.runs, *version.inputs} and sorted(r.id for r in wh.read("t").collect()) == expected


def test_merge_reads_only_new_files(spark, sf001, warehouse):
    landing = Path(warehouse, "new exports")
    landing.mkdir()
    for table in RAW_TABLES.values():
        shutil.copy(f"{sf001}/{table}.parquet", landing / f"{table}-1.parquet")
    first = maintenance.upsert_ad_group_days(spark, str(landing), warehouse)
    wh = Warehouse.for_source(spark, str(landing), warehouse).child("current")
    number, _ = wh.latest("ad_group_days")
    assert wh.inputs("ad_group_days").count() == 3
    assert _same(maintenance.upsert_ad_group_days(spark, str(landing), warehouse), first)
    assert wh.latest("ad_group_days")[0] == number
    later = spark.read.parquet(f"{sf001}/google_ads.parquet").limit(5).withColumn("extracted_at", F.lit("2030-01-01").cast("timestamp")).withColumn("clicks", F.lit(77).cast("bigint"))
    later.write.parquet(str(landing / "google_ads-2.parquet"))
    merged = maintenance.upsert_ad_group_days(spark, str(landing), warehouse)
    days = later.select("date", "campaign_id", "ad_group_id").distinct().count()
    assert merged.where("clicks = 77 AND extracted_at > '2029-12-31'").count() == days and merged.count() == first.count()


def test_days_of_an_ad_group_are_stored_side_by_side(spark, warehouse):
    days = spark.range(50 * 28).select(
        F.date_add(F.lit("2025-03-01").cast("date"), (F.col("id") / 50).cast("int")).alias("date"), F.lit("google").alias("source"),
        F.lit("c").alias("campaign_id"), (F.col("id") % 50).cast("string").alias("ad_group_id"), F.lit("2025-04-02").cast("timestamp").alias("extracted_at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with exports too large for one task
    try:
        merged = maintenance.merge_latest(days, Warehouse(spark, warehouse), "t")
        places = merged.select("ad_group_id", F.input_file_name()).distinct().count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _same(merged, days) and places < 50 + files


def test_tables_of_others_are_left_alone(spark, warehouse):
    spark.sql("CREATE DATABASE IF NOT EXISTS ads_dashboard")
    spark.range(3).write.mode("overwrite").saveAsTable("ads_dashboard.someone_elses")
    wh = Warehouse(spark, warehouse)
    wh.write(spark.range(5), "someone_elses")
    with pytest.raises(ValueError, match="not a published one"):
        wh.name_table("someone_elses", "ads_dashboard")
    assert spark.table("ads_dashboard.someone_elses").count() == 3
