"""Raw exports are checked against their declared schemas before any job reads them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from admart.sources.raw import RawSchemaError, read_raw, schema_report
from admart.sources.tables import Warehouse


def _copy_feeds(spark, source, target, change=None):
    for table in ("facebook_ads", "google_ads", "tiktok_ads"):
        df = spark.read.parquet(f"{source}/{table}.parquet")
        if change and table in change:
            df = change[table](df)
        df.coalesce(1).write.mode("overwrite").parquet(f"{target}/{table}.parquet")


def test_mistyped_column_fails_unless_it_widens(spark, sf001, warehouse):
    landing = f"{warehouse}/landing"
    _copy_feeds(spark, sf001, landing, {
        "tiktok_ads": lambda df: df.withColumn("likes", F.col("likes").cast("int")),
        "facebook_ads": lambda df: df.withColumn("clicks", F.col("clicks").cast("string")),
    })
    assert dict(read_raw(spark, "tiktok_ads", landing).dtypes)["likes"] == "bigint"
    with pytest.raises(RawSchemaError, match="clicks"):
        read_raw(spark, "facebook_ads", landing)
    rows = schema_report(spark, "facebook_ads", spark.read.parquet(f"{landing}/facebook_ads.parquet").schema)
    status = {r.column_name: (r.found_type, r.status) for r in rows.collect()}
    assert status["clicks"] == ("string", "type_mismatch")


def test_partitioned_table_reads_back_in_declared_order(spark, warehouse):
    rows = [(dt.date(2024, 1, 1), "a", 1), (None, "b", 2)]
    df = spark.createDataFrame(rows, "date date, name string, n bigint")
    tables = Warehouse(spark, warehouse)
    back = tables.write(df, "t", partition_by=("date",))
    assert back.columns == ["date", "name", "n"] and dict(back.dtypes)["date"] == "date"
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    assert tables.read("t").count() == 2


def test_namespaces_keep_sources_apart(spark, warehouse):
    a = Warehouse.for_source(spark, "/data/a/exports", warehouse)
    b = Warehouse.for_source(spark, "/data/b/exports", warehouse)
    assert a.root != b.root and a.root.startswith(warehouse)
    assert Warehouse.for_source(spark, "/data/a/exports/", warehouse).root == a.root
