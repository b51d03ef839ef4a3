"""Data tests find violations planted one at a time in otherwise clean rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from admart.operators import quality
from tests.rows import golden_mart


def _plant(spark, column, value, where=("ad_group_id", "s1")):
    mart = golden_mart(spark)
    hit = (F.col(where[0]) == where[1]) & (F.col("date") == F.lit("2024-01-01").cast("date"))
    return mart.withColumn(column, F.when(hit, F.lit(value).cast(dict(mart.dtypes)[column])).otherwise(F.col(column)))


def test_clean_rows_pass_every_check(spark):
    mart = golden_mart(spark)
    for check in (quality.not_null, quality.accepted_values, quality.unique_grain, quality.platform_nulls,
                  quality.in_range):
        assert check(mart).count() == 0, check.__name__
    assert {r.status for r in quality.data_test_failures(mart).collect()} == {"pass"}


def test_not_null_names_failed_columns(spark):
    for column in ("date", "source", "campaign_id", "cost"):
        rows = quality.not_null(_plant(spark, column, None)).collect()
        assert len(rows) == 1 and rows[0].failed_columns == column and rows[0].ad_group_id == "s1"
    both = _plant(spark, "cost", None).withColumn(
        "campaign_id", F.when(F.col("cost").isNull(), F.lit(None)).otherwise(F.col("campaign_id")))
    assert quality.not_null(both).first().failed_columns == "campaign_id,cost"


def test_accepted_values_is_exact_and_leaves_null_to_not_null(spark):
    rows = quality.accepted_values(_plant(spark, "source", "Facebook")).collect()
    assert [(r.source, r.row_count) for r in rows] == [("Facebook", 1)]
    assert quality.accepted_values(_plant(spark, "source", None)).count() == 0
    tests = {r.test_name: (r.failures, r.status) for r in quality.data_test_failures(
        _plant(spark, "source", None)).collect()}
    assert tests["not_null_source"] == (1, "fail") and tests["accepted_values_source"] == (0, "pass")


def test_grain_counts_rows_and_versions(spark):
    mart = golden_mart(spark)
    g1 = mart.where("ad_group_id = 'a1' AND date = DATE'2024-01-01'")
    repeated = quality.unique_grain(mart.unionByName(g1)).collect()
    assert [(r.ad_group_id, r.row_count, r.versions) for r in repeated] == [("a1", 2, 1)]
    restated = quality.unique_grain(mart.unionByName(g1.withColumn("conversions", F.lit(11).cast("bigint"))))
    assert [(r.row_count, r.versions) for r in restated.collect()] == [(2, 2)]


def test_platform_nulls_and_ranges(spark):
    rows = quality.platform_nulls(_plant(spark, "reach", 10, ("ad_group_id", "a1"))).collect()
    assert [(r.source, r.column_name) for r in rows] == [("google", "reach")]
    g2 = ("ad_group_id", "a1")
    bad = _plant(spark, "quality_score", 11, g2)
    assert [(r.column_name, r.value) for r in quality.in_range(bad).collect()] == [("quality_score", 11.0)]
    share = _plant(spark, "search_impression_share", 1.5, g2)
    assert [(r.column_name, r.value) for r in quality.in_range(share).collect()] == [("search_impression_share", 1.5)]
    edge = _plant(spark, "search_impression_share", 1.0, g2)
    assert quality.in_range(edge).count() == 0


def test_funnel_order(spark):
    mart = _plant(spark, "video_watch_50", 7000, ("ad_group_id", "t1"))
    rows = quality.funnel_order(mart).collect()
    assert [(r.stage, r.watch_count, r.prior_count) for r in rows] == [(50, 7000, 6000)]


def test_quarantine_split_keeps_every_row(spark):
    mart = _plant(spark, "cost", None)
    valid = mart.where(quality.is_valid()).count()
    held = mart.where(~quality.is_valid()).select(quality.failed_tests().alias("t")).collect()
    assert valid + len(held) == mart.count() and [r.t for r in held] == ["not_null_cost"]


def test_reconcile_flags_a_report_that_does_not_add_up(spark):
    from admart.operators.aggregate import campaign_summary
    from admart.operators.conform import daily_report
    from admart.operators.trends import platform_summary

    mart = golden_mart(spark)
    daily, campaigns, platforms = daily_report(mart), campaign_summary(mart), platform_summary(mart)
    ok = {r.measure: r.matches for r in quality.reconcile(mart, daily, campaigns, platforms).collect()}
    assert ok == {"impressions": True, "clicks": True, "cost": True, "conversions": True}
    short = platforms.where(F.col("source") != "tiktok")
    bad = {r.measure: r.matches for r in quality.reconcile(mart, daily, campaigns, short).collect()}
    assert bad["cost"] is False and bad["impressions"] is False
