"""Physical plans: pruning and pushdown reach the scans, no Python in the hot path, shuffles are shared."""

from __future__ import annotations

import inspect

import pytest

from admart.plans import checks, dashboard, maintenance, planning
from admart.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_filter_drops_other_platform_scans(spark, sf001):
    plan = _plan(dashboard.campaign_trend(spark, sf001))
    assert plan.count("FileScan parquet") == 1 and "google_ads" in plan
    assert "EqualTo(campaign_id,12761549325)" in plan


def test_date_range_reaches_the_scans(spark, sf001):
    plan = _plan(dashboard.campaign_summary_in_range(spark, sf001))
    assert plan.count("GreaterThanOrEqual(date,2025-01-01)") == 3


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(checks.run_data_tests(spark, sf001))
    assert "ad_group_name" not in plan and "impressions" not in plan


def test_global_ranking_numbers_every_row_once(spark, sf001):
    ranked = dashboard.spend_vs_conversions(spark, sf001).select("campaign_id", "rank")
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, ranked.count() + 1))


def test_budgeted_days_are_shuffled_before_they_are_added_up(spark, sf001):
    plan = _plan(planning.campaign_pacing_vs_budget(spark, sf001))
    # The plan reads from the result down: between the days' shuffle and the months they come from, nothing adds up.
    below = plan[plan.index("REPARTITION_BY_COL"):plan.index("Generate explode(sequence(")]
    assert "Aggregate" not in below


def test_merged_rows_are_shuffled_once(spark, sf001, warehouse, monkeypatch):
    plans, write = [], Warehouse.replace_partitions

    def replace_partitions(wh, df, *rest):
        plans.append(_plan(df))
        return write(wh, df, *rest)

    monkeypatch.setattr(Warehouse, "replace_partitions", replace_partitions)
    maintenance.upsert_ad_group_days(spark, sf001, warehouse)
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1 and "Exchange rangepartitioning(source" in plans[0]
