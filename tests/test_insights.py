"""Dashboard charts on small reports with ties, NULLs and values exactly at their thresholds; expected rows are written out."""

from __future__ import annotations

import datetime as dt

import pytest

from admart.operators import insights

KEY = "source string, campaign_id string, campaign_name string"


def D(day: int, month: int = 1) -> dt.date:
    return dt.date(2025, month, day)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def _is(df, expected):
    found = _rows(df)
    expected = sorted(expected, key=lambda r: [(v is not None, v) for v in r])
    assert len(found) == len(expected), found
    for row, want in zip(found, expected):
        assert row == tuple(pytest.approx(v, rel=1e-12) if isinstance(v, float) else v for v in want)


def test_spend_trend(spark):
    daily = spark.createDataFrame(
        [(D(1), "google", 1.5), (D(1), "google", None), (D(1), "google", 1.5), (D(1), "tiktok", None), (None, "google", 9.0), (D(3), "google", 0.0)],
        "date date, source string, cost double",
    )
    _is(insights.spend_trend(daily), [(D(1), "google", 3.0), (D(1), "tiktok", None), (D(3), "google", 0.0)])


def _daily(spark, rows):
    return spark.createDataFrame(rows, f"date date, {KEY}, ad_group_id string, ad_group_name string, impressions long, clicks long, cost double, conversions long")


def test_campaign_trend_and_drilldown(spark):
    daily = _daily(spark, [
        (D(1), "google", "7", "A", "g1", "One", 100, 10, 5.0, 2),
        (D(1), "google", "7", "A renamed", "g2", None, 300, None, 3.0, 0),
        (D(2), "google", "7", "A", "g1", "One", 0, 0, 1.0, None),
        (None, "google", "7", "A", "g1", "One", 50, 5, 1.0, 1),
        (D(1), "tiktok", "7", "A", "g1", "One", 9, 9, 9.0, 9),
        (D(1), "google", None, "A", "g1", "One", 9, 9, 9.0, 9),
    ])
    _is(insights.campaign_trend(daily, "google", "7"), [(D(1), 400, 10, 8.0, 2, 0.025, 4.0), (D(2), 0, 0, 1.0, None, None, None)])
    _is(insights.ad_group_drilldown(daily, "google", "7"), [
        ("g1", "One", 150, 15, 7.0, 3, 0.1, 7 / 15, 7 / 3, 0.2, 7000 / 150),
        ("g2", None, 300, None, 3.0, 0, None, None, None, None, 10.0),
    ])


def test_video_funnel_and_hook_dropoff(spark):
    daily = spark.createDataFrame([
        (D(1), "tiktok", "1", "A", 100, 80, 48, 20, 10),
        (D(1), "tiktok", "1", "A", 100, 20, 12, None, 0),
        (D(2), "tiktok", "2", "B", 0, 100, 59, 0, 0),
        (D(2), "tiktok", "3", None, None, None, None, None, None),
        (None, "tiktok", "4", "C", 5, 0, 0, 0, 0),
        (D(1), "facebook", "1", "A", 9, 9, 9, 9, 9),
    ], "date date, source string, campaign_id string, campaign_name string, video_views long, video_watch_25 long, video_watch_50 long, video_watch_75 long, video_watch_100 long")
    _is(insights.video_funnel(daily), [
        (D(1), 25, 100, 200, 0.5), (D(1), 50, 60, 200, 0.3), (D(1), 75, 20, 200, 0.1), (D(1), 100, 10, 200, 0.05),
        (D(2), 25, 100, 0, None), (D(2), 50, 59, 0, None), (D(2), 75, 0, 0, None), (D(2), 100, 0, 0, None),
    ])
    found = {r.campaign_id: (r.watch_25, r.watch_50, r.dropoff, r.flagged) for r in insights.hook_dropoff(daily).collect()}
    assert found["1"] == (100, 60, pytest.approx(0.4), found["1"][2] > 0.4)  # exactly at the threshold, up to rounding
    assert found["2"] == (100, 59, pytest.approx(0.41), True)
    assert found["3"] == (None, None, None, None) and found["4"] == (0, 0, None, None)


def test_frequency_fatigue_and_trend(spark):
    days = [(1, 1.0), (2, 1.5), (2, 1.2), (5, 2.0), (6, 2.0), (7, 2.5), (8, 3.0), (9, None)]
    daily = spark.createDataFrame(
        [(D(d), "facebook", "c", "g", f) for d, f in days] + [(D(3), "google", "c", "g", 9.0), (None, "facebook", "c", "g", 9.0), (D(3), "facebook", "c", None, 9.0)],
        "date date, source string, campaign_id string, ad_group_id string, frequency double",
    )
    # An equal value on the 6th breaks the rise; days without rows do not.
    _is(insights.frequency_fatigue(daily), [(D(5), "c", "g", 2.0, 1.5), (D(8), "c", "g", 3.0, 2.5)])
    _is(insights.frequency_trend(daily, 3), [
        ("c", "g", D(1), 1.0, 1.0), ("c", "g", D(2), 1.5, 1.25), ("c", "g", D(5), 2.0, 1.5),
        ("c", "g", D(6), 2.0, 5.5 / 3), ("c", "g", D(7), 2.5, 6.5 / 3), ("c", "g", D(8), 3.0, 2.5),
    ])


def test_budget_comparison_and_efficiency(spark):
    campaigns = spark.createDataFrame([
        ("google", "1", "A", 9999.99, 10, 20000.0, 999.999), ("google", "2", "B", 10000.0, 0, None, None),
        ("google", "3", "C", 19999.0, None, 5.0, None), ("tiktok", "4", "D", 0.0, 4, None, 0.0), ("google", "5", "E", None, 3, 1.0, None),
    ], f"{KEY}, total_cost double, total_conversions long, total_conversion_value double, cpa double")
    _is(insights.budget_comparison(campaigns), [
        (0, "google", 1, 9999.99, 10, 20000.0, 999.999, 20000 / 9999.99),
        (1, "google", 2, 29999.0, 0, 5.0, None, 5 / 29999),
        (0, "tiktok", 1, 0.0, 4, None, 0.0, None),
    ])
    _is(insights.efficiency_vs_scale(campaigns), [("google", "1", "A", 999.999, 10), ("tiktok", "4", "D", 0.0, 4)])


def test_weak_call_to_action(spark):
    campaigns = spark.createDataFrame([
        ("tiktok", "1", "both at their bounds", 0.15, 0.071), ("tiktok", "2", "too few views", 0.1499, 0.0),
        ("tiktok", "3", "converts", 0.9, 0.0711), ("tiktok", "4", "unknown", None, 0.0), ("google", "5", "other", 0.9, 0.0),
    ], f"{KEY}, video_completion_rate double, conversion_rate double")
    _is(insights.weak_call_to_action(campaigns), [("tiktok", "1", "both at their bounds", 0.15, 0.071)])


def test_search_share_limits_and_reach_overlap(spark):
    daily = spark.createDataFrame([
        (D(1), "google", "c", "at the bound", 0.5, 1, None, None), (D(1), "google", "c", "poor", 0.49, 5, None, None),
        (D(1), "google", "c", "good", 0.0, 6, None, None), (D(1), "google", "c", "unrated", 0.1, None, None, None),
        (D(1), "google", "c", "no share", None, 1, None, None), (D(1), "facebook", "c", "g", 0.1, 1, 400, 100),
        (D(2), "facebook", "c", "g", None, None, 0, 0), (None, "facebook", "c", None, None, None, 100, None),
    ], "date date, source string, campaign_id string, ad_group_id string, search_impression_share double, quality_score long, impressions long, reach long")
    _is(insights.search_share_limits(daily), [
        (D(1), "c", "poor", 0.49, 5, "quality"), (D(1), "c", "good", 0.0, 6, "budget"), (D(1), "c", "unrated", 0.1, None, None)])
    _is(insights.reach_overlap(daily), [(D(1), "c", "g", 400, 100, 0.75), (D(2), "c", "g", 0, 0, None), (None, "c", None, 100, None, None)])


@pytest.fixture
def platforms(spark):
    changes = [c for c in insights.KPI_CARD_COLUMNS if c.endswith("change")]
    rows = [
        (D(1), "google", 10.0, 2, 5.0, 10.0, *[0.25] * 5), (D(3), "google", 30.0, 0, None, 20.0, *[None] * 5),
        (None, "google", 99.0, 9, 11.0, 0.0, *[9.0] * 5), (D(1), "tiktok", None, 1, None, 0.0, *[0.5] * 5), (D(1, 4), "tiktok", 8.0, 4, 2.0, 0.0, *[1.0] * 5),
    ]
    return spark.createDataFrame(rows, f"date date, source string, cost double, conversions long, cpa double, cost_7d_avg double, {', '.join(f'{c} double' for c in changes)}")


def test_kpi_cards(platforms):
    _is(insights.kpi_cards(platforms), [(D(3), "google", 30.0, 0, None, *[None] * 5), (D(1, 4), "tiktok", 8.0, 4, 2.0, *[1.0] * 5)])
    _is(insights.kpi_cards(platforms, "2025-01-02"), [(D(1), "google", 10.0, 2, 5.0, *[0.25] * 5), (D(1), "tiktok", None, 1, None, *[0.5] * 5)])


def test_spend_pacing_and_cpa_trend(platforms):
    _is(insights.spend_pacing(platforms), [
        (D(1), "google", 10.0, 10.0, 1.0), (D(3), "google", 30.0, 20.0, 1.5), (D(1), "tiktok", None, 0.0, None), (D(1, 4), "tiktok", 8.0, 0.0, None)])
    _is(insights.metric_trend(platforms), [(D(1), None, 5.0, None), (D(3), None, None, None), (D(1, 4), None, None, 2.0)])


def test_platform_comparison_includes_both_ends(platforms):
    _is(insights.platform_comparison(platforms, "2025-01-01", "2025-01-03"), [("google", 40.0, 2, 20.0), ("tiktok", None, 1, None)])
    _is(insights.platform_comparison(platforms, "2025-01-03", "2025-04-01"), [("google", 30.0, 0, None), ("tiktok", 8.0, 4, 2.0)])
