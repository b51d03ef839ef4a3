"""Hand-computed KPIs on small rows: zero divisors, NULLs, a renamed campaign, an id on two platforms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from admart.operators.aggregate import campaign_summary
from admart.operators.conform import daily_report
from admart.operators.trends import platform_summary
from admart.schemas import (
    CAMPAIGN_SUMMARY_COLUMNS,
    DAILY_COLUMNS,
    MART_COLUMNS,
    PLATFORM_SUMMARY_COLUMNS,
)
from tests.rows import golden_mart


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_schemas_and_column_order(spark):
    mart = golden_mart(spark)
    assert mart.columns == MART_COLUMNS
    assert daily_report(mart).columns == DAILY_COLUMNS
    assert campaign_summary(mart).columns == CAMPAIGN_SUMMARY_COLUMNS
    assert platform_summary(mart).columns == PLATFORM_SUMMARY_COLUMNS
    types = dict(daily_report(mart).dtypes)
    assert types["impressions"] == "bigint" and types["engagement_actions"] == "bigint"
    assert all(types[c] == "double" for c in ("ctr", "cpm", "roas", "watch_rate_100", "social_engagement_rate"))


EXPECTED_DAILY = {
    # (source, ad group, date): ctr, cpc, cpa, conversion_rate, cpm, roas, engagement_actions,
    #                           video_view_rate, watch_rate_100, social_engagement_rate
    ("facebook", "s1", "2024-01-01"): (0.05, 2.0, 20.0, 0.1, 100.0, None, 0, 0.4, None, 0.0),
    ("facebook", "s2", "2024-01-01"): (0.01, 2.0, None, 0.0, 20.0, None, 0, 0.0, None, 0.0),
    ("facebook", "s1", "2024-01-02"): (None, None, None, None, None, None, 0, None, None, None),
    ("google", "a1", "2024-01-01"): (0.05, 2.0, 20.0, 0.1, 100.0, 4.0, 0, None, None, 0.0),
    ("google", "a1", "2024-01-03"): (0.0, None, None, None, 0.0, None, 0, None, None, 0.0),
    ("tiktok", "t1", "2024-01-01"): (0.02, 0.75, 25.0, 0.03, 15.0, None, 320, 0.8, 0.125, 0.032),
    ("tiktok", "t1", "2024-01-02"): (0.004, 1.25, 12.5, 0.1, 5.0, None, 0, 0.0, None, 0.0),
}
METRICS = ["ctr", "cpc", "cpa", "conversion_rate", "cpm", "roas", "engagement_actions", "video_view_rate",
           "watch_rate_100", "social_engagement_rate"]


def test_daily_report_metrics(spark):
    daily = daily_report(golden_mart(spark)).withColumn("d", F.col("date").cast("string"))
    rows = _by(daily, "source", "ad_group_id", "d")
    assert set(rows) == set(EXPECTED_DAILY)
    for key, expected in EXPECTED_DAILY.items():
        got = tuple(rows[key][m] for m in METRICS)
        assert got == pytest.approx(expected), key


def test_campaign_report_ratio_of_sums_and_rename(spark):
    rows = _by(campaign_summary(golden_mart(spark)), "source", "campaign_id", "campaign_name")
    assert set(rows) == {("facebook", "f1", "Brand"), ("facebook", "f1", "Brand v2"),
                         ("google", "x1", "Launch"), ("tiktok", "x1", "Launch")}
    brand = rows[("facebook", "f1", "Brand")]
    assert (brand.active_days, brand.total_cost, brand.total_reach) == (1, 160.0, 2300)
    assert brand.ctr == pytest.approx(0.02)  # 80 / 4000, not the mean of 0.05 and 0.01
    assert brand.cpa == pytest.approx(32.0) and brand.roas is None and brand.video_completion_rate is None
    renamed = rows[("facebook", "f1", "Brand v2")]
    assert renamed.ctr is None and renamed.avg_daily_spend == 0.0
    google = rows[("google", "x1", "Launch")]
    assert google.total_reach is None and google.active_days == 2
    assert google.ctr == pytest.approx(0.04) and google.roas == pytest.approx(4.25)
    assert google.avg_daily_spend == pytest.approx(100.0) and google.first_seen_date == dt.date(2024, 1, 1)
    tiktok = rows[("tiktok", "x1", "Launch")]
    assert tiktok.ctr == pytest.approx(0.012) and tiktok.cpa == pytest.approx(20.0)
    assert tiktok.video_completion_rate == pytest.approx(0.125) and tiktok.total_engagement_actions == 320


def _series(spark, days, cost=None, conversions=None):
    """One Google ad group with one row per listed day of January 2024; cost defaults to the day."""
    rows = []
    for d in days:
        c = float(d if cost is None else cost.get(d, d))
        conv = 1 if conversions is None else conversions[d]
        rows.append((dt.date(2024, 1, d), "g", "G", "a", "A", 100, 10, c, conv, None, None, None))
    return golden_mart(spark, facebook=[], google=rows, tiktok=[])


def _trend(spark, basis, **kw):
    days = kw.pop("days")
    rows = platform_summary(_series(spark, days, **kw), basis).collect()
    return {r.date.day: r for r in rows}


def test_gap_shifts_row_trends_but_not_calendar_trends(spark):
    days = [d for d in range(1, 11) if d != 5]
    rows, cal = _trend(spark, "rows", days=days), _trend(spark, "calendar", days=days)
    assert rows[1].cost_wow_prior is None and cal[1].cost_wow_prior is None
    assert rows[8].cost_wow_prior is None and cal[8].cost_wow_prior == 1.0
    assert rows[9].cost_wow_prior == 1.0 and cal[9].cost_wow_prior == 2.0
    assert rows[10].cost_wow_prior == 2.0 and cal[10].cost_wow_prior == 3.0
    assert rows[1].cost_7d_avg == 1.0 and cal[1].cost_7d_avg == 1.0
    assert rows[8].cost_7d_avg == pytest.approx(31 / 7) and cal[8].cost_7d_avg == pytest.approx(5.0)
    assert rows[9].cost_7d_avg == pytest.approx(39 / 7) and cal[9].cost_7d_avg == pytest.approx(37 / 6)
    assert rows[10].cost_7d_avg == pytest.approx(47 / 7) and cal[10].cost_7d_avg == pytest.approx(22 / 3)


def test_row_and_calendar_trends_agree_without_gaps(spark):
    days = list(range(1, 32))
    rows, cal = _trend(spark, "rows", days=days), _trend(spark, "calendar", days=days)
    for d in days:
        for c in ("cost_7d_avg", "cpa_7d_avg", "cost_wow_prior", "cost_mom_prior", "cpa_mom_pct_change"):
            assert rows[d][c] == pytest.approx(cal[d][c]), (d, c)


def test_month_prior_is_thirty_rows_back(spark):
    rows = _trend(spark, "rows", days=list(range(1, 32)))
    assert all(rows[d].cost_mom_prior is None for d in range(1, 31))
    assert rows[31].cost_mom_prior == 1.0 and rows[31].cost_mom_pct_change == pytest.approx(30.0)
    zeroed = _trend(spark, "rows", days=list(range(1, 32)), cost={1: 0})
    assert zeroed[31].cost_mom_prior == 0.0 and zeroed[31].cost_mom_pct_change is None


def test_rolling_cpa_is_mean_of_daily_ratios(spark):
    rows = _trend(spark, "rows", days=[1, 2, 3], conversions={1: 1, 2: 0, 3: 6})
    assert rows[2].cpa is None
    assert rows[3].cpa_7d_avg == pytest.approx(0.75)


def test_null_date_sorts_first_in_its_platform(spark):
    mart = _series(spark, [1, 2]).union(
        _series(spark, [3]).withColumn("date", F.lit(None).cast("date")))
    rows = platform_summary(mart).orderBy(F.col("date").asc_nulls_first()).collect()
    assert rows[0].date is None and rows[1].cost_7d_avg == pytest.approx((3 + 1) / 2)
