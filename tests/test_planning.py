"""Budgets, usual spend and late numbers on small rows with hand-computed results."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from admart.operators import budgets, forecast, history, trends
from admart.plans import planning
from admart.schemas import EXPORT_TIME, STAGING_COLUMNS

D = dt.date


def T(year, month, day, hour=0):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture
def staged(spark):
    """Conformed exports from (date, campaign, ad group, exported at, cost, conversions)."""
    def build(rows):
        df = spark.createDataFrame([("google", *r) for r in rows],
                                   f"source string, date date, campaign_id string, ad_group_id string, {EXPORT_TIME} timestamp, cost double, conversions long")
        types = {"campaign_name": "string", "ad_group_name": "string", "engagement_rate": "double", "frequency": "double",
                 "conversion_value": "double", "search_impression_share": "double"}
        return df.select(*(F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "bigint")).alias(c) for c in [*STAGING_COLUMNS, EXPORT_TIME]))
    return build


def test_conversion_maturity(staged):
    day = D(2025, 1, 10)
    rows = [
        (day, "c", "a", T(2025, 1, 11), 1.0, 4), (day, "c", "a", T(2025, 1, 13), 1.0, 10), (day, "c", "a", T(2025, 1, 13, 5), 1.0, 9),  # the later of one age counts
        (day, "c", "b", T(2025, 1, 11), 1.0, 6), (day, "c", "b", T(2025, 1, 20), 1.0, 3),  # corrected downwards
        (day, None, None, T(2025, 1, 13), 1.0, 8), (day, None, None, T(2025, 1, 15), 1.0, None),  # withdrawn
        (D(2025, 2, 1), "c", "a", T(2025, 1, 31), 1.0, 0), (None, "c", "a", T(2025, 1, 31), 1.0, 50),
    ]
    found = {r.age_days: tuple(r)[2:] for r in history.conversion_maturity(staged(rows + rows[:2])).collect()}
    known = {-1: 0, 1: 10, 3: 23, 5: 15, 10: 12}
    assert found == {age: (n, 12, pytest.approx(n / 12)) for age, n in known.items()}
    none = history.conversion_maturity(staged([(day, "c", "a", T(2025, 1, 11), 1.0, None)])).collect()
    assert [tuple(r) for r in none] == [("google", 1, 0, 0, None)]


def test_month_close_changes(staged):
    january = D(2025, 1, 31)
    rows = [
        (january, "c", "a", T(2025, 2, 1, 23), 10.0, 1), (january, "c", "a", T(2025, 2, 2), 12.0, 3),  # restated right after the close
        (january, "c", "late", T(2025, 2, 2), 5.0, None), (D(2025, 1, 1), "c", "a", T(2025, 1, 2), None, 2),
        (D(2025, 2, 1), "c", "a", T(2025, 2, 2), 7.0, 1), (january, None, "a", T(2025, 2, 2), 5.0, 1),
    ]
    found = {r.month: tuple(r)[3:] for r in history.month_close_changes(staged(rows + rows)).collect()}
    assert found == {D(2025, 1, 1): (10.0, 17.0, 3, 5, None, None, 1, 1), D(2025, 2, 1): (7.0, 7.0, 1, 1, None, None, 0, 0)}


def test_pacing_vs_budget(spark, staged):
    days = budgets.campaign_days(staged([
        (D(2025, 2, 1), "c", "a", T(2025, 2, 2), 10.0, 1), (D(2025, 2, 1), "c", "b", T(2025, 2, 2), 4.0, 1),
        (D(2025, 2, 3), "c", "a", T(2025, 2, 4), None, 1), (D(2025, 1, 31), "c", "a", T(2025, 2, 1), 50.0, 1),
        (D(2025, 2, 2), "none", "a", T(2025, 2, 3), 3.0, 1), (D(2025, 2, 2), "zero", "a", T(2025, 2, 3), 3.0, 1),
        (None, "c", "a", T(2025, 2, 3), 3.0, 1), (D(2025, 2, 2), None, "a", T(2025, 2, 3), 3.0, 1),
    ]))
    february, first, second = D(2025, 2, 1), T(2025, 1, 1), T(2025, 1, 2)
    settings = spark.createDataFrame([
        ("google", "c", february, 999.0, first), ("google", "c", february, 280.0, second), ("google", "c", february, 100.0, second),
        ("google", "c", february, None, second), ("google", "c", D(2025, 3, 1), 5.0, first),  # a month not begun
        ("google", "none", february, 70.0, first), ("google", "none", february, None, second),  # withdrawn
        ("google", "zero", february, 0.0, first), ("google", None, february, 1.0, first), ("google", "c", None, 1.0, second),
    ], "source string, campaign_id string, month date, budget double, updated_at timestamp")
    found = {(r.campaign_id, r.date.isoformat()[5:]): tuple(r)[3:] for r in budgets.pacing_vs_budget(days, settings, D(2025, 2, 4)).collect()}
    expected = {
        ("c", "01-31"): (50.0, 50.0, None, None, None),
        ("c", "02-01"): (14.0, 14.0, 280.0, 0.05, 1.4), ("c", "02-02"): (None, 14.0, 280.0, 0.05, 0.7),
        ("c", "02-03"): (None, 14.0, 280.0, 0.05, 0.05 * 28 / 3), ("c", "02-04"): (None, 14.0, 280.0, 0.05, 0.35),
        ("none", "02-02"): (3.0, 3.0, None, None, None),
        ("zero", "02-01"): (None, 0.0, 0.0, None, None), ("zero", "02-02"): (3.0, 3.0, 0.0, None, None),
        ("zero", "02-03"): (None, 3.0, 0.0, None, None), ("zero", "02-04"): (None, 3.0, 0.0, None, None),
    }
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values), key
    assert budgets.pacing_vs_budget(days.limit(0), settings, None).count() == 0


def test_spend_anomalies(spark):
    costs = [1.0, 2.0, 3.0, 10.0, 100.0, None, 3.004, 3.0]
    days = spark.createDataFrame([("google", "c", D(2025, 1, 1) + dt.timedelta(2 * i), c) for i, c in enumerate(costs)], "source string, campaign_id string, date date, cost double")
    found = [tuple(r)[3:] for r in budgets.spend_anomalies(days, history=4).orderBy("date").collect()]
    assert found == [
        (1.0, None, None, None), (2.0, None, None, None), (3.0, None, None, None), (10.0, None, None, None),
        (100.0, 2.5, 1.0, 97.5), (3.0, 6.5, 4.0, -0.875), (3.0, 6.5, 3.5, -1.0),
    ]


def test_cpa_drivers(spark):
    # Seven days apart in rows: a day without exports lies between, and the earliest row has no date.
    rows = [("google", "a", None, 30.0, 3), ("google", "b", None, 10.0, 1), ("google", "gone", None, None, None)]
    rows += [("google", "a", D(2025, 1, day), 10.0, 1) for day in (1, 2, 3, 5, 6, 7)]
    rows += [("google", "a", D(2025, 1, 8), 60.0, 3), ("google", None, D(2025, 1, 8), 20.0, 1)]
    rows += [("google", "a", D(2025, 1, 9), 5.0, 0), ("tiktok", "a", D(2025, 1, 8), 5.0, 1)]  # no CPA; no earlier day
    days = spark.createDataFrame(rows, "source string, campaign_id string, date date, cost double, conversions long")
    found = {r.campaign_id: tuple(r) for r in trends.cpa_drivers(days).collect()}
    # The platform's CPA rose from 40 / 4 = 10 to 80 / 4 = 20.
    head = lambda campaign: (D(2025, 1, 8), "google", campaign, None)
    assert found == {
        "a": (*head("a"), 60.0, 3, 30.0, 3, 7.5),
        None: (*head(None), 20.0, 1, 0.0, 0, 2.5),
        "b": (*head("b"), 0.0, 0, 10.0, 1, 0.0),
        "gone": (*head("gone"), 0.0, 0, 0.0, 0, 0.0),
    }


def test_predicted_rates(spark):
    rows = [
        ("google", "c", "a", D(2025, 1, 1), 0, 1), ("google", "c", "a", D(2025, 1, 2), 80, 7), ("google", "c", "b", D(2025, 1, 2), 20, 3),
        ("google", "c", "a", D(2025, 1, 4), 10, None), (None, "c", "a", D(2025, 1, 4), 10, 1), ("google", "d", "new", D(2025, 1, 4), 5, 0),
    ]
    current = spark.createDataFrame(rows, "source string, campaign_id string, ad_group_id string, date date, clicks long, conversions long")
    days = forecast.with_next_day(forecast.ad_group_clicks(current))
    found = {(r.ad_group_id, r.date.day): tuple(r)[4:] for r in forecast.predict_rates(days, prior_clicks=20).collect()}
    assert found == {
        ("a", 1): (0, 1, None), ("a", 2): (80, 7, None), ("b", 2): (20, 3, None),
        ("new", 4): (5, 0, pytest.approx(11 / 100)),
        ("a", 5): (None, None, pytest.approx((8 + 20 * 11 / 105) / 100)),
        ("b", 5): (None, None, pytest.approx((3 + 20 * 11 / 105) / 40)),
        ("new", 5): (None, None, pytest.approx((20 * 11 / 105) / 25)),
    }


def test_predictions_beat_each_ad_groups_own_average(spark, sf001):
    found = planning.predict_conversion_rates(spark, sf001).toPandas().sort_values("date")
    seen = found.dropna(subset=["clicks"]).astype({"clicks": float, "conversions": float})
    daily = seen.groupby(["source", "date"])[["clicks", "conversions"]].sum().groupby(level=0).cumsum().groupby(level=0).shift()
    usual = (daily.conversions / daily.clicks).reindex(list(zip(seen.source, seen.date))).to_numpy()
    groups = seen.groupby(["source", "campaign_id", "ad_group_id"])
    n, k = groups.clicks.cumsum() - seen.clicks, groups.conversions.cumsum() - seen.conversions
    plain = (k / n.where(n > 0)).fillna(dict(zip(seen.index, usual)))
    judged = (seen.clicks > 0) & seen.predicted_rate.notna()
    error = lambda rate: ((seen.conversions - seen.clicks * rate) ** 2 / seen.clicks)[judged].sum()
    assert judged.sum() > 30_000 and error(seen.predicted_rate) <= 0.98 * error(plain)
