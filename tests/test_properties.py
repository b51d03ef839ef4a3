"""Generated feeds: reports equal a row-by-row computation and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from admart.operators.aggregate import campaign_summary
from admart.operators.conform import stage_google, unify
from admart.schemas import RAW_SCHEMAS

_count = st.one_of(st.none(), st.integers(0, 50))
_money = st.one_of(st.none(), st.sampled_from([0.0, 0.25, 1.5, 10.0, 99.75]))
_row = st.tuples(
    st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 20))),
    st.sampled_from(["k1", "k2", None]),
    st.sampled_from(["Alpha", "alpha", "Alpha "]),
    st.sampled_from(["a1", "a2"]),
    st.just("Group"),
    _count, _count, _money, _count, _money,
    st.one_of(st.none(), st.integers(0, 12)),
    st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 1.5])),
)


def _brute(rows):
    groups = {}
    for r in rows:
        key = ("google", r[1], r[2])
        groups.setdefault(key, []).append(r)
    out = {}
    for key, rs in groups.items():
        def total(i):
            vals = [x[i] for x in rs if x[i] is not None]
            return sum(vals) if vals else None
        impressions, clicks, cost, conversions, value = total(5), total(6), total(7), total(8), total(9)
        days = {x[0] for x in rs if x[0] is not None}

        def ratio(a, b):
            return None if a is None or b is None or b == 0 else a / b
        out[key] = (len(days), impressions, clicks, cost, conversions, value,
                    ratio(clicks, impressions), ratio(cost, conversions), ratio(value, cost),
                    ratio(cost, len(days)))
    return out


def _spark_report(spark, rows, partitions):
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["google_ads"]).repartition(partitions)
    report = campaign_summary(unify(stage_google(raw)))
    cols = ["active_days", "total_impressions", "total_clicks", "total_cost", "total_conversions",
            "total_conversion_value", "ctr", "cpa", "roas", "avg_daily_spend"]
    return {(r.source, r.campaign_id, r.campaign_name): tuple(r[c] for c in cols) for r in report.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_row, min_size=1, max_size=25), partitions=st.integers(1, 5))
def test_campaign_report_matches_row_by_row_sums(spark, rows, partitions):
    got = _spark_report(spark, rows, partitions)
    want = _brute(rows)
    assert got.keys() == want.keys()
    for key in want:
        assert all(_close(x, y) for x, y in zip(got[key], want[key])), key
    assert _spark_report(spark, list(reversed(rows)), partitions + 2) == got
