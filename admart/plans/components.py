"""The reports' building blocks as jobs of their own.

Dashboards often need one piece of a report: campaign totals without KPIs,
just the date range, the daily platform sums, or one trend family.  Each job
here computes that piece from the raw exports with the same operators the
reports use, so the numbers always agree with the full reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admart.operators.aggregate import REPORT_MEASURES, date_range, platform_daily, totals
from admart.operators.trends import MOM, ROLLING, WOW, with_trends
from admart.plans.marts import load_mart, over_tables
from admart.schemas import CAMPAIGN_KEY


def campaign_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime sums of the nine report measures per (source, campaign_id, campaign_name)."""
    return totals(load_mart(spark, raw_dir), CAMPAIGN_KEY, REPORT_MEASURES, prefix="total_")


def campaign_date_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last report day per campaign key."""
    mart = load_mart(spark, raw_dir)
    first, last, _ = date_range()
    return mart.groupBy(*CAMPAIGN_KEY).agg(first, last)


def campaign_active_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact number of distinct report days per campaign key."""
    return load_mart(spark, raw_dir).groupBy(*CAMPAIGN_KEY).agg(date_range()[2])


def platform_daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nine measures summed per (date, source)."""
    return totals(load_mart(spark, raw_dir), ["date", "source"], REPORT_MEASURES)


def platform_daily_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily platform sums with their ratio KPIs (the platform report without trends)."""
    return platform_daily(load_mart(spark, raw_dir))


def _trend_family(spark: SparkSession, raw_dir: str, columns: list[str]) -> DataFrame:
    return with_trends(platform_daily(load_mart(spark, raw_dir))).select("date", "source", *columns)


def rolling_7d_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trailing 7-row means of cost, CPA, CTR and ROAS per platform day."""
    return _trend_family(spark, raw_dir, [f"{c}_7d_avg" for c in ROLLING])


def wow_prior(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost, conversions and CPA from 7 rows earlier per platform day."""
    return _trend_family(spark, raw_dir, [f"{c}_wow_prior" for c in WOW])


def mom_prior(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cost and CPA from 30 rows earlier per platform day."""
    return _trend_family(spark, raw_dir, [f"{c}_mom_prior" for c in MOM])


def wow_pct_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Week-over-week relative changes of cost, conversions and CPA per platform day."""
    return _trend_family(spark, raw_dir, [f"{c}_wow_pct_change" for c in WOW])


def mom_pct_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month (30-row) relative changes of cost and CPA per platform day."""
    return _trend_family(spark, raw_dir, [f"{c}_mom_pct_change" for c in MOM])


# --- DuckDB statements of the same results --------------------------------

_SUMS = ", ".join(
    f"CAST(SUM({src}) AS {'DOUBLE' if src in ('cost', 'conversion_value') else 'BIGINT'}) AS {{p}}{name}"
    for name, src in REPORT_MEASURES.items())

CAMPAIGN_TOTALS_SQL = over_tables(
    f"SELECT source, campaign_id, campaign_name, {_SUMS.format(p='total_')} "
    "FROM unified_model GROUP BY source, campaign_id, campaign_name")

CAMPAIGN_DATE_RANGE_SQL = over_tables(
    "SELECT source, campaign_id, campaign_name, MIN(date) AS first_seen_date, MAX(date) AS last_seen_date "
    "FROM unified_model GROUP BY source, campaign_id, campaign_name")

CAMPAIGN_ACTIVE_DAYS_SQL = over_tables(
    "SELECT source, campaign_id, campaign_name, COUNT(DISTINCT date) AS active_days "
    "FROM unified_model GROUP BY source, campaign_id, campaign_name")

PLATFORM_DAILY_TOTALS_SQL = over_tables(
    f"SELECT date, source, {_SUMS.format(p='')} FROM unified_model GROUP BY date, source")


def _family_sql(columns: list[str]) -> str:
    return f"SELECT date, source, {', '.join(columns)} FROM rpt_ads_platform_summary"


ROLLING_7D_AVG_SQL = _family_sql([f"{c}_7d_avg" for c in ROLLING])
WOW_PRIOR_SQL = _family_sql([f"{c}_wow_prior" for c in WOW])
MOM_PRIOR_SQL = _family_sql([f"{c}_mom_prior" for c in MOM])
WOW_PCT_CHANGE_SQL = _family_sql([f"{c}_wow_pct_change" for c in WOW])
MOM_PCT_CHANGE_SQL = _family_sql([f"{c}_mom_pct_change" for c in MOM])
