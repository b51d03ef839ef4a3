"""Grouped totals and ratio-of-sums KPIs at the campaign, ad-group and platform-day grains.

Sums skip NULLs and stay NULL when every input is NULL (a platform that does
not report a measure keeps NULL, not 0).  KPIs are recomputed from the sums,
never averaged from row ratios.  Every aggregation here is a plain
``groupBy().agg()``, which Spark splits into a map-side partial aggregate and a
final one, so a hot campaign or day is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart import functions as M
from admart.schemas import CAMPAIGN_KEY, CAMPAIGN_SUMMARY_COLUMNS, PLATFORM_DAILY_COLUMNS

# The nine measures summed by the reports: output name -> mart column.
REPORT_MEASURES = {
    "impressions": "impressions",
    "clicks": "clicks",
    "cost": "cost",
    "conversions": "conversions",
    "conversion_value": "conversion_value",
    "reach": "reach",
    "video_views": "video_views",
    "video_completions": "video_watch_100",
    "engagement_actions": "engagement_actions",
}

CORE_MEASURES = ["impressions", "clicks", "cost", "conversions"]


def sums(measures: dict[str, str] | Sequence[str], prefix: str = "") -> list[Column]:
    """``sum`` expressions for measures, named ``prefix + name``."""
    if not isinstance(measures, dict):
        measures = {m: m for m in measures}
    return [F.sum(src).alias(prefix + name) for name, src in measures.items()]


def totals(df: DataFrame, keys: Sequence[str], measures=REPORT_MEASURES, prefix: str = "") -> DataFrame:
    """One row per key with the summed measures."""
    return df.groupBy(*keys).agg(*sums(measures, prefix))


def date_range(date: str = "date") -> list[Column]:
    """First and last non-NULL date and the exact number of distinct dates."""
    return [
        F.min(date).alias("first_seen_date"),
        F.max(date).alias("last_seen_date"),
        F.count_distinct(date).alias("active_days"),
    ]


def core_kpis(prefix: str = "") -> dict[str, Column]:
    """ctr, cpc, cpa, conversion_rate and cpm over summed core measures."""
    p = prefix
    return {
        "ctr": M.ctr(p + "clicks", p + "impressions"),
        "cpc": M.cpc(p + "cost", p + "clicks"),
        "cpa": M.cpa(p + "cost", p + "conversions"),
        "conversion_rate": M.conversion_rate(p + "conversions", p + "clicks"),
        "cpm": M.cpm(p + "cost", p + "impressions"),
    }


def _project(df: DataFrame, columns: Sequence[str], derived: dict[str, Column]) -> DataFrame:
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def campaign_summary(mart: DataFrame) -> DataFrame:
    """Lifetime report per (source, campaign_id, campaign_name).

    A renamed campaign gives one row per name; a NULL key part is its own
    group.  Reach is summed across ad groups and days and therefore counts a
    person once per ad-group day: an upper bound on unique reach.

    Active days are counted from one bit for each day of a month, so a campaign
    is shuffled as a row for each month and not for each day.
    """
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("date"))
    monthly = mart.groupBy(*CAMPAIGN_KEY, F.trunc("date", "month").alias("month")).agg(
        F.min("date").alias("first_seen_date"), F.max("date").alias("last_seen_date"), F.bit_or(day).alias("days"),
        *sums(REPORT_MEASURES, "total_"))
    return campaign_kpis(monthly.groupBy(*CAMPAIGN_KEY).agg(
        F.min("first_seen_date").alias("first_seen_date"), F.max("last_seen_date").alias("last_seen_date"),
        F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("active_days"), *sums([f"total_{m}" for m in REPORT_MEASURES])))


def campaign_kpis(campaign_totals: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """The campaign report's columns, after those in ``first``, from lifetime sums and active days."""
    derived = core_kpis("total_")
    derived.update(
        roas=M.roas("total_conversion_value", "total_cost"),
        video_completion_rate=M.video_completion_rate("total_video_completions", "total_video_views"),
        avg_daily_spend=M.avg_daily_spend("total_cost", "active_days"),
    )
    return _project(campaign_totals, [*first, *CAMPAIGN_SUMMARY_COLUMNS], derived)


def platform_kpis(daily_totals: DataFrame) -> DataFrame:
    """KPIs over per-day, per-platform sums (the report's columns before trends)."""
    derived = core_kpis()
    derived.update(
        roas=M.roas(),
        video_completion_rate=M.video_completion_rate("video_completions", "video_views"),
        social_engagement_rate=M.social_engagement_rate(),
    )
    return _project(daily_totals, PLATFORM_DAILY_COLUMNS, derived)


def platform_daily(mart: DataFrame) -> DataFrame:
    """Sums and KPIs per (date, source); a day without rows has no row."""
    return platform_kpis(totals(mart, ["date", "source"]))


def grouped_kpis(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = CORE_MEASURES,
    kpis: Sequence[str] = ("ctr", "cpc", "cpa", "conversion_rate", "cpm"),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Sums of ``measures`` and the named KPIs per key, in that column order."""
    agg = df.groupBy(*keys).agg(*extra_aggs, *sums(measures))
    derived = core_kpis()
    derived["roas"] = M.roas()
    extra = [c for c in agg.columns if c not in keys and c not in measures]
    return agg.select(*keys, *extra, *measures, *[derived[k].alias(k) for k in kpis])


def ad_group_summary(mart: DataFrame) -> DataFrame:
    """Lifetime totals and KPIs per (source, campaign_id, ad_group_id); names are not part of the key."""
    rows = mart.where(F.col("ad_group_id").isNotNull())
    return grouped_kpis(rows, ["source", "campaign_id", "ad_group_id"], extra_aggs=date_range())


def campaign_daily(daily: DataFrame) -> DataFrame:
    """Daily totals and KPIs per (date, source, campaign_id), across ad groups and names."""
    rows = daily.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
    return grouped_kpis(
        rows,
        ["date", "source", "campaign_id"],
        measures=["impressions", "clicks", "cost", "conversions", "conversion_value"],
        kpis=["ctr", "cpc", "cpa", "cpm", "conversion_rate", "roas"],
    )
