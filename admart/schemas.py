"""Declared schemas of the raw exports, the staging feeds, the mart and the reports.

Column names, order and types are fixed here once; every operator selects by
these lists so that a schema change is a one-line edit.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLATFORMS = ("facebook", "google", "tiktok")

RAW_TABLES = {"facebook": "facebook_ads", "google": "google_ads", "tiktok": "tiktok_ads"}

EXPORT_TIME = "extracted_at"


_TYPES = {
    "DATE": T.DateType(),
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE"`` (usable before a session exists)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Required columns of each raw export, as the platforms deliver them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "facebook_ads": _struct(
        "date DATE, campaign_id STRING, campaign_name STRING, ad_set_id STRING, ad_set_name STRING, "
        "impressions BIGINT, clicks BIGINT, spend DOUBLE, conversions BIGINT, "
        "video_views BIGINT, engagement_rate DOUBLE, reach BIGINT, frequency DOUBLE"
    ),
    "google_ads": _struct(
        "date DATE, campaign_id STRING, campaign_name STRING, ad_group_id STRING, ad_group_name STRING, "
        "impressions BIGINT, clicks BIGINT, cost DOUBLE, conversions BIGINT, "
        "conversion_value DOUBLE, quality_score BIGINT, search_impression_share DOUBLE"
    ),
    "tiktok_ads": _struct(
        "date DATE, campaign_id STRING, campaign_name STRING, adgroup_id STRING, adgroup_name STRING, "
        "impressions BIGINT, clicks BIGINT, cost DOUBLE, conversions BIGINT, video_views BIGINT, "
        "video_watch_25 BIGINT, video_watch_50 BIGINT, video_watch_75 BIGINT, video_watch_100 BIGINT, "
        "likes BIGINT, shares BIGINT, comments BIGINT"
    ),
}

STAGING = _struct(
    "date DATE, source STRING, campaign_id STRING, campaign_name STRING, ad_group_id STRING, "
    "ad_group_name STRING, impressions BIGINT, clicks BIGINT, cost DOUBLE, conversions BIGINT, "
    "video_views BIGINT, engagement_rate DOUBLE, reach BIGINT, frequency DOUBLE, "
    "conversion_value DOUBLE, quality_score BIGINT, search_impression_share DOUBLE, "
    "video_watch_25 BIGINT, video_watch_50 BIGINT, video_watch_75 BIGINT, video_watch_100 BIGINT, "
    "likes BIGINT, shares BIGINT, comments BIGINT"
)
STAGING_COLUMNS = STAGING.fieldNames()

MART_COLUMNS = [
    "date", "source", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
    "impressions", "clicks", "cost", "conversions",
    "ctr", "cpc", "cpa", "conversion_rate", "cpm",
    "video_views", "engagement_rate", "reach", "frequency",
    "conversion_value", "quality_score", "search_impression_share", "roas",
    "video_watch_25", "video_watch_50", "video_watch_75", "video_watch_100",
    "likes", "shares", "comments", "engagement_actions",
]

DAILY_COLUMNS = [
    "date", "source", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
    "impressions", "clicks", "cost", "conversions",
    "ctr", "cpc", "cpa", "cpm", "conversion_rate",
    "conversion_value", "roas", "quality_score", "search_impression_share",
    "reach", "frequency", "engagement_rate",
    "video_views", "video_view_rate",
    "video_watch_25", "video_watch_50", "video_watch_75", "video_watch_100",
    "watch_rate_25", "watch_rate_50", "watch_rate_75", "watch_rate_100",
    "likes", "shares", "comments", "engagement_actions", "social_engagement_rate",
]

CAMPAIGN_KEY = ["source", "campaign_id", "campaign_name"]

CAMPAIGN_SUMMARY_COLUMNS = [
    "source", "campaign_id", "campaign_name",
    "first_seen_date", "last_seen_date", "active_days",
    "total_impressions", "total_clicks", "total_cost", "total_conversions",
    "total_conversion_value", "total_reach", "total_video_views",
    "total_video_completions", "total_engagement_actions",
    "ctr", "cpc", "cpm", "cpa", "conversion_rate", "roas",
    "video_completion_rate", "avg_daily_spend",
]

PLATFORM_DAILY_COLUMNS = [
    "date", "source", "impressions", "clicks", "cost", "conversions", "conversion_value",
    "reach", "video_views", "video_completions", "engagement_actions",
    "ctr", "cpc", "cpm", "cpa", "conversion_rate", "roas",
    "video_completion_rate", "social_engagement_rate",
]

TREND_COLUMNS = [
    "cost_7d_avg", "cpa_7d_avg", "ctr_7d_avg", "roas_7d_avg",
    "cost_wow_prior", "conversions_wow_prior", "cpa_wow_prior",
    "cost_mom_prior", "cpa_mom_prior",
    "cost_wow_pct_change", "conversions_wow_pct_change", "cpa_wow_pct_change",
    "cost_mom_pct_change", "cpa_mom_pct_change",
]

PLATFORM_SUMMARY_COLUMNS = PLATFORM_DAILY_COLUMNS + TREND_COLUMNS

# The mart's grain: one ad group of one campaign of one platform on one day.
GRAIN = ["date", "source", "campaign_id", "ad_group_id"]
