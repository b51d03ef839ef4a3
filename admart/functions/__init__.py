"""Column-level metric definitions shared by every grain."""

from admart.functions.metrics import (
    avg_daily_spend,
    conversion_rate,
    cpa,
    cpc,
    cpm,
    ctr,
    engagement_actions,
    pct_change,
    roas,
    safe_divide,
    social_engagement_rate,
    utc_date,
    video_completion_rate,
    video_view_rate,
    watch_rate,
)

__all__ = [
    "avg_daily_spend", "conversion_rate", "cpa", "cpc", "cpm", "ctr", "engagement_actions",
    "pct_change", "roas", "safe_divide", "social_engagement_rate", "utc_date",
    "video_completion_rate", "video_view_rate", "watch_rate",
]
