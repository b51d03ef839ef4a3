"""Marketing KPIs as native Spark column expressions.

Each metric is defined once and applied at every grain: on a single mart row
and on sums at the campaign, ad-group or platform-day grain (a ratio of sums,
never a mean of row ratios).  All ratios are computed in double precision and
are NULL when an operand is NULL or the divisor is zero, so a dashboard never
sees a division error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """``numerator / divisor`` as a double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(divisor).cast("double"))


def ctr(clicks: ColumnOrName = "clicks", impressions: ColumnOrName = "impressions") -> Column:
    """Click-through rate: clicks per impression."""
    return safe_divide(clicks, impressions)


def cpc(cost: ColumnOrName = "cost", clicks: ColumnOrName = "clicks") -> Column:
    """Cost per click."""
    return safe_divide(cost, clicks)


def cpa(cost: ColumnOrName = "cost", conversions: ColumnOrName = "conversions") -> Column:
    """Cost per conversion (acquisition)."""
    return safe_divide(cost, conversions)


def conversion_rate(conversions: ColumnOrName = "conversions", clicks: ColumnOrName = "clicks") -> Column:
    """Conversions per click."""
    return safe_divide(conversions, clicks)


def cpm(cost: ColumnOrName = "cost", impressions: ColumnOrName = "impressions") -> Column:
    """Cost per thousand impressions; divides first, then scales by 1000."""
    return safe_divide(cost, impressions) * F.lit(1000.0)


def roas(conversion_value: ColumnOrName = "conversion_value", cost: ColumnOrName = "cost") -> Column:
    """Return on ad spend: credited revenue per unit of cost."""
    return safe_divide(conversion_value, cost)


def engagement_actions(
    likes: ColumnOrName = "likes", shares: ColumnOrName = "shares", comments: ColumnOrName = "comments"
) -> Column:
    """Likes + shares + comments, a missing count taken as 0; never NULL."""
    zero = F.lit(0).cast("bigint")
    return F.coalesce(_col(likes), zero) + F.coalesce(_col(shares), zero) + F.coalesce(_col(comments), zero)


def video_view_rate(video_views: ColumnOrName = "video_views", impressions: ColumnOrName = "impressions") -> Column:
    """Video views per impression."""
    return safe_divide(video_views, impressions)


def watch_rate(watched: ColumnOrName, video_views: ColumnOrName = "video_views") -> Column:
    """Share of video views that reached a watch milestone (relative to views, not the prior stage)."""
    return safe_divide(watched, video_views)


def social_engagement_rate(
    actions: ColumnOrName = "engagement_actions", impressions: ColumnOrName = "impressions"
) -> Column:
    """Social actions (likes, shares, comments) per impression."""
    return safe_divide(actions, impressions)


def video_completion_rate(completions: ColumnOrName, video_views: ColumnOrName) -> Column:
    """Full watches per video view."""
    return safe_divide(completions, video_views)


def avg_daily_spend(total_cost: ColumnOrName = "total_cost", active_days: ColumnOrName = "active_days") -> Column:
    """Lifetime cost per day with delivery."""
    return safe_divide(total_cost, active_days)


def pct_change(value: ColumnOrName, prior: ColumnOrName) -> Column:
    """Relative change as a fraction (0.25 is +25%); NULL when a side is NULL or the prior is 0."""
    return safe_divide(_col(value).cast("double") - _col(prior).cast("double"), prior)


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int")
    return F.date_from_unix_date(days)
