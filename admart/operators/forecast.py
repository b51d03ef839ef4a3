"""Next-day conversion rates of ad groups, learnt from the days before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import safe_divide

AD_GROUP = ["source", "campaign_id", "ad_group_id"]
PRIOR_CLICKS = 20  # an ad group's own rate counts as much as its platform's after so many clicks


def ad_group_clicks(current: DataFrame) -> DataFrame:
    """Clicks and conversions per ad-group day, of the rows that have all of them."""
    return current.select(*AD_GROUP, "date", "clicks", "conversions").na.drop()


def with_next_day(days: DataFrame) -> DataFrame:
    """``days`` and, for every ad group, the day after its platform's latest one, without numbers yet."""
    latest = days.groupBy("source").agg(F.date_add(F.max("date"), 1).alias("date"))
    ahead = days.select(*AD_GROUP).distinct().join(latest, "source")
    unknown = F.lit(None).cast("bigint")
    return days.unionByName(ahead.select(*AD_GROUP, "date", unknown.alias("clicks"), unknown.alias("conversions")))


def predict_rates(days: DataFrame, prior_clicks: float = PRIOR_CLICKS) -> DataFrame:
    """Expected conversions per click for every row of ``days`` (from ``with_next_day``), from earlier dates only.

    An ad group with few clicks says little about its rate, so it starts with
    the platform's and moves to its own as clicks come in.  A campaign's rate
    is no better a start: it is mostly that of its largest ad groups.  The
    prediction is NULL while the platform has no earlier clicks.

    Platforms are added up to days before their running sums, so no window
    holds more rows than there are dates.
    """
    daily = days.groupBy("source", "date").agg(F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    usual = safe_divide(_before("conversions", ["source"]), _before("clicks", ["source"]))
    expected = (F.col("k") + prior_clicks * F.col("usual")) / (F.col("n") + prior_clicks)
    return (
        days.select("*", _before("clicks", AD_GROUP).alias("n"), _before("conversions", AD_GROUP).alias("k"))
        .join(daily.select("source", "date", usual.alias("usual")), ["source", "date"])
        .select(*AD_GROUP, "date", "clicks", "conversions", expected.alias("predicted_rate"))
    )


def _before(measure: str, keys: Sequence[str]) -> Column:
    """The sum of ``measure`` over the earlier dates of a series with one row per date."""
    earlier = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(measure).over(earlier), F.lit(0))
