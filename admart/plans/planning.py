"""Spend against budgets and habits, and numbers that still change after their day, as jobs over the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import budgets, forecast, history
from admart.operators.aggregate import totals
from admart.operators.trends import cpa_drivers
from admart.plans.marts import staged_feeds
from admart.sources.tables import stored


def _current_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Campaign days over the latest export of each ad-group day."""
    return budgets.campaign_days(history.latest_versions(staged_feeds(spark, raw_dir, keep_export_time=True)))


def campaign_pacing_vs_budget(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily and month-to-date spend of each campaign against its monthly budget (table ``campaign_budgets``)."""
    last_day = staged_feeds(spark, raw_dir).agg(F.max("date")).first()[0]
    settings = spark.read.parquet(f"{raw_dir.rstrip('/')}/campaign_budgets*.parquet")
    return budgets.pacing_vs_budget(_current_days(spark, raw_dir), settings, last_day)


def campaign_spend_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each campaign day's spend scored against the campaign's 28 days before it."""
    return budgets.spend_anomalies(_current_days(spark, raw_dir))


def conversion_maturity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of each platform's conversions is known by days since the report day."""
    return history.conversion_maturity(staged_feeds(spark, raw_dir, keep_export_time=True))


def month_close_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each campaign's months as known at their close and as reported now."""
    return history.month_close_changes(staged_feeds(spark, raw_dir, keep_export_time=True))


def cpa_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much each campaign pushed its platform's CPA up or down against the day seven rows earlier."""
    return cpa_drivers(totals(staged_feeds(spark, raw_dir), ["source", "campaign_id", "date"], ["cost", "conversions"]))


def predict_conversion_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every ad group's conversion rate as expected from the days before, up to the day after the last export.

    The ad-group days are written once, as every level's sums read them.
    """
    days = forecast.ad_group_clicks(history.latest_versions(staged_feeds(spark, raw_dir, keep_export_time=True)))
    return forecast.predict_rates(forecast.with_next_day(stored(days)))
