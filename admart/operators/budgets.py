"""Campaign spend against what was planned or is usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import safe_divide

CAMPAIGN = ["source", "campaign_id"]


def campaign_days(current: DataFrame) -> DataFrame:
    """Cost per (source, campaign_id, date), across names and ad groups; NULL where no row has one."""
    rows = current.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
    return rows.groupBy(*CAMPAIGN, "date").agg(F.sum("cost").alias("cost"))


def budgets_in_force(budgets: DataFrame) -> DataFrame:
    """(source, campaign_id, month, monthly_budget): the setting made last, of equally late ones the greatest.

    Settings without a campaign or month are left out, and so are months whose budget was withdrawn.
    """
    last = budgets.where(F.col("campaign_id").isNotNull() & F.col("month").isNotNull()).groupBy(
        *CAMPAIGN, F.trunc("month", "month").alias("month")
    ).agg(F.max(F.struct("updated_at", "budget")).alias("last"))
    return last.select(*CAMPAIGN, "month", F.col("last.budget").alias("monthly_budget")).where("monthly_budget IS NOT NULL")


def pacing_vs_budget(days: DataFrame, budgets: DataFrame, last_day: dt.date | None) -> DataFrame:
    """Daily and month-to-date spend of each campaign against its budget for the month.

    ``days`` come from ``campaign_days``, ``budgets`` are all settings, and
    ``last_day`` is the last one that any export covers.  A budgeted month has
    a row for each of its days up to then, others only for days with spend.  ``pacing`` compares the share of the budget used with the
    share of the month gone: above 1 is ahead of an even plan.

    Days of budgeted months are stacked on those with spend and added up, so
    budget and spend meet in one shuffle and need no join.  That shuffle comes
    before the sums: a task that turns many months into days passes them on
    and holds none.
    """
    last = F.lit(last_day).cast("date")
    months = budgets_in_force(budgets).where(F.col("month") <= last)
    planned = months.select(*CAMPAIGN, F.explode(F.sequence("month", F.least(F.last_day("month"), last))).alias("date"),
                            F.lit(None).cast("double").alias("cost"), "monthly_budget")
    spent = days.select(*CAMPAIGN, "date", "cost", F.lit(None).cast("double").alias("monthly_budget"))
    stacked = planned.union(spent).withColumn("month", F.trunc("date", "month")).repartition(*CAMPAIGN, "month")
    daily = stacked.groupBy(*CAMPAIGN, "month", "date").agg(F.sum("cost").alias("cost"), F.max("monthly_budget").alias("monthly_budget"))
    month = Window.partitionBy(*CAMPAIGN, "month").orderBy("date")
    to_date = daily.select(*CAMPAIGN, "date", "cost", F.sum(F.coalesce("cost", F.lit(0.0))).over(month).alias("month_to_date_cost"), "monthly_budget")
    used = to_date.withColumn("budget_used", safe_divide("month_to_date_cost", "monthly_budget"))
    return used.withColumn("pacing", safe_divide("budget_used", F.day("date") / F.day(F.last_day("date"))))


def spend_anomalies(days: DataFrame, history: int = 28) -> DataFrame:
    """Each campaign day's cost against the median of the ``history`` days with spend before it.

    ``score`` is the distance in median absolute deviations: far above 0 is a
    runaway campaign, far below a stalled one.  It is NULL without variation or
    with a shorter history.
    """
    spent = days.where(F.col("cost").isNotNull()).select(*CAMPAIGN, "date", F.round("cost", 2).alias("cost"))
    before = Window.partitionBy(*CAMPAIGN).orderBy("date").rowsBetween(-history, -1)
    recent = spent.select("*", F.collect_list("cost").over(before).alias("recent"))
    usual = recent.select("*", F.when(F.size("recent") == history, _median(F.col("recent"))).alias("usual_cost"))
    away = F.transform("recent", lambda cost: F.abs(cost - F.col("usual_cost")))
    scored = usual.select(*CAMPAIGN, "date", "cost", "usual_cost", F.when(F.col("usual_cost").isNotNull(), _median(away)).alias("usual_deviation"))
    return scored.withColumn("score", safe_divide(F.col("cost") - F.col("usual_cost"), "usual_deviation"))


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of its middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)) / 2
