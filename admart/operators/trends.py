"""Rolling means and period-over-period changes over daily series.

The platform report measures trends in rows of its daily series: a 7-row
trailing mean and the values 7 and 30 rows back.  A missing day therefore
shifts the comparison.  ``basis="calendar"`` measures the same trends over
calendar days instead (a missing day shortens the window).  All window
expressions share one partitioning and ordering, so Spark evaluates them with
a single sort.  The series are small (one row per day per partition key), so
these windows run after the heavy aggregation and never see raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart import functions as M
from admart.operators.aggregate import platform_daily
from admart.schemas import PLATFORM_SUMMARY_COLUMNS

ROLLING = ["cost", "cpa", "ctr", "roas"]
WOW = ["cost", "conversions", "cpa"]
MOM = ["cost", "cpa"]


def _day_number(date: str) -> Column:
    return F.unix_date(F.col(date))


def _windows(by: Sequence[str], order: str, basis: str):
    """The ordered window of a series and its frame for ``basis``."""
    if basis == "rows":
        return Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())
    return Window.partitionBy(*by).orderBy(_day_number(order))


def rolling_mean(c: str, by: Sequence[str], order: str = "date", size: int = 7, basis: str = "rows") -> Column:
    """Mean of the non-NULL values of ``c`` in this row and the ``size - 1`` before it."""
    w = _windows(by, order, basis)
    if basis == "rows":
        return F.avg(c).over(w.rowsBetween(-(size - 1), 0))
    return F.when(F.col(order).isNotNull(), F.avg(c).over(w.rangeBetween(-(size - 1), 0)))


def prior(c: str, by: Sequence[str], offset: int, order: str = "date", basis: str = "rows") -> Column:
    """Value of ``c`` ``offset`` rows (or calendar days) earlier; NULL without such a row."""
    w = _windows(by, order, basis)
    if basis == "rows":
        return F.lag(c, offset).over(w)
    return F.when(F.col(order).isNotNull(), F.max(c).over(w.rangeBetween(-offset, -offset)))


def with_trends(daily: DataFrame, by: Sequence[str] = ("source",), basis: str = "rows") -> DataFrame:
    """Add the 7-row means, week- and month-over-month priors and their changes.

    ``basis`` is ``"rows"`` (the report's definition) or ``"calendar"``.
    Requires at most one row per (``by``, date).
    """
    if basis not in ("rows", "calendar"):
        raise ValueError("basis must be 'rows' or 'calendar'")
    by = list(by)
    windows = [rolling_mean(c, by, basis=basis).alias(f"{c}_7d_avg") for c in ROLLING]
    windows += [prior(c, by, 7, basis=basis).alias(f"{c}_wow_prior") for c in WOW]
    windows += [prior(c, by, 30, basis=basis).alias(f"{c}_mom_prior") for c in MOM]
    changes = [M.pct_change(c, f"{c}_wow_prior").alias(f"{c}_wow_pct_change") for c in WOW]
    changes += [M.pct_change(c, f"{c}_mom_prior").alias(f"{c}_mom_pct_change") for c in MOM]
    return daily.select("*", *windows).select("*", *changes)


def platform_summary(mart: DataFrame, basis: str = "rows") -> DataFrame:
    """Platform daily report: totals, KPIs and trends per (date, source) (33 columns)."""
    return with_trends(platform_daily(mart), ["source"], basis).select(*PLATFORM_SUMMARY_COLUMNS)


def wow_changes(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cost, conversions and CPA with their values 7 rows earlier and the relative changes."""
    by = list(by)
    priors = [prior(c, by, 7).alias(f"{c}_wow_prior") for c in WOW]
    stepped = daily.select("*", *priors)
    changes = [M.pct_change(c, f"{c}_wow_prior").alias(f"{c}_wow_pct_change") for c in WOW]
    return stepped.select("*", *changes)


def cpa_drivers(campaign_days: DataFrame) -> DataFrame:
    """How much each campaign moved its platform's CPA between a day and the one 7 rows earlier.

    ``campaign_days`` has cost and conversions per (source, campaign_id, date).
    With the earlier CPA as the yardstick, a campaign contributes its cost
    beyond that CPA per conversion of the platform, less the same of the
    earlier day.  The contributions of a platform day add up to the change of
    its CPA; positive ones raised it.  Days where either CPA is NULL are left out.

    The comparisons are one row per platform day.  Every campaign day is used
    twice, as a day and as the earlier one, and both meet in one aggregation.
    """
    daily = campaign_days.groupBy("source", "date").agg(F.sum("cost").alias("cost"), F.sum("conversions").alias("conversions"))
    steps = daily.withColumn("cpa", M.cpa()).select(
        "source", "date", prior("date", ["source"], 7).alias("prior_date"), "cpa", prior("cpa", ["source"], 7).alias("prior_cpa"),
        F.col("conversions").alias("n"), prior("conversions", ["source"], 7).alias("prior_n"),
    ).where(F.col("cpa").isNotNull() & F.col("prior_cpa").isNotNull())
    sides = F.explode(F.array(*(F.struct(F.col(day).alias("day"), F.lit(now).alias("now")) for day, now in (("date", True), ("prior_date", False)))))
    used = steps.select(F.col("source").alias("platform"), F.col("date").alias("on"), "prior_date", "prior_cpa", "n", "prior_n", sides.alias("side"))
    both = campaign_days.join(used, (F.col("source") == F.col("platform")) & F.col("date").eqNullSafe(F.col("side.day")))
    sums = [
        F.sum(F.when(F.col("side.now") == now, F.coalesce(c, F.lit(0))).otherwise(0)).alias(prefix + c)
        for prefix, now in (("", True), ("prior_", False)) for c in ("cost", "conversions")
    ]
    paired = both.groupBy(F.col("on").alias("date"), "source", "campaign_id", "prior_date", "prior_cpa", "n", "prior_n").agg(*sums)
    beyond = lambda prefix: (F.col(f"{prefix}cost") - F.col("prior_cpa") * F.col(f"{prefix}conversions")) / F.col(f"{prefix}n")
    return paired.select("date", "source", "campaign_id", "prior_date", "cost", "conversions", "prior_cost", "prior_conversions",
                         (beyond("") - beyond("prior_")).alias("cpa_contribution"))
