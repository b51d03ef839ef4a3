"""The lifetime campaign report as it changes from export day to export day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import utc_date
from admart.operators.aggregate import REPORT_MEASURES, campaign_kpis
from admart.operators.history import latest_versions
from admart.schemas import CAMPAIGN_KEY, EXPORT_TIME


def campaign_changes(new: DataFrame, state: DataFrame | None) -> DataFrame:
    """A row for each campaign and export day among the ``new`` mart rows, with the campaign's lifetime totals by then.

    ``state`` has the last such row of each campaign before.  Only this one has
    ``days``, the distinct report days seen, so that active days stay exact when
    totals are carried on.  Rows exported before a campaign's last stored export
    day count on that day, when they became known.  ``edge`` marks the rows
    whose export day a row of earlier or later batches may have as well.

    Old totals, the days seen and new rows are stacked and added up by campaign,
    all in the partitions of one shuffle.  Campaigns without new rows are left
    out before it.
    """
    measures = [f"total_{name}" for name in REPORT_MEASURES]
    rows = new.select(*CAMPAIGN_KEY, "date", utc_date(EXPORT_TIME).alias("export_date"), F.lit(True).alias("new"),
                      *(F.col(measure).alias(f"total_{name}") for name, measure in REPORT_MEASURES.items()))
    if state is not None:
        same = F.lit(True)
        touched = new.select(*(F.col(c).alias(f"_{c}") for c in CAMPAIGN_KEY)).distinct()
        for c in CAMPAIGN_KEY:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        # The totals come with no date, and the days seen with no totals.
        dates = F.explode(F.concat("days", F.array(F.lit(None).cast("date"))))
        old = state.join(touched, same, "left_semi").select(*CAMPAIGN_KEY, dates.alias("date"), "export_date", F.lit(False).alias("new"), *measures)
        rows = rows.unionByName(old.withColumns({m: F.when(F.col("date").isNull(), F.col(m)) for m in measures}))
    daily = rows.repartition(*CAMPAIGN_KEY).groupBy(*CAMPAIGN_KEY, "date", "export_date", "new").agg(*(F.sum(m).alias(m) for m in measures))

    campaign = Window.partitionBy(*CAMPAIGN_KEY)
    first = F.row_number().over(Window.partitionBy(*CAMPAIGN_KEY, "date").orderBy("export_date")) == 1
    daily = daily.withColumns({"first": first & F.col("date").isNotNull(), "stored_day": F.max(F.when(~F.col("new"), F.col("export_date"))).over(campaign)})
    daily = daily.withColumn("export_date", F.greatest("export_date", "stored_day"))
    so_far = campaign.orderBy("export_date")
    following = F.lead(F.struct("export_date")).over(so_far)
    last = following.isNull()
    seen = F.collect_set("date").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    totals = daily.select(
        *CAMPAIGN_KEY, "export_date",
        F.min("date").over(so_far).alias("first_seen_date"), F.max("date").over(so_far).alias("last_seen_date"),
        F.count_if("first").over(so_far).alias("active_days"), *(F.sum(m).over(so_far).alias(m) for m in measures),
        F.when(last, seen).alias("days"), (last | F.col("export_date").eqNullSafe(F.col("stored_day"))).alias("edge"),
        # Totals by the end of an export day are the same in all its rows: one of them is kept, if any is new.
        (F.bool_or("new").over(Window.partitionBy(*CAMPAIGN_KEY, "export_date")) & ~following.eqNullSafe(F.struct("export_date"))).alias("kept"))
    return totals.where("kept").drop("kept")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The changes of all batches, without those that a later batch replaced; only ``edge`` rows are compared."""
    return changes.where(~F.col("edge")).unionByName(latest_versions(changes.where("edge"), [*CAMPAIGN_KEY, "export_date"], "batch"))


def changed_reports(changes: DataFrame) -> DataFrame:
    """The campaign report's columns after each change's export day."""
    return campaign_kpis(changes, ["export_date"])
