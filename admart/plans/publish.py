"""Named tables for the dashboard, and its charts filled from them.

The jobs of :mod:`admart.plans.dashboard` compute one chart from the raw exports
each.  Here the exports are read once: the mart and the reports are published
as tables of the catalog, and every chart reads these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.operators import insights
from admart.operators.aggregate import campaign_summary
from admart.operators.conform import SPECS, conform, daily_report, union_feeds, with_row_metrics
from admart.operators.trends import platform_summary
from admart.plans.dashboard import FOCUS_CAMPAIGN_ID, FOCUS_SOURCE, PERIOD_END, PERIOD_START, TOP_K
from admart.schemas import RAW_TABLES
from admart.sources.raw import raw_path, read_raw
from admart.sources.tables import Warehouse

KEYS = {"date": "date", "source": "string", "campaign_id": "string", "campaign_name": "string"}
ITEMS = ("stage", "band", "ad_group_id")


def publish_tables(spark: SparkSession, raw_dir: str | None, wh: Warehouse, database: str | None = None) -> dict[str, str]:
    """Write the mart and the three reports, and return the catalog tables that now show them, by name.

    The raw exports are read by table name.  ``raw_dir`` gives these names to
    the files in a landing folder; without it, they are tables of the catalog.
    The staging feeds become views ``stg_...``, which store nothing.
    """
    for tag, table in RAW_TABLES.items():
        if raw_dir is not None:
            spark.read.parquet(raw_path(raw_dir, table)).createOrReplaceTempView(table)
        conform(read_raw(spark, table, catalog_table=table), SPECS[tag]).createOrReplaceTempView(f"stg_{table}")
    mart = wh.write(with_row_metrics(union_feeds(*(spark.table(f"stg_{t}") for t in RAW_TABLES.values()))), "unified_model")
    wh.write(daily_report(mart), "rpt_ads_daily")
    wh.write(campaign_summary(mart), "rpt_ads_campaign_summary")
    wh.write(platform_summary(mart), "rpt_ads_platform_summary")
    names = ("unified_model", "rpt_ads_daily", "rpt_ads_campaign_summary", "rpt_ads_platform_summary")
    return {name: wh.name_table(name, database) for name in names}


def charts(daily: DataFrame, campaigns: DataFrame, platforms: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's charts with their standard parameters, each from one report."""
    return {
        "spend_trend": insights.spend_trend(daily),
        "campaign_trend": insights.campaign_trend(daily, FOCUS_SOURCE, FOCUS_CAMPAIGN_ID),
        "video_funnel": insights.video_funnel(daily),
        "frequency_fatigue": insights.frequency_fatigue(daily),
        "top_campaigns_by_roas": insights.top_campaigns(campaigns, "roas", ["total_cost", "total_conversion_value"], TOP_K),
        "top_campaigns_by_cpa": insights.top_campaigns(campaigns, "cpa", ["total_cost", "total_conversions"], TOP_K, highest=False),
        "budget_comparison": insights.budget_comparison(campaigns),
        "spend_vs_conversions": insights.spend_vs_conversions(campaigns),
        "efficiency_vs_scale": insights.efficiency_vs_scale(campaigns),
        "kpi_cards": insights.kpi_cards(platforms),
        "spend_pacing": insights.spend_pacing(platforms),
        "cpa_trend": insights.metric_trend(platforms, "cpa"),
        "platform_comparison": insights.platform_comparison(platforms, PERIOD_START, PERIOD_END),
    }


def as_measures(chart: str, rows: DataFrame) -> DataFrame:
    """One row for each measure of a chart's rows: (chart, date, source, campaign_id, campaign_name, item, metric, value)."""
    item = next((c for c in ITEMS if c in rows.columns), None)
    keys = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in KEYS.items()]
    keys.append((F.col(item) if item else F.lit(None)).cast("string").alias("item"))
    measures = [c for c in rows.columns if c not in KEYS and c != item]
    wide = rows.select(F.lit(chart).alias("chart"), *keys, *(F.col(c).cast("double").alias(c) for c in measures))
    return wide.unpivot(["chart", *KEYS, "item"], measures, "metric", "value")


def publish_dashboard(spark: SparkSession, raw_dir: str | None, warehouse: str | None = None, database: str | None = None) -> DataFrame:
    """Publish the mart and reports as named tables and fill thirteen charts from them, one row per chart row and measure.

    The tables are in ``database`` (default: the current one).  NULL measures keep their row.
    """
    wh = Warehouse.for_source(spark, raw_dir or "catalog", warehouse).child("dashboard")
    tables = publish_tables(spark, raw_dir, wh, database)
    reports = (spark.table(tables[f"rpt_ads_{report}"]) for report in ("daily", "campaign_summary", "platform_summary"))
    return union_feeds(*(as_measures(chart, rows) for chart, rows in charts(*reports).items()))
