"""Dashboard queries as jobs over a landing folder of raw exports.

Each job builds the report it needs from the raw exports (lazily, nothing is
stored) and applies one operator of :mod:`admart.operators.insights`.  The
parameters default to the dashboard's standard views: the top ten campaigns,
a first-quarter-2025 reporting period, and the always-on generic search
campaign as the focus campaign of the drill-down pages.

The DuckDB SQL constants state the same results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admart.operators import aggregate, insights
from admart.plans.marts import (
    _ratio,
    load_campaign_summary,
    load_daily,
    load_mart,
    load_platform_summary,
    over_tables,
)
from admart.schemas import PLATFORM_DAILY_COLUMNS

TOP_K = 10
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-03-31"
KPI_AS_OF = "2025-06-30"
# Focus campaign of the drill-down pages: the always-on generic search campaign.
FOCUS_SOURCE = "google"
FOCUS_CAMPAIGN_ID = "12761549325"


# --- campaign report ------------------------------------------------------

def top_campaigns_by_roas(spark: SparkSession, raw_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` campaigns with the highest return on ad spend."""
    return insights.top_campaigns(load_campaign_summary(spark, raw_dir), "roas",
                                  ["total_cost", "total_conversion_value"], k, highest=True)


def top_campaigns_by_cpa(spark: SparkSession, raw_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` campaigns with the lowest cost per conversion."""
    return insights.top_campaigns(load_campaign_summary(spark, raw_dir), "cpa",
                                  ["total_cost", "total_conversions"], k, highest=False)


def worst_campaigns_by_cpa(spark: SparkSession, raw_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` campaigns with the highest cost per conversion."""
    return insights.top_campaigns(load_campaign_summary(spark, raw_dir), "cpa",
                                  ["total_cost", "total_conversions"], k, highest=True)


def budget_comparison(spark: SparkSession, raw_dir: str, band_width: float = 10000) -> DataFrame:
    """Platforms compared on campaigns of similar lifetime spend."""
    return insights.budget_comparison(load_campaign_summary(spark, raw_dir), band_width)


def spend_vs_conversions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend and conversions per campaign ranked by spend."""
    return insights.spend_vs_conversions(load_campaign_summary(spark, raw_dir))


def efficiency_vs_scale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """CPA against conversion volume for every converting campaign."""
    return insights.efficiency_vs_scale(load_campaign_summary(spark, raw_dir))


def weak_call_to_action(spark: SparkSession, raw_dir: str, min_completion: float = 0.15,
                        max_conversion: float = 0.071) -> DataFrame:
    """TikTok campaigns with strong completion but weak conversion."""
    return insights.weak_call_to_action(load_campaign_summary(spark, raw_dir), min_completion, max_conversion)


def campaign_summary_in_range(spark: SparkSession, raw_dir: str, start: str = PERIOD_START,
                              end: str = PERIOD_END) -> DataFrame:
    """The campaign report over one inclusive date range; the filter reaches the Parquet scans."""
    from pyspark.sql import functions as F

    mart = load_mart(spark, raw_dir)
    in_range = mart.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return aggregate.campaign_summary(in_range)


# --- mart and daily report ------------------------------------------------

def campaign_name_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Campaigns seen under more than one name."""
    return insights.campaign_name_changes(load_mart(spark, raw_dir))


def ad_group_lifetime_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime totals and KPIs per ad group."""
    return aggregate.ad_group_summary(load_mart(spark, raw_dir))


def spend_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily spend per platform."""
    return insights.spend_trend(load_daily(spark, raw_dir))


def campaign_trend(spark: SparkSession, raw_dir: str, source: str = FOCUS_SOURCE,
                   campaign_id: str = FOCUS_CAMPAIGN_ID) -> DataFrame:
    """Daily CTR and CPA of one campaign."""
    return insights.campaign_trend(load_daily(spark, raw_dir), source, campaign_id)


def video_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily TikTok watch funnel."""
    return insights.video_funnel(load_daily(spark, raw_dir))


def video_funnel_by_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lifetime TikTok watch funnel per campaign."""
    return insights.video_funnel_by_campaign(load_daily(spark, raw_dir))


def frequency_fatigue(spark: SparkSession, raw_dir: str, rises: int = 2) -> DataFrame:
    """Facebook ad-group days with rising frequency."""
    return insights.frequency_fatigue(load_daily(spark, raw_dir), rises)


def ad_group_frequency_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily frequency per Facebook ad group with its mean over seven observations."""
    return insights.frequency_trend(load_daily(spark, raw_dir))


def frequency_rise_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Longest run of frequency rises per Facebook ad group."""
    return insights.frequency_rise_streaks(load_mart(spark, raw_dir))


def ad_group_drilldown(spark: SparkSession, raw_dir: str, source: str = FOCUS_SOURCE,
                       campaign_id: str = FOCUS_CAMPAIGN_ID) -> DataFrame:
    """Totals and KPIs per ad group of one campaign."""
    return insights.ad_group_drilldown(load_daily(spark, raw_dir), source, campaign_id)


def search_share_limits(spark: SparkSession, raw_dir: str, min_share: float = 0.5,
                        min_quality: int = 6) -> DataFrame:
    """Google ad-group days losing impression share, by cause."""
    return insights.search_share_limits(load_daily(spark, raw_dir), min_share, min_quality)


def reach_overlap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeat-exposure share per Facebook ad-group day."""
    return insights.reach_overlap(load_daily(spark, raw_dir))


def hook_dropoff(spark: SparkSession, raw_dir: str, max_drop: float = 0.4) -> DataFrame:
    """Share of 25% viewers lost before 50% per TikTok campaign."""
    return insights.hook_dropoff(load_daily(spark, raw_dir), max_drop)


def campaign_daily_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily totals and KPIs per campaign."""
    return aggregate.campaign_daily(load_daily(spark, raw_dir))


def blended_daily_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All platforms blended into one daily series."""
    return insights.blended_daily_totals(load_mart(spark, raw_dir))


def spend_share_by_platform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each platform's share of daily spend."""
    return insights.spend_share_by_platform(load_mart(spark, raw_dir))


def platform_monthly_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar-month totals per platform."""
    return insights.platform_monthly_totals(load_mart(spark, raw_dir))


def campaign_wow_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Week-over-week changes per campaign."""
    return insights.campaign_wow_changes(load_mart(spark, raw_dir))


def campaign_id_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Campaign ids shared by platforms."""
    return insights.campaign_id_collisions(load_mart(spark, raw_dir))


def ad_group_campaign_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ad groups seen under more than one campaign."""
    return insights.ad_group_campaign_conflicts(load_mart(spark, raw_dir))


def cpa_quantiles_by_platform(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate CPA quartiles and 90th percentile per platform."""
    return insights.cpa_quantiles(load_mart(spark, raw_dir))


def approx_distinct_ad_groups_per_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate delivering ad groups per platform and day."""
    return insights.approx_distinct_ad_groups(load_mart(spark, raw_dir))


# --- platform report ------------------------------------------------------

def kpi_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest day's KPI cards per platform."""
    return insights.kpi_cards(load_platform_summary(spark, raw_dir))


def kpi_cards_as_of(spark: SparkSession, raw_dir: str, as_of: str = KPI_AS_OF) -> DataFrame:
    """KPI cards as of a chosen day."""
    return insights.kpi_cards(load_platform_summary(spark, raw_dir), as_of)


def spend_pacing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily spend against its rolling mean."""
    return insights.spend_pacing(load_platform_summary(spark, raw_dir))


def cpa_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily CPA, one column per platform."""
    return insights.metric_trend(load_platform_summary(spark, raw_dir), "cpa")


def platform_comparison(spark: SparkSession, raw_dir: str, start: str = PERIOD_START,
                        end: str = PERIOD_END) -> DataFrame:
    """Cost, conversions and CPA per platform over a date range."""
    return insights.platform_comparison(load_platform_summary(spark, raw_dir), start, end)


def platform_summary_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The platform report with trends over calendar days."""
    return load_platform_summary(spark, raw_dir, basis="calendar")


# --- DuckDB statements of the same results --------------------------------

_KEY_ORDER = "source ASC NULLS FIRST, campaign_id ASC NULLS FIRST, campaign_name ASC NULLS FIRST"


def _top_sql(metric: str, direction: str, extra: str) -> str:
    return over_tables(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {metric} {direction}, {_KEY_ORDER}) AS INTEGER) AS rank,
       source, campaign_id, campaign_name, {metric}, {extra}
FROM rpt_ads_campaign_summary WHERE {metric} IS NOT NULL
QUALIFY rank <= {TOP_K}
""")


TOP_CAMPAIGNS_BY_ROAS_SQL = _top_sql("roas", "DESC", "total_cost, total_conversion_value")
TOP_CAMPAIGNS_BY_CPA_SQL = _top_sql("cpa", "ASC", "total_cost, total_conversions")
WORST_CAMPAIGNS_BY_CPA_SQL = _top_sql("cpa", "DESC", "total_cost, total_conversions")

BUDGET_COMPARISON_SQL = over_tables(f"""
SELECT band, source, campaigns, total_cost, total_conversions, total_conversion_value,
       {_ratio('total_cost', 'total_conversions')} AS cpa,
       {_ratio('total_conversion_value', 'total_cost')} AS roas
FROM (
  SELECT CAST(FLOOR(total_cost / 10000) AS BIGINT) AS band, source, COUNT(*) AS campaigns,
         SUM(total_cost) AS total_cost, CAST(SUM(total_conversions) AS BIGINT) AS total_conversions,
         SUM(total_conversion_value) AS total_conversion_value
  FROM rpt_ads_campaign_summary WHERE total_cost IS NOT NULL
  GROUP BY CAST(FLOOR(total_cost / 10000) AS BIGINT), source
) banded
""")

SPEND_VS_CONVERSIONS_SQL = over_tables(f"""
SELECT source, campaign_id, campaign_name, total_cost, total_conversions,
       ROW_NUMBER() OVER (ORDER BY total_cost DESC NULLS LAST, {_KEY_ORDER}) AS rank
FROM rpt_ads_campaign_summary
""")

EFFICIENCY_VS_SCALE_SQL = over_tables("""
SELECT source, campaign_id, campaign_name, cpa, total_conversions
FROM rpt_ads_campaign_summary WHERE cpa IS NOT NULL
""")

WEAK_CALL_TO_ACTION_SQL = over_tables("""
SELECT source, campaign_id, campaign_name, video_completion_rate, conversion_rate
FROM rpt_ads_campaign_summary
WHERE source = 'tiktok' AND video_completion_rate >= 0.15 AND conversion_rate <= 0.071
""")

CAMPAIGN_NAME_CHANGES_SQL = over_tables("""
SELECT source, campaign_id, campaign_name, MIN(date) AS first_seen_date, MAX(date) AS last_seen_date,
       COUNT(*) AS row_count
FROM unified_model u
WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL
  AND (SELECT COUNT(DISTINCT v.campaign_name) FROM unified_model v
       WHERE v.source = u.source AND v.campaign_id = u.campaign_id) >= 2
GROUP BY source, campaign_id, campaign_name
""")

AD_GROUP_LIFETIME_SUMMARY_SQL = over_tables(f"""
SELECT source, campaign_id, ad_group_id, first_seen_date, last_seen_date, active_days,
       impressions, clicks, cost, conversions,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc,
       {_ratio('cost', 'conversions')} AS cpa, {_ratio('conversions', 'clicks')} AS conversion_rate,
       {_ratio('cost', 'impressions')} * 1000 AS cpm
FROM (
  SELECT source, campaign_id, ad_group_id, MIN(date) AS first_seen_date, MAX(date) AS last_seen_date,
         COUNT(DISTINCT date) AS active_days,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM unified_model WHERE ad_group_id IS NOT NULL
  GROUP BY source, campaign_id, ad_group_id
) g
""")

SPEND_TREND_SQL = over_tables("""
SELECT date, source, SUM(cost) AS cost FROM rpt_ads_daily WHERE date IS NOT NULL GROUP BY date, source
""")

CAMPAIGN_TREND_SQL = over_tables(f"""
SELECT date, impressions, clicks, cost, conversions,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'conversions')} AS cpa
FROM (
  SELECT date, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM rpt_ads_daily
  WHERE source = '{FOCUS_SOURCE}' AND campaign_id = '{FOCUS_CAMPAIGN_ID}' AND date IS NOT NULL
  GROUP BY date
) d
""")


def _funnel_sql(keys: str, where: str) -> str:
    parts = []
    for s in (25, 50, 75, 100):
        parts.append(f"""
SELECT {keys}, CAST({s} AS INTEGER) AS stage, w{s} AS viewers, video_views,
       {_ratio(f'w{s}', 'video_views')} AS watch_rate FROM agg""")
    return over_tables(f""", agg AS (
  SELECT {keys}, CAST(SUM(video_watch_25) AS BIGINT) AS w25, CAST(SUM(video_watch_50) AS BIGINT) AS w50,
         CAST(SUM(video_watch_75) AS BIGINT) AS w75, CAST(SUM(video_watch_100) AS BIGINT) AS w100,
         CAST(SUM(video_views) AS BIGINT) AS video_views
  FROM rpt_ads_daily WHERE {where} GROUP BY {keys}
) {' UNION ALL '.join(parts)}""")


VIDEO_FUNNEL_SQL = _funnel_sql("date", "source = 'tiktok' AND date IS NOT NULL")
VIDEO_FUNNEL_BY_CAMPAIGN_SQL = _funnel_sql("campaign_id, campaign_name", "source = 'tiktok'")

_FREQ_OBS = """
  SELECT campaign_id, ad_group_id, date, MAX(frequency) AS frequency FROM {src}
  WHERE source = 'facebook' AND date IS NOT NULL AND campaign_id IS NOT NULL
    AND ad_group_id IS NOT NULL AND frequency IS NOT NULL
  GROUP BY campaign_id, ad_group_id, date"""

FREQUENCY_FATIGUE_SQL = over_tables(f""", obs AS ({_FREQ_OBS.format(src='rpt_ads_daily')}),
lagged AS (
  SELECT *, LAG(frequency, 1) OVER w AS p1, LAG(frequency, 2) OVER w AS p2 FROM obs
  WINDOW w AS (PARTITION BY campaign_id, ad_group_id ORDER BY date)
)
SELECT date, campaign_id, ad_group_id, frequency, p1 AS prior_frequency
FROM lagged WHERE frequency > p1 AND p1 > p2
""")

FREQUENCY_RISE_STREAKS_SQL = over_tables(f""", obs AS ({_FREQ_OBS.format(src='unified_model')}),
marked AS (
  SELECT *, COALESCE(frequency > LAG(frequency) OVER (PARTITION BY campaign_id, ad_group_id ORDER BY date),
                     FALSE) AS rise
  FROM obs
),
numbered AS (
  SELECT *, SUM(CASE WHEN rise THEN 0 ELSE 1 END) OVER (
              PARTITION BY campaign_id, ad_group_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run
  FROM marked
),
runs AS (
  SELECT campaign_id, ad_group_id, run, COUNT(*) AS n,
         SUM(CASE WHEN rise THEN 1 ELSE 0 END) AS rises, MAX(date) AS end_date
  FROM numbered GROUP BY campaign_id, ad_group_id, run
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY campaign_id, ad_group_id ORDER BY rises DESC, end_date DESC) AS k,
         SUM(n) OVER (PARTITION BY campaign_id, ad_group_id) AS total
  FROM runs
)
SELECT campaign_id, ad_group_id, CAST(total AS BIGINT) AS observations, CAST(rises AS BIGINT) AS longest_rise,
       CASE WHEN rises > 0 THEN end_date END AS ends_on
FROM ranked WHERE k = 1
""")

AD_GROUP_DRILLDOWN_SQL = over_tables(f"""
SELECT ad_group_id, ad_group_name, impressions, clicks, cost, conversions,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc,
       {_ratio('cost', 'conversions')} AS cpa, {_ratio('conversions', 'clicks')} AS conversion_rate,
       {_ratio('cost', 'impressions')} * 1000 AS cpm
FROM (
  SELECT ad_group_id, ad_group_name, CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(clicks) AS BIGINT) AS clicks, SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM rpt_ads_daily WHERE source = '{FOCUS_SOURCE}' AND campaign_id = '{FOCUS_CAMPAIGN_ID}'
  GROUP BY ad_group_id, ad_group_name
) g
""")

SEARCH_SHARE_LIMITS_SQL = over_tables("""
SELECT date, campaign_id, ad_group_id, search_impression_share, quality_score,
       CASE WHEN quality_score < 6 THEN 'quality' WHEN quality_score >= 6 THEN 'budget' END AS cause
FROM rpt_ads_daily
WHERE source = 'google' AND search_impression_share IS NOT NULL AND search_impression_share < 0.5
""")

REACH_OVERLAP_SQL = over_tables(f"""
SELECT date, campaign_id, ad_group_id, impressions, reach, 1 - {_ratio('reach', 'impressions')} AS overlap
FROM rpt_ads_daily WHERE source = 'facebook'
""")

HOOK_DROPOFF_SQL = over_tables(f"""
SELECT campaign_id, campaign_name, watch_25, watch_50, dropoff,
       CASE WHEN dropoff IS NULL THEN NULL ELSE dropoff > 0.4 END AS flagged
FROM (
  SELECT *, 1 - {_ratio('watch_50', 'watch_25')} AS dropoff
  FROM (
    SELECT campaign_id, campaign_name, CAST(SUM(video_watch_25) AS BIGINT) AS watch_25,
           CAST(SUM(video_watch_50) AS BIGINT) AS watch_50
    FROM rpt_ads_daily WHERE source = 'tiktok' GROUP BY campaign_id, campaign_name
  ) s
) d
""")

CAMPAIGN_DAILY_KPIS_SQL = over_tables(f"""
SELECT date, source, campaign_id, impressions, clicks, cost, conversions, conversion_value,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc,
       {_ratio('cost', 'conversions')} AS cpa, {_ratio('cost', 'impressions')} * 1000 AS cpm,
       {_ratio('conversions', 'clicks')} AS conversion_rate, {_ratio('conversion_value', 'cost')} AS roas
FROM (
  SELECT date, source, campaign_id, CAST(SUM(impressions) AS BIGINT) AS impressions,
         CAST(SUM(clicks) AS BIGINT) AS clicks, SUM(cost) AS cost,
         CAST(SUM(conversions) AS BIGINT) AS conversions, SUM(conversion_value) AS conversion_value
  FROM rpt_ads_daily WHERE date IS NOT NULL AND campaign_id IS NOT NULL
  GROUP BY date, source, campaign_id
) g
""")

BLENDED_DAILY_TOTALS_SQL = over_tables(f"""
SELECT date, impressions, clicks, cost, conversions,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc,
       {_ratio('cost', 'impressions')} * 1000 AS cpm, {_ratio('cost', 'conversions')} AS cpa,
       {_ratio('conversions', 'clicks')} AS conversion_rate
FROM (
  SELECT date, CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM unified_model WHERE date IS NOT NULL GROUP BY date
) g
""")

SPEND_SHARE_BY_PLATFORM_SQL = over_tables(f"""
SELECT date, source, cost, {_ratio('cost', 'SUM(cost) OVER (PARTITION BY date)')} AS share
FROM (SELECT date, source, SUM(cost) AS cost FROM unified_model WHERE date IS NOT NULL GROUP BY date, source) g
""")

PLATFORM_MONTHLY_TOTALS_SQL = over_tables(f"""
SELECT month, source, active_days, impressions, clicks, cost, conversions, conversion_value,
       {_ratio('clicks', 'impressions')} AS ctr, {_ratio('cost', 'clicks')} AS cpc,
       {_ratio('cost', 'impressions')} * 1000 AS cpm, {_ratio('cost', 'conversions')} AS cpa,
       {_ratio('conversions', 'clicks')} AS conversion_rate, {_ratio('conversion_value', 'cost')} AS roas
FROM (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, COUNT(DISTINCT date) AS active_days,
         CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
         SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions,
         SUM(conversion_value) AS conversion_value
  FROM unified_model WHERE date IS NOT NULL
  GROUP BY CAST(date_trunc('month', date) AS DATE), source
) g
""")

CAMPAIGN_WOW_CHANGES_SQL = over_tables(f""", d AS (
  SELECT source, campaign_id, date, SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM unified_model WHERE date IS NOT NULL AND campaign_id IS NOT NULL
  GROUP BY source, campaign_id, date
), k AS (SELECT *, {_ratio('cost', 'conversions')} AS cpa FROM d),
p AS (
  SELECT *, LAG(cost, 7) OVER w AS cost_wow_prior, LAG(conversions, 7) OVER w AS conversions_wow_prior,
         LAG(cpa, 7) OVER w AS cpa_wow_prior
  FROM k WINDOW w AS (PARTITION BY source, campaign_id ORDER BY date)
)
SELECT *, {_ratio('cost - cost_wow_prior', 'cost_wow_prior')} AS cost_wow_pct_change,
       {_ratio('conversions - conversions_wow_prior', 'conversions_wow_prior')} AS conversions_wow_pct_change,
       {_ratio('cpa - cpa_wow_prior', 'cpa_wow_prior')} AS cpa_wow_pct_change
FROM p
""")

CAMPAIGN_ID_COLLISIONS_SQL = over_tables("""
SELECT campaign_id, string_agg(DISTINCT source, ',' ORDER BY source) AS sources, COUNT(*) AS row_count
FROM unified_model WHERE campaign_id IS NOT NULL
GROUP BY campaign_id HAVING COUNT(DISTINCT source) >= 2
""")

AD_GROUP_CAMPAIGN_CONFLICTS_SQL = over_tables("""
SELECT source, ad_group_id, COUNT(DISTINCT campaign_id) AS campaigns, COUNT(*) AS row_count
FROM unified_model WHERE ad_group_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY source, ad_group_id HAVING COUNT(DISTINCT campaign_id) >= 2
""")

_KPI_CARD_COLS = ("date, source, cost, conversions, cpa, cost_wow_pct_change, conversions_wow_pct_change, "
                  "cpa_wow_pct_change, cost_mom_pct_change, cpa_mom_pct_change")

KPI_CARDS_SQL = over_tables(f"""
SELECT {_KPI_CARD_COLS} FROM rpt_ads_platform_summary
WHERE date IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY source ORDER BY date DESC) = 1
""")

KPI_CARDS_AS_OF_SQL = over_tables(f"""
SELECT {_KPI_CARD_COLS} FROM rpt_ads_platform_summary
WHERE date IS NOT NULL AND date <= DATE '{KPI_AS_OF}'
QUALIFY ROW_NUMBER() OVER (PARTITION BY source ORDER BY date DESC) = 1
""")

SPEND_PACING_SQL = over_tables(f"""
SELECT date, source, cost, cost_7d_avg, {_ratio('cost', 'cost_7d_avg')} AS pacing
FROM rpt_ads_platform_summary WHERE date IS NOT NULL
""")

CPA_TREND_SQL = over_tables("""
SELECT date,
       MAX(CASE WHEN source = 'facebook' THEN cpa END) AS facebook,
       MAX(CASE WHEN source = 'google' THEN cpa END) AS google,
       MAX(CASE WHEN source = 'tiktok' THEN cpa END) AS tiktok
FROM rpt_ads_platform_summary WHERE date IS NOT NULL GROUP BY date
""")

PLATFORM_COMPARISON_SQL = over_tables(f"""
SELECT source, cost, conversions, {_ratio('cost', 'conversions')} AS cpa
FROM (
  SELECT source, SUM(cost) AS cost, CAST(SUM(conversions) AS BIGINT) AS conversions
  FROM rpt_ads_platform_summary WHERE date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
  GROUP BY source
) g
""")

_CAL_AVG = "CASE WHEN d.date IS NOT NULL THEN AVG({c}) OVER (PARTITION BY d.source ORDER BY d.date " \
           "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) END"

PLATFORM_SUMMARY_CALENDAR_SQL = over_tables(f""", daily AS (
  SELECT {', '.join(PLATFORM_DAILY_COLUMNS)} FROM rpt_ads_platform_summary
),
trended AS (
  SELECT d.*,
         {_CAL_AVG.format(c='d.cost')} AS cost_7d_avg,
         {_CAL_AVG.format(c='d.cpa')} AS cpa_7d_avg,
         {_CAL_AVG.format(c='d.ctr')} AS ctr_7d_avg,
         {_CAL_AVG.format(c='d.roas')} AS roas_7d_avg,
         w.cost AS cost_wow_prior, w.conversions AS conversions_wow_prior, w.cpa AS cpa_wow_prior,
         m.cost AS cost_mom_prior, m.cpa AS cpa_mom_prior
  FROM daily d
  LEFT JOIN daily w ON w.source = d.source AND w.date = d.date - 7
  LEFT JOIN daily m ON m.source = d.source AND m.date = d.date - 30
)
SELECT *,
       {_ratio('cost - cost_wow_prior', 'cost_wow_prior')} AS cost_wow_pct_change,
       {_ratio('conversions - conversions_wow_prior', 'conversions_wow_prior')} AS conversions_wow_pct_change,
       {_ratio('cpa - cpa_wow_prior', 'cpa_wow_prior')} AS cpa_wow_pct_change,
       {_ratio('cost - cost_mom_prior', 'cost_mom_prior')} AS cost_mom_pct_change,
       {_ratio('cpa - cpa_mom_prior', 'cpa_mom_prior')} AS cpa_mom_pct_change
FROM trended
""")
