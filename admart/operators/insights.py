"""Dashboard queries over the reports: rankings, trends, funnels and diagnostics.

Each function takes a report (``daily`` = ad-group daily report,
``campaigns`` = campaign lifetime report, ``platforms`` = platform daily
report, ``mart`` = unified fact table) and returns the table behind one chart
or warning.  Thresholds are parameters; the defaults are the dashboard's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart import functions as M
from admart.operators.aggregate import grouped_kpis, sums
from admart.operators.ranking import global_row_number, top_k
from admart.operators.trends import wow_changes
from admart.schemas import CAMPAIGN_KEY, PLATFORMS

STAGES = (25, 50, 75, 100)


def _key_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in CAMPAIGN_KEY]


def top_campaigns(campaigns: DataFrame, metric: str, columns: Sequence[str], k: int = 10,
                  highest: bool = True) -> DataFrame:
    """The ``k`` campaigns with the highest (or lowest) non-NULL ``metric``.

    Ties are broken by the campaign key ascending, NULL first; ``rank``
    numbers the rows 1..k.
    """
    m = F.col(metric)
    order = [m.desc() if highest else m.asc(), *_key_order()]
    picked = top_k(campaigns.where(m.isNotNull()), order, k)
    return picked.select("rank", *CAMPAIGN_KEY, metric, *columns)


def budget_comparison(campaigns: DataFrame, band_width: float = 10000) -> DataFrame:
    """Platforms compared on campaigns of similar lifetime spend, per spend band."""
    rows = campaigns.where(F.col("total_cost").isNotNull())
    band = F.floor(F.col("total_cost") / F.lit(float(band_width))).cast("bigint")
    agg = rows.groupBy(band.alias("band"), "source").agg(
        F.count(F.lit(1)).alias("campaigns"),
        *sums(["total_cost", "total_conversions", "total_conversion_value"]),
    )
    return agg.select(
        "band", "source", "campaigns", "total_cost", "total_conversions", "total_conversion_value",
        M.cpa("total_cost", "total_conversions").alias("cpa"),
        M.roas("total_conversion_value", "total_cost").alias("roas"),
    )


def spend_vs_conversions(campaigns: DataFrame) -> DataFrame:
    """Spend and conversions per campaign, ranked by spend (highest first, NULL last)."""
    order = [F.col("total_cost").desc_nulls_last(), *_key_order()]
    picked = campaigns.select(*CAMPAIGN_KEY, "total_cost", "total_conversions")
    return global_row_number(picked, order, "rank")


def efficiency_vs_scale(campaigns: DataFrame) -> DataFrame:
    """CPA against conversion volume for every campaign that converted."""
    return campaigns.where(F.col("cpa").isNotNull()).select(*CAMPAIGN_KEY, "cpa", "total_conversions")


def weak_call_to_action(campaigns: DataFrame, min_completion: float = 0.15,
                        max_conversion: float = 0.071) -> DataFrame:
    """TikTok campaigns whose videos are watched to the end but rarely convert (bounds inclusive)."""
    return campaigns.where(
        (F.col("source") == "tiktok")
        & (F.col("video_completion_rate") >= min_completion)
        & (F.col("conversion_rate") <= max_conversion)
    ).select(*CAMPAIGN_KEY, "video_completion_rate", "conversion_rate")


def campaign_name_changes(mart: DataFrame) -> DataFrame:
    """Campaigns seen under two or more exact names, one row per name with its span and rows."""
    rows = mart.where(F.col("campaign_id").isNotNull() & F.col("campaign_name").isNotNull())
    names = rows.groupBy(*CAMPAIGN_KEY).agg(
        F.min("date").alias("first_seen_date"), F.max("date").alias("last_seen_date"),
        F.count(F.lit(1)).alias("row_count"))
    per_campaign = Window.partitionBy("source", "campaign_id")
    return (names.withColumn("_names", F.count(F.lit(1)).over(per_campaign))
            .where(F.col("_names") >= 2).drop("_names"))


def spend_trend(daily: DataFrame) -> DataFrame:
    """Daily spend per platform; days without rows have no row."""
    return (daily.where(F.col("date").isNotNull())
            .groupBy("date", "source").agg(F.sum("cost").alias("cost")))


def campaign_trend(daily: DataFrame, source: str, campaign_id: str) -> DataFrame:
    """Daily CTR and CPA of one campaign, summed across its ad groups and names."""
    rows = daily.where((F.col("source") == source) & (F.col("campaign_id") == campaign_id)
                       & F.col("date").isNotNull())
    return grouped_kpis(rows, ["date"], kpis=["ctr", "cpa"])


def _funnel(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg = rows.groupBy(*keys).agg(
        *[F.sum(f"video_watch_{s}").alias(f"w{s}") for s in STAGES],
        F.sum("video_views").alias("video_views"))
    stack = ", ".join(f"{s}, w{s}" for s in STAGES)
    long = agg.selectExpr(*keys, f"stack({len(STAGES)}, {stack}) AS (stage, viewers)", "video_views")
    return long.select(*keys, F.col("stage").cast("int").alias("stage"), "viewers", "video_views",
                       M.watch_rate("viewers", "video_views").alias("watch_rate"))


def video_funnel(daily: DataFrame) -> DataFrame:
    """Daily TikTok watch funnel: viewers and watch rate at each stage, relative to views."""
    rows = daily.where((F.col("source") == "tiktok") & F.col("date").isNotNull())
    return _funnel(rows, ["date"])


def video_funnel_by_campaign(daily: DataFrame) -> DataFrame:
    """Lifetime TikTok watch funnel per (campaign_id, campaign_name)."""
    return _funnel(daily.where(F.col("source") == "tiktok"), ["campaign_id", "campaign_name"])


def frequency_observations(df: DataFrame) -> DataFrame:
    """Facebook ad-group days with their highest reported frequency."""
    rows = df.where((F.col("source") == "facebook") & F.col("date").isNotNull()
                    & F.col("campaign_id").isNotNull() & F.col("ad_group_id").isNotNull()
                    & F.col("frequency").isNotNull())
    return rows.groupBy("campaign_id", "ad_group_id", "date").agg(F.max("frequency").alias("frequency"))


def frequency_fatigue(daily: DataFrame, rises: int = 2) -> DataFrame:
    """Facebook ad-group days whose frequency rose strictly on ``rises`` consecutive observations."""
    obs = frequency_observations(daily)
    w = Window.partitionBy("campaign_id", "ad_group_id").orderBy("date")
    lags = [F.col("frequency")] + [F.lag("frequency", i).over(w) for i in range(1, rises + 1)]
    rising = F.lit(True)
    for later, earlier in zip(lags, lags[1:]):
        rising = rising & (later > earlier)
    flagged = obs.select("*", lags[1].alias("prior_frequency"), F.coalesce(rising, F.lit(False)).alias("_up"))
    return flagged.where("_up").select("date", "campaign_id", "ad_group_id", "frequency", "prior_frequency")


def frequency_rise_streaks(mart: DataFrame) -> DataFrame:
    """Per Facebook ad group, the longest run of consecutive frequency rises and when it ended."""
    obs = frequency_observations(mart)
    group = ["campaign_id", "ad_group_id"]
    w = Window.partitionBy(*group).orderBy("date")
    rise = F.coalesce(F.col("frequency") > F.lag("frequency").over(w), F.lit(False))
    marked = obs.select(*group, "date", rise.alias("rise"))
    # Every non-rise starts a new run; a run's rises are its rows after the first.
    run = F.sum(F.when(~F.col("rise"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    runs = (marked.select("*", run.alias("run"))
            .groupBy(*group, "run")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("rise").alias("rises"), F.max("date").alias("end")))
    best = runs.groupBy(*group).agg(
        F.sum("rows").alias("observations"),
        F.max(F.struct("rises", "end")).alias("best"))
    longest = F.col("best.rises").cast("bigint")
    return best.select(*group, F.col("observations").cast("bigint").alias("observations"),
                       longest.alias("longest_rise"),
                       F.when(longest > 0, F.col("best.end")).alias("ends_on"))


def frequency_trend(daily: DataFrame, observations: int = 7) -> DataFrame:
    """Daily frequency of every Facebook ad group with its mean over the last ``observations`` observed days."""
    recent = Window.partitionBy("campaign_id", "ad_group_id").orderBy("date").rowsBetween(1 - observations, 0)
    mean = F.avg("frequency").over(recent).alias(f"frequency_{observations}obs_avg")
    return frequency_observations(daily).select("campaign_id", "ad_group_id", "date", "frequency", mean)


def ad_group_drilldown(daily: DataFrame, source: str, campaign_id: str) -> DataFrame:
    """Totals and KPIs for each (ad_group_id, ad_group_name) of one campaign."""
    rows = daily.where((F.col("source") == source) & (F.col("campaign_id") == campaign_id))
    return grouped_kpis(rows, ["ad_group_id", "ad_group_name"])


def search_share_limits(daily: DataFrame, min_share: float = 0.5, min_quality: int = 6) -> DataFrame:
    """Google ad-group days below ``min_share`` impression share, blamed on quality or budget."""
    rows = daily.where((F.col("source") == "google") & (F.col("search_impression_share") < min_share))
    q = F.col("quality_score")
    cause = F.when(q < min_quality, F.lit("quality")).when(q >= min_quality, F.lit("budget"))
    return rows.select("date", "campaign_id", "ad_group_id", "search_impression_share", "quality_score",
                       cause.alias("cause"))


def reach_overlap(daily: DataFrame) -> DataFrame:
    """Share of Facebook impressions that were repeat exposures, per row (reach is never summed)."""
    rows = daily.where(F.col("source") == "facebook")
    return rows.select("date", "campaign_id", "ad_group_id", "impressions", "reach",
                       (F.lit(1.0) - M.safe_divide("reach", "impressions")).alias("overlap"))


def hook_dropoff(daily: DataFrame, max_drop: float = 0.4) -> DataFrame:
    """Per TikTok campaign name, the share of 25% viewers lost before 50%, flagged above ``max_drop``."""
    rows = daily.where(F.col("source") == "tiktok")
    agg = rows.groupBy("campaign_id", "campaign_name").agg(
        F.sum("video_watch_25").alias("watch_25"), F.sum("video_watch_50").alias("watch_50"))
    dropoff = F.lit(1.0) - M.safe_divide("watch_50", "watch_25")
    return agg.select("*", dropoff.alias("dropoff")).withColumn("flagged", F.col("dropoff") > max_drop)


def latest_rows(platforms: DataFrame, columns: Sequence[str], as_of: dt.date | str | None = None) -> DataFrame:
    """Per source, the row of its greatest non-NULL date (on or before ``as_of`` when given).

    A ``max_by`` aggregate, so each task keeps one candidate per source and no
    sort of the series is needed.
    """
    rows = platforms.where(F.col("date").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("date") <= F.lit(as_of).cast("date"))
    payload = [c for c in columns if c not in ("date", "source")]
    picked = rows.groupBy("source").agg(
        F.max("date").alias("date"),
        F.max_by(F.struct(*payload), F.col("date")).alias("_row"))
    return picked.select(*[F.col(c) if c in ("date", "source") else F.col(f"_row.{c}").alias(c)
                           for c in columns])


KPI_CARD_COLUMNS = [
    "date", "source", "cost", "conversions", "cpa",
    "cost_wow_pct_change", "conversions_wow_pct_change", "cpa_wow_pct_change",
    "cost_mom_pct_change", "cpa_mom_pct_change",
]


def kpi_cards(platforms: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Latest day's cost, conversions and CPA per platform with their changes."""
    return latest_rows(platforms, KPI_CARD_COLUMNS, as_of)


def spend_pacing(platforms: DataFrame) -> DataFrame:
    """Daily spend against its rolling 7-row mean per platform."""
    rows = platforms.where(F.col("date").isNotNull())
    return rows.select("date", "source", "cost", "cost_7d_avg",
                       M.safe_divide("cost", "cost_7d_avg").alias("pacing"))


def metric_trend(platforms: DataFrame, metric: str = "cpa", sources: Sequence[str] = PLATFORMS) -> DataFrame:
    """One row per date with one ``metric`` column per platform."""
    rows = platforms.where(F.col("date").isNotNull())
    return rows.groupBy("date").pivot("source", list(sources)).agg(F.max(metric))


def platform_comparison(platforms: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Cost, conversions and CPA per platform over an inclusive date range."""
    rows = platforms.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return grouped_kpis(rows, ["source"], measures=["cost", "conversions"], kpis=["cpa"])


def blended_daily_totals(mart: DataFrame) -> DataFrame:
    """All platforms blended into one daily series with KPIs."""
    rows = mart.where(F.col("date").isNotNull())
    return grouped_kpis(rows, ["date"], kpis=["ctr", "cpc", "cpm", "cpa", "conversion_rate"])


def spend_share_by_platform(mart: DataFrame) -> DataFrame:
    """Each platform's share of the day's total spend."""
    per_day = (mart.where(F.col("date").isNotNull())
               .groupBy("date", "source").agg(F.sum("cost").alias("cost")))
    day_total = F.sum("cost").over(Window.partitionBy("date"))
    return per_day.select("date", "source", "cost", M.safe_divide(F.col("cost"), day_total).alias("share"))


def platform_monthly_totals(mart: DataFrame) -> DataFrame:
    """Calendar-month totals and KPIs per platform."""
    rows = mart.where(F.col("date").isNotNull()).withColumn("month", F.trunc("date", "month"))
    return grouped_kpis(
        rows, ["month", "source"],
        measures=["impressions", "clicks", "cost", "conversions", "conversion_value"],
        kpis=["ctr", "cpc", "cpm", "cpa", "conversion_rate", "roas"],
        extra_aggs=[F.count_distinct("date").alias("active_days")],
    )


def campaign_wow_changes(mart: DataFrame) -> DataFrame:
    """Daily cost, conversions and CPA per campaign against seven observed days earlier."""
    rows = mart.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
    daily = rows.groupBy("source", "campaign_id", "date").agg(*sums(["cost", "conversions"]))
    daily = daily.select("*", M.cpa().alias("cpa"))
    return wow_changes(daily, ["source", "campaign_id"])


def campaign_id_collisions(mart: DataFrame) -> DataFrame:
    """Campaign ids used by more than one platform, with the platforms and row count."""
    per_source = (mart.where(F.col("campaign_id").isNotNull())
                  .groupBy("campaign_id", "source").agg(F.count(F.lit(1)).alias("n")))
    ids = per_source.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("_sources"),
        F.array_join(F.sort_array(F.collect_list("source")), ",").alias("sources"),
        F.sum("n").alias("row_count"))
    return ids.where(F.col("_sources") >= 2).select("campaign_id", "sources", "row_count")


def ad_group_campaign_conflicts(mart: DataFrame) -> DataFrame:
    """Ad group ids seen under two or more campaign ids within one platform."""
    pairs = (mart.where(F.col("ad_group_id").isNotNull() & F.col("campaign_id").isNotNull())
             .groupBy("source", "ad_group_id", "campaign_id").agg(F.count(F.lit(1)).alias("n")))
    groups = pairs.groupBy("source", "ad_group_id").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum("n").alias("row_count"))
    return groups.where(F.col("campaigns") >= 2)


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def cpa_quantiles(mart: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate CPA quantiles per platform (rank error about ``1/accuracy`` of the rows).

    ``percentile_approx`` keeps a mergeable sketch per task, so a platform
    holding most rows is summarised map-side before the shuffle.
    """
    rows = mart.where(F.col("cpa").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rows.groupBy("source").agg(F.percentile_approx("cpa", qs, accuracy).alias("_values"))
    pairs = F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("cpa"))
    return agg.select("source", F.inline(pairs))


def approx_distinct_ad_groups(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct delivering ad groups per (date, source) via HyperLogLog++."""
    rows = mart.where(F.col("date").isNotNull() & F.col("ad_group_id").isNotNull())
    return rows.groupBy("date", "source").agg(
        F.approx_count_distinct("ad_group_id", rsd).cast("bigint").alias("ad_groups"))

