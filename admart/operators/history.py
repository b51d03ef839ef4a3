"""Export history: repeats, restatements, late rows, the latest version of each day, profiles.

Raw rows keep ``extracted_at`` here.  A platform may deliver a day twice
(an exact repeat), restate it later with new numbers, or deliver it weeks
late; these operators measure that and pick the current version of each
ad-group day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admart.functions import safe_divide, utc_date
from admart.schemas import EXPORT_TIME, GRAIN, RAW_SCHEMAS

AD_GROUP_ID = {"facebook_ads": "ad_set_id", "google_ads": "ad_group_id", "tiktok_ads": "adgroup_id"}


def latest_versions(staged: DataFrame, keys: Sequence[str] = GRAIN, order: str = EXPORT_TIME) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (export time).

    A ``max`` over a struct led by the export time rather than a ranking
    window: each task keeps only its best row per key before the shuffle, so
    repeats and restatements collapse map-side.  NULL key parts compare
    equal.  Differing rows tied on the greatest export time are decided by
    the remaining columns in order (a NULL below any value), so the result
    never depends on row order, batching or repeated merges.
    """
    rest = [c for c in staged.columns if c not in keys and c != order]
    picked = staged.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in staged.columns])


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Rows per (source, lag_days): days from report date to the UTC export date."""
    rows = staged.where(F.col("date").isNotNull())
    lag = F.datediff(utc_date(EXPORT_TIME), F.col("date")).cast("int")
    return rows.groupBy("source", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("row_count"))


def conversion_maturity(staged: DataFrame) -> DataFrame:
    """Per platform, the share of its final conversions that was known at each age (days from report day to UTC export date).

    Of an ad-group day's exports of one age, the latest counts.  It replaces
    that of the age before, so every ad-group day adds what changed to the age
    at which it changed, and the platform's known conversions are the running
    sum over ages: ages are never joined to ad-group days.  Ages can be
    negative, and shares can exceed 1 where conversions were corrected later.
    """
    aged = staged.where(F.col("date").isNotNull()).withColumn("age_days", F.datediff(utc_date(EXPORT_TIME), "date"))
    versions = latest_versions(aged, [*GRAIN, "age_days"])
    known = F.coalesce("conversions", F.lit(0))
    before = F.lag(known, 1, 0).over(Window.partitionBy(*GRAIN).orderBy("age_days"))
    changes = versions.select("source", "age_days", (known - before).alias("change"))
    by_age = changes.groupBy("source", "age_days").agg(F.sum("change").alias("change"))
    ages = Window.partitionBy("source")
    until = F.sum("change").over(ages.orderBy("age_days"))
    final = F.sum("change").over(ages)
    return by_age.select("source", "age_days", until.alias("known_conversions"), final.alias("final_conversions"),
                         safe_divide(until, final).alias("share_known"))


def month_close_changes(staged: DataFrame) -> DataFrame:
    """Each campaign's monthly spend, conversions and revenue as known when the month closed and as reported now.

    A month closes at the end of the next month's first day (UTC).  One
    aggregation picks both the latest export of every ad-group day and the
    latest before the close, a second adds them up.  An ad-group day that was
    first exported after the close is late; one exported again is restated.
    """
    rows = staged.where(F.col("date").isNotNull() & F.col("campaign_id").isNotNull())
    measures = ["cost", "conversions", "conversion_value"]
    version = F.struct(EXPORT_TIME, *(c for c in staged.columns if c not in GRAIN and c != EXPORT_TIME))
    month = F.trunc("date", "month")
    in_time = utc_date(EXPORT_TIME) <= F.add_months(month, 1)
    days = rows.groupBy(*GRAIN).agg(F.max(version).alias("now"), F.max(F.when(in_time, version)).alias("closed"))
    late = F.col("closed").isNull()
    restated = F.col(f"now.{EXPORT_TIME}") > F.col(f"closed.{EXPORT_TIME}")
    sums = {f"{prefix}{m}": F.sum(f"{side}.{m}") for m in measures for prefix, side in (("closed_", "closed"), ("", "now"))}
    return days.groupBy("source", "campaign_id", month.alias("month")).agg(
        *(total.alias(name) for name, total in sums.items()),
        F.count_if(late).alias("late_ad_group_days"), F.count_if(restated).alias("restated_ad_group_days"))


def restated_rows(staged: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Ad-group days exported at two or more distinct times, with first and last conversions."""
    per_export = staged.groupBy(*keys, EXPORT_TIME).agg(F.max("conversions").alias("conversions"))
    per_key = per_export.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(EXPORT_TIME).alias("first_extracted_at"),
        F.max(EXPORT_TIME).alias("last_extracted_at"),
        F.min_by("conversions", EXPORT_TIME).alias("first_conversions"),
        F.max_by("conversions", EXPORT_TIME).alias("last_conversions"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "source", "date", "campaign_id", "ad_group_id", "versions", "first_extracted_at",
        "last_extracted_at", "first_conversions", "last_conversions")


def exact_duplicates(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows delivered two or more times with every column equal (NULL equal to NULL)."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.select(F.lit(table).alias("table_name"), "date", "campaign_id",
                         F.col(AD_GROUP_ID[table]).alias("ad_group_id"), EXPORT_TIME, "copies")


def column_profile(raw: DataFrame, table: str) -> DataFrame:
    """Row count, NULL count and exact distinct count of every column, one row per column.

    Each column is counted by an aggregate of its own, which reads only that
    column, so the table is read once in all and no row is copied.
    """
    counts = [
        raw.agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"),
        )
        for c in raw.columns
    ]
    return reduce(DataFrame.union, counts).select(F.lit(table).alias("table_name"), "*")


def declared_columns(table: str) -> list[str]:
    """The declared raw columns of ``table`` plus its export time."""
    return RAW_SCHEMAS[table].fieldNames() + [EXPORT_TIME]


def restatement_overcount(staged: DataFrame, keys: Sequence[str] = ("source", "campaign_id")) -> DataFrame:
    """Per campaign, how far keeping every export inflates cost and conversions.

    ``raw_*`` sum every exported row (what the mart and its reports add up),
    ``current_*`` only the latest export of each ad-group day, and
    ``*_overcount`` the amounts counted beyond that latest export (a missing
    value taken as 0).  Two aggregations and no join: rows collapse to one
    per ad-group day (map-side, so a large group of repeats is combined
    before the shuffle), then to one per campaign.  A campaign without
    repeats or restatements has an overcount of exactly 0.
    """
    keys = list(keys)
    rest = [c for c in staged.columns if c not in GRAIN and c != EXPORT_TIME]
    per_day = staged.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cost").alias("_cost"), F.sum("conversions").alias("_conv"),
        F.max(F.struct(EXPORT_TIME, *rest)).alias("_latest"))
    repeated = F.col("_n") > 1

    def beyond(total: str, latest: str, zero) -> Column:
        extra = F.coalesce(F.col(total), zero) - F.coalesce(F.col(f"_latest.{latest}"), zero)
        return F.sum(F.when(repeated, extra).otherwise(zero))

    return per_day.groupBy(*keys).agg(
        F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("current_rows"),
        F.sum("_cost").alias("raw_cost"), F.sum("_latest.cost").alias("current_cost"),
        F.sum("_conv").alias("raw_conversions"), F.sum("_latest.conversions").alias("current_conversions"),
        beyond("_cost", "cost", F.lit(0.0)).alias("cost_overcount"),
        beyond("_conv", "conversions", F.lit(0).cast("bigint")).alias("conversions_overcount"),
    )
