"""Data tests on the mart, each returning its violations (empty means pass).

Every check is a single scan with native predicates.  Checks that report one
row per (row, violated column) build an array of the violations of each row
and explode it, so a row is read once however many columns it violates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.schemas import GRAIN, PLATFORMS

NOT_NULL_COLUMNS = ("date", "source", "campaign_id", "cost")

# Platform-specific mart columns and the platforms that supply them.
PLATFORM_COLUMNS: dict[str, tuple[str, ...]] = {
    "video_views": ("facebook", "tiktok"),
    "engagement_rate": ("facebook",),
    "reach": ("facebook",),
    "frequency": ("facebook",),
    "conversion_value": ("google",),
    "quality_score": ("google",),
    "search_impression_share": ("google",),
    "roas": ("google",),
    "video_watch_25": ("tiktok",),
    "video_watch_50": ("tiktok",),
    "video_watch_75": ("tiktok",),
    "video_watch_100": ("tiktok",),
    "likes": ("tiktok",),
    "shares": ("tiktok",),
    "comments": ("tiktok",),
}

# Valid inclusive ranges of bounded mart columns.
RANGES: dict[str, tuple[float, float]] = {
    "quality_score": (1, 10),
    "search_impression_share": (0.0, 1.0),
}

# Video funnel stages: (stage, its count column, the earlier column it may not exceed).
FUNNEL = [
    (25, "video_watch_25", "video_views"),
    (50, "video_watch_50", "video_watch_25"),
    (75, "video_watch_75", "video_watch_50"),
    (100, "video_watch_100", "video_watch_75"),
]


def _explode_present(df: DataFrame, items: list[Column], keep: Sequence[str], alias: str) -> DataFrame:
    """One output row per non-NULL element of ``items``, carrying the ``keep`` columns."""
    found = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(*keep, F.explode(found).alias(alias))


def not_null(mart: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Rows with a NULL in any of ``columns``, naming the NULL ones in ``failed_columns``."""
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    failed = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return mart.where(any_null).select(
        "date", "source", "campaign_id", "campaign_name", "ad_group_id", "cost",
        failed.alias("failed_columns"),
    )


def accepted_values(mart: DataFrame, column: str = "source", values: Sequence[str] = PLATFORMS) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive) with their row counts."""
    c = F.col(column)
    return (mart.where(c.isNotNull() & ~c.isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))


def unique_grain(df: DataFrame, keys: Sequence[str] = GRAIN) -> DataFrame:
    """Keys held by more than one row: ``row_count`` rows forming ``versions`` distinct rows.

    Rows are first collapsed to distinct full rows with their copy counts
    (map-side combined, so exact repeats shrink before the shuffle); the key
    counts are then taken over those.  NULL key parts compare equal.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("row_count") > 1)


def platform_nulls(mart: DataFrame, owners: dict[str, tuple[str, ...]] = PLATFORM_COLUMNS) -> DataFrame:
    """Values present in a column the row's platform does not supply, one row per (row, column)."""
    src = F.col("source")
    items = [F.when(~src.isin(*who) & F.col(c).isNotNull(), F.lit(c)) for c, who in owners.items()]
    return _explode_present(mart, items, ["date", "source", "campaign_id", "ad_group_id"], "column_name")


def in_range(mart: DataFrame, bounds: dict[str, tuple[float, float]] = RANGES) -> DataFrame:
    """Values outside their inclusive bounds, one row per (row, column); NULL is not a violation."""
    items = [
        F.when(~F.col(c).between(lo, hi),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))
        for c, (lo, hi) in bounds.items()
    ]
    exploded = _explode_present(mart, items, ["date", "source", "campaign_id", "ad_group_id"], "v")
    return exploded.select("date", "source", "campaign_id", "ad_group_id", "v.column_name", "v.value")


def funnel_order(mart: DataFrame) -> DataFrame:
    """TikTok rows where a later watch stage exceeds the earlier one, one row per violated pair."""
    items = [
        F.when(F.col(later) > F.col(earlier),
               F.struct(F.lit(stage).alias("stage"), F.col(later).alias("watch_count"),
                        F.col(earlier).alias("prior_count")))
        for stage, later, earlier in FUNNEL
    ]
    tiktok = mart.where(F.col("source") == "tiktok")
    exploded = _explode_present(tiktok, items, ["date", "campaign_id", "ad_group_id"], "v")
    return exploded.select("date", "campaign_id", "ad_group_id", "v.stage", "v.watch_count", "v.prior_count")


def data_test_failures(mart: DataFrame) -> DataFrame:
    """The mart's five declared tests with failing row counts, from one scan.

    Always five rows: ``test_name``, ``column_name``, ``failures`` and ``status``.
    """
    src = F.col("source")
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS]
    counts.append(F.count_if(src.isNotNull() & ~src.isin(*PLATFORMS)).alias("accepted_values_source"))
    return failures_to_rows(mart.agg(*counts))


def failures_to_rows(counts: DataFrame) -> DataFrame:
    """Turn the one-row table of per-test failure counts into one row per test."""
    tests = [(f"not_null_{c}", c) for c in NOT_NULL_COLUMNS] + [("accepted_values_source", "source")]
    pairs = ", ".join(f"'{name}', '{col}', `{name}`" for name, col in tests)
    rows = counts.selectExpr(f"stack({len(tests)}, {pairs}) AS (test_name, column_name, failures)")
    return rows.select(
        "test_name", "column_name", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
        F.when(F.coalesce(F.col("failures"), F.lit(0)) == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def is_valid(columns: Sequence[str] = NOT_NULL_COLUMNS, values: Sequence[str] = PLATFORMS) -> Column:
    """True for a row passing every declared test (never NULL)."""
    ok = F.col("source").isin(*values)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return F.coalesce(ok, F.lit(False))


def failed_tests(columns: Sequence[str] = NOT_NULL_COLUMNS, values: Sequence[str] = PLATFORMS) -> Column:
    """Comma-separated names of the declared tests a row fails."""
    src = F.col("source")
    names = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in columns]
    names.append(F.when(src.isNotNull() & ~src.isin(*values), F.lit("accepted_values_source")))
    return F.concat_ws(",", *names)


def date_gaps(mart: DataFrame) -> DataFrame:
    """Calendar days between each source's first and last day on which it has no row.

    Works on the distinct (source, date) pairs, a set bounded by the calendar,
    never on raw rows: the span is expanded into days and the observed days
    are removed with an anti join.
    """
    days = mart.where(F.col("date").isNotNull()).select("source", "date").distinct()
    spans = days.groupBy("source").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = spans.select("source", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    seen = days.withColumnRenamed("date", "missing_date")
    return calendar.join(seen, ["source", "missing_date"], "left_anti")


RECONCILED_MEASURES = ("impressions", "clicks", "cost", "conversions")


def reconcile(mart: DataFrame, daily: DataFrame, campaigns: DataFrame, platforms: DataFrame,
              measures: Sequence[str] = RECONCILED_MEASURES, rel_tol: float = 1e-9) -> DataFrame:
    """Totals of each measure over the mart and the three reports, and whether they agree.

    Each table is reduced to one row of sums (the campaign report's measures
    are its ``total_`` columns); the rows are stacked and pivoted by table, so
    no join is needed.  ``matches`` is true when the largest and smallest
    total differ by at most ``rel_tol`` of the larger magnitude.
    """
    tables = {"mart": (mart, ""), "daily": (daily, ""), "campaign": (campaigns, "total_"),
              "platform": (platforms, "")}
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in measures)
    stacked = [
        df.agg(*[F.sum(prefix + m).alias(m) for m in measures])
        .selectExpr(f"'{name}' AS table_name", f"stack({len(measures)}, {pairs}) AS (measure, total)")
        for name, (df, prefix) in tables.items()
    ]
    rows = stacked[0]
    for more in stacked[1:]:
        rows = rows.union(more)
    wide = rows.groupBy("measure").agg(
        *[F.max(F.when(F.col("table_name") == name, F.col("total"))).alias(f"{name}_total") for name in tables])
    totals = [F.col(f"{name}_total") for name in tables]
    hi, lo = F.greatest(*totals), F.least(*totals)
    present = F.lit(True)
    for t in totals:
        present = present & t.isNotNull()
    close = (hi - lo) <= F.lit(rel_tol) * F.greatest(F.abs(hi), F.abs(lo))
    matches = F.when(hi.isNull(), F.lit(True)).otherwise(present & close)
    return wide.select("measure", *[f"{name}_total" for name in tables], matches.alias("matches"))
