"""Keeping published tables current without full rebuilds.

* ``upsert_ad_group_days`` merges the export files that it has not merged yet,
  in whatever order they arrive, into a table holding the latest export of each
  ad-group day; only the platforms' report months that these touch are read and replaced.
* ``incremental_mart_refresh`` appends the rows exported since the previous
  run.  Rows and the new load mark are published in one step, so a run that
  stops halfway has loaded nothing and its rows come with the next one.
* ``incremental_platform_summary_refresh`` folds new exports into per-load
  daily sums (bounded by the calendar, never by the row count) and recomputes
  the report's KPIs and trends from them.
* ``backfill_mart_dates`` rebuilds a date range of the date-partitioned mart.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.functions import utc_date
from admart.operators.aggregate import REPORT_MEASURES, campaign_summary, platform_kpis, sums, totals
from admart.operators.conform import SPECS, conform, stage_all, union_feeds, with_row_metrics
from admart.operators.history import latest_versions
from admart.operators.quality import failed_tests, is_valid
from admart.operators.sketches import daily_sketches, merge_sketches, stats_by_range
from admart.operators.trends import with_trends
from admart.plans.marts import (
    LATEST_TIE_ORDER,
    STAGED_WITH_EXPORT_TIME_SQL,
    load_mart,
    over_tables,
    staged_feeds,
)
from admart.schemas import (
    EXPORT_TIME,
    MART_COLUMNS,
    PLATFORM_SUMMARY_COLUMNS,
    PLATFORMS,
    STAGING_COLUMNS,
)
from admart.sources.raw import read_new_files, read_raw_feeds
from admart.sources.tables import Warehouse


# --- date-partitioned mart ------------------------------------------------

def mart_by_date(staged: DataFrame) -> DataFrame:
    """The mart with its rows gathered by date; KPIs are worked out after that, so that they are not shuffled."""
    return with_row_metrics(staged.hint("rebalance", "date"))


def materialize_mart_by_date(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the mart partitioned by report date (NULL date in its own folder) and read it back.

    Rows are gathered by date before the write, so that a date becomes a few
    files and not one from every export read; a large date is split among tasks.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("by_date")
    return wh.write(mart_by_date(staged_feeds(spark, raw_dir)), "unified_model", partition_by=("date",))


def backfill_mart_dates(spark: SparkSession, raw_dir: str, start: str = "2025-03-01", end: str = "2025-03-31",
                        warehouse: str | None = None) -> DataFrame:
    """Rebuild the stored date-partitioned mart for ``start``..``end`` from the current raw exports.

    Only the dates in the range are replaced, and those that have no raw rows
    any more disappear; other dates and the NULL date are not read or written.
    The first run, with no stored mart, builds the whole table.  Returns the
    stored rows of the range.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("by_date")
    staged = staged_feeds(spark, raw_dir)
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if not wh.exists("unified_model"):
        return materialize_mart_by_date(spark, raw_dir, warehouse).where(in_range)
    mart = mart_by_date(staged.where(in_range))
    wh.replace_partitions(mart, "unified_model", "date", lambda value: value[:1].isdigit() and start <= value <= end)
    return wh.read("unified_model", MART_COLUMNS, schema=mart.schema).where(in_range)


# --- latest export per ad-group day ---------------------------------------

MERGE_PARTITION = "platform_month"


def merge_rows(incoming: DataFrame, wh: Warehouse, name: str, keys: Sequence[str], merge: Callable[[DataFrame, list[str]], DataFrame],
               files: DataFrame | None = None, marks: tuple[dict[str, int], dict[str, int]] | None = None) -> bool:
    """Replace the stored rows of the platforms and report months in ``incoming`` by ``merge`` of them and the new rows.

    Exports restate and deliver late within weeks, so a merge reads and
    writes the last few months.  Several merges may run at once.  One that finds
    a partition changed since it was read merges again with the newer rows;
    those of other platforms and months are not in its way.

    ``files`` (path, changed) are noted as merged in the same step.  ``marks``
    are the load marks that ``incoming`` was chosen by and the new ones: if
    another run has moved them, nothing is merged and the result is False.

    Rows are shuffled once, into ranges of ``keys`` within a platform's month:
    ``merge``, which gets the rows and the columns to group them by, finds all
    rows of a key in one task, and a month ends up in few files.  With ad groups
    as the first key, the days of one are stored side by side, and so take
    little room in files and in the shuffles of later merges.
    """
    partition = F.concat_ws("_", "source", F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none")))
    incoming = incoming.withColumn(MERGE_PARTITION, partition)
    schema = T.StructType([*incoming.schema.fields[:-1], T.StructField(MERGE_PARTITION, T.StringType())])
    # Months since the first report: bounded by the calendar, whatever the number of rows.
    touched = {r[0] for r in incoming.select(MERGE_PARTITION).distinct().collect()}
    if not touched and wh.exists(name) and (files is None or files.isEmpty()):
        return True
    noted = [wh.write_run(files, name)] if files is not None else []
    while True:
        _, before = wh.latest(name)
        if marks is not None and before.marks != marks[0]:
            return False
        stored = wh.read(name, schema=schema, version=before).where(F.col(MERGE_PARTITION).isin(*touched))
        rows = stored.unionByName(incoming).repartitionByRange("source", MERGE_PARTITION, *keys)
        merged = merge(rows, [*keys, "source", MERGE_PARTITION])
        if wh.replace_partitions(merged, name, MERGE_PARTITION, touched.__contains__, before, noted, marks and marks[1]):
            wh.pack(name)
            return True


def merge_latest(incoming: DataFrame, wh: Warehouse, name: str, files: DataFrame | None = None) -> DataFrame:
    """Merge conformed rows with ``extracted_at`` into the table keeping each key's latest export.

    Keys are (date, source, campaign_id, ad_group_id).  Merging the same rows
    again leaves the table unchanged.
    """
    # Ad groups first: Spark sorts by the first key, and compares whole keys only where it is equal.
    merge_rows(incoming, wh, name, ["ad_group_id", "campaign_id", "date"], latest_versions, files)
    schema = T.StructType([*incoming.schema.fields, T.StructField(MERGE_PARTITION, T.StringType())])
    return wh.read(name, incoming.columns, schema=schema)


def upsert_ad_group_days(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                         incoming: DataFrame | None = None) -> DataFrame:
    """Merge raw exports into ``ad_group_days``: one row per ad-group day, latest export winning.

    ``incoming`` defaults to the rows of all raw files that are new or changed
    since they were merged; the files merged so far are listed with the table.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("current")
    if incoming is not None:
        return merge_latest(incoming, wh, "ad_group_days")
    feeds, files = read_new_files(spark, raw_dir, wh.inputs("ad_group_days"))
    return merge_latest(stage_all(feeds, True), wh, "ad_group_days", files)


def current_unified_model(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The mart over the latest export of each ad-group day, written as ``unified_model``."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("current")
    current = upsert_ad_group_days(spark, raw_dir, warehouse)
    return wh.write(with_row_metrics(current.select(*STAGING_COLUMNS)), "unified_model")


def current_campaign_summary(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """The campaign lifetime report over the latest export of each ad-group day, written as ``rpt_ads_campaign_summary``.

    Restated and repeated exports count once, so its totals are what the
    platforms report now.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("current")
    current = upsert_ad_group_days(spark, raw_dir, warehouse)
    return wh.write(campaign_summary(with_row_metrics(current.select(*STAGING_COLUMNS))), "rpt_ads_campaign_summary")


def versioned_mart_store(spark: SparkSession, raw_dir: str, warehouse: str | None = None, keep: int = 4) -> DataFrame:
    """Load the exports quarter by quarter into one store, and sum up the last ``keep`` versions as they are read back.

    The platforms' exports of a quarter (by export time, UTC) are merged side by
    side by three writers.  The state after them is named after the quarter's
    first day, and that is what readers see.  Then files that no kept version
    needs are deleted.  Quarters before the last one loaded are closed; the
    last is merged again, which changes nothing unless it has new rows.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("versioned")
    name = "ad_group_days"
    feeds = [conform(df, SPECS[tag], True) for tag, df in read_raw_feeds(spark, raw_dir, True).items()]
    quarter = F.trunc(utc_date(EXPORT_TIME), "quarter")
    starts = sorted(r[0] for r in union_feeds(*(df.select(quarter.alias("quarter")) for df in feeds)).distinct().collect())
    _, latest = wh.latest(name)
    with ThreadPoolExecutor(len(feeds)) as writers:
        for start in starts:
            if latest.tags and start.isoformat() < max(latest.tags):
                continue
            end = (start + dt.timedelta(days=100)).replace(day=1)
            since, until = (F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400)) for day in (start, end))
            exported = (F.col(EXPORT_TIME) >= since) & (F.col(EXPORT_TIME) < until)
            list(writers.map(lambda df: merge_latest(df.where(exported), wh, name), feeds))
            wh.tag(name, start.isoformat())
    wh.expire(name, keep)
    _, latest = wh.latest(name)
    schema = T.StructType([*feeds[0].schema.fields, T.StructField(MERGE_PARTITION, T.StringType())])
    return union_feeds(*(
        wh.read(name, schema=schema, tag=tag).groupBy(F.lit(tag).cast("date").alias("version"), "source").agg(
            F.count(F.lit(1)).alias("ad_group_days"), *sums(["cost", "conversions"]), F.max(EXPORT_TIME).alias("last_export"))
        for tag in latest.tags))


# --- quarantine -----------------------------------------------------------

def quarantine_invalid_rows(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load valid rows as ``unified_model`` and rows failing a data test as ``unified_model_quarantine``.

    Quarantined rows carry the names of the tests they fail.  Returns valid
    and quarantined row counts per platform, always three rows.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("validated")
    mart = load_mart(spark, raw_dir)
    valid = wh.write(mart.where(is_valid()), "unified_model")
    held = wh.write(mart.where(~is_valid()).withColumn("failed_tests", failed_tests()), "unified_model_quarantine")
    one, none = F.lit(1), F.lit(0)
    counts = valid.select("source", one.alias("v"), none.alias("q")).union(held.select("source", none, one))
    platforms = spark.createDataFrame([(p,) for p in PLATFORMS], "source string")
    return platforms.join(counts.groupBy("source").agg(F.sum("v").alias("v"), F.sum("q").alias("q")), "source", "left").select(
        "source",
        F.coalesce("v", none).cast("bigint").alias("valid_rows"),
        F.coalesce("q", none).cast("bigint").alias("quarantined_rows"))


def validated_tables(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> dict[str, DataFrame]:
    """The tables written by :func:`quarantine_invalid_rows`, by name."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("validated")
    return {name: wh.read(name) for name in ("unified_model", "unified_model_quarantine")}


# --- incremental loads ----------------------------------------------------

def _new_rows(rows: DataFrame, marks: dict[str, int], cutoff: dt.datetime | str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """The rows exported after the load marks, and the marks that hold once they are loaded.

    A mark is the greatest export time loaded of a platform, in microseconds
    since 1970, so no time zone of any process takes part.  New marks are read
    before the rows, and bound them: what arrives meanwhile is left to the next run.
    """
    new = F.lit(False)
    for platform in PLATFORMS:
        after = F.col(EXPORT_TIME) > F.timestamp_micros(F.lit(marks[platform])) if platform in marks else F.lit(True)
        new = new | ((F.col("source") == platform) & after)
    found = rows.where(new)
    if cutoff is not None:
        found = found.where(F.col(EXPORT_TIME) <= F.lit(cutoff).cast("timestamp"))
    last = {r[0]: r[1] for r in found.groupBy("source").agg(F.max(F.unix_micros(EXPORT_TIME))).collect() if r[1] is not None}
    until = F.lit(False)
    for platform, mark in last.items():
        until = until | ((F.col("source") == platform) & (F.col(EXPORT_TIME) <= F.timestamp_micros(F.lit(mark))))
    return found.where(until), marks | last


def _append_new(spark: SparkSession, raw_dir: str, wh: Warehouse, name: str, cutoff: dt.datetime | str | None,
                shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``shape`` of the rows exported since the table's load marks, and the new marks, in one step.

    A run that stops before that step has loaded nothing.  One that another
    run overtakes drops its rows and loads what is still new.
    """
    while True:
        number, before = wh.latest(name)
        rows, marks = _new_rows(staged_feeds(spark, raw_dir, keep_export_time=True), before.marks, cutoff)
        added = shape(rows)
        if number and marks == before.marks:
            break
        run = wh.write_run(added, name)
        if wh.publish(name, replace(before, runs=before.runs | {run: None}, marks=marks), number):
            break
        wh.drop_run(name, run)
    wh.pack(name)
    return wh.read(name, schema=added.schema)


def incremental_mart_refresh(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                             cutoff: dt.datetime | str | None = None) -> DataFrame:
    """One run: append the raw rows exported after the last run and at or before ``cutoff``.

    ``cutoff=None`` takes everything exported so far.  Returns the stored mart.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("incremental")
    return _append_new(spark, raw_dir, wh, "unified_model", cutoff, with_row_metrics).select(*MART_COLUMNS)


def incremental_platform_summary_refresh(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                                         cutoff: dt.datetime | str | None = None) -> DataFrame:
    """One run: fold newly exported rows into daily sums and refresh ``rpt_ads_platform_summary``.

    New rows are aggregated to (date, source) sums per load; the report is
    recomputed from the sums of all loads (one row per platform day, a size
    set by the calendar), so a late row changes its own day and the trend
    rows after it, and the raw history is never rescanned.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("incremental")
    parts = _append_new(spark, raw_dir, wh, "platform_daily_sums", cutoff,
                        lambda rows: with_row_metrics(rows).groupBy("date", "source").agg(*sums(REPORT_MEASURES)))
    daily = totals(parts, ["date", "source"], {m: m for m in REPORT_MEASURES})
    report = with_trends(platform_kpis(daily), ["source"]).select(*PLATFORM_SUMMARY_COLUMNS)
    return wh.write(report, "rpt_ads_platform_summary")


def ad_group_stats_by_range(spark: SparkSession, raw_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct ad groups and CPA quantiles per platform over 7 and 30 days, from one stored summary for each platform day.

    Rows exported since the last run are summarised and merged into the
    summaries of their own days; ranges are answered from the summaries alone.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("incremental")
    name, merged = "ad_group_sketches", False
    while not merged:
        _, before = wh.latest(name)
        rows, marks = _new_rows(staged_feeds(spark, raw_dir, keep_export_time=True), before.marks)
        added = daily_sketches(with_row_metrics(rows))
        merged = (marks == before.marks and wh.exists(name)) or merge_rows(added, wh, name, ["date"], merge_sketches, marks=(before.marks, marks))
    schema = T.StructType([*added.schema.fields, T.StructField(MERGE_PARTITION, T.StringType())])
    return stats_by_range(wh.read(name, added.columns, schema=schema))


# --- DuckDB statements of the same results --------------------------------

BACKFILL_MART_DATES_SQL = over_tables("SELECT * FROM unified_model WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'")

UPSERT_AD_GROUP_DAYS_SQL = f"""
SELECT * EXCLUDE (_k) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, source, campaign_id, ad_group_id
                               ORDER BY extracted_at DESC, {LATEST_TIE_ORDER}) AS _k
  FROM ({STAGED_WITH_EXPORT_TIME_SQL}) staged
) ranked WHERE _k = 1
"""

QUARANTINE_INVALID_ROWS_SQL = over_tables("""
SELECT p.source,
       CAST(COUNT(u.source) FILTER (WHERE u.date IS NOT NULL AND u.campaign_id IS NOT NULL
                                     AND u.cost IS NOT NULL) AS BIGINT) AS valid_rows,
       CAST(COUNT(u.source) FILTER (WHERE u.date IS NULL OR u.campaign_id IS NULL
                                     OR u.cost IS NULL) AS BIGINT) AS quarantined_rows
FROM (VALUES ('facebook'), ('google'), ('tiktok')) p(source)
LEFT JOIN unified_model u ON u.source = p.source
GROUP BY p.source
""")
