"""Structured Streaming maintenance of the mart and its aggregates.

The raw exports land as Parquet files in one folder, each new export adding
files named after its table (``facebook_ads*.parquet`` and so on).  Each
table is read as a file stream with its declared schema, conformed exactly as
in the batch mart, and stacked.  Sinks keep a checkpoint of the consumed
files, so a restarted query resumes where it stopped: the Parquet sink
commits each micro-batch once, the campaign tables note the last batch they
hold, and the other sinks rewrite their small table (platform days, or one row)
from the checkpointed state of the aggregation.  No watermark is set, so rows
of any lateness still update their day.

By default a run processes everything available and stops
(``trigger(availableNow=True)``); pass ``trigger={"processingTime": "5 minutes"}``
and ``wait=False`` to keep it running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admart.operators.aggregate import REPORT_MEASURES, platform_kpis, sums
from admart.operators.changes import campaign_changes, changed_reports, latest_changes
from admart.operators.conform import SPECS, conform, union_feeds, with_row_metrics
from admart.operators.history import latest_versions
from admart.operators.quality import NOT_NULL_COLUMNS, failures_to_rows
from admart.schemas import CAMPAIGN_KEY, EXPORT_TIME, MART_COLUMNS, PLATFORMS, RAW_TABLES
from admart.sources.raw import RAW_SCHEMAS, check_schema, raw_path
from admart.sources.tables import Warehouse

_DEFAULT_TRIGGER = {"availableNow": True}


def raw_stream(spark: SparkSession, raw_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw export's files in ``raw_dir``, with the declared schema and export time."""
    path = raw_path(raw_dir, table)
    check_schema(table, spark.read.parquet(path).schema)
    schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField(EXPORT_TIME, T.TimestampType())])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def conformed_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None,
                     keep_export_time: bool = False) -> DataFrame:
    """The three raw exports as one stream of mart rows (31 columns, and ``extracted_at`` if kept)."""
    feeds = [conform(raw_stream(spark, raw_dir, table, max_files_per_trigger), SPECS[tag], keep_export_time)
             for tag, table in RAW_TABLES.items()]
    return with_row_metrics(union_feeds(*feeds))


def _run(writer, name: str, wh: Warehouse, trigger: dict | None, wait: bool) -> StreamingQuery:
    query = (writer.option("checkpointLocation", wh.checkpoint_location(name))
             .trigger(**(trigger or _DEFAULT_TRIGGER)).start())
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def streaming_mart_ingest(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                          trigger: dict | None = None, wait: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving raw rows, conformed, to the streamed ``unified_model``; returns the stored mart."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("streaming")
    writer = conformed_stream(spark, raw_dir, max_files_per_trigger).writeStream.format("parquet").outputMode("append") \
        .option("path", wh.path("unified_model"))
    _run(writer, "unified_model", wh, trigger, wait)
    return spark.read.parquet(wh.path("unified_model")).select(*MART_COLUMNS)


def _replace(wh: Warehouse, name: str, shape):
    """A ``foreachBatch`` sink replacing a table with a function of the aggregation's full result."""
    def sink(batch: DataFrame, _batch_id: int) -> None:
        wh.write(shape(batch), name)
    return sink


def streaming_platform_daily_totals(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                                    trigger: dict | None = None, wait: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily sums and KPIs per platform, updated as rows arrive (late rows update their own day)."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("streaming")
    agg = conformed_stream(spark, raw_dir, max_files_per_trigger).groupBy("date", "source").agg(*sums(REPORT_MEASURES))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_replace(wh, "platform_daily_totals", platform_kpis))
    _run(writer, "platform_daily_totals", wh, trigger, wait)
    return wh.read("platform_daily_totals")


def _add_batch(wh: Warehouse, name: str, rows: DataFrame, batch_id: int, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows to a table once, however often the batch is tried; ``latest`` drops those that later batches replaced."""
    _, before = wh.latest(name)
    if before.marks.get("batch", -1) >= batch_id:
        return
    run = wh.write_run(rows.withColumn("batch", F.lit(batch_id)), name)
    wh.update(name, lambda latest: replace(latest, runs=latest.runs | {run: None}, marks={"batch": batch_id}))
    wh.pack(name, shape=latest)


def _latest_totals(totals: DataFrame) -> DataFrame:
    return latest_versions(totals, CAMPAIGN_KEY, "batch")


def _follow_campaigns(spark: SparkSession, raw_dir: str, wh: Warehouse, trigger: dict | None, wait: bool,
                      max_files_per_trigger: int | None) -> None:
    """Keep the last totals of every campaign, and its totals after each export day, as exports arrive.

    A batch reads the totals of the campaigns in it and writes only these.  The
    new totals are taken from the changes as stored.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        state = _latest_totals(wh.read("campaign_totals")) if wh.exists("campaign_totals") else None
        _add_batch(wh, "campaign_changes", campaign_changes(batch, state), batch_id, latest_changes)
        last = wh.read("campaign_changes").where((F.col("batch") == batch_id) & F.col("days").isNotNull())
        _add_batch(wh, "campaign_totals", last, batch_id, _latest_totals)

    writer = conformed_stream(spark, raw_dir, max_files_per_trigger, keep_export_time=True).writeStream.foreachBatch(sink)
    _run(writer, "campaign_changes", wh, trigger, wait)


def streaming_campaign_summary(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                               trigger: dict | None = None, wait: bool = True,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """The lifetime campaign report, updated as rows arrive; a trigger writes only the campaigns that it touches."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("streaming")
    _follow_campaigns(spark, raw_dir, wh, trigger, wait, max_files_per_trigger)
    return changed_reports(_latest_totals(wh.read("campaign_totals").drop("days"))).drop("export_date")


def campaign_report_changes(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                            trigger: dict | None = None, wait: bool = True,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """For each export day, the campaign report's rows that it changed, as they were at its end.

    Readers can follow the report by export day without reading it anew.
    """
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("streaming")
    _follow_campaigns(spark, raw_dir, wh, trigger, wait, max_files_per_trigger)
    return changed_reports(latest_changes(wh.read("campaign_changes").drop("days")))


def streaming_data_tests(spark: SparkSession, raw_dir: str, warehouse: str | None = None,
                         trigger: dict | None = None, wait: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The mart's five data test failure counts, updated as rows arrive."""
    wh = Warehouse.for_source(spark, raw_dir, warehouse).child("streaming")
    src = F.col("source")
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS]
    counts.append(F.count_if(src.isNotNull() & ~src.isin(*PLATFORMS)).alias("accepted_values_source"))
    agg = conformed_stream(spark, raw_dir, max_files_per_trigger).agg(*counts)
    writer = agg.writeStream.outputMode("complete").foreachBatch(_replace(wh, "data_tests", failures_to_rows))
    _run(writer, "data_tests", wh, trigger, wait)
    return wh.read("data_tests")
