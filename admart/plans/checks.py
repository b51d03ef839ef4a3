"""Data tests and export diagnostics as jobs over a landing folder of raw exports.

The mart tests run on the mart computed from the raw exports; the export
diagnostics read the raw tables with their export time.  The DuckDB SQL
constants state the same results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admart.operators import history, quality
from admart.operators.conform import union_feeds
from admart.plans.marts import (
    LATEST_TIE_ORDER,
    STAGED_WITH_EXPORT_TIME_SQL,
    load_mart,
    over_tables,
    staged_feeds,
)
from admart.schemas import RAW_SCHEMAS, RAW_TABLES
from admart.sources.raw import raw_path, schema_report


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mart rows with a NULL date, source, campaign_id or cost."""
    return quality.not_null(load_mart(spark, raw_dir))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mart source values outside facebook, google, tiktok, with row counts."""
    return quality.accepted_values(load_mart(spark, raw_dir))


def check_grain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mart grain keys held by more than one row, with their distinct versions."""
    return quality.unique_grain(load_mart(spark, raw_dir))


def check_platform_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values in columns the row's platform does not supply."""
    return quality.platform_nulls(load_mart(spark, raw_dir))


def check_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quality scores outside 1-10 and impression shares outside 0-1."""
    return quality.in_range(load_mart(spark, raw_dir))


def check_watch_funnel_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """TikTok rows whose watch funnel is out of order."""
    return quality.funnel_order(load_mart(spark, raw_dir))


def run_data_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mart's five declared tests with failure counts and status, from one scan."""
    return quality.data_test_failures(load_mart(spark, raw_dir))


def raw_feed_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row, NULL and exact distinct counts of every stored column of the three raw exports."""
    profiles = [history.column_profile(spark.read.parquet(raw_path(raw_dir, t)), t) for t in RAW_TABLES.values()]
    return union_feeds(*profiles)


def exact_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows delivered more than once with every stored column equal."""
    dups = [history.exact_duplicates(spark.read.parquet(raw_path(raw_dir, t)), t)
            for t in RAW_TABLES.values()]
    return union_feeds(*dups)


def late_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows per platform and export delay in days."""
    return history.late_arrivals(staged_feeds(spark, raw_dir, keep_export_time=True))


def restated_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ad-group days exported at more than one time, with their conversions then and now."""
    return history.restated_rows(staged_feeds(spark, raw_dir, keep_export_time=True))


def restatement_overcount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per campaign, cost and conversions added by repeated and restated exports."""
    return history.restatement_overcount(staged_feeds(spark, raw_dir, keep_export_time=True))


def platform_date_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar days missing from each platform's daily series."""
    return quality.date_gaps(load_mart(spark, raw_dir))


def validate_raw_schemas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Declared against stored columns and types of the three raw exports (metadata only)."""
    reports = [schema_report(spark, t, spark.read.parquet(raw_path(raw_dir, t)).schema)
               for t in RAW_TABLES.values()]
    return union_feeds(*reports)


# --- DuckDB statements of the same results --------------------------------

CHECK_NOT_NULL_SQL = over_tables("""
SELECT date, source, campaign_id, campaign_name, ad_group_id, cost,
       concat_ws(',', CASE WHEN date IS NULL THEN 'date' END, CASE WHEN source IS NULL THEN 'source' END,
                 CASE WHEN campaign_id IS NULL THEN 'campaign_id' END, CASE WHEN cost IS NULL THEN 'cost' END)
         AS failed_columns
FROM unified_model
WHERE date IS NULL OR source IS NULL OR campaign_id IS NULL OR cost IS NULL
""")

CHECK_ACCEPTED_VALUES_SQL = over_tables("""
SELECT source, COUNT(*) AS row_count FROM unified_model
WHERE source IS NOT NULL AND source NOT IN ('facebook', 'google', 'tiktok')
GROUP BY source
""")

_MART_COLS = ("date, source, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions, clicks, "
              "cost, conversions, ctr, cpc, cpa, conversion_rate, cpm, video_views, engagement_rate, reach, "
              "frequency, conversion_value, quality_score, search_impression_share, roas, video_watch_25, "
              "video_watch_50, video_watch_75, video_watch_100, likes, shares, comments, engagement_actions")

CHECK_GRAIN_SQL = over_tables(f"""
SELECT date, source, campaign_id, ad_group_id, COUNT(*) AS row_count,
       COUNT(DISTINCT ({_MART_COLS})) AS versions
FROM unified_model
GROUP BY date, source, campaign_id, ad_group_id HAVING COUNT(*) > 1
""")


def _platform_null_sql() -> str:
    parts = []
    for col, owners in quality.PLATFORM_COLUMNS.items():
        owner_list = ", ".join(f"'{o}'" for o in owners)
        parts.append(f"SELECT date, source, campaign_id, ad_group_id, '{col}' AS column_name FROM unified_model "
                     f"WHERE source NOT IN ({owner_list}) AND {col} IS NOT NULL")
    return over_tables(" UNION ALL ".join(parts))


CHECK_PLATFORM_NULLS_SQL = _platform_null_sql()

CHECK_RANGES_SQL = over_tables("""
SELECT date, source, campaign_id, ad_group_id, 'quality_score' AS column_name,
       CAST(quality_score AS DOUBLE) AS value
FROM unified_model WHERE quality_score < 1 OR quality_score > 10
UNION ALL
SELECT date, source, campaign_id, ad_group_id, 'search_impression_share', search_impression_share
FROM unified_model WHERE search_impression_share < 0 OR search_impression_share > 1
""")

CHECK_WATCH_FUNNEL_ORDER_SQL = over_tables(" UNION ALL ".join(
    f"SELECT date, campaign_id, ad_group_id, CAST({stage} AS INTEGER) AS stage, {later} AS watch_count, "
    f"{earlier} AS prior_count FROM unified_model WHERE source = 'tiktok' AND {later} > {earlier}"
    for stage, later, earlier in quality.FUNNEL))

RUN_DATA_TESTS_SQL = over_tables("""
, counts AS (
  SELECT COUNT(*) FILTER (WHERE date IS NULL) AS d, COUNT(*) FILTER (WHERE source IS NULL) AS s,
         COUNT(*) FILTER (WHERE campaign_id IS NULL) AS c, COUNT(*) FILTER (WHERE cost IS NULL) AS k,
         COUNT(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('facebook', 'google', 'tiktok')) AS a
  FROM unified_model
), t AS (
  SELECT 'not_null_date' AS test_name, 'date' AS column_name, d AS failures FROM counts
  UNION ALL SELECT 'not_null_source', 'source', s FROM counts
  UNION ALL SELECT 'not_null_campaign_id', 'campaign_id', c FROM counts
  UNION ALL SELECT 'not_null_cost', 'cost', k FROM counts
  UNION ALL SELECT 'accepted_values_source', 'source', a FROM counts
)
SELECT test_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM t
""")


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
             f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
             f"COUNT(DISTINCT {c}) AS distinct_count FROM {table}" for c in columns]
    return " UNION ALL ".join(parts)


_RAW_COLUMNS = {t: history.declared_columns(t) for t in RAW_TABLES.values()}

RAW_FEED_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, cols) for t, cols in _RAW_COLUMNS.items())

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, date, campaign_id, {history.AD_GROUP_ID[t]} AS ad_group_id, extracted_at, "
    f"COUNT(*) AS copies FROM {t} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
    for t, cols in _RAW_COLUMNS.items())

_STAGED_WITH_TIME = " UNION ALL ".join(
    f"SELECT '{tag}' AS source, date, campaign_id, {history.AD_GROUP_ID[t]} AS ad_group_id, conversions, "
    f"extracted_at FROM {t}" for tag, t in RAW_TABLES.items())

LATE_ARRIVALS_SQL = f"""
SELECT source, CAST(CAST(timezone('UTC', extracted_at) AS DATE) - date AS INTEGER) AS lag_days,
       COUNT(*) AS row_count
FROM ({_STAGED_WITH_TIME}) s WHERE date IS NOT NULL
GROUP BY ALL
"""

RESTATED_ROWS_SQL = f"""
WITH per_export AS (
  SELECT source, date, campaign_id, ad_group_id, extracted_at, MAX(conversions) AS conversions
  FROM ({_STAGED_WITH_TIME}) s GROUP BY source, date, campaign_id, ad_group_id, extracted_at
), ranked AS (
  SELECT *, COUNT(*) OVER k AS versions,
         ROW_NUMBER() OVER (PARTITION BY source, date, campaign_id, ad_group_id ORDER BY extracted_at) AS up,
         ROW_NUMBER() OVER (PARTITION BY source, date, campaign_id, ad_group_id ORDER BY extracted_at DESC) AS down
  FROM per_export WINDOW k AS (PARTITION BY source, date, campaign_id, ad_group_id)
)
SELECT f.source, f.date, f.campaign_id, f.ad_group_id, f.versions,
       f.extracted_at AS first_extracted_at, l.extracted_at AS last_extracted_at,
       CAST(f.conversions AS BIGINT) AS first_conversions, CAST(l.conversions AS BIGINT) AS last_conversions
FROM ranked f JOIN ranked l
  ON f.source = l.source AND f.date IS NOT DISTINCT FROM l.date
 AND f.campaign_id IS NOT DISTINCT FROM l.campaign_id AND f.ad_group_id IS NOT DISTINCT FROM l.ad_group_id
WHERE f.up = 1 AND l.down = 1 AND f.versions >= 2
"""

PLATFORM_DATE_GAPS_SQL = over_tables("""
, spans AS (
  SELECT source, MIN(date) AS lo, MAX(date) AS hi FROM unified_model WHERE date IS NOT NULL GROUP BY source
), days AS (
  SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans
)
SELECT d.source, d.missing_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM unified_model u WHERE u.source = d.source AND u.date = d.missing_date)
""")

# Spark's names for the DuckDB types the raw exports use.
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float",
    "DATE": "date", "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
}

_DECLARED_ROWS = ", ".join(
    f"('{t}', '{f.name}', '{f.dataType.simpleString()}')"
    for t in RAW_TABLES.values() for f in RAW_SCHEMAS[t].fields)

_TYPE_CASE = "CASE column_type " + " ".join(
    f"WHEN '{duck}' THEN '{spark}'" for duck, spark in _SPARK_TYPE_NAMES.items()) + " ELSE lower(column_type) END"

VALIDATE_RAW_SCHEMAS_SQL = f"""
WITH declared(table_name, column_name, expected_type) AS (VALUES {_DECLARED_ROWS}),
found AS ({' UNION ALL '.join(
    f"SELECT '{t}' AS table_name, column_name, {_TYPE_CASE} AS found_type FROM (DESCRIBE {t})"
    for t in RAW_TABLES.values())})
SELECT COALESCE(d.table_name, f.table_name) AS table_name, COALESCE(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'extra'
            WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM declared d FULL JOIN found f ON d.table_name = f.table_name AND d.column_name = f.column_name
"""

RESTATEMENT_OVERCOUNT_SQL = f"""
WITH staged AS ({STAGED_WITH_EXPORT_TIME_SQL}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, source, campaign_id, ad_group_id
                               ORDER BY extracted_at DESC, {LATEST_TIE_ORDER}) AS _k,
         COUNT(*) OVER (PARTITION BY date, source, campaign_id, ad_group_id) AS _n,
         SUM(cost) OVER (PARTITION BY date, source, campaign_id, ad_group_id) AS _cost,
         SUM(conversions) OVER (PARTITION BY date, source, campaign_id, ad_group_id) AS _conv
  FROM staged
)
SELECT source, campaign_id, CAST(SUM(_n) AS BIGINT) AS raw_rows, COUNT(*) AS current_rows,
       SUM(_cost) AS raw_cost, SUM(cost) AS current_cost,
       CAST(SUM(_conv) AS BIGINT) AS raw_conversions, CAST(SUM(conversions) AS BIGINT) AS current_conversions,
       SUM(CASE WHEN _n > 1 THEN COALESCE(_cost, 0) - COALESCE(cost, 0) ELSE 0 END) AS cost_overcount,
       CAST(SUM(CASE WHEN _n > 1 THEN COALESCE(_conv, 0) - COALESCE(conversions, 0) ELSE 0 END) AS BIGINT)
         AS conversions_overcount
FROM ranked WHERE _k = 1
GROUP BY source, campaign_id
"""
