"""Raw platform exports: declared schemas, validation and reads.

The exports land as Parquet (one file or folder per platform) or as catalog
tables.  Reads check the stored schema against the declared one before any
job runs: a missing required column or a type that cannot be widened without
loss fails fast on the driver, from metadata alone, instead of silently
producing NULLs.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admart.schemas import EXPORT_TIME, RAW_SCHEMAS, RAW_TABLES

# Stored types that may be read as the declared type without losing information.
_WIDENINGS = {
    T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.FloatType(), T.IntegerType(), T.ShortType(), T.ByteType()),
}

REPORT_SCHEMA = "table_name string, column_name string, expected_type string, found_type string, status string"


class RawSchemaError(ValueError):
    """A raw export lacks a required column or stores it with an incompatible type."""


def raw_path(raw_dir: str, table: str) -> str:
    """Where a raw export lies inside a landing folder: one file, a folder of part files, or several of either.

    Their names begin with the table's, as in ``google_ads-2025-03-01.parquet``.
    """
    return f"{raw_dir.rstrip('/')}/{table}*.parquet"


def _load(spark: SparkSession, table: str, raw_dir: str | None, catalog_table: str | None) -> DataFrame:
    if catalog_table is not None:
        return spark.table(catalog_table)
    if raw_dir is None:
        raise ValueError("give raw_dir or catalog_table")
    return spark.read.parquet(raw_path(raw_dir, table))


def _readable(found: T.DataType, declared: T.DataType) -> bool:
    return found == declared or found in _WIDENINGS.get(declared, ())


def check_schema(table: str, found: T.StructType) -> None:
    """Raise :class:`RawSchemaError` when ``found`` lacks a required column or mistypes one."""
    _check(table, found)


def _check(table: str, found: T.StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in RAW_SCHEMAS[table].fields:
        have = stored.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif not _readable(have, field.dataType):
            problems.append(f"{field.name} is {have.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise RawSchemaError(f"{table}: " + "; ".join(problems))


def read_raw(
    spark: SparkSession,
    table: str,
    raw_dir: str | None = None,
    catalog_table: str | None = None,
    keep_export_time: bool = False,
) -> DataFrame:
    """Read one raw export with its declared column names and types.

    ``table`` is the export name (``facebook_ads``, ``google_ads`` or
    ``tiktok_ads``).  Extra columns are dropped; ``extracted_at`` is kept when
    ``keep_export_time`` is set, for jobs that order exports in time.
    """
    return _declared(_load(spark, table, raw_dir, catalog_table), table, keep_export_time)


def _declared(df: DataFrame, table: str, keep_export_time: bool) -> DataFrame:
    """A raw export's declared columns in their declared types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    _check(table, df.schema)
    cols = [F.col(f.name) if stored[f.name] == f.dataType
            else F.col(f.name).cast(f.dataType.simpleString()).alias(f.name)
            for f in RAW_SCHEMAS[table].fields]
    if keep_export_time:
        if EXPORT_TIME not in df.columns:
            raise RawSchemaError(f"{table}: missing column {EXPORT_TIME}")
        cols.append(F.col(EXPORT_TIME).cast("timestamp").alias(EXPORT_TIME))
    return df.select(*cols)


def read_raw_feeds(
    spark: SparkSession, raw_dir: str, keep_export_time: bool = False
) -> dict[str, DataFrame]:
    """The three raw exports keyed by platform tag."""
    return {
        platform: read_raw(spark, table, raw_dir, keep_export_time=keep_export_time)
        for platform, table in RAW_TABLES.items()
    }


def read_new_files(spark: SparkSession, raw_dir: str, known: DataFrame | None) -> tuple[dict[str, DataFrame], DataFrame]:
    """The raw exports, with export times, from files that are not in ``known``, and a table of these files.

    A file is its path and modification time (microseconds since 1970), so one
    that was replaced is new again.  Files are listed once, and what arrives
    later is in neither result.  The known ones are ruled out by an anti-join;
    only the names of new files come to the driver, to be read by path.
    """
    feeds, files = {}, []
    for platform, table in RAW_TABLES.items():
        df = _load(spark, table, raw_dir, None)
        new = df.select(
            F.col("_metadata.file_path").alias("path"), F.unix_micros("_metadata.file_modification_time").alias("changed")
        ).distinct()
        if known is not None:
            found = new.join(known, ["path", "changed"], "left_anti").collect()
            df = spark.read.schema(df.schema).parquet(*(unquote(r.path) for r in found)) if found else df.where(F.lit(False))
            new = spark.createDataFrame(found, new.schema)
        feeds[platform] = _declared(df, table, True)
        files.append(new)
    return feeds, files[0].union(files[1]).union(files[2])


def schema_report(spark: SparkSession, table: str, found: T.StructType) -> DataFrame:
    """Compare a stored schema with the declared one, one row per column.

    Status is ``ok``, ``missing``, ``type_mismatch`` (the stored type cannot
    be read as the declared one without loss) or ``extra`` (stored but not required).  Built from
    metadata only, so it costs no scan.
    """
    declared = RAW_SCHEMAS[table]
    stored = {f.name: f.dataType for f in found.fields}
    rows = []
    for field in declared.fields:
        have = stored.get(field.name)
        expected = field.dataType.simpleString()
        if have is None:
            rows.append((table, field.name, expected, None, "missing"))
        else:
            status = "ok" if _readable(have, field.dataType) else "type_mismatch"
            rows.append((table, field.name, expected, have.simpleString(), status))
    required = set(declared.fieldNames())
    for name, have in stored.items():
        if name not in required:
            rows.append((table, name, None, have.simpleString(), "extra"))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
