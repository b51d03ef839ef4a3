"""Reading the raw exports and storing and reading published tables."""

from admart.sources.raw import (
    RawSchemaError,
    raw_path,
    read_raw,
    read_raw_feeds,
    schema_report,
)
from admart.sources.tables import (
    Warehouse,
    read_table,
)

__all__ = [
    "RawSchemaError", "Warehouse", "raw_path", "read_raw", "read_raw_feeds",
    "read_table", "schema_report",
]
