"""Source tables: declared schemas, strict Parquet readers and CSV round trips."""

from ridelens.sources.schemas import SCHEMAS, TABLE_NAMES
from ridelens.sources.tables import (
    SchemaMismatch,
    check_schema,
    csv_round_trip,
    load_ride_tables,
    read_csv,
    read_table,
    read_tables,
    table_path,
    write_csv,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "SchemaMismatch",
    "check_schema",
    "csv_round_trip",
    "load_ride_tables",
    "read_csv",
    "read_table",
    "read_tables",
    "table_path",
    "write_csv",
]
