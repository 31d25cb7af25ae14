"""Table readers with declared schemas, and CSV extracts."""

from orderlens.sources.schemas import TABLE_SCHEMAS, MARKETPLACE_TABLES
from orderlens.sources.tables import read_table, read_tables
from orderlens.sources.csv import read_csv_extract, write_csv_extract

__all__ = [
    "TABLE_SCHEMAS",
    "MARKETPLACE_TABLES",
    "read_table",
    "read_tables",
    "read_csv_extract",
    "write_csv_extract",
]
