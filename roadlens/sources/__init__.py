"""Readers and writers for crash tables and reports."""

from roadlens.sources.reports import read_report, report_fields, report_roundtrip, write_report
from roadlens.sources.tables import (
    cap_rows,
    cast_known_columns,
    load_crash_tables,
    preview,
    read_crash_table,
    read_table,
    table_load_report,
)
from roadlens.sources.validate import typed_load, validate_table
from roadlens.sources.writers import format_roundtrip, read_table_back, write_table

__all__ = [
    "format_roundtrip",
    "report_fields",
    "report_roundtrip",
    "table_load_report",
    "typed_load",
    "validate_table",
    "cap_rows",
    "cast_known_columns",
    "load_crash_tables",
    "preview",
    "read_crash_table",
    "read_report",
    "read_table",
    "read_table_back",
    "write_report",
    "write_table",
]
