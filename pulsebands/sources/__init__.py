"""Readers for raw health-record extracts and the rule tables, and table sinks."""

from pulsebands.sources.extracts import EXTRACT_COLUMNS, ExtractSource, read_extract
from pulsebands.sources.sinks import read_table, write_csv_report, write_table

__all__ = ["EXTRACT_COLUMNS", "ExtractSource", "read_extract", "read_table", "write_csv_report", "write_table"]
