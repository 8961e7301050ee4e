"""Readers for the report feed, delivered text files and reference tables."""

from panelcast.sources.reports import (
    read_delimited_files,
    read_device_reports,
    read_report_text,
    read_table,
    split_lines,
    parse_lines_delimited,
    strip_line_ending,
)

__all__ = [
    "parse_lines_delimited",
    "read_delimited_files",
    "read_device_reports",
    "read_report_text",
    "read_table",
    "split_lines",
    "strip_line_ending",
]
