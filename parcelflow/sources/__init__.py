"""Readers for captured pages, crawl requests and event logs."""

from parcelflow.sources.tables import SCHEMAS, read_captures, read_table, stream_table, with_capture_defaults

__all__ = ["SCHEMAS", "read_captures", "read_table", "stream_table", "with_capture_defaults"]
