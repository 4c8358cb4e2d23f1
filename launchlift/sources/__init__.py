"""Readers and writers: declared-schema scans of the source tables and sinks."""

from launchlift.sources.tables import Sources, query_tables, read_csv, read_source, scan_since
from launchlift.sources.sinks import (
    replace_table,
    run_folder,
    write_csv,
    write_partitioned,
)

__all__ = [
    "Sources",
    "query_tables",
    "read_csv",
    "read_source",
    "scan_since",
    "replace_table",
    "run_folder",
    "write_csv",
    "write_partitioned",
]
