"""Readers and writers: landed responses, snapshot CSV files and published tables."""

from channelscope.sources.landed import LandedTables, read_landed
from channelscope.sources.published import TableStore, overwrite_tables, read_tables, write_per_run
from channelscope.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv

__all__ = [
    "LandedTables",
    "TableStore",
    "overwrite_tables",
    "read_landed",
    "read_snapshot_csv",
    "read_tables",
    "write_per_run",
    "write_snapshot_csv",
]
