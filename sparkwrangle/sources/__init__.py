"""Sources and sinks: Parquet tables by name, ordered scans and JDBC."""

from sparkwrangle.sources.tables import read_table, scan_ordered, write_table

__all__ = ["read_table", "scan_ordered", "write_table"]
