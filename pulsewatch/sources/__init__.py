"""Sources and sinks: schema-checked scans, text-table sinks and curated tables."""

from pulsewatch.sources.tables import SnapshotTable, read_table

__all__ = ["SnapshotTable", "read_table"]
