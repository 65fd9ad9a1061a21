"""Readers: the measurement tables and the legacy CSV archive."""

from linkstats.sources.tables import path_exists, read_path, read_table, table_path

__all__ = ["path_exists", "read_path", "read_table", "table_path"]
