"""Readers: Parquet tables with declared schemas, file listings, SQL and JDBC."""

from gridspark.sources.tables import Lake, read_table, read_table_strict, table_path

__all__ = ["Lake", "read_table", "read_table_strict", "table_path"]
