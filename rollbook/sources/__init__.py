"""Readers and writers for Parquet, CSV, JDBC, the catalog and the versioned store."""
