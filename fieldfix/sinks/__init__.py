"""Sinks for Parquet tables, an external database and map exports."""
