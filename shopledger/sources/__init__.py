"""Readers and writers for Parquet extracts, warehouse tables, databases and web services."""
