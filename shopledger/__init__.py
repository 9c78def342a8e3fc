"""Incremental retail ETL and reporting on Spark: orders, advertising and phone calls."""
