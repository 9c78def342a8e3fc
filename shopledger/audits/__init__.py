"""Read-only data quality checks for records that the loads drop, miss or duplicate."""
