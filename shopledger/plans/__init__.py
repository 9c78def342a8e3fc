"""Batch jobs that determine which data to load and write it to the warehouse."""
