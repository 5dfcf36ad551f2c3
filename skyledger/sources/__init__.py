"""Readers and writers for the feed, CSV and Parquet files, monthly tables and the warehouse."""
