"""Batch jobs that load feed reports into the published models and run data quality checks."""
