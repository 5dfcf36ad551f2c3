"""Predefined queries that run the jobs and reports against a directory of input datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the datasets defined in
:mod:`skyledger.sources.datasets` and is treated as read-only. Queries that write tables use a new scratch
directory and return the data read back from it; call the jobs in :mod:`skyledger.plans` to choose output locations.

Each ``*_sql`` module provides equivalent DuckDB SQL for its sibling module, to verify the results independently.
"""
