"""Batch jobs, organized into one package per domain.

A job is a function that takes ``(spark, data_dir, **options)`` and returns a DataFrame. Jobs that write
data accept an output path option, which defaults to a new directory in the shared workspace.
A ``<job>.sql`` file next to a job holds the equivalent DuckDB query, used as a reference in tests.
"""
