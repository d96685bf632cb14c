"""Batch jobs, grouped by domain.

A job is a function that takes a SparkSession and a directory of input tables and returns a
DataFrame. Jobs that write tables also accept a `Warehouse`, defaulting to a new one in the shared
directory. A ``<job>.sql`` file next to a job contains the equivalent DuckDB query.
"""
