"""Predefined plans that run against a directory of Parquet tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is
read-only: plans that modify state use their own temporary lake. Dates and timestamps are keyword arguments
whose defaults suit telemetry from late January 2024.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries for the tests.
"""
