"""Predefined queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder contains the tables defined in ``sources.tables``. Queries that run a job write its output to a
scratch folder. Each module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
