"""Predefined queries with default settings. Each takes a SparkSession and a directory of Parquet tables.

Where a result can be expressed in SQL, a ``*_SQL`` constant in the same module provides a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two.
"""
