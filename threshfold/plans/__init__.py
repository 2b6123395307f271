"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries only filter rows, select columns and call operators and jobs. Jobs write to the shared scratch directory.
"""
