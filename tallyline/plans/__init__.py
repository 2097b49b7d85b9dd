"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that run a job write its output to shared scratch space. Each module has a companion
``*_sql`` module with independent DuckDB reference queries, which the tests use to verify results.
"""
