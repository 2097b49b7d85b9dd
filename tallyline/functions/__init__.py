"""Reusable row-level Spark SQL expressions.

Each expression is a string that can be used in ``where``, ``selectExpr``, ``expr`` or a SQL
statement, in both batch and streaming queries. None of them run Python on the executors.
"""
