"""Batch jobs. Each takes an input and an output directory and returns its main output table.

Rerunning a job never duplicates its output.
"""
