"""Data sources and sinks: input tables, raw files, stored results and scratch storage."""
