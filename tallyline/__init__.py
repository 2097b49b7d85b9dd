"""Spark jobs that score football match events and analyse the logs of a map/reduce cluster."""

__version__ = "0.1.0"
