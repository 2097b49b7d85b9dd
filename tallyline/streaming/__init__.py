"""Structured Streaming jobs. Each takes a :class:`~tallyline.streaming.runner.Stream`.

By default, late records update the affected rows and are never dropped. A job's output is
therefore independent of micro-batch boundaries and restarts.
"""
