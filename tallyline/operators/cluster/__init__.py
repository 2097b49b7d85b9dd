"""Operators for analysing a map/reduce cluster's logs, configurations and job requests.

Job, task and worker ids are only unique within a run, so every key also includes ``run_id``.
"""
