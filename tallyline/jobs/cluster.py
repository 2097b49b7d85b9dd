"""Jobs that load and report on cluster logs, requests and configurations."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.cluster.configs import (
    get_configured_workers,
    unreadable_configs,
)
from tallyline.operators.cluster.latency import build_latency_report
from tallyline.operators.cluster.logs import (
    classify_master_lines,
    classify_worker_lines,
)
from tallyline.operators.cluster.requests import (
    explode_request_tasks,
    validate_requests,
)
from tallyline.sources.store import GroupedTable, preview, overwrite_table, quarantine
from tallyline.sources.tables import read_table, read_tables

LINE_COLUMNS = ("origin", "line_id", "run_id")
EVENT_COLUMNS = (
    "ts",
    "kind",
    "worker_id",
    "job_id",
    "task_id",
    "duration",
    "host",
    "port",
    "slots",
    "error_message",
)
QUARANTINE_COLUMNS = ("file_name", "raw_line")


def report_latency(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report mean and median task latency per worker and job latency per run.

    ``source`` contains either the log tables or one directory of log files per run. Writes
    ``latency_report``.
    """
    logs = read_tables(spark, source, "master_log", "worker_log")
    report = overwrite_table(build_latency_report(*logs), f"{output}/latency_report")
    preview("Latency in seconds", report.orderBy("run_id", "worker_id"))
    return report


def ingest_logs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the raw logs into one typed event table. Reloading a run replaces only that run's rows.

    Writes ``log_lines`` in a single pass, with events in one partition and malformed lines in
    the other; see :func:`read_stored_events` and :func:`read_quarantined_lines`.
    """
    master_log, worker_log = read_tables(spark, source, "master_log", "worker_log")
    master_lines = classify_master_lines(master_log).selectExpr(
        "'master' AS origin", "*"
    )
    worker_lines = classify_worker_lines(worker_log).selectExpr(
        "'worker' AS origin", "*"
    )
    lines = master_lines.unionByName(worker_lines, allowMissingColumns=True).selectExpr(
        *LINE_COLUMNS,
        "well_formed",
        *(f"if(well_formed, {name}, NULL) AS {name}" for name in EVENT_COLUMNS),
        *(f"if(well_formed, NULL, {name}) AS {name}" for name in QUARANTINE_COLUMNS),
    )
    run_ids = master_log.select("run_id").union(worker_log.select("run_id"))
    _get_log_lines_table(spark, output).replace_groups(run_ids, lines)
    return read_stored_events(spark, output)


def read_stored_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed events of all runs ingested into ``output``."""
    lines = _get_log_lines_table(spark, output).read()
    return lines.filter("well_formed").selectExpr(*LINE_COLUMNS, *EVENT_COLUMNS)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed log lines, with their origin and raw text."""
    lines = _get_log_lines_table(spark, output).read()
    return lines.filter("NOT well_formed").selectExpr(
        *LINE_COLUMNS, *QUARANTINE_COLUMNS
    )


def _get_log_lines_table(spark: SparkSession, output: str) -> GroupedTable:
    schema = """
        origin string, line_id bigint, run_id bigint, well_formed boolean, ts timestamp,
        kind string, worker_id bigint, job_id bigint, task_id string, duration bigint, host string,
        port bigint, slots bigint, error_message string, file_name string, raw_line string"""
    path = f"{output}/log_lines"
    return GroupedTable(spark, path, ["run_id"], schema, partition_by=["well_formed"])


def load_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate job requests and explode them into one row per task.

    Writes ``tasks`` and ``invalid_requests``.
    """
    valid, invalid = validate_requests(read_table(spark, source, "job_requests"))
    quarantine(invalid, f"{output}/invalid_requests")
    return overwrite_table(explode_request_tasks(valid), f"{output}/tasks")


def load_worker_configs(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Flatten the run configurations into one row per worker.

    Writes ``workers`` and ``unreadable_configs``.
    """
    configs = read_table(spark, source, "run_configs")
    quarantine(unreadable_configs(configs), f"{output}/unreadable_configs")
    return overwrite_table(get_configured_workers(configs), f"{output}/workers")
