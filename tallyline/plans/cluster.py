"""Queries over the logs, job requests and configurations of cluster runs."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs import cluster as jobs
from tallyline.operators.cluster import audits, latency, logs, progress, requests, slots
from tallyline.operators.cluster.configs import get_worker_slots
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table, read_tables


def cluster_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the master and worker logs of all runs into one typed event table."""
    return jobs.ingest_logs(spark, folder, scratch_folder(spark))


def job_request_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tasks of all valid job requests."""
    return jobs.load_requests(spark, folder, scratch_folder(spark))


def worker_config_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the worker configurations of every run."""
    return jobs.load_worker_configs(spark, folder, scratch_folder(spark))


def log_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report mean and median task latency per worker and job latency per run."""
    return jobs.report_latency(spark, folder, scratch_folder(spark))


def task_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse task received and task finished events from the worker logs."""
    lines = read_table(spark, folder, "worker_log")
    return logs.parse_worker_events(lines, logs.RECEIVED, logs.FINISHED).selectExpr(
        "line_id",
        "run_id",
        "worker_id",
        "ts",
        "substring_index(kind, ' ', -1) AS task_state",
        "job_id",
        "task_id",
        "duration",
    )


def job_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's arrival time, task counts and last listed reduce task."""
    return logs.get_job_arrivals(read_table(spark, folder, "master_log")).selectExpr(
        "run_id",
        "job_id",
        "arrived_at",
        "size(map_tasks) AS map_count",
        "size(reduce_tasks) AS reduce_count",
        "last_reduce_task",
    )


def job_task_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the task ids and task counts of each valid job request."""
    valid_requests, _ = requests.validate_requests(
        read_table(spark, folder, "job_requests")
    )
    return requests.count_request_tasks(valid_requests)


def workload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each run's job submission intervals and declared work relative to slot capacity."""
    raw_requests, configs = read_tables(spark, folder, "job_requests", "run_configs")
    valid_requests, _ = requests.validate_requests(raw_requests)
    return requests.profile_workloads(valid_requests, get_worker_slots(configs))


def task_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each task's latency on each worker, from receipt to finish."""
    tasks = latency.compute_task_latencies(read_table(spark, folder, "worker_log"))
    return tasks.select(
        "run_id", "worker_id", "task_id", "received_at", "finished_at", "latency_s"
    )


def job_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each job's latency from arrival to the finish of its last listed reduce task."""
    finished_jobs = latency.compute_job_latencies(
        *read_tables(spark, folder, "master_log", "worker_log")
    )
    return finished_jobs.select(
        "run_id", "job_id", "last_reduce_task", "arrived_at", "finished_at", "latency_s"
    )


def placement_latency_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare task and job latency across placement policies."""
    tables = read_tables(spark, folder, "master_log", "worker_log", "run_configs")
    return latency.aggregate_latency_by_placement(*tables)


def straggler_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Find tasks with more than twice the median latency of similar tasks in the same run."""
    return latency.find_stragglers(read_table(spark, folder, "worker_log"))


def latency_by_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate task latency by the number of tasks already running on the worker."""
    return latency.latency_by_concurrency(read_table(spark, folder, "worker_log"))


def approx_task_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail task latency per phase."""
    return latency.estimate_task_latency_quantiles(
        read_table(spark, folder, "worker_log")
    )


def approx_job_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail job latency per run."""
    return latency.estimate_job_latency_quantiles(
        *read_tables(spark, folder, "master_log", "worker_log")
    )


def job_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each job's outstanding task count and completion time from the master log."""
    return progress.job_completion(read_table(spark, folder, "master_log"))


def map_barrier_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each job's reduce tasks waited for all its map tasks, and report the wait time."""
    return progress.check_map_barrier(read_table(spark, folder, "master_log"))


def task_queue_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each task's queue time between becoming ready and being dispatched."""
    return progress.compute_queue_waits(read_table(spark, folder, "master_log"))


def job_critical_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completed job's map and reduce durations and its critical path tasks."""
    return progress.find_critical_paths(read_table(spark, folder, "master_log"))


def task_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each task's last attempt across both logs, showing the last stage that lost tasks reached."""
    return progress.build_task_lifecycles(
        *read_tables(spark, folder, "master_log", "worker_log")
    )


def run_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's job arrivals, job completions and backlog over time."""
    return progress.compute_throughput(read_table(spark, folder, "master_log"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's workload, makespan and job latency using only the master log."""
    return progress.summarize_runs(read_table(spark, folder, "master_log"))


def slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count busy and free slots per worker after every dispatch and completion."""
    return slots.slot_occupancy(
        *read_tables(spark, folder, "master_log", "run_configs")
    )


def worker_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each worker's peak load and time-weighted slot utilization."""
    return slots.compute_utilization(
        *read_tables(spark, folder, "master_log", "run_configs")
    )


def worker_overload_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a worker had more in-flight tasks than slots."""
    return slots.find_overload_periods(
        *read_tables(spark, folder, "master_log", "run_configs")
    )


def placement_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each worker's share of a run's dispatches with its share of the slots."""
    return slots.compute_placement_balance(
        *read_tables(spark, folder, "master_log", "run_configs")
    )


def run_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's unfinished jobs, dispatches without a completion, overloaded workers and errors."""
    master_log, configs = read_tables(spark, folder, "master_log", "run_configs")
    return audits.audit_runs(audits.prepare_audit_lines(master_log), configs).drop(
        "line_count"
    )


def request_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile submitted job requests with those logged by the master."""
    return audits.reconcile_requests(
        *read_tables(spark, folder, "job_requests", "master_log")
    )


def config_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each worker's configured slots and port with those it reported at startup."""
    return audits.detect_config_drift(
        *read_tables(spark, folder, "run_configs", "worker_log")
    )
