"""Task and job latency metrics. Latencies are kept as integer microseconds until reported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import micros_to_seconds, micros_between
from tallyline.operators.cluster.configs import get_run_placements
from tallyline.operators.cluster.logs import (
    FINISHED,
    RECEIVED,
    TASK_PHASE,
    get_job_arrivals,
    get_workers_with_logs,
    parse_worker_events,
)
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.operators.ordered import by_time, with_running_totals
from tallyline.operators.quantiles import describe, estimate_quantiles
from tallyline.sources.scratch import materialize

WORKER_KEY = ["run_id", "worker_id"]
WORKER_TASK_KEY = [*WORKER_KEY, "task_id"]
TASK_QUANTILES = (0.5, 0.9, 0.95, 0.99)
JOB_QUANTILES = (0.5, 0.9, 0.99)


def get_latest_task_times(events: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the latest receipt and finish times per worker and task. Supports batch and streaming input."""
    return events.groupBy(*WORKER_TASK_KEY).agg(
        *alias_columns(
            received_at=f"max(if(kind = '{RECEIVED}', ts, NULL))",
            last_finish=f"max(if(kind = '{FINISHED}', ts, NULL))",
            **extra_aggs,
        )
    )


def with_task_latency(task_times: DataFrame) -> DataFrame:
    """Add ``finished_at`` and the latency columns, ignoring a finish that precedes the latest receipt."""
    tasks = task_times.selectExpr(
        "*", "if(last_finish < received_at, NULL, last_finish) AS finished_at"
    )
    return _with_latency(tasks, "received_at")


def pair_task_events(events: DataFrame) -> DataFrame:
    """Return one row per worker and task with its declared ``duration``. Latency is null if unpaired."""
    duration = f"max_by(duration, if(kind = '{RECEIVED}', struct(ts, line_id), NULL))"
    return with_task_latency(get_latest_task_times(events, duration=duration))


def compute_task_latencies(worker_log: DataFrame) -> DataFrame:
    """Compute receipt-to-finish latency per worker and task from the raw log."""
    return pair_task_events(parse_worker_events(worker_log, RECEIVED, FINISHED))


def get_finished_tasks(worker_log: DataFrame) -> DataFrame:
    """Return the tasks with a non-null latency."""
    return compute_task_latencies(worker_log).filter("latency_us IS NOT NULL")


def compute_job_latencies(master_log: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Compute each job's latency from its arrival to the finish of its last listed reduce task.

    That task is not necessarily the last to finish, and clock skew can make a latency negative.
    """
    return _compute_job_latencies(master_log, parse_worker_events(worker_log, FINISHED))


def _compute_job_latencies(master_log: DataFrame, finishes: DataFrame) -> DataFrame:
    finish_times = finishes.groupBy(
        "run_id", *alias_columns(last_reduce_task="task_id")
    ).agg(*alias_columns(finished_at="max(ts)"))
    finished_jobs = join_lookup(
        get_job_arrivals(master_log),
        finish_times,
        ["run_id", "last_reduce_task"],
        "inner",
    )
    return _with_latency(finished_jobs, "arrived_at")


def _with_latency(df: DataFrame, start_col: str) -> DataFrame:
    latency_us = micros_between(start_col, "finished_at")
    return df.selectExpr(
        "*",
        f"{latency_us} AS latency_us",
        f"{micros_to_seconds(latency_us)} AS latency_s",
    )


def _compute_all_latencies(master_log: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Union task and job latencies, scanning each log once. Job rows have a null ``worker_id``."""
    task_times = compute_task_latencies(worker_log).select(
        *WORKER_TASK_KEY, "last_finish", "latency_us"
    )
    tasks = repartition_for_reuse(task_times, WORKER_TASK_KEY)
    jobs = _compute_job_latencies(
        master_log, tasks.withColumnRenamed("last_finish", "ts")
    )
    return (
        tasks.selectExpr("run_id", "worker_id", "'task' AS subject", "latency_us")
        .union(jobs.selectExpr("run_id", "NULL", "'job'", "latency_us"))
        .filter("latency_us IS NOT NULL")
    )


def build_latency_report(master_log: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Report the mean and exact median of each worker's task latencies and its run's job latencies.

    Task statistics are zero for idle workers. The job mean and median are null if no job finished.
    """
    latencies = materialize(
        _compute_all_latencies(master_log, worker_log).drop("subject")
    )
    stats = materialize(describe(latencies, WORKER_KEY, "latency_us"))
    task_stats = stats.filter("worker_id IS NOT NULL").selectExpr(
        *WORKER_KEY, *_build_summary_columns("task")
    )
    job_stats = stats.filter("worker_id IS NULL").selectExpr(
        "run_id", *_build_summary_columns("job")
    )
    workers = get_workers_with_logs(worker_log).join(task_stats, WORKER_KEY, "left")
    return workers.join(job_stats, "run_id", "left").fillna(
        0, ["task_count", "task_mean_s", "task_median_s", "job_count"]
    )


def _build_summary_columns(prefix: str) -> list[str]:
    return [
        f"value_count AS {prefix}_count",
        f"{micros_to_seconds('mean')} AS {prefix}_mean_s",
        f"{micros_to_seconds('median')} AS {prefix}_median_s",
    ]


def aggregate_latency_by_placement(
    master_log: DataFrame, worker_log: DataFrame, configs: DataFrame
) -> DataFrame:
    """Aggregate task and job latencies across all runs by placement rule."""
    group_cols = ["placement", "subject"]
    latencies = materialize(
        join_lookup(
            _compute_all_latencies(master_log, worker_log),
            get_run_placements(configs),
            ["run_id"],
        )
        .fillna("UNKNOWN", ["placement"])
        .drop("worker_id")
    )
    run_counts = latencies.groupBy(*group_cols).agg(
        *alias_columns(run_count="count(DISTINCT run_id)")
    )
    return run_counts.join(
        describe(latencies, group_cols, "latency_us"), group_cols
    ).selectExpr(
        *run_counts.columns,
        "value_count AS latency_count",
        f"{micros_to_seconds('mean')} AS mean_s",
        f"{micros_to_seconds('median')} AS median_s",
        f"{micros_to_seconds('maximum')} AS max_s",
    )


def find_stragglers(worker_log: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return tasks whose latency exceeds ``factor`` times the median for their run and declared duration."""
    group_cols = ["run_id", "duration"]
    tasks = materialize(
        get_finished_tasks(worker_log).select(
            *WORKER_TASK_KEY, "duration", "latency_us"
        )
    )
    return (
        join_lookup(tasks, describe(tasks, group_cols, "latency_us"), group_cols)
        .filter(f"latency_us > {factor} * median")
        .selectExpr(
            *WORKER_TASK_KEY,
            "duration",
            f"{micros_to_seconds('latency_us')} AS latency_s",
            f"{micros_to_seconds('median')} AS peer_median_s",
        )
    )


def latency_by_concurrency(worker_log: DataFrame) -> DataFrame:
    """Compute mean task latency by the number of tasks already running on the worker at receipt.

    A running total over each worker's receipts and finishes avoids a self-join of tasks.
    A task that starts or ends exactly at the receipt timestamp does not count as running.
    """
    totals_by_time = (
        get_finished_tasks(worker_log)
        .selectExpr("*", "int(latency_us > 0) AS lasts")
        .selectExpr(
            *WORKER_KEY,
            """stack(2, received_at, lasts, 0, latency_us,
                        finished_at, 0, lasts, NULL) AS (ts, begun, ended, latency_us)""",
        )
        .groupBy(*WORKER_KEY, "ts")
        .agg(
            *alias_columns(
                begun="sum(begun)",
                ended="sum(ended)",
                receipts="count(latency_us)",
                total_us="sum(double(latency_us))",
            )
        )
    )
    return (
        with_running_totals(
            totals_by_time,
            WORKER_KEY,
            by_time("ts"),
            sums={"open": "begun - ended"},
            before=True,
        )
        .filter("receipts > 0")
        .groupBy(*alias_columns(running_tasks="open - ended"))
        .agg(
            *alias_columns(
                task_count="sum(receipts)",
                mean_latency_s=micros_to_seconds("sum(total_us) / sum(receipts)"),
            )
        )
    )


def estimate_task_latency_quantiles(
    worker_log: DataFrame, quantiles: Sequence[float] = TASK_QUANTILES
) -> DataFrame:
    """Estimate task latency quantiles per phase across all runs."""
    tasks = get_finished_tasks(worker_log).selectExpr(
        f"{TASK_PHASE} AS phase", "latency_s"
    )
    return estimate_quantiles(tasks, ["phase"], "latency_s", quantiles).selectExpr(
        "phase", "quantile", "value_count AS task_count", "estimate AS latency_s"
    )


def estimate_job_latency_quantiles(
    master_log: DataFrame,
    worker_log: DataFrame,
    quantiles: Sequence[float] = JOB_QUANTILES,
) -> DataFrame:
    """Estimate job latency quantiles per run."""
    jobs = compute_job_latencies(master_log, worker_log)
    return estimate_quantiles(jobs, ["run_id"], "latency_s", quantiles).selectExpr(
        "run_id", "quantile", "value_count AS job_count", "estimate AS latency_s"
    )
