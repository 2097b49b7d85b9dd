"""Watching the cluster while its logs are still being written. Lines may come in any order."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import micros_to_seconds
from tallyline.operators.cluster.audits import (
    TASK_TIMEOUT_SECONDS,
    lost_tasks,
    task_signals,
)
from tallyline.operators.cluster.latency import (
    WORKER_KEY,
    WORKER_TASK_KEY,
    get_latest_task_times,
    with_task_latency,
)
from tallyline.operators.cluster.logs import (
    FINISHED,
    RECEIVED,
    JOB_ID_FROM_TASK_ID,
    parse_worker_events,
)
from tallyline.sources.scratch import cached
from tallyline.sources.store import Table
from tallyline.streaming.runner import Stream

# Stored tasks lie together by ranges of runs and of jobs, so even one endless run fills many parts.
_RUN_RANGE = "run_id div 16"
_JOB_RANGE = f"{JOB_ID_FROM_TASK_ID} div 1024"
_TASK_PARTITION_EXPR = f"xxhash64({_RUN_RANGE}, {_JOB_RANGE})"

_ALERT_SCHEMA = (
    "run_id bigint, worker_id bigint, task_id string, sent_at timestamp, due_at timestamp,"
    " was_received boolean"
)


def worker_latency(stream: Stream) -> DataFrame:
    """Keep each worker's task latency and its number of open tasks current.

    Writes ``task_times``, ``latency_subtotals`` and ``worker_latency``. A new receipt reopens a
    task and withdraws its latency. So a batch sums up again the ranges of jobs that it touched,
    and then each of its workers from their subtotals.
    """
    times = get_latest_task_times(
        parse_worker_events(stream.follow("worker_log"), RECEIVED, FINISHED)
    )
    tasks = stream.state(
        "task_times", WORKER_TASK_KEY, times.schema, _TASK_PARTITION_EXPR
    )
    shape = _aggregate_subtotals(times)
    subtotals = stream.state(
        "latency_subtotals", [*WORKER_KEY, "job_range"], shape.schema, _RUN_RANGE
    )
    workers = stream.table(
        "worker_latency", WORKER_KEY, _aggregate_worker_totals(shape).schema
    )

    def summarize(changes: DataFrame, label: str) -> None:
        subtotals.upsert(
            _aggregate_subtotals(tasks.sharing(changes, WORKER_KEY)), label
        )
        workers.upsert(
            _aggregate_worker_totals(subtotals.sharing(changes, WORKER_KEY)), label
        )

    stream.maintain(tasks, times, then=summarize)
    return workers.read()


def _aggregate_subtotals(times: DataFrame) -> DataFrame:
    sums = alias_columns(
        finished_tasks="count(latency_us)",
        open_tasks="count(received_at) - count(latency_us)",
        total_us="sum(double(latency_us))",
        max_latency_s="max(latency_s)",
    )
    return (
        with_task_latency(times)
        .groupBy(*WORKER_KEY, *alias_columns(job_range=_JOB_RANGE))
        .agg(*sums)
    )


def _aggregate_worker_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*WORKER_KEY).agg(
        *alias_columns(
            finished_tasks="sum(finished_tasks)",
            open_tasks="sum(open_tasks)",
            mean_latency_s=f"coalesce(try_divide({micros_to_seconds('sum(total_us)')}, sum(finished_tasks)), 0D)",
            max_latency_s="coalesce(max(max_latency_s), 0D)",
        )
    )


def lost_task_alerts(
    stream: Stream, patience_s: int = TASK_TIMEOUT_SECONDS
) -> DataFrame:
    """Raise an alert for each dispatch that its worker hasn't finished within ``patience_s``.

    Writes ``task_signals``, ``log_clock``, ``pending`` and ``alerts``. An unfinished dispatch is
    pending until the logs' own clock, their latest task line, has passed its ``due_at``. Then it
    moves to the alerts, from which a timely finish withdraws it, however late that line is
    delivered. Once the logs have ended no finish can follow, so both kinds are returned.
    """
    lines = task_signals(stream.follow("master_log"), stream.follow("worker_log"))
    signals = stream.state(
        "task_signals", lines.columns, lines.schema, _TASK_PARTITION_EXPR
    )
    alerts = stream.state(
        "alerts", [*WORKER_TASK_KEY, "sent_at"], _ALERT_SCHEMA, _TASK_PARTITION_EXPR
    )
    pending = Table(stream.spark, stream.path("pending"), _ALERT_SCHEMA)
    clock = Table(stream.spark, stream.path("log_clock"), "ts timestamp")

    def review(fresh: DataFrame, label: str) -> None:
        # A line from the future must not make everything overdue for good.
        times = clock.read().union(fresh.select("ts"))
        clock.replace(
            times.selectExpr("max(least(ts, current_timestamp())) AS ts"), label
        )
        now = clock.read().selectExpr("unix_micros(ts)").first()[0]
        is_due = "false" if now is None else f"unix_micros(due_at) < {now}L"
        tasks = fresh.select(*WORKER_TASK_KEY).union(
            pending.read().select(*WORKER_TASK_KEY)
        )
        with cached(
            lost_tasks(signals.sharing(tasks, WORKER_TASK_KEY), patience_s)
        ) as lost:
            alerts.upsert(
                lost.filter(is_due),
                label,
                instead_of=alerts.sharing(tasks, WORKER_TASK_KEY),
            )
            pending.replace(lost.filter(f"NOT {is_due}"), label)

    stream.maintain(signals, lines, then=review)
    return alerts.read().union(pending.read())
