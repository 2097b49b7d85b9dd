"""Audit the master log for consistency and reconcile it with job requests and worker logs."""

from functools import reduce

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import seconds_between, add_seconds
from tallyline.operators.cluster.configs import get_configured_workers, get_worker_slots
from tallyline.operators.cluster.latency import WORKER_KEY, WORKER_TASK_KEY
from tallyline.operators.cluster.logs import (
    COMPLETION,
    DISPATCH,
    ERROR,
    FINISHED,
    RECEIVED,
    REQUEST,
    WORKER_STARTED,
    classify_master_lines,
    get_job_arrivals,
    get_latest_requests,
    parse_master_events,
    parse_worker_events,
)
from tallyline.operators.cluster.progress import (
    CLOCK_SKEW_TOLERANCE_SECONDS,
    JOB_KEY,
    TASK_KEY,
    explode_job_tasks,
    with_task_end,
)
from tallyline.operators.cluster.requests import validate_requests
from tallyline.operators.cluster.slots import to_load_changes, with_occupancy
from tallyline.operators.keyed import last_per_key, join_lookup, repartition_for_reuse
from tallyline.operators.ordered import join_as_of
from tallyline.sources.scratch import materialize

TASK_TIMEOUT_SECONDS = 30


def prepare_audit_lines(master_log: DataFrame) -> DataFrame:
    """Parse and materialize the master log once, so each check reads only the data it needs."""
    lines = classify_master_lines(master_log)
    return materialize(
        lines.drop("raw_line", "host", "port", "duration", "error_message")
    )


def audit_runs(lines: DataFrame, configs: DataFrame) -> DataFrame:
    """Count malformed lines, errors, unfinished jobs, unanswered tasks and overbooked workers per run.

    ``lines`` is the output of :func:`prepare_audit_lines`.
    """
    events = lines.filter("well_formed")
    check_results = [
        lines.selectExpr(
            "run_id",
            "true AS line_count",
            "NOT well_formed AS malformed_lines",
            f"well_formed AND kind = '{ERROR}' AS error_lines",
        ),
        _audit_jobs(events),
        _audit_tasks(events),
        _audit_workers(events, configs),
    ]
    flags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        check_results,
    )
    count_exprs = {
        name: f"count_if({name})" for name in flags.columns if name != "run_id"
    }
    return flags.groupBy("run_id").agg(*alias_columns(**count_exprs))


def _audit_jobs(events: DataFrame) -> DataFrame:
    tasks = explode_job_tasks(get_latest_requests(events.filter(f"kind = '{REQUEST}'")))
    return (
        with_task_end(tasks, events.filter(f"kind = '{COMPLETION}'"))
        .groupBy(*JOB_KEY)
        .agg(*alias_columns(unfinished_jobs="count(task_id) > count(ended_at)"))
        .selectExpr("run_id", "true AS job_count", "unfinished_jobs")
    )


def _audit_tasks(events: DataFrame) -> DataFrame:
    return (
        events.filter("task_id IS NOT NULL")
        .groupBy(*TASK_KEY)
        .agg(
            *alias_columns(
                sent_at=f"max(if(kind = '{DISPATCH}', ts, NULL))",
                answered_at=f"max(if(kind = '{COMPLETION}', ts, NULL))",
            )
        )
        .selectExpr(
            "run_id",
            "coalesce(answered_at < sent_at, sent_at IS NOT NULL) AS unanswered_tasks",
        )
    )


def _audit_workers(events: DataFrame, configs: DataFrame) -> DataFrame:
    return (
        with_occupancy(to_load_changes(events), get_worker_slots(configs))
        .groupBy(*WORKER_KEY)
        .agg(*alias_columns(overbooked_workers="some(busy_slots > slots)"))
        .drop("worker_id")
    )


def reconcile_requests(requests: DataFrame, master_log: DataFrame) -> DataFrame:
    """Reconcile each job's latest valid request with its arrival in the master log."""
    valid_requests, _ = validate_requests(requests)
    requested_jobs = valid_requests.selectExpr(
        *JOB_KEY,
        "request_id",
        "sent_at",
        "map_tasks.task_id AS maps",
        "reduce_tasks.task_id AS reduces",
    )
    verdict_expr = """
        CASE WHEN arrived_at IS NULL THEN 'not_logged'
             WHEN request_id IS NULL THEN 'not_requested'
             WHEN maps = map_tasks AND reduces = reduce_tasks THEN 'agrees'
             ELSE 'differs' END"""
    return (
        last_per_key(requested_jobs, JOB_KEY, ["sent_at", "request_id"])
        .join(get_job_arrivals(master_log), JOB_KEY, "full")
        .select(
            *JOB_KEY,
            "request_id",
            *alias_columns(
                verdict=verdict_expr, delay_s=seconds_between("sent_at", "arrived_at")
            ),
        )
    )


def detect_config_drift(configs: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Compare each worker's configured slots and port with those in its latest start event."""
    configured_workers = get_configured_workers(configs).selectExpr(
        *WORKER_KEY, "config_id", "slots AS configured_slots", "port AS configured_port"
    )
    starts = parse_worker_events(worker_log, WORKER_STARTED).selectExpr(
        *WORKER_KEY, "ts", "line_id", "slots AS started_slots", "port AS started_port"
    )
    verdict_expr = """
        CASE WHEN line_id IS NULL THEN 'never_started'
             WHEN config_id IS NULL THEN 'unlisted'
             WHEN configured_slots = started_slots AND configured_port = started_port THEN 'agrees'
             ELSE 'differs' END"""
    return configured_workers.join(
        last_per_key(starts, WORKER_KEY, ["ts", "line_id"]), WORKER_KEY, "full"
    ).selectExpr("* EXCEPT (config_id, ts, line_id)", f"{verdict_expr} AS verdict")


def task_signals(master_log: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Extract dispatch, receipt and finish events from both logs. Supports batch and streaming input."""
    columns = [*WORKER_TASK_KEY, "kind", "ts"]
    worker_events = parse_worker_events(worker_log, RECEIVED, FINISHED).select(*columns)
    return (
        parse_master_events(master_log, DISPATCH).select(*columns).union(worker_events)
    )


def lost_tasks(events: DataFrame, timeout_s: int = TASK_TIMEOUT_SECONDS) -> DataFrame:
    """Return dispatches that their worker did not finish by ``due_at``, ``timeout_s`` seconds later.

    If any receipt or finish falls in a dispatch's window, so does the last one up to ``due_at``.
    An as-of join is therefore enough, and avoids join fan-out for tasks dispatched many times.
    """
    candidates = join_lookup(
        events,
        _find_lost_task_candidates(events, timeout_s),
        WORKER_TASK_KEY,
        "left_semi",
    )
    events = repartition_for_reuse(
        candidates.select(*WORKER_TASK_KEY, "kind", "ts").distinct(),
        [*WORKER_TASK_KEY, "ts"],
    )
    dispatches = (
        events.filter(f"kind = '{DISPATCH}'")
        .selectExpr(
            *WORKER_TASK_KEY,
            "ts AS sent_at",
            f"{add_seconds('ts', timeout_s)} AS due_at",
        )
        .distinct()
    )
    worker_events = events.filter(f"kind != '{DISPATCH}'").selectExpr(
        *WORKER_TASK_KEY,
        "ts AS due_at",
        f"if(kind = '{RECEIVED}', ts, NULL) AS received_at",
        f"if(kind = '{FINISHED}', ts, NULL) AS finished_at",
    )
    window_start = add_seconds("sent_at", -CLOCK_SKEW_TOLERANCE_SECONDS)
    return (
        join_as_of(dispatches, worker_events, WORKER_TASK_KEY, "due_at")
        .filter(f"(finished_at >= {window_start}) IS NOT TRUE")
        .selectExpr(
            *dispatches.columns,
            f"(received_at >= {window_start}) IS TRUE AS was_received",
        )
    )


def _find_lost_task_candidates(events: DataFrame, timeout_s: int) -> DataFrame:
    """Return dispatched tasks, excluding those whose last finish is within every dispatch's window."""
    sent_at = f"if(kind = '{DISPATCH}', ts, NULL)"
    time_aggs = alias_columns(
        first_sent=f"min({sent_at})",
        last_sent=f"max({sent_at})",
        last_finish=f"max(if(kind = '{FINISHED}', ts, NULL))",
    )
    start = add_seconds("last_sent", -CLOCK_SKEW_TOLERANCE_SECONDS)
    end = add_seconds("first_sent", timeout_s)
    return (
        events.groupBy(*WORKER_TASK_KEY)
        .agg(*time_aggs)
        .filter(
            f"first_sent IS NOT NULL AND (last_finish BETWEEN {start} AND {end}) IS NOT TRUE"
        )
        .select(*WORKER_TASK_KEY)
    )
