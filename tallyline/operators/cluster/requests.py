"""Validate and profile job requests as recorded by the submitting clients."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns, quoted
from tallyline.functions.times import seconds_between
from tallyline.functions.variants import cast_strict
from tallyline.operators.keyed import last_per_key
from tallyline.operators.ordered import by_time, with_running_totals
from tallyline.operators.parsing import parse_json_object

_TASK_LIST_SCHEMA = [{"task_id": "variant", "duration": "int"}]
_REQUEST_SCHEMA = {
    "job_id": "variant",
    "map_tasks": _TASK_LIST_SCHEMA,
    "reduce_tasks": _TASK_LIST_SCHEMA,
}
_JOB_ID_PATTERN = quoted(r"\A(\d{1,18})\z")
_IS_VALID = """coalesce(
    job_id IS NOT NULL AND forall(
        concat(map_tasks, reduce_tasks),
        task -> task.task_id IS NOT NULL AND task.duration IS NOT NULL),
    false)"""


def validate_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid rows, with parsed ``job_id`` and task lists, and invalid rows.

    A valid request has a digit-string job ID and both task lists, which may be empty. Every task
    must have an ID and a duration; a single invalid task invalidates the whole request.
    """
    task_expr = f"struct({cast_strict('task.task_id', 'string')} AS task_id, task.duration AS duration)"
    job_id_expr = (
        f"regexp_extract({cast_strict('request.job_id', 'string')}, {_JOB_ID_PATTERN})"
    )
    parsed = parse_json_object(requests, "payload", _REQUEST_SCHEMA, "request").select(
        *requests.columns,
        *alias_columns(
            job_id=f"try_cast({job_id_expr} AS bigint)",
            map_tasks=f"transform(request.map_tasks, task -> {task_expr})",
            reduce_tasks=f"transform(request.reduce_tasks, task -> {task_expr})",
        ),
    )
    invalid_requests = parsed.filter(f"NOT {_IS_VALID}").select(*requests.columns)
    return parsed.filter(_IS_VALID).drop("payload"), invalid_requests


def explode_request_tasks(valid_requests: DataFrame) -> DataFrame:
    """Explode valid requests to one row per task. ``phase`` comes from the list containing the task."""
    keys = ["request_id", "run_id", "job_id"]
    return (
        valid_requests.selectExpr(
            *keys,
            "stack(2, 'map', map_tasks, 'reduce', reduce_tasks) AS (phase, tasks)",
        )
        .selectExpr(*keys, "phase", "posexplode(tasks) AS (task_pos, task)")
        .selectExpr(*keys, "phase", "task_pos", "task.task_id", "task.duration")
    )


def count_request_tasks(valid_requests: DataFrame) -> DataFrame:
    """Return the comma-separated task IDs and task counts for each valid request."""
    return valid_requests.selectExpr(
        "request_id",
        "run_id",
        "job_id",
        "array_join(map_tasks.task_id, ',') AS map_task_ids",
        "array_join(reduce_tasks.task_id, ',') AS reduce_task_ids",
        "size(map_tasks) AS map_count",
        "size(reduce_tasks) AS reduce_count",
        "size(map_tasks) + size(reduce_tasks) AS task_count",
    )


def profile_workloads(valid_requests: DataFrame, slots: DataFrame) -> DataFrame:
    """Profile each run's job submission intervals and its declared work relative to slot capacity.

    Requests are deduplicated by job and timestamp, keeping the last. ``offered_load`` is the fraction
    of slots the work would occupy at that submission rate; above 1, the backlog keeps growing.
    """
    work_expr = "aggregate(concat(map_tasks, reduce_tasks), 0L, (total, task) -> total + task.duration)"
    submissions = valid_requests.selectExpr(
        "run_id", "job_id", "sent_at", "request_id", f"{work_expr} AS work_s"
    )
    totals_by_ts = (
        last_per_key(submissions, ["run_id", "job_id", "sent_at"], ["request_id"])
        .groupBy("run_id", "sent_at")
        .agg(*alias_columns(requests="count(*)", work_s="sum(work_s)"))
    )
    span_expr = seconds_between("min(sent_at)", "max(sent_at)")
    gap_expr = seconds_between("previous", "sent_at")
    run_stats = (
        with_running_totals(
            totals_by_ts,
            ["run_id"],
            by_time("sent_at"),
            maxima={"previous": "sent_at"},
            before=True,
        )
        .groupBy("run_id")
        .agg(
            *alias_columns(
                request_count="sum(requests)",
                work_s="sum(work_s)",
                mean_gap_s=f"try_divide({span_expr}, sum(requests) - 1)",
                max_gap_s=f"if(sum(requests) > 1, coalesce(max({gap_expr}), 0D), NULL)",
            )
        )
    )
    capacity = slots.groupBy("run_id").agg(*alias_columns(slots="try_sum(slots)"))
    load_expr = (
        "if(slots > 0, try_divide(work_s, request_count * mean_gap_s * slots), NULL)"
    )
    return run_stats.join(capacity, "run_id", "left").selectExpr(
        "*", f"{load_expr} AS offered_load"
    )
