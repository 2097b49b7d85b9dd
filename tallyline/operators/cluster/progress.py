"""Track job and task progress through the master.

A resubmitted job restarts, so only events at or after its latest arrival count. Jobs are exploded
to one row per task and re-aggregated, so even very large jobs are distributed across partitions.
"""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import (
    micros_to_seconds,
    micros_between,
    seconds_between,
    add_seconds,
    window_start,
)
from tallyline.operators.cluster.logs import (
    COMPLETION,
    DISPATCH,
    FINISHED,
    JOB_FINISHED,
    RECEIVED,
    REQUEST,
    STARTED,
    get_latest_requests,
    parse_master_events_by_kind,
    parse_worker_events,
)
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.operators.ordered import by_time, with_running_totals
from tallyline.operators.quantiles import describe
from tallyline.sources.scratch import materialize

JOB_KEY = ["run_id", "job_id"]
TASK_KEY = ["run_id", "task_id"]

# Maximum time a worker's clock may lag behind the master's.
CLOCK_SKEW_TOLERANCE_SECONDS = 1

_MAPS_COMPLETED_AT = (
    "if(every(phase != 'map' OR ended_at IS NOT NULL), max(map_ended_at), NULL)"
)


def explode_job_tasks(arrivals: DataFrame) -> DataFrame:
    """Explode each job's map and reduce task lists. An empty list yields one row with a null ``task_id``."""
    unpivot_expr = (
        "stack(2, 'map', map_tasks, 'reduce', reduce_tasks) AS (phase, tasks)"
    )
    return arrivals.selectExpr(*JOB_KEY, "arrived_at", unpivot_expr).selectExpr(
        *JOB_KEY, "arrived_at", "phase", "posexplode_outer(tasks) AS (place, task_id)"
    )


def with_task_end(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """Add ``ended_at``: the task's latest completion time, or null if it precedes the job's arrival."""
    latest_completions = completions.groupBy(*TASK_KEY).agg(
        *alias_columns(completed_at="max(ts)")
    )
    return join_lookup(tasks, latest_completions, TASK_KEY).selectExpr(
        *tasks.columns, "if(completed_at >= arrived_at, completed_at, NULL) AS ended_at"
    )


def _with_first_ts_since_arrival(
    df: DataFrame, events: DataFrame, join_keys: list[str], ts_col: str
) -> DataFrame:
    """Add the earliest ``ts_col`` of matching ``events`` at or after arrival. Rows in ``df`` must be distinct."""
    # Events may be skewed, so they drive an inner join, where Spark can split skewed partitions.
    events_since_arrival = join_lookup(events, df, join_keys, "inner").filter(
        f"{ts_col} >= arrived_at"
    )
    combined = df.unionByName(events_since_arrival, allowMissingColumns=True)
    return combined.groupBy(*df.columns).agg(
        *alias_columns(**{ts_col: f"min({ts_col})"})
    )


def _task_end_times(master_log: DataFrame) -> DataFrame:
    requests, completions = parse_master_events_by_kind(master_log, REQUEST, COMPLETION)
    return with_task_end(explode_job_tasks(get_latest_requests(requests)), completions)


def _build_task_timelines(master_log: DataFrame) -> DataFrame:
    """Return each distinct task per phase with its first dispatch time (``sent_at``) and its end time."""
    requests, dispatches, completions = parse_master_events_by_kind(
        master_log, REQUEST, DISPATCH, COMPLETION
    )
    arrivals = repartition_for_reuse(
        get_latest_requests(requests).drop("last_reduce_task"), JOB_KEY
    )
    tasks = explode_job_tasks(arrivals).drop("place").distinct()
    dispatch_times = dispatches.selectExpr(*TASK_KEY, "ts AS sent_at")
    first_dispatches = _with_first_ts_since_arrival(
        tasks, dispatch_times, TASK_KEY, "sent_at"
    )
    return with_task_end(first_dispatches, completions).selectExpr(
        "*", "if(phase = 'map', ended_at, NULL) AS map_ended_at"
    )


def job_completion(master_log: DataFrame) -> DataFrame:
    """Count each job's distinct outstanding tasks and compute its finish time if all have completed."""
    requests, completions = parse_master_events_by_kind(master_log, REQUEST, COMPLETION)
    tasks = get_latest_requests(requests).selectExpr(
        *JOB_KEY,
        "arrived_at",
        "explode_outer(array_union(map_tasks, reduce_tasks)) AS task_id",
    )
    return (
        with_task_end(tasks, completions)
        .groupBy(*JOB_KEY, "arrived_at")
        .agg(
            *alias_columns(
                task_count="count(task_id)",
                outstanding="count(task_id) - count(ended_at)",
                finished_at="if(count(task_id) = count(ended_at), max(ended_at), NULL)",
            )
        )
        .selectExpr(
            "* EXCEPT (arrived_at)",
            f"{seconds_between('arrived_at', 'finished_at')} AS elapsed_s",
        )
    )


def check_map_barrier(master_log: DataFrame) -> DataFrame:
    """Compute each job's wait from last map completion to first reduce dispatch, and flag barrier violations."""
    return (
        _build_task_timelines(master_log)
        .groupBy(*JOB_KEY)
        .agg(
            *alias_columns(
                maps_done_at=_MAPS_COMPLETED_AT,
                first_reduce_at="min(if(phase = 'reduce', sent_at, NULL))",
            )
        )
        .selectExpr(
            "*",
            f"{seconds_between('maps_done_at', 'first_reduce_at')} AS wait_s",
            "coalesce(maps_done_at > first_reduce_at, first_reduce_at IS NOT NULL) AS violated",
        )
    )


def compute_queue_waits(master_log: DataFrame) -> DataFrame:
    """Compute how long each task waited between becoming ready and being dispatched.

    A map task is ready when its job arrives, and a reduce task when all map tasks have completed.
    """
    timelines = _build_task_timelines(master_log).filter("task_id IS NOT NULL")
    tasks = repartition_for_reuse(timelines, [*JOB_KEY, "task_id"])
    barriers = tasks.groupBy(*JOB_KEY).agg(
        *alias_columns(maps_done_at=_MAPS_COMPLETED_AT)
    )
    ready_at_expr = "if(phase = 'map', arrived_at, maps_done_at) AS ready_at"
    return (
        join_lookup(tasks, barriers, JOB_KEY)
        .selectExpr(*JOB_KEY, "phase", "task_id", ready_at_expr, "sent_at")
        .selectExpr("*", f"{seconds_between('ready_at', 'sent_at')} AS wait_s")
    )


def find_critical_paths(master_log: DataFrame) -> DataFrame:
    """Find the last map and reduce task to finish in each completed job, and the duration of each phase.

    ``hidden_s`` is how much job latency is underestimated when measured to the last listed reduce task.
    """
    sort_key = "struct(ended_at, place, task_id)"
    return (
        _task_end_times(master_log)
        .groupBy(*JOB_KEY, "arrived_at")
        .agg(
            *alias_columns(
                completed="every(ended_at IS NOT NULL)",
                map=f"max(if(phase = 'map', {sort_key}, NULL))",
                reduce=f"max(if(phase = 'reduce', {sort_key}, NULL))",
                listed_end="max_by(ended_at, if(phase = 'reduce', place, NULL))",
            )
        )
        .filter("completed")
        .select(
            *JOB_KEY,
            *alias_columns(
                critical_map="map.task_id",
                critical_reduce="reduce.task_id",
                map_s=seconds_between("arrived_at", "map.ended_at"),
                reduce_s=seconds_between("map.ended_at", "reduce.ended_at"),
                hidden_s=seconds_between("listed_end", "reduce.ended_at"),
            ),
        )
    )


def build_task_lifecycles(master_log: DataFrame, worker_log: DataFrame) -> DataFrame:
    """Trace each task's latest attempt across master and worker logs, with the furthest ``stage`` reached."""
    stages = {
        "received": RECEIVED,
        "started": STARTED,
        "finished": FINISHED,
        "completed": COMPLETION,
    }
    dispatches, completions = parse_master_events_by_kind(
        master_log, DISPATCH, COMPLETION
    )
    latest_attempts = (
        dispatches.groupBy(*TASK_KEY, "ts")
        .agg(*alias_columns(worker_id="max_by(worker_id, line_id)"))
        .groupBy(*TASK_KEY)
        .agg(
            *alias_columns(
                worker_id="max_by(worker_id, ts)",
                attempts="count(*)",
                sent_at="max(ts)",
            )
        )
    )
    attempt_key = [*TASK_KEY, "worker_id"]
    latest_ts_exprs = {
        stage: f"max(if(kind = '{kind}', ts, NULL))" for stage, kind in stages.items()
    }
    stage_times = (
        parse_worker_events(worker_log, RECEIVED, STARTED, FINISHED)
        .select(*attempt_key, "kind", "ts")
        .union(completions.select(*attempt_key, "kind", "ts"))
        .groupBy(*attempt_key)
        .agg(*alias_columns(**latest_ts_exprs))
    )
    cutoff_expr = add_seconds("sent_at", -CLOCK_SKEW_TOLERANCE_SECONDS)
    stage_ts_exprs = (
        f"if({stage} >= {cutoff_expr}, {stage}, NULL) AS {stage}_at" for stage in stages
    )
    when_clauses = " ".join(
        f"WHEN {stage}_at IS NOT NULL THEN '{stage}'" for stage in reversed(stages)
    )
    return (
        latest_attempts.join(stage_times, attempt_key, "left")
        .selectExpr(*latest_attempts.columns, *stage_ts_exprs)
        .selectExpr("*", f"CASE {when_clauses} ELSE 'sent' END AS stage")
    )


def compute_job_spans(master_log: DataFrame) -> DataFrame:
    """Return each job's task counts, arrival time, and first finish time logged by the master since arrival."""
    requests, finish_events = parse_master_events_by_kind(
        master_log, REQUEST, JOB_FINISHED
    )
    job_sizes = get_latest_requests(requests).selectExpr(
        *JOB_KEY,
        "arrived_at",
        "size(map_tasks) AS maps",
        "size(reduce_tasks) AS reduces",
    )
    finish_times = finish_events.selectExpr(*JOB_KEY, "ts AS left_at")
    return _with_first_ts_since_arrival(
        repartition_for_reuse(job_sizes, JOB_KEY), finish_times, JOB_KEY, "left_at"
    )


def compute_throughput(master_log: DataFrame) -> DataFrame:
    """Compute job arrivals, finishes and backlog per run and five-second window, omitting empty windows."""
    window_counts = (
        compute_job_spans(master_log)
        .selectExpr(
            "run_id", "stack(2, arrived_at, true, left_at, false) AS (ts, enters)"
        )
        .filter("ts IS NOT NULL")
        .groupBy("run_id", *alias_columns(window_start=window_start("ts")))
        .agg(
            *alias_columns(
                arrived_jobs="count_if(enters)", finished_jobs="count_if(NOT enters)"
            )
        )
    )
    backlog = {"open_jobs": "arrived_jobs - finished_jobs"}
    return with_running_totals(
        window_counts, ["run_id"], by_time("window_start"), sums=backlog
    )


def summarize_runs(master_log: DataFrame) -> DataFrame:
    """Summarize each run's workload, makespan (first arrival to last finish) and job latency.

    Latency ends at the master's job-finished event, so it covers all of a job's tasks
    and is measured on a single clock.
    """
    latency_expr = micros_between("arrived_at", "left_at")
    jobs = materialize(
        compute_job_spans(master_log).selectExpr("*", f"{latency_expr} AS latency_us")
    )
    workloads = jobs.groupBy("run_id").agg(
        *alias_columns(
            job_count="count(*)",
            finished_jobs="count(left_at)",
            map_count="sum(maps)",
            reduce_count="sum(reduces)",
            makespan_s=seconds_between("min(arrived_at)", "max(left_at)"),
        )
    )
    latency_stats = describe(
        jobs.filter("latency_us IS NOT NULL"), ["run_id"], "latency_us"
    )
    return workloads.join(latency_stats, "run_id", "left").selectExpr(
        *workloads.columns,
        f"{micros_to_seconds('mean')} AS job_mean_s",
        f"{micros_to_seconds('median')} AS job_median_s",
    )
