"""Worker load derived from the master log: dispatches minus completions."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import micros_to_seconds, micros_between, seconds_between
from tallyline.operators.cluster.configs import get_worker_slots
from tallyline.operators.cluster.latency import WORKER_KEY
from tallyline.operators.cluster.logs import COMPLETION, DISPATCH, parse_master_events
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.operators.ordered import by_ranges, by_time, with_running_totals
from tallyline.sources.scratch import materialize

LINE_ORDER = by_ranges("ts", "line_id")


def to_load_changes(events: DataFrame) -> DataFrame:
    """Map each dispatch to a ``change`` of 1 and each completion to -1, without deduplicating."""
    task_events = events.filter(f"kind IN ('{DISPATCH}', '{COMPLETION}')")
    return task_events.selectExpr(
        "line_id", *WORKER_KEY, "ts", f"if(kind = '{DISPATCH}', 1, -1) AS change"
    )


def parse_load_changes(master_log: DataFrame) -> DataFrame:
    """Parse load changes from the raw master log."""
    return to_load_changes(parse_master_events(master_log, DISPATCH, COMPLETION))


def with_occupancy(changes: DataFrame, slots: DataFrame) -> DataFrame:
    """Add the worker's ``busy_slots`` and ``free_slots`` after each change. Neither is clamped."""
    occupancy = with_running_totals(
        changes, WORKER_KEY, LINE_ORDER, sums={"busy_slots": "change"}
    )
    return join_lookup(occupancy, slots, WORKER_KEY).selectExpr(
        "*", "slots - busy_slots AS free_slots"
    )


def slot_occupancy(master_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute busy and free slot counts after every dispatch and completion in the master log."""
    changes = materialize(parse_load_changes(master_log))
    return with_occupancy(changes, get_worker_slots(configs)).drop("change", "slots")


def build_load_timeline(master_log: DataFrame) -> DataFrame:
    """Build each worker's load timeline, summing changes that share a timestamp.

    ``load_before`` applies from ``previous_ts`` to ``ts``, and ``load`` applies from ``ts`` onward.
    """
    net_changes = (
        parse_load_changes(master_log)
        .groupBy(*WORKER_KEY, "ts")
        .agg(*alias_columns(change="sum(change)"))
    )
    return with_running_totals(
        net_changes,
        WORKER_KEY,
        by_time("ts"),
        sums={"load_before": "change"},
        maxima={"previous_ts": "ts"},
        before=True,
    ).selectExpr("*", "load_before + change AS load")


def compute_utilization(master_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute each configured worker's peak load and the fraction of its slot time in use.

    The measurement period spans the run's first to last dispatch or completion across all workers.
    Negative load is clamped to zero.
    """
    busy_us_expr = (
        f"double(greatest(load_before, 0)) * {micros_between('previous_ts', 'ts')}"
    )
    worker_stats = repartition_for_reuse(
        build_load_timeline(master_log)
        .groupBy(*WORKER_KEY)
        .agg(
            *alias_columns(
                peak="max(load)",
                busy_us=f"coalesce(sum({busy_us_expr}), 0D)",
                final_load="double(greatest(sum(change), 0))",
                first_ts="min(ts)",
                last_ts="max(ts)",
            )
        ),
        WORKER_KEY,
    )
    run_spans = worker_stats.groupBy("run_id").agg(
        *alias_columns(began="min(first_ts)", ended="max(last_ts)")
    )
    total_busy_us_expr = f"busy_us + final_load * {micros_between('last_ts', 'ended')}"
    capacity_expr = f"greatest(slots, 0) * {seconds_between('began', 'ended')}"
    return (
        join_lookup(
            get_worker_slots(configs).join(worker_stats, WORKER_KEY, "left"),
            run_spans,
            ["run_id"],
        )
        .selectExpr(
            "*", f"coalesce({micros_to_seconds(total_busy_us_expr)}, 0D) AS busy_slot_s"
        )
        .selectExpr(
            *WORKER_KEY,
            "greatest(peak, 0) AS peak_load",
            "busy_slot_s",
            f"try_divide(busy_slot_s, {capacity_expr}) AS utilization",
        )
    )


def find_overload_periods(master_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Find periods when a worker's load exceeded its slot count. Ongoing periods have a null ``ended_at``."""
    overloaded = (
        join_lookup(
            build_load_timeline(master_log),
            get_worker_slots(configs).filter("slots >= 0"),
            WORKER_KEY,
            "inner",
        )
        .filter("greatest(load, load_before) > slots")
        .selectExpr(
            *WORKER_KEY,
            "ts",
            "load",
            "load_before <= slots AS opens",
            "load <= slots AS closes",
        )
    )
    return (
        with_running_totals(
            overloaded,
            WORKER_KEY,
            by_time("ts"),
            maxima={"started_at": "if(opens, ts, NULL)"},
        )
        .groupBy(*WORKER_KEY, "started_at")
        .agg(
            *alias_columns(ended_at="max(if(closes, ts, NULL))", peak_load="max(load)")
        )
    )


def compute_placement_balance(master_log: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute each worker's share of distinct dispatches and its share of slots within a run."""
    dispatch_counts = (
        parse_master_events(master_log, DISPATCH)
        .groupBy(*WORKER_KEY)
        .agg(*alias_columns(dispatch_count="count(DISTINCT task_id, ts)"))
    )
    worker_stats = repartition_for_reuse(
        dispatch_counts.join(get_worker_slots(configs), WORKER_KEY, "full").fillna(
            0, ["dispatch_count"]
        ),
        WORKER_KEY,
    )
    run_totals = worker_stats.groupBy("run_id").agg(
        *alias_columns(
            all_dispatches="sum(dispatch_count)", all_slots="sum(double(slots))"
        )
    )
    return join_lookup(worker_stats, run_totals, ["run_id"]).selectExpr(
        *worker_stats.columns,
        "try_divide(dispatch_count, all_dispatches) AS dispatch_share",
        "try_divide(slots, all_slots) AS slot_share",
    )
