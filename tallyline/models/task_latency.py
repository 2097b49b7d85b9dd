"""Predict a task's latency at the time its worker receives it."""

import math

from pyspark.sql import DataFrame

from tallyline.functions.times import seconds_between
from tallyline.models.fitting import default_holdout, fit_predict_regressor
from tallyline.operators.cluster.latency import (
    WORKER_KEY,
    WORKER_TASK_KEY,
    pair_task_events,
)
from tallyline.operators.cluster.logs import FINISHED, RECEIVED, parse_worker_events
from tallyline.operators.ordered import join_as_of, by_time, with_running_totals
from tallyline.sources.scratch import materialize

# Stragglers are not representative of their worker, so clamp the slowdown to between 0.5x and 2x.
MAX_LOG_SLOWDOWN = math.log(2)

# Keeps the log slowdown defined when the declared duration or the latency is zero.
_MIN_SECONDS = "1e-3"


def predict_task_latencies(
    worker_log: DataFrame, held_out: str = default_holdout("run_id")
) -> DataFrame:
    """Return ``predicted_s`` per held-out task: its declared duration scaled by its worker's past slowdown.

    The log slowdown (``pace``) is ln(latency / duration). The model learns how much weight to
    give a worker's mean log slowdown based on the number of tasks observed so far.
    """
    events = materialize(
        parse_worker_events(worker_log, RECEIVED, FINISHED).select(
            *WORKER_TASK_KEY, "kind", "ts", "line_id", "duration"
        )
    )
    tasks = (
        pair_task_events(events)
        .filter("latency_s IS NOT NULL")
        .selectExpr(*WORKER_TASK_KEY, "duration", "latency_s", "received_at AS ts")
    )
    # Receipts sort first on timestamp ties, so their features use only strictly earlier finishes.
    timeline = with_running_totals(
        tasks.unionByName(
            _compute_observed_slowdowns(events), allowMissingColumns=True
        ),
        WORKER_KEY,
        by_time("ts", "pace IS NOT NULL"),
        sums={"paces": "int(pace IS NOT NULL)", "pace_total": "pace"},
    )
    examples = timeline.filter("pace IS NULL").selectExpr(
        "*", f"{held_out} AS held_out"
    )
    features = [
        "pace_total / (paces + 0.1D)",
        "pace_total / (paces + 2)",
        "int(paces > 0)",
    ]
    return fit_predict_regressor(
        examples, features, _log_slowdown("latency_s", "duration")
    ).selectExpr(
        *WORKER_TASK_KEY,
        "duration",
        "latency_s",
        "duration * exp(prediction) AS predicted_s",
    )


def _compute_observed_slowdowns(events: DataFrame) -> DataFrame:
    """Compute the log slowdown as of each finish event, ignoring later events for the task."""
    finishes = (
        events.filter(f"kind = '{FINISHED}'").select(*WORKER_TASK_KEY, "ts").distinct()
    )
    receipts = events.filter(f"kind = '{RECEIVED}'").selectExpr(
        *WORKER_TASK_KEY, "ts", "struct(ts, duration) AS receipt"
    )
    log_slowdown = _log_slowdown(
        seconds_between("receipt.ts", "ts"), "receipt.duration"
    )
    return (
        join_as_of(finishes, receipts, WORKER_TASK_KEY, "ts")
        .filter("receipt IS NOT NULL")
        .selectExpr(*WORKER_KEY, "ts", f"{log_slowdown} AS pace")
    )


def _log_slowdown(latency_s: str, duration: str) -> str:
    log_ratio = f"ln(({latency_s} + {_MIN_SECONDS}) / ({duration} + {_MIN_SECONDS}))"
    return f"greatest(least({log_ratio}, {MAX_LOG_SLOWDOWN}D), -{MAX_LOG_SLOWDOWN}D)"
