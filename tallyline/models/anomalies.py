"""Anomaly detection for runs and workers."""

from functools import reduce
from statistics import NormalDist

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.operators.cluster.audits import prepare_audit_lines, audit_runs
from tallyline.operators.cluster.configs import get_worker_slots
from tallyline.operators.cluster.latency import WORKER_KEY, compute_task_latencies
from tallyline.operators.cluster.slots import to_load_changes, with_occupancy
from tallyline.operators.keyed import last_per_key, join_lookup
from tallyline.sources.scratch import materialize

# Scores are roughly in standard deviations.
ANOMALY_THRESHOLD = 3.5

# A task is slow if its latency exceeds this multiple of its declared duration.
SLOW_FACTOR = 2


def find_anomalies(
    master_log: DataFrame,
    worker_log: DataFrame,
    configs: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return the highest-scoring ``signal`` per worker and per run. Run rows have a null ``worker_id``.

    A signal is the rate of one failure type: lost, slow or overbooked tasks for a worker, and
    malformed lines, errors or unfinished jobs for a run.
    """
    lines = prepare_audit_lines(master_log)
    signals = [
        _compute_run_signals(lines, configs),
        *_compute_worker_signals(lines, worker_log, configs),
    ]
    scored = score_rates(
        materialize(reduce(DataFrame.unionByName, signals).filter("trials > 0"))
    )
    return last_per_key(scored, WORKER_KEY, ["anomaly_score", "signal"]).selectExpr(
        "*", f"anomaly_score > {threshold} AS is_anomaly"
    )


def score_rates(rates: DataFrame) -> DataFrame:
    """Add ``normal_rate`` and ``anomaly_score`` to rows of ``signal``, ``hits`` and ``trials``.

    ``normal_rate`` is the baseline for each signal: the mean rate weighted by the square root of
    ``trials``, so one very large run cannot dominate it. A row's excess is the square root of its
    binomial deviance above the baseline: low for 1 failure in 2 trials, high for 100 in 200.
    Failures are correlated, so even normal rows are overdispersed. The score is therefore the
    excess divided by a per-signal scale estimated from the 90th percentile.
    """
    baselines = rates.groupBy("signal").agg(
        *alias_columns(normal_rate="sum(hits / sqrt(trials)) / sum(sqrt(trials))")
    )

    def deviance_term(observed: str, rate: str) -> str:
        return f"coalesce({observed} * ln(try_divide({observed}, trials * {rate})), 0D)"

    deviance = f"2 * ({deviance_term('hits', 'normal_rate')} + {deviance_term('(trials - hits)', '(1 - normal_rate)')})"
    rates_with_excess = join_lookup(rates, baselines, ["signal"]).selectExpr(
        "*", f"if(hits > trials * normal_rate, sqrt(abs({deviance})), 0D) AS excess"
    )
    scale_expr = (
        f"greatest(percentile_approx(excess, 0.9) / {NormalDist().inv_cdf(0.9)}D, 1)"
    )
    scales = rates_with_excess.groupBy("signal").agg(*alias_columns(spread=scale_expr))
    return join_lookup(rates_with_excess, scales, ["signal"]).selectExpr(
        *rates.columns, "normal_rate", "excess / spread AS anomaly_score"
    )


def _unpivot_signals(
    df: DataFrame, worker_id_expr: str, **rates: tuple[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{signal}', {hits}, {trials}" for signal, (hits, trials) in rates.items()
    )
    return df.selectExpr(
        "run_id",
        f"{worker_id_expr} AS worker_id",
        f"stack({len(rates)}, {stack_args}) AS (signal, hits, trials)",
    )


def _compute_run_signals(lines: DataFrame, configs: DataFrame) -> DataFrame:
    return _unpivot_signals(
        audit_runs(lines, configs),
        "bigint(NULL)",
        malformed_lines=("malformed_lines", "line_count"),
        errors=("error_lines", "line_count"),
        unfinished_jobs=("unfinished_jobs", "job_count"),
    )


def _compute_worker_signals(
    lines: DataFrame, worker_log: DataFrame, configs: DataFrame
) -> list[DataFrame]:
    task_counts = (
        compute_task_latencies(worker_log)
        .groupBy(*WORKER_KEY)
        .agg(
            *alias_columns(
                received="count(received_at)",
                finished="count(latency_s)",
                slow=f"count_if(latency_s > {SLOW_FACTOR} * duration)",
            )
        )
    )
    dispatch_counts = (
        with_occupancy(
            to_load_changes(lines.filter("well_formed")), get_worker_slots(configs)
        )
        .filter("change > 0")
        .groupBy(*WORKER_KEY)
        .agg(
            *alias_columns(
                checked="count(free_slots)", overbooked="count_if(free_slots < 0)"
            )
        )
    )
    return [
        _unpivot_signals(
            task_counts,
            "worker_id",
            lost_tasks=("received - finished", "received"),
            slow_tasks=("slow", "finished"),
        ),
        _unpivot_signals(
            dispatch_counts, "worker_id", overbooked_tasks=("overbooked", "checked")
        ),
    ]
