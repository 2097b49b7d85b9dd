"""Classify a run's placement rule from its task dispatches."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.models.fitting import fit_predict_classifier, default_holdout
from tallyline.operators.cluster.configs import get_run_placements, get_worker_slots
from tallyline.operators.cluster.slots import (
    LINE_ORDER,
    parse_load_changes,
    with_occupancy,
)
from tallyline.operators.keyed import join_lookup
from tallyline.operators.ordered import with_running_totals
from tallyline.sources.scratch import materialize

# Among workers with free slots, RR picks the first, LL the one with the most, and RANDOM any.
PLACEMENTS = ("RR", "LL", "RANDOM")


def predict_placements(
    master_log: DataFrame, configs: DataFrame, held_out: str = default_holdout("run_id")
) -> DataFrame:
    """Return the actual and predicted placement of each held-out run with a dispatch and a known rule."""
    runs = (
        compute_rule_deviation_rates(master_log, configs)
        .join(
            get_run_placements(configs).filter(f"placement IN {PLACEMENTS}"), "run_id"
        )
        .selectExpr("*", f"{held_out} AS held_out")
    )
    features = [
        f"sqrt({rate}) - 0.5" for rate in ("past_earlier", "past_roomier", "past_first")
    ]
    return fit_predict_classifier(runs, features, "placement", PLACEMENTS).selectExpr(
        "run_id", "placement", "likeliest AS predicted_placement"
    )


def compute_rule_deviation_rates(
    master_log: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute how often each run's dispatches skipped a worker that a placement rule would prefer.

    Comparing each dispatch with every worker would multiply the row count by the cluster size.
    Three reference workers are enough to detect a rule violation: the first worker, the one with
    the most slots, and the one on the previous log line.
    """
    slots = materialize(get_worker_slots(configs))
    reference_workers = slots.groupBy("run_id").agg(
        *alias_columns(
            first="min(worker_id)",
            largest="max_by(worker_id, struct(slots, ~worker_id))",
        )
    )
    load_changes = materialize(parse_load_changes(master_log))
    occupancy = materialize(
        join_lookup(with_occupancy(load_changes, slots), reference_workers, ["run_id"])
    )
    worker_state = "struct(ts, line_id, worker_id AS id, free_slots AS free)"
    reference_states = {
        "of_first": f"if(worker_id = first, {worker_state}, NULL)",
        "of_largest": f"if(worker_id = largest, {worker_state}, NULL)",
        "of_previous": worker_state,
    }

    def build_skip_rate(condition: str) -> str:
        return f"avg(int(exists(array({', '.join(reference_states)}), other -> ({condition}) IS TRUE)))"

    return (
        with_running_totals(
            occupancy, ["run_id"], LINE_ORDER, maxima=reference_states, before=True
        )
        .filter("change > 0")
        .groupBy("run_id")
        .agg(
            *alias_columns(
                past_earlier=build_skip_rate("other.id < worker_id AND other.free > 0"),
                past_roomier=build_skip_rate(
                    "other.id != worker_id AND other.free > free_slots + 1"
                ),
                past_first="avg(if(of_first.free <= 0, NULL, int(worker_id != first)))",
            )
        )
    )
