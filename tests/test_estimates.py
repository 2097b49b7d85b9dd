"""Test approximate queries against exact results."""

import math

import pytest

from tallyline.operators.football.reports import active_players
from tallyline.plans import cluster, cluster_sql, scoring, scoring_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement", "levels"),
    [
        (scoring.approx_performance_quantiles, scoring_sql.PERFORMANCES_BY_ROLE, 5),
        (cluster.approx_task_latency_quantiles, cluster_sql.TASK_LATENCIES_BY_PHASE, 4),
        (cluster.approx_job_latency_quantiles, cluster_sql.JOB_LATENCIES_BY_RUN, 3),
    ],
    ids=["performances", "tasks", "jobs"],
)
def test_approx_quantiles_are_within_rank_error_bound(
    spark, folder, query, statement, levels
):
    values_by_group = dict(run_sql(folder, statement)[1])
    rows = collect_sorted_rows(query(spark, folder))
    assert len(rows) == levels * len(values_by_group)
    for group, quantile, count, estimate in rows:
        values = values_by_group[group]
        assert count == len(values)
        lower_bound = values[max(math.floor((quantile - 0.001) * count), 1) - 1]
        upper_bound = values[min(math.ceil((quantile + 0.001) * count) + 1, count) - 1]
        assert lower_bound - 1e-12 <= estimate <= upper_bound + 1e-12
    assert all(a[3] <= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


def test_approx_active_player_counts_are_within_tolerance(spark, folder):
    exact_rows = sorted(run_sql(folder, scoring_sql.EXACT_ACTIVE_PLAYERS)[1])
    for actual, expected in zip(
        collect_sorted_rows(scoring.approx_active_players(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    events_df = spark.range(400_000).selectExpr(
        "id AS player_id", "timestamp_seconds(id % 2 * 86400) ts"
    )
    estimates = collect_sorted_rows(
        active_players(events_df), "day_players", "trailing_players"
    )
    duplicated_df = events_df.union(events_df.filter("player_id % 3 = 0")).repartition(
        5
    )
    assert (
        collect_sorted_rows(
            active_players(duplicated_df), "day_players", "trailing_players"
        )
        == estimates
    )
    assert max(trailing for _, trailing in estimates) == pytest.approx(
        400_000, rel=0.03
    )
