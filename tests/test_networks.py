"""Tests that compare the iterative graph queries with direct reference solutions."""

import random

import numpy as np
import pytest

from tallyline.operators import graphs
from tallyline.operators.graphs import connected_components, page_rank
from tallyline.plans import rating, rating_sql
from tallyline.sources.scratch import cached
from tests.samples import event
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_expected_ranks(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)), int)
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    out_weights = weights.sum(1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.full(len(nodes), 0.15)
    )
    return zip(nodes, weights.sum(1), weights.sum(0), ranks)


def compute_expected_strengths(margins):
    teams = sorted({team for team, _, _ in margins})
    coefficients = 2 * np.eye(len(teams))
    rhs = np.ones(len(teams))
    for team, opponent, margin in margins:
        row = teams.index(team)
        coefficients[row, row] += 1
        coefficients[row, teams.index(opponent)] -= 1
        rhs[row] += margin
    return zip(teams, coefficients.diagonal() - 2, np.linalg.solve(coefficients, rhs))


def compute_expected_components(node_groups):
    components = []
    for nodes in map(set, node_groups):
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    return [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]


def test_passing_influence(spark, folder):
    _, edges = run_sql(folder, rating_sql.PASS_LINKS)
    assert_same_rows(
        collect_sorted_rows(rating.passing_influence(spark, folder)),
        compute_expected_ranks(edges),
        1e-8,
    )


def test_page_rank_with_hub_long_cycle_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", 1)
    cycle_edges = [(node, node % 30 + 1, 3) for node in range(1, 31)]
    edges = [
        *cycle_edges,
        *((node, 0, 1) for node in range(20, 300)),
        (0, 1, 1),
        (0, -1, 2),
    ]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    assert_same_rows(
        collect_sorted_rows(page_rank(edges_df)), compute_expected_ranks(edges), 1e-8
    )


def test_propagation_avoids_edge_shuffle_and_splits_hub_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    hub_edges = [(0, target, 1.0) for target in range(1000)]
    edges_df = session.createDataFrame(
        hub_edges, "node bigint, target bigint, weight double"
    )
    hubs_df = session.createDataFrame([(0, 50)], "node bigint, pieces bigint")
    with cached(graphs._partition_edges(edges_df, hubs_df)) as partitioned_df:
        partition_sizes_df = (
            partitioned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        assert max(count for _, count in partition_sizes_df.collect()) < 750

        propagated_df = graphs._propagate_once(
            hubs_df.selectExpr("*", "2D AS flow"), partitioned_df
        )
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange"
            not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        )
        assert sorted(propagated_df.collect()) == [
            (0, 2.0, 50),
            *((node, 2.0, 1) for node in range(1, 1000)),
        ]


def test_propagate_residual_scans_edges_once_per_step(spark, monkeypatch):
    scan_counts = []
    original_materialize = graphs.materialize

    def count_scans_and_materialize(df):
        scan_counts.append(
            df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("InMemoryRelation")
        )
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", count_scans_and_materialize)
    edges_df = spark.range(2).selectExpr(
        "id AS node", "1 - id AS target", "0.5D AS weight"
    )
    node_partitions_df = edges_df.selectExpr("node", "1L AS pieces")
    with cached(
        graphs._partition_edges(edges_df, node_partitions_df)
    ) as partitioned_df:
        residuals_df = graphs._propagate_residual(
            node_partitions_df.selectExpr("*", "1D AS r0"), partitioned_df
        )
    assert collect_sorted_rows(residuals_df, "node", "r1", "r12") == [
        (node, 0.5, 0.5**12) for node in range(2)
    ]
    assert sum(scan_counts) == graphs.STEPS_PER_SWEEP


def test_partition_edges_colocates_small_communities_and_splits_large_ones(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", 50)
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 200)
    small_communities = [
        (node, target, 1.0, node % 20)
        for node in range(100)
        for target in range(node % 20, 100, 20)
    ]
    large_community = [(node, -1, 1.0, None) for node in range(100, 400)]
    edges_df = spark.createDataFrame(
        small_communities + large_community,
        "node bigint, target bigint, weight double, community int",
    )
    partitioned_df = graphs._partition_edges(
        edges_df, graphs._plan_node_partitions(edges_df)
    )
    partition_counts_df = (
        partitioned_df.selectExpr("target", "spark_partition_id()")
        .distinct()
        .groupBy("target")
        .count()
    )
    assert collect_sorted_rows(partition_counts_df) == [
        (-1, 6),
        *((node, 1) for node in range(100)),
    ]


def test_page_rank_is_unaffected_by_mismatched_community_labels(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", 2)
    edges = [
        *((0, node, node) for node in range(1, 9)),
        (1, 2, 1),
        (2, 0, 1),
        (9, 0, 4),
    ]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    labelled_df = edges_df.selectExpr("*", "nullif(target % 3, 0) AS community")
    assert_same_rows(
        collect_sorted_rows(page_rank(labelled_df)), compute_expected_ranks(edges), 1e-8
    )


def test_opponent_adjusted_strength(spark, folder):
    _, margins = run_sql(folder, rating_sql.MATCH_MARGINS)
    rows = collect_sorted_rows(rating.opponent_adjusted_strength(spark, folder))
    assert_same_rows(rows, compute_expected_strengths(margins), 1e-8)
    assert np.mean([strength for *_, strength in rows]) == pytest.approx(0.5)


def test_opponent_adjusted_strength_with_many_repeated_matchups(spark, tables):
    wins = [event(10, 1801, match=match_id, team=1) for match_id in range(5000)]
    losses = [
        event(10, match=match_id, team=2 if match_id else 3) for match_id in range(5000)
    ]
    folder = tables(match_events=wins + losses)
    expected = compute_expected_strengths(run_sql(folder, rating_sql.MATCH_MARGINS)[1])
    assert_same_rows(
        collect_sorted_rows(rating.opponent_adjusted_strength(spark, folder)),
        expected,
        1e-8,
    )


def test_teammate_groups(spark, folder):
    lineups = [members for (members,) in run_sql(folder, rating_sql.LINEUP_MEMBERS)[1]]
    assert_same_rows(
        collect_sorted_rows(rating.teammate_groups(spark, folder)),
        compute_expected_components(lineups),
    )


def test_connected_components_with_long_paths_and_isolated_nodes(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(500), range(1, 501)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (-7, -7),
    ]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint")
    assert_same_rows(
        collect_sorted_rows(connected_components(edges_df)),
        compute_expected_components(edges),
    )
