"""Iterative graph algorithms on an edge list with ``source`` and ``target`` columns.

Each iteration is materialized to shared scratch space, so query plans stay short and a lost
executor costs at most one iteration. Only a few dozen aggregates are collected to the driver.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.operators.keyed import join_lookup
from tallyline.sources.scratch import cached, materialize

STEPS_PER_SWEEP = 12
MAX_SWEEPS = 500

# A hub's or community's edges are salted into buckets of about this size and spread across tasks.
LINKS_PER_PIECE = 50_000
LINKS_PER_TASK = 2_000_000


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute ``weight_out``, ``weight_in`` and the weighted PageRank ``rank`` (mean 1) per ``node``.

    ``tolerance`` bounds every node's relative error. Dangling nodes distribute their rank
    uniformly, as teleportation does, so omitting that flow only changes the solution's scale,
    which normalizing restores. ``links`` may have a ``community``; see :func:`solve_fixed_point`.
    """
    links = materialize(links)
    nodes = materialize(
        links.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, given, taken)"
        )
        .groupBy("node")
        .agg(*alias_columns(weight_out="sum(given)", weight_in="sum(taken)"))
    )
    transitions = join_lookup(
        links, nodes.withColumnRenamed("node", "source"), ["source"]
    ).selectExpr(
        "source",
        "target",
        f"{damping}D * weight / weight_out AS weight",
        *_column_if_present(links, "community"),
    )
    # The residual bounds the relative error of both each value and their mean, hence sensitivity 2.
    values = solve_fixed_point(
        nodes.selectExpr("node", "1D AS base", "2D AS sensitivity"),
        transitions,
        tolerance,
    )
    mean = values.selectExpr("coalesce(avg(value), 1D)").first()[0]
    return nodes.join(values, "node").selectExpr(
        *nodes.columns, f"value / {mean!r}D AS rank"
    )


def solve_fixed_point(
    nodes: DataFrame, links: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``value = base + sum(weight * value of source)`` over each node's incoming edges.

    ``nodes`` has ``node``, ``base`` and ``sensitivity``; iteration stops when no node's residual
    times its sensitivity exceeds ``tolerance``. The edge weights must define a contraction, so
    that fixed-point iteration converges.

    Plain iteration would take hundreds of joins. Instead, each sweep propagates the residual along
    the edges for a few steps and takes the linear combination of those steps that minimizes the
    residual (restarted GMRES; Saad and Schultz, 1986). If that stalls, the solver falls back to
    plain iteration until progress resumes.

    ``links`` may have a ``community`` column, any label that edges among the same nodes tend to
    share. Those edges are co-located and partially aggregated, so a step shuffles about one row
    per node instead of one per edge. The label does not affect the solution.
    """
    columns = (
        "source AS node",
        "target",
        "weight",
        *_column_if_present(links, "community"),
    )
    links = materialize(links.selectExpr(*columns))
    partition_plan = materialize(_plan_node_partitions(links))
    state = _with_partition_info(
        nodes.selectExpr("node", "sensitivity", "0D AS value", "base AS r0"),
        partition_plan,
        "node",
    )
    best_sq_norm = float("inf")
    with cached(_partition_edges(links, partition_plan)) as partitioned_edges:
        for _ in range(MAX_SWEEPS):
            error, sq_norm = state.selectExpr(
                "max(abs(r0) * sensitivity)", "sum(r0 * r0)"
            ).first()
            if error is None or error <= tolerance:
                return state.select("node", "value")
            steps = _propagate_residual(state, partitioned_edges)
            is_improving = sq_norm < 0.99 * best_sq_norm
            state = _apply_weighted_steps(
                steps,
                _fit_step_weights(steps) if is_improving else np.ones(STEPS_PER_SWEEP),
            )
            best_sq_norm = sq_norm if is_improving else best_sq_norm
    raise RuntimeError(
        f"No equilibrium within {MAX_SWEEPS} sweeps; the error is still {error}."
    )


def _column_if_present(rows: DataFrame, column: str) -> list[str]:
    return [column] if column in rows.columns else []


def _num_partitions(links: DataFrame) -> int:
    # Use at least two: Spark does not treat a single partition as partitioned by the join key.
    return 2 + links.count() // LINKS_PER_TASK


def _plan_node_partitions(links: DataFrame) -> DataFrame:
    """Return the salt bucket count (``pieces``) of each high-degree node.

    With communities, return it for every source node, along with the node's ``home`` partition.
    """
    bucket_count_expr = f"ceil(count(*) / {LINKS_PER_PIECE})"
    if "community" not in links.columns:
        return (
            links.groupBy("node")
            .agg(*alias_columns(pieces=bucket_count_expr))
            .filter("pieces > 1")
        )
    node_aggs = alias_columns(
        pieces=bucket_count_expr,
        link_count="count(*)",
        community="max_by(community, weight)",
    )
    node_stats = materialize(links.groupBy("node").agg(*node_aggs))
    bucket_counts = node_stats.groupBy("community").agg(
        *alias_columns(shares=f"ceil(sum(link_count) / {LINKS_PER_PIECE})")
    )
    partition_expr = f"pmod(hash(community) + pmod(xxhash64(node), shares), {_num_partitions(links)})"
    return join_lookup(node_stats, bucket_counts, ["community"]).selectExpr(
        "node", "pieces", f"{partition_expr} AS home"
    )


def _with_partition_info(rows: DataFrame, places: DataFrame, node: str) -> DataFrame:
    """Join the partition plan ``places`` on the column named by ``node``, defaulting ``pieces`` to 1."""
    return join_lookup(rows, places.withColumnRenamed("node", node), [node]).fillna(
        {"pieces": 1}
    )


def _first_salt_expr(rows: DataFrame, num_partitions: int) -> str:
    """Return SQL for the first of a node's consecutive salts, each of which selects a partition."""
    return (
        "home" if "home" in rows.columns else f"pmod(xxhash64(node), {num_partitions})"
    )


def _partition_edges(links: DataFrame, places: DataFrame) -> DataFrame:
    """Partition edges by the salt ``piece`` and sort by ``node`` so that no step reshuffles them.

    Each edge carries its target's partition info, which is used to route flow in the next step.
    """
    num_partitions = _num_partitions(links)
    salt_expr = f"int({_first_salt_expr(places, num_partitions)} + pmod(xxhash64(target), pieces)) AS piece"
    salted_edges = _with_partition_info(links, places, "node").selectExpr(
        "node", salt_expr, "target", "weight"
    )
    partitioned_edges = _with_partition_info(
        salted_edges, places, "target"
    ).repartitionById(num_partitions, "piece")
    return partitioned_edges.sortWithinPartitions("node", "piece")


def _propagate_once(residual: DataFrame, partitioned_edges: DataFrame) -> DataFrame:
    num_partitions = partitioned_edges.rdd.getNumPartitions()
    salted_residual = (
        residual.selectExpr("*", "explode(sequence(0L, pieces - 1)) AS nth")
        .selectExpr(
            "node",
            "flow",
            f"int({_first_salt_expr(residual, num_partitions)} + nth) AS piece",
        )
        .filter("piece IS NOT NULL")
        .repartitionById(num_partitions, "piece")
    )
    partition_aggs = {
        name: f"max({name})"
        for name in ("pieces", *_column_if_present(partitioned_edges, "home"))
    }
    return (
        partitioned_edges.join(salted_residual.hint("merge"), ["node", "piece"])
        .groupBy(*alias_columns(node="target"))
        .agg(*alias_columns(flow="sum(weight * flow)", **partition_aggs))
    )


def _propagate_residual(state: DataFrame, partitioned_edges: DataFrame) -> DataFrame:
    """Add ``r1``, ``r2`` and so on: the residual ``r0`` after that many propagation steps."""
    residual = state.withColumnRenamed("r0", "flow")
    step_dfs = []
    steps = range(1, STEPS_PER_SWEEP + 1)
    for step in steps:
        # Materialize to avoid recomputation: both the next step and the aggregation below read this.
        residual = materialize(_propagate_once(residual, partitioned_edges))
        step_dfs.append(residual.selectExpr("node", "flow", f"{step} AS step"))

    step_aggs = {f"r{step}": f"sum(if(step = {step}, flow, 0D))" for step in steps}
    # No task holds two steps of a node, so partial aggregation would only widen the shuffled rows.
    flows = (
        reduce(DataFrame.union, step_dfs)
        .repartition("node")
        .groupBy("node")
        .agg(*alias_columns(**step_aggs))
    )
    return materialize(state.join(flows, "node", "left").fillna(0.0, list(step_aggs)))


def _fit_step_weights(steps: DataFrame) -> np.ndarray:
    """Fit step weights by least squares, as a correction to plain iteration's weights of 1."""
    vectors = [f"(r{i} - r{i + 1})" for i in range(STEPS_PER_SWEEP)] + [
        f"r{STEPS_PER_SWEEP}"
    ]
    upper_indices = np.triu_indices(len(vectors))
    dot_products = steps.selectExpr(
        *(f"sum({vectors[i]} * {vectors[j]})" for i, j in zip(*upper_indices))
    )
    gram = np.zeros((len(vectors), len(vectors)))
    gram[upper_indices] = gram.T[upper_indices] = dot_products.first()
    return 1 + np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-14)[0]


def _apply_weighted_steps(steps: DataFrame, weights: np.ndarray) -> DataFrame:
    weight_literals = [f"{weight!r}D" for weight in weights.tolist()]
    value_increment = " + ".join(
        f"{weight} * r{i}" for i, weight in enumerate(weight_literals)
    )
    residual_reduction = " + ".join(
        f"{weight} * (r{i} - r{i + 1})" for i, weight in enumerate(weight_literals)
    )
    updated_cols = alias_columns(
        value=f"value + {value_increment}", r0=f"r0 - ({residual_reduction})"
    )
    return steps.select(
        "node",
        "pieces",
        *_column_if_present(steps, "home"),
        "sensitivity",
        *updated_cols,
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in ``links`` with its ``component`` (lowest node id) and component ``size``.

    Each iteration merges every node into the neighbour with the lowest hash, which shrinks any
    graph by a constant factor, including long chains (randomised contraction; Boegeholz, Brand
    and Todor, 2020). The merges are then resolved in reverse, back to the original graph.
    """
    edges = materialize(links.select("source", "target").distinct())
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(_contract(edges, leader_mappings[-1]))

    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        leader_roots = roots.selectExpr("node AS leader", "leader AS root")
        roots = join_lookup(leaders, leader_roots, ["leader"]).selectExpr(
            "node", "coalesce(root, leader) AS leader"
        )
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        *alias_columns(component="min(node)", size="count(*)")
    )
    return join_lookup(roots, components, ["leader"]).drop("leader")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidate_expr = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    return (
        edges.selectExpr(
            "explode(array(source, target)) AS node", f"{candidate_expr} AS candidate"
        )
        .groupBy("node")
        .agg(*alias_columns(leader=f"min_by(candidate, xxhash64({seed}, candidate))"))
    )


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = join_lookup(
            edges,
            leaders.selectExpr(f"node AS {endpoint}", f"leader AS {endpoint}_leader"),
            [endpoint],
        )
    return (
        edges.filter("source_leader != target_leader")
        .selectExpr(
            "least(source_leader, target_leader) AS source",
            "greatest(source_leader, target_leader) AS target",
        )
        .distinct()
    )
