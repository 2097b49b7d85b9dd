"""Graph analytics over passing, shared-lineup and opponent networks."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.operators.football.ratings import get_lineups
from tallyline.operators.football.scores import score
from tallyline.operators.football.sequence import find_completed_passes
from tallyline.operators.graphs import (
    connected_components,
    solve_fixed_point,
    page_rank,
)
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.sources.scratch import materialize

STRENGTH_TOLERANCE = 1e-9


def compute_passing_influence(events: DataFrame) -> DataFrame:
    """Compute each player's PageRank in the graph of completed passes, scaled to a mean of 1."""
    edges = (
        find_completed_passes(events)
        .groupBy(*alias_columns(source="passer", target="receiver"))
        .agg(*alias_columns(weight="count(*)", community="min(team_id)"))
    )
    return page_rank(edges).selectExpr(
        "node AS player_id",
        "weight_out AS passes_made",
        "weight_in AS passes_received",
        "rank AS influence",
    )


def find_teammate_groups(events: DataFrame) -> DataFrame:
    """Find the connected components of players linked by shared lineups.

    Linking each player to the lineup's lowest id gives the same components as linking all pairs.
    """
    lineups = get_lineups(events)
    min_player_ids = lineups.groupBy("match_id", "team_id").agg(
        *alias_columns(target="min(player_id)")
    )
    edges = join_lookup(lineups, min_player_ids, ["match_id", "team_id"])
    return connected_components(
        edges.selectExpr("player_id AS source", "target")
    ).selectExpr("node AS player_id", "component AS group_id", "size AS group_size")


def compute_opponent_adjusted_strength(events: DataFrame) -> DataFrame:
    """Rate teams by their contribution margins, adjusted for opponent strength.

    A match's value is the margin plus the opponent's strength. A team's strength is the mean
    over its matches and two pseudo-matches with value 0.5, which make the solution unique.
    Only matches with exactly two teams are included.
    """
    matchups = materialize(
        score(events, ["match_id", "team_id"])
        .groupBy("match_id")
        .agg(
            *alias_columns(
                teams="count(*)",
                one="min(team_id)",
                other="max(team_id)",
                lead="min_by(contribution, team_id) - max_by(contribution, team_id)",
            )
        )
        .filter("teams = 2")
        .selectExpr(
            "stack(2, one, other, lead, other, one, -lead) AS (node, opponent, margin)"
        )
        .groupBy("node", "opponent")
        .agg(*alias_columns(matches="count(*)", margin="sum(margin)"))
    )
    team_totals = repartition_for_reuse(
        matchups.groupBy("node").agg(
            *alias_columns(match_count="sum(matches)", margins="sum(margin)")
        ),
        ["node"],
    )
    edges = join_lookup(matchups, team_totals, ["node"]).selectExpr(
        "opponent AS source", "node AS target", "matches / (match_count + 2) AS weight"
    )
    # Solve for the offset from 0.5. A team's error is at most (match_count + 2) / 2 times
    # the residual, so use that factor as its sensitivity.
    nodes = team_totals.selectExpr(
        "node",
        "margins / (match_count + 2) AS base",
        "(match_count + 2) / 2 AS sensitivity",
    )
    return (
        solve_fixed_point(nodes, edges, STRENGTH_TOLERANCE)
        .join(team_totals, "node")
        .selectExpr("node AS team_id", "match_count", "0.5D + value AS strength")
    )
