"""Season reports of scores by team, competition and role.

Events are aggregated before any lookup table is joined, so hot keys do not skew the joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.columns import round_for_ranking, alias_columns
from tallyline.functions.scores import METRICS, RATIOS, SUM_AGGREGATES
from tallyline.functions.times import utc_date
from tallyline.operators.football.events import filter_known_players
from tallyline.operators.football.registers import get_player_roles, with_match_record
from tallyline.operators.football.scores import (
    count_events,
    score_player_matches,
    score,
    with_scores,
)
from tallyline.operators.keyed import (
    join_lookup,
    repartition_for_reuse,
    top_n_per_group,
)
from tallyline.operators.ordered import Order, with_running_totals
from tallyline.operators.quantiles import estimate_quantiles

PERFORMANCE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# Sketches are exact up to 2**14 distinct players, and typically within 1% above that.
_SKETCH_BITS = 14


def compute_team_match_scores(
    events: DataFrame, match_records: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute metrics per team and match, with the team name, competition and home/away side."""
    scores = with_match_record(score(events, ["match_id", "team_id"]), match_records)
    side_expr = "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END AS side"
    return scores.join(teams, "team_id", "left").selectExpr(
        "match_id", "team_id", "team_name", "competition_id", side_expr, *METRICS
    )


def build_competition_rollup(events: DataFrame, match_records: DataFrame) -> DataFrame:
    """Compute the four ratios per team within a competition, per competition and overall.

    Totals are computed from counts, never from ratios. A null competition or team forms its
    own group, which ``rollup_level`` distinguishes from a total.
    """
    levels_expr = """stack(3, 'team', competition_id, team_id,
                         'competition', competition_id, NULL,
                         'all', NULL, NULL) AS (rollup_level, competition_id, team_id)"""
    # Ensure a grand total row for empty input, which Spark's built-in rollup omits.
    empty_total = events.sparkSession.sql(
        "SELECT 'all' AS rollup_level, 0L AS event_count"
    )
    counts = (
        with_match_record(count_events(events, ["match_id", "team_id"]), match_records)
        .selectExpr(levels_expr, *SUM_AGGREGATES)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("rollup_level", "competition_id", "team_id")
        .agg(*alias_columns(**SUM_AGGREGATES))
    )
    return with_scores(counts).selectExpr(
        "rollup_level", "competition_id", "team_id", "event_count", *RATIOS
    )


def competition_leaderboard(
    events: DataFrame,
    match_records: DataFrame,
    players: DataFrame,
    top_n: int = 10,
    min_matches: int = 3,
) -> DataFrame:
    """Return each competition's ``top_n`` identified players by mean match performance."""
    mean_performances = (
        with_match_record(
            score_player_matches(filter_known_players(events)), match_records
        )
        .filter("competition_id IS NOT NULL")
        .groupBy("competition_id", "player_id")
        .agg(
            *alias_columns(match_count="count(*)", mean_performance="avg(performance)")
        )
        .filter(f"match_count >= {min_matches:d}")
    )
    order_by = f"{round_for_ranking('mean_performance')} DESC, player_id"
    return (
        top_n_per_group(mean_performances, ["competition_id"], order_by, top_n)
        .join(players, "player_id", "left")
        .select(
            "competition_id",
            "place",
            "player_id",
            "full_name",
            "match_count",
            "mean_performance",
        )
    )


def compute_role_percentiles(events: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each player's percent rank by contribution within their role.

    There are only a few roles, so a window partitioned by role would sort a quarter of all players
    in one task. Instead, count players per distinct contribution and take a running total.
    """
    contributions = repartition_for_reuse(
        score(events, ["player_id"])
        .join(get_player_roles(players), "player_id")
        .selectExpr("player_id", "player_role", "contribution"),
        ["player_id"],
    ).selectExpr("*", f"{round_for_ranking('contribution')} AS level")
    tie_counts = contributions.groupBy("player_role", "level").agg(
        *alias_columns(tied="count(*)")
    )
    order = Order(("level",), blocks=("floor(level * 10000)",))
    lower_counts = with_running_totals(
        tie_counts, ["player_role"], order, sums={"lower": "tied"}, before=True
    )
    peer_counts = contributions.groupBy("player_role").agg(
        *alias_columns(others="count(*) - 1")
    )
    return join_lookup(
        join_lookup(contributions, lower_counts, ["player_role", "level"]),
        peer_counts,
        ["player_role"],
    ).selectExpr(
        "player_id",
        "player_role",
        "contribution",
        "coalesce(try_divide(lower, others), 0D) AS percentile",
    )


def estimate_performance_quantiles(
    events: DataFrame,
    players: DataFrame,
    quantiles: Sequence[float] = PERFORMANCE_QUANTILES,
) -> DataFrame:
    """Estimate match performance quantiles per role, using ``UNKNOWN`` for missing roles."""
    scores = (
        score_player_matches(events)
        .join(get_player_roles(players), "player_id", "left")
        .selectExpr("coalesce(player_role, 'UNKNOWN') AS player_role", "performance")
    )
    return estimate_quantiles(
        scores, ["player_role"], "performance", quantiles
    ).selectExpr(
        "player_role",
        "quantile",
        "value_count AS score_count",
        "estimate AS performance_estimate",
    )


def active_players(events: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Estimate daily and trailing-window distinct player counts for each day with events.

    Events are scanned once to build daily sketches, which are merged for the trailing count.
    A merged theta sketch depends only on the set of players, not on duplicates or row order.
    """
    daily_sketches = (
        events.filter("player_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy(*alias_columns(day=utc_date("ts")))
        .agg(
            *alias_columns(
                events="count(*)", seen=f"theta_sketch_agg(player_id, {_SKETCH_BITS})"
            )
        )
    )

    def distinct_count_expr(sketch_expr: str) -> str:
        return f"bigint(theta_sketch_estimate(theta_union_agg({sketch_expr}, {_SKETCH_BITS})))"

    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1:d})) AS age"
        )
        .groupBy(*alias_columns(event_date="date_add(day, age)"))
        .agg(
            *alias_columns(
                event_count="sum(if(age = 0, events, 0))",
                day_players=distinct_count_expr("if(age = 0, seen, NULL)"),
                trailing_players=distinct_count_expr("seen"),
            )
        )
        .filter("event_count > 0")
    )
