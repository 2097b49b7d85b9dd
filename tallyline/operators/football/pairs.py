"""Ratings and chemistry for pairs of players."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import INITIAL_CHEMISTRY, INITIAL_RATING
from tallyline.operators.football.events import filter_known_players
from tallyline.operators.football.ratings import MATCH_ORDER, rating_history
from tallyline.operators.football.sequence import find_completed_passes
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.operators.ordered import aggregate_ema, final_ema_expr
from tallyline.sources.scratch import materialize

# Teams with more players than this are hashed into buckets of about this size for the self-join.
SQUAD_SIZE = 256

# 1 if two rating changes are equal, 0 if exactly opposite, and 0.5 if either is zero.
_AGREEMENT = """0.5D + coalesce(
    try_divide(change_a * change_b, change_a * change_a + change_b * change_b), 0D)"""


def build_teammate_pairs(rated_players: DataFrame) -> DataFrame:
    """Build all teammate pairs (``player_a`` < ``player_b``) with ratings and initial chemistry.

    The output is quadratic in team size, so prefer :func:`pair_ratings` when the required pairs
    are known. Large teams are split into hash buckets and self-joined on bucket pairs, which
    spreads the work over many tasks. The output pairs are never shuffled.
    """
    players_with_team = rated_players.filter("team_id IS NOT NULL").select(
        "player_id", "team_id", "rating"
    )
    members = repartition_for_reuse(players_with_team, ["player_id"])
    bucket_counts = members.groupBy("team_id").agg(
        *alias_columns(squads=f"ceil(count(*) / {SQUAD_SIZE})")
    )
    bucketed = join_lookup(members, bucket_counts, ["team_id"]).select(
        "team_id",
        "squads",
        *alias_columns(
            player="struct(player_id, rating)",
            squad="pmod(xxhash64(player_id), squads)",
        ),
    )
    left_df = bucketed.selectExpr(
        "team_id",
        "player AS host",
        "squad AS low",
        "explode(sequence(squad, squads - 1)) AS high",
    )
    right_df = bucketed.selectExpr(
        "team_id",
        "player AS guest",
        "squad AS high",
        "explode(sequence(0, squad)) AS low",
    )
    return (
        left_df.join(right_df.hint("merge"), ["team_id", "low", "high"])
        .filter("low < high OR host < guest")
        .selectExpr("team_id", "least(host, guest) AS a", "greatest(host, guest) AS b")
        .selectExpr(
            "a.player_id AS player_a",
            "b.player_id AS player_b",
            "team_id",
            "a.rating AS rating_a",
            "b.rating AS rating_b",
            f"{INITIAL_CHEMISTRY} AS chemistry",
        )
    )


def find_passing_partners(events: DataFrame) -> DataFrame:
    """Count completed passes per match and player pair. The output has at most one row per pass."""
    pair_cols = alias_columns(
        player_a="least(passer, receiver)", player_b="greatest(passer, receiver)"
    )
    return (
        find_completed_passes(events)
        .groupBy("match_id", *pair_cols)
        .agg(*alias_columns(pass_count="count(*)"))
    )


def pair_ratings(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add both ratings and the initial chemistry to each (``player_a``, ``player_b``) row."""
    return _with_pair_attributes(pairs, ratings.select("player_id", "rating")).select(
        *pairs.columns,
        *alias_columns(
            rating_a=f"coalesce(rating_a, {INITIAL_RATING})",
            rating_b=f"coalesce(rating_b, {INITIAL_RATING})",
            chemistry=INITIAL_CHEMISTRY,
        ),
    )


def chemistry(events: DataFrame, prior_ratings: DataFrame) -> DataFrame:
    """Compute how closely the ratings of two passing partners move together, from 0 to 1.

    Chemistry is an exponential moving average that starts at 0.5. Each match in which the pair
    exchanges a pass moves it halfway to the agreement of their rating changes in that match.
    ``rating_a`` and ``rating_b`` are their ratings after the last such match. Pairs missing
    from the output implicitly remain at 0.5.
    """
    rating_changes = materialize(
        rating_history(filter_known_players(events), prior_ratings).selectExpr(
            "player_id",
            "match_id",
            "played_at",
            "rating",
            "rating - rating_before AS change",
        )
    )
    pair_matches = _with_pair_attributes(
        find_passing_partners(events), rating_changes, "match_id"
    ).selectExpr(
        "* EXCEPT (played_at_a, played_at_b, change_a, change_b)",
        "least(played_at_a, played_at_b) AS played_at",
        f"{_AGREEMENT} AS agreement",
    )
    return aggregate_ema(
        pair_matches,
        ["player_a", "player_b"],
        MATCH_ORDER,
        "agreement",
        match_count="count(*)",
        pass_count="sum(pass_count)",
        rating_a="min_by(rating_a, recency)",
        rating_b="min_by(rating_b, recency)",
    ).selectExpr(
        "* EXCEPT (steps, gain)", f"{final_ema_expr(INITIAL_CHEMISTRY)} AS chemistry"
    )


def _with_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *shared_keys: str
) -> DataFrame:
    """Join ``attributes`` for both players of a pair, with the suffixes ``_a`` and ``_b``."""
    for side in "ab":
        rename_map = {
            name: f"{name}_{side}"
            for name in attributes.columns
            if name not in shared_keys
        }
        renamed = attributes.withColumnsRenamed(
            rename_map | {"player_id": f"player_{side}"}
        )
        pairs = join_lookup(pairs, renamed, [f"player_{side}", *shared_keys])
    return pairs
