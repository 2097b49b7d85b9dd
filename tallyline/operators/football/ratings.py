"""Player ratings: an exponential moving average of performance with a smoothing factor of 0.5."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import INITIAL_RATING
from tallyline.operators.football.events import filter_known_players
from tallyline.operators.football.registers import with_prior_rating
from tallyline.operators.football.scores import score_player_matches, score
from tallyline.operators.keyed import join_lookup
from tallyline.operators.ordered import (
    by_ranges,
    with_ema,
    with_running_totals,
    with_rolling_measures,
)

# Match ids are not chronological, so order matches by the time of the player's first event in each.
MATCH_ORDER = by_ranges("played_at IS NULL", "played_at", "match_id")
FORM_MATCHES = 5


def compute_season_ratings(events: DataFrame, prior_ratings: DataFrame) -> DataFrame:
    """Compute one rating per player: the mean of their prior rating and overall performance."""
    scores = score(events, ["player_id"]).select(
        "player_id", "contribution", "performance"
    )
    return with_prior_rating(scores, prior_ratings).selectExpr(
        "*", "(performance + prior_rating) / 2 AS rating"
    )


def with_season_rating(
    players: DataFrame, events: DataFrame, prior_ratings: DataFrame
) -> DataFrame:
    """Add each player's season ``rating``. Players without events keep their prior rating."""
    performances = score(events, ["player_id"]).select("player_id", "performance")
    return join_lookup(
        with_prior_rating(players, prior_ratings), performances, ["player_id"]
    ).selectExpr(
        *players.columns,
        "coalesce((performance + prior_rating) / 2, prior_rating) AS rating",
    )


def number_player_matches(events: DataFrame) -> DataFrame:
    """Return each player's match performances with a chronological, 1-based ``match_no``."""
    matches = score_player_matches(events).select(
        "player_id", "match_id", "played_at", "performance"
    )
    return with_running_totals(
        matches, ["player_id"], MATCH_ORDER, sums={"match_no": "1"}
    )


def rating_history(
    events: DataFrame, prior_ratings: DataFrame | None = None
) -> DataFrame:
    """Compute each player's ``rating_before`` and updated ``rating`` for every match.

    Ratings start from ``prior_ratings`` if given, and from ``INITIAL_RATING`` otherwise.
    """
    matches = number_player_matches(events)
    initial_rating = INITIAL_RATING
    if prior_ratings is not None:
        matches = with_prior_rating(matches, prior_ratings)
        initial_rating = "prior_rating"
    history = with_ema(
        matches, ["player_id"], "match_no", "performance", initial_rating
    )
    return history.withColumnsRenamed(
        {"level_before": "rating_before", "level": "rating"}
    )


def compute_recent_form(
    events: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Compute ``form``, the rolling mean performance over a player's last ``window_size`` matches."""
    window_frame = f"ROWS BETWEEN {window_size - 1:d} PRECEDING AND CURRENT ROW"
    return with_rolling_measures(
        number_player_matches(events).drop("played_at"),
        ["player_id"],
        "match_no",
        reach=max(window_size - 1, 1),
        previous_performance="lag(performance) OVER ({window})",
        form_matches=f"int(count(*) OVER ({{window}} {window_frame}))",
        form=f"avg(performance) OVER ({{window}} {window_frame})",
    ).drop("match_no")


def get_lineups(events: DataFrame) -> DataFrame:
    """Return the identified players who appeared for each team in each match."""
    valid_events = filter_known_players(events).filter(
        "match_id IS NOT NULL AND team_id IS NOT NULL"
    )
    return valid_events.select("match_id", "team_id", "player_id").distinct()


def compute_lineup_strength(events: DataFrame, prior_ratings: DataFrame) -> DataFrame:
    """Compute the player count and mean pre-match rating of each lineup."""
    history = rating_history(filter_known_players(events), prior_ratings)
    return (
        get_lineups(events)
        .join(history, ["player_id", "match_id"])
        .groupBy("match_id", "team_id")
        .agg(*alias_columns(player_count="count(*)", strength="avg(rating_before)"))
    )
