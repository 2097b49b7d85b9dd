"""Filters for match events."""

from pyspark.sql import DataFrame

from tallyline.functions.events import (
    ACCURATE,
    FREE_KICK,
    GOAL,
    KEY_PASS,
    PASS,
    PENALTY,
    SHOT,
    UNIDENTIFIED_PLAYER,
    has_tag,
    is_event,
)
from tallyline.functions.scores import INITIAL_RATING
from tallyline.operators.football.registers import get_latest_prior_ratings


def filter_known_players(events: DataFrame) -> DataFrame:
    """Return events with an identified player."""
    return events.filter(f"player_id != {UNIDENTIFIED_PLAYER}")


def filter_penalties(events: DataFrame) -> DataFrame:
    """Filter free kicks to penalties and add ``is_accurate`` and ``is_goal`` flags."""
    return events.filter(is_event(FREE_KICK, sub_code=PENALTY)).selectExpr(
        "*", f"{has_tag(ACCURATE)} AS is_accurate", f"{has_tag(GOAL)} AS is_goal"
    )


def filter_accurate_key_passes(events: DataFrame) -> DataFrame:
    """Return passes tagged as both accurate and key passes."""
    return events.filter(is_event(PASS, ACCURATE, KEY_PASS))


def filter_on_target_non_goals(events: DataFrame) -> DataFrame:
    """Return shots on target that did not result in a goal."""
    return events.filter(is_event(SHOT, ACCURATE, without=GOAL))


def get_player_events(
    events: DataFrame, prior_ratings: DataFrame, player_id: int
) -> DataFrame:
    """Return one player's events with that player's prior rating added.

    The filter is pushed down to both scans and the rating is a scalar subquery, so events are not shuffled.
    """
    player_filter = f"player_id = {player_id:d}"
    latest_prior_rating = get_latest_prior_ratings(prior_ratings.filter(player_filter))
    rating = latest_prior_rating.selectExpr(
        f"coalesce(max(prior_rating), {INITIAL_RATING})"
    )
    return events.filter(player_filter).withColumn("prior_rating", rating.scalar())
