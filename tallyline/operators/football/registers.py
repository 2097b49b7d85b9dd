"""Lookup tables referenced by events, deduplicated to one row per id."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import normalize_label, is_finite
from tallyline.functions.scores import INITIAL_RATING
from tallyline.operators.keyed import first_per_key, last_per_key, join_lookup


def deduplicate_match_records(match_records: DataFrame) -> DataFrame:
    """Return the first record for each ``match_id``, preserving any null fields."""
    deduplicated = first_per_key(
        match_records.filter("wy_id IS NOT NULL"), ["wy_id"], ["match_seq"]
    )
    return deduplicated.withColumnRenamed("wy_id", "match_id")


def with_match_record(df: DataFrame, match_records: DataFrame) -> DataFrame:
    """Left join each row to its match record, keeping unmatched rows."""
    return join_lookup(df, deduplicate_match_records(match_records), ["match_id"])


def get_latest_prior_ratings(prior_ratings: DataFrame) -> DataFrame:
    """Return each player's latest finite rating as ``prior_rating``, taking the highest on a tie."""
    valid_ratings = prior_ratings.filter(
        f"player_id IS NOT NULL AND {is_finite('rating')}"
    )
    latest = last_per_key(valid_ratings, ["player_id"], ["rated_at", "rating"])
    return latest.selectExpr("player_id", "rating AS prior_rating")


def with_prior_rating(df: DataFrame, prior_ratings: DataFrame) -> DataFrame:
    """Add each player's ``prior_rating``, defaulting to ``INITIAL_RATING``."""
    return join_lookup(
        df, get_latest_prior_ratings(prior_ratings), ["player_id"]
    ).selectExpr(
        *df.columns, f"coalesce(prior_rating, {INITIAL_RATING}) AS prior_rating"
    )


def get_player_roles(players: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the players with a non-null role, normalized as ``player_role``."""
    return players.filter("field_role IS NOT NULL").selectExpr(
        "player_id", f"{normalize_label('field_role')} AS player_role", *extra_cols
    )
