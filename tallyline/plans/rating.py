"""Queries that rate players, pairs, lineups and teams."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs import profiles
from tallyline.operators.football import networks, pairs, ratings
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table, read_tables


def player_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Average each player's season performance with their prior rating."""
    return ratings.compute_season_ratings(
        *read_tables(spark, folder, "match_events", "prior_ratings")
    )


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's rating before and after each of their matches."""
    history_df = ratings.rating_history(read_table(spark, folder, "match_events"))
    return history_df.select(
        "player_id", "match_id", "match_no", "performance", "rating_before", "rating"
    )


def player_recent_form(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a five-match rolling average of each player's performance."""
    return ratings.compute_recent_form(read_table(spark, folder, "match_events"))


def player_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert player profiles from a season of matches and return the stored result."""
    return profiles.update_profiles(spark, folder, scratch_folder(spark))


def lineup_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lineup's mean pre-match rating."""
    return ratings.compute_lineup_strength(
        *read_tables(spark, folder, "match_events", "prior_ratings")
    )


def player_pair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each teammate pair with both players' ratings and their initial chemistry."""
    players_df, events_df, priors_df = read_tables(
        spark, folder, "players", "match_events", "prior_ratings"
    )
    return pairs.build_teammate_pairs(
        ratings.with_season_rating(players_df, events_df, priors_df)
    )


def player_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    """Score the chemistry of passing partners by the similarity of their rating changes."""
    return pairs.chemistry(*read_tables(spark, folder, "match_events", "prior_ratings"))


def passing_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's influence in the graph of completed passes."""
    return networks.compute_passing_influence(read_table(spark, folder, "match_events"))


def teammate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the teammate graph, including links through transfers."""
    return networks.find_teammate_groups(read_table(spark, folder, "match_events"))


def opponent_adjusted_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Rate teams by their contribution margins, adjusted for opponent strength."""
    return networks.compute_opponent_adjusted_strength(
        read_table(spark, folder, "match_events")
    )
