"""Queries that select, score and rank the stored match events."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.events import (
    DUEL,
    FREE_KICK,
    PASS,
    SHOT,
    TAG_LIST,
    UNIDENTIFIED_PLAYER,
    is_event,
)
from tallyline.functions.scores import CORRECTED, METRICS, STANDARD, Formulas
from tallyline.jobs import stored_scores
from tallyline.operators.football import events, reports, scores
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table, read_tables


def penalty_kicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all penalty kicks with accuracy and goal flags."""
    penalties_df = events.filter_penalties(read_table(spark, folder, "match_events"))
    return penalties_df.select(
        "event_seq", "match_id", "player_id", "is_accurate", "is_goal"
    )


def accurate_key_passes(spark: SparkSession, folder: str) -> DataFrame:
    """Return passes that have both the accurate and key-pass tags."""
    passes_df = events.filter_accurate_key_passes(
        read_table(spark, folder, "match_events")
    )
    return passes_df.select("event_seq", "match_id", "player_id", "ts")


def on_target_non_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-target shots without the goal tag."""
    shots_df = events.filter_on_target_non_goals(
        read_table(spark, folder, "match_events")
    )
    return shots_df.select("event_seq", "match_id", "player_id", "ts")


def single_player_events(
    spark: SparkSession, folder: str, player_id: int = UNIDENTIFIED_PLAYER
) -> DataFrame:
    """Return one player's events with their prior rating."""
    events_df = events.get_player_events(
        *read_tables(spark, folder, "match_events", "prior_ratings"), player_id
    )
    return events_df.selectExpr(
        "event_seq",
        "match_id",
        "event_code",
        "ts",
        f"{TAG_LIST} AS tag_list",
        "prior_rating",
    )


def pass_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's season pass accuracy, with extra weight on key passes."""
    return _season_scores_for_code(spark, folder, PASS).selectExpr(
        "player_id",
        "passes",
        "accurate_passes AS accurate",
        "accurate_key_passes AS accurate_key",
        "neutral_passes AS neutral",
        "pass_accuracy",
    )


def duel_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each player's duels that were won or neutral."""
    return _season_scores_for_code(spark, folder, DUEL).selectExpr(
        "player_id",
        "duels",
        "won_duels AS won",
        "neutral_duels AS neutral",
        "duel_effectiveness",
    )


def free_kick_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's ratio of accurate free kicks and penalties to total free kicks."""
    return _season_scores_for_code(spark, folder, FREE_KICK).selectExpr(
        "player_id",
        "free_kicks",
        "accurate_free_kicks AS accurate",
        "penalties",
        "free_kick_effectiveness",
    )


def shot_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's shot effectiveness, with on-target shots split into goals and non-goals."""
    return _season_scores_for_code(spark, folder, SHOT).selectExpr(
        "player_id",
        "shots",
        "on_target_goals",
        "on_target_non_goals",
        "shot_effectiveness",
    )


def _season_scores_for_code(spark: SparkSession, folder: str, code: int) -> DataFrame:
    filtered_df = read_table(spark, folder, "match_events").filter(is_event(code))
    return scores.score(filtered_df, ["player_id"])


def fouls_and_own_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Count fouls and own goals per match."""
    match_scores_df = scores.score(
        read_table(spark, folder, "match_events"), ["match_id"]
    )
    return match_scores_df.select("match_id", "fouls", "own_goals")


def player_match_scores(
    spark: SparkSession, folder: str, formulas: Formulas = STANDARD
) -> DataFrame:
    """Compute metrics, contribution and performance per player and match."""
    scores_df = scores.score_player_matches(
        read_table(spark, folder, "match_events"), formulas
    )
    return scores_df.selectExpr(
        "player_id", "match_id", *METRICS, "contribution", "performance"
    )


def player_match_scores_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute player match scores with the corrected formulas.

    These treat key passes consistently, give neutral duels half weight and include duels in contribution.
    """
    return player_match_scores(spark, folder, CORRECTED)


def incremental_score_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh monthly player scores incrementally over three batches of events."""
    monthly_scores_df = stored_scores.refresh_monthly_scores(
        spark, folder, scratch_folder(spark)
    )
    return monthly_scores_df.select(
        "player_id", "month_start", "event_count", "contribution", "performance"
    )


def team_match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics per team and match, with the team name, competition and side."""
    tables = read_tables(spark, folder, "match_events", "match_records", "teams")
    return reports.compute_team_match_scores(*tables)


def competition_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the four effectiveness ratios by team within competition, by competition and overall."""
    return reports.build_competition_rollup(
        *read_tables(spark, folder, "match_events", "match_records")
    )


def competition_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten players in each competition by mean match performance."""
    tables = read_tables(spark, folder, "match_events", "match_records", "players")
    return reports.competition_leaderboard(*tables)


def role_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentile rank of each player's season contribution within their role."""
    return reports.compute_role_percentiles(
        *read_tables(spark, folder, "match_events", "players")
    )


def approx_performance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match performance quantiles for each role."""
    return reports.estimate_performance_quantiles(
        *read_tables(spark, folder, "match_events", "players")
    )


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active players per day and over the trailing four weeks."""
    return reports.active_players(read_table(spark, folder, "match_events"))
