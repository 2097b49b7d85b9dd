"""Queries that run a streaming job over the available input and return its stored output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.archives import replay_archives
from tallyline.sources.deliveries import split_into_ranges, append_to_input_table
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table
from tallyline.streaming import bursts, landing, matches, ratings, windows, workers
from tallyline.streaming.runner import Stream


def _create_stream(spark: SparkSession, folder: str) -> Stream:
    work_folder = scratch_folder(spark)
    return Stream(spark, folder, f"{work_folder}/output", f"{work_folder}/checkpoint")


def live_feed_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live feed's overall contribution score per five-second window."""
    return landing.score_feed(_create_stream(spark, folder)).select(
        "window_start",
        "event_count",
        "pass_accuracy",
        "free_kick_effectiveness",
        "shot_effectiveness",
        "contribution",
    )


def feed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return the route assigned to each line."""
    return landing.land_feed(_create_stream(spark, folder))


def stream_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate live events by dropping redelivered records."""
    deduplicated_df = landing.deduplicate_events(_create_stream(spark, folder))
    return deduplicated_df.select(
        "line_id", "ts", "record_id", "match_id", "player_id", "event_code"
    )


def live_player_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Update each player's rating incrementally across five-second windows."""
    return ratings.player_ratings(_create_stream(spark, folder))


def live_player_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each player's contribution per five-second window of the live feed."""
    return windows.player_contribution(_create_stream(spark, folder))


def stream_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all six metrics per live match and five-second window."""
    return windows.match_window_metrics(_create_stream(spark, folder))


def archive_replay_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Replay archives as feeds, with five seconds between matches, and compute the windowed metrics."""
    replay_folder = scratch_folder(spark)
    replay_archives(spark, folder, replay_folder)
    return windows.match_window_metrics(_create_stream(spark, replay_folder))


def stream_player_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count live events per player and window."""
    return windows.player_event_counts(_create_stream(spark, folder))


def stream_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active players in each window, flagging first appearances."""
    return windows.active_players(_create_stream(spark, folder))


def stream_sliding_player_form(spark: SparkSession, folder: str) -> DataFrame:
    """Score each player over a twenty-second window that slides every five seconds."""
    return windows.sliding_player_form(_create_stream(spark, folder))


def feed_match_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's match records into the match table and return the result."""
    return matches.current_matches(_create_stream(spark, folder))


def stream_checkpoint_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running totals per live match, stopping halfway and resuming from the checkpoint."""
    stream = _create_stream(spark, folder)
    staged_stream = replace(stream, source=scratch_folder(spark))
    totals_df = None
    for _, batch_df in split_into_ranges(
        read_table(spark, folder, "feed_lines"), "line_id", 2
    ):
        append_to_input_table(batch_df, staged_stream.source, "feed_lines")
        totals_df = matches.match_totals(staged_stream)
    return matches.match_totals(stream) if totals_df is None else totals_df


def stream_match_top_players(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three registered players by performance in each live match."""
    return matches.top_players(_create_stream(spark, folder))


def stream_event_match_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each live event to its match announcement on the same feed to add the competition."""
    return matches.event_competitions(_create_stream(spark, folder))


def stream_feed_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feed's bursts, defined as session windows with a five-second gap."""
    return bursts.feed_bursts(_create_stream(spark, folder))


def stream_worker_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each worker's task latency and open task count from its log stream."""
    return workers.worker_latency(_create_stream(spark, folder))


def stream_lost_task_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dispatched tasks that did not finish within thirty seconds, once both logs have ended."""
    return workers.lost_task_alerts(_create_stream(spark, folder)).drop("due_at")
