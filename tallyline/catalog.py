"""Registry of the batch jobs, streaming jobs and queries that can be run by name."""

import inspect

from tallyline.jobs import (
    archives,
    events,
    pairs,
    profiles,
    rosters,
    season,
    stored_scores,
)
from tallyline.jobs import cluster as cluster_jobs
from tallyline.plans import cluster, ingest, learning, live, rating, scoring
from tallyline.streaming import bursts, landing, matches, ratings, windows, workers

# Batch jobs take a SparkSession, an input directory and an output directory.
JOBS = {
    job.__name__: job
    for job in (
        rosters.load_player_profiles,
        rosters.load_teams,
        rosters.load_lists,
        rosters.merge_roster,
        profiles.update_profiles,
        pairs.rate_pair_list,
        archives.scan_archives,
        archives.export_feeds,
        archives.replay_archives,
        season.import_season,
        events.export_events,
        events.merge_feed_events,
        stored_scores.refresh_monthly_scores,
        cluster_jobs.report_latency,
        cluster_jobs.ingest_logs,
        cluster_jobs.load_requests,
        cluster_jobs.load_worker_configs,
    )
}

# Streaming jobs take a Stream.
STREAMS = {
    job.__name__: job
    for job in (
        landing.score_feed,
        landing.land_feed,
        landing.deduplicate_events,
        windows.match_window_metrics,
        windows.player_contribution,
        windows.player_event_counts,
        windows.sliding_player_form,
        windows.active_players,
        ratings.player_ratings,
        matches.current_matches,
        matches.match_totals,
        matches.top_players,
        matches.event_competitions,
        bursts.feed_bursts,
        workers.worker_latency,
        workers.lost_task_alerts,
    )
}

# Queries take a SparkSession and an input directory.
QUERIES = {
    name: query
    for module in (ingest, scoring, rating, live, cluster, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
