"""Queries that fit a model. Predictive queries return predictions for the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.models import anomalies, football, placement, styles, task_latency
from tallyline.sources.tables import read_table, read_tables


def player_style_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster players into five playing styles by their four effectiveness ratios."""
    return styles.cluster_playing_styles(read_table(spark, folder, "match_events"))


def shot_goal_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a shot results in a goal."""
    return football.predict_goal_probabilities(
        *read_tables(spark, folder, "match_events", "prior_ratings")
    )


def match_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict home win, draw and away win probabilities."""
    tables = read_tables(spark, folder, "match_records", "players", "prior_ratings")
    return football.predict_outcome_probabilities(*tables)


def performance_forecast(
    spark: SparkSession, folder: str, first_day: str = "2024-03-01"
) -> DataFrame:
    """Forecast each player's match performance from pre-match features."""
    tables = read_tables(spark, folder, "match_events", "players", "prior_ratings")
    return football.forecast_performances(*tables, first_day)


def rating_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a curve of rating against age for each role."""
    return football.fit_age_curves(
        *read_tables(spark, folder, "prior_ratings", "players")
    )


def task_latency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a task's latency from the features available when its worker receives it."""
    return task_latency.predict_task_latencies(read_table(spark, folder, "worker_log"))


def placement_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a run's placement policy from its dispatches."""
    return placement.predict_placements(
        *read_tables(spark, folder, "master_log", "run_configs")
    )


def run_anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each run and worker by its most anomalous metric."""
    tables = read_tables(spark, folder, "master_log", "worker_log", "run_configs")
    return anomalies.find_anomalies(*tables)
