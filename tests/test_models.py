"""Tests for model accuracy on held-out data and for data leakage."""

import numpy as np
import pytest

from tallyline.models import anomalies, football, placement, styles, task_latency
from tallyline.plans import learning, learning_sql
from tallyline.sources.tables import read_table, read_tables
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def mean_squared_error(actual, predicted):
    return np.mean((np.asarray(actual, float) - predicted) ** 2)


def test_goal_model_beats_goal_rate_baseline(spark, large_tables):
    result_df = learning.shot_goal_model(spark, large_tables)
    assert_matches_sql(result_df, large_tables, learning_sql.HELD_OUT_SHOTS)
    [(goal_rate,)] = run_sql(large_tables, learning_sql.TRAINING_GOAL_RATE)[1]
    _, goals, probabilities = np.array(collect_sorted_rows(result_df)).T
    assert mean_squared_error(goals, probabilities) <= 0.95 * mean_squared_error(
        goals, goal_rate
    )


def test_goal_probabilities_ignore_held_out_tags(spark, awkward_tables):
    events_df, priors_df = read_tables(
        spark, awkward_tables, "match_events", "prior_ratings"
    )
    masked_df = events_df.selectExpr(
        "* EXCEPT (tags)", "if(match_id % 5 = 0, NULL, tags) AS tags"
    )
    predictions, masked_predictions = (
        collect_sorted_rows(
            football.predict_goal_probabilities(df, priors_df),
            "event_seq",
            "goal_probability",
        )
        for df in (events_df, masked_df)
    )
    assert predictions and all(0 <= probability <= 1 for _, probability in predictions)
    assert_same_rows(predictions, masked_predictions, 1e-6)


def test_outcome_model_beats_class_prior_baseline(spark, large_tables):
    result_df = learning.match_outcome_model(spark, large_tables)
    assert_matches_sql(result_df, large_tables, learning_sql.HELD_OUT_MATCHES)
    [class_priors] = run_sql(large_tables, learning_sql.TRAINING_OUTCOME_SHARES)[1]
    rows = collect_sorted_rows(result_df)
    actual = [
        [row[1] == outcome for outcome in ("home", "draw", "away")] for row in rows
    ]
    probabilities = np.array([row[2:] for row in rows])
    assert probabilities.sum(1) == pytest.approx(1)
    assert mean_squared_error(actual, probabilities) <= 0.98 * mean_squared_error(
        actual, class_priors
    )


def test_outcomes_are_predicted_without_training_matches_or_ratings(spark, tables):
    folder = tables(
        match_records=[{"wy_id": 5, "outcome": "draw"}, {"wy_id": 10, "outcome": "won"}]
    )
    rows = collect_sorted_rows(learning.match_outcome_model(spark, folder))
    assert_same_rows(rows, [(5, "draw", 1 / 3, 1 / 3, 1 / 3)])


def test_forecasts_beat_training_mean_baseline(spark, large_tables):
    result_df = learning.performance_forecast(spark, large_tables)
    assert_matches_sql(result_df, large_tables, learning_sql.HELD_OUT_PERFORMANCES)
    [(training_mean,)] = run_sql(large_tables, learning_sql.TRAINING_MEAN_PERFORMANCE)[
        1
    ]
    *_, actual, forecast = np.array(collect_sorted_rows(result_df)).T
    assert mean_squared_error(actual, forecast) <= 0.985 * mean_squared_error(
        actual, training_mean
    )


def test_forecasts_ignore_concurrent_and_future_matches(spark, awkward_tables):
    events_df, *lookup_dfs = read_tables(
        spark, awkward_tables, "match_events", "players", "prior_ratings"
    )
    timestamped_df = events_df.selectExpr(
        "* EXCEPT (ts)", "timestamp_seconds(pmod(match_id, 4) * 86400) AS ts"
    )
    masked_df = timestamped_df.selectExpr(
        "* EXCEPT (tags)", "if(pmod(match_id, 4) >= 2, NULL, tags) AS tags"
    )
    forecasts, masked_forecasts = (
        collect_sorted_rows(
            football.forecast_performances(df, *lookup_dfs, "1970-01-03").filter(
                "match_id % 4 = 2"
            ),
            "player_id",
            "match_id",
            "forecast",
        )
        for df in (timestamped_df, masked_df)
    )
    assert forecasts and np.isfinite(forecasts).all()
    assert_same_rows(forecasts, masked_forecasts, 1e-6)


@pytest.mark.parametrize("tables_name", ["small_tables", "awkward_tables"])
def test_age_curves_match_numpy_polynomial_fit(spark, request, tables_name):
    folder = request.getfixturevalue(tables_name)
    expected = [
        (
            role,
            age,
            len(points),
            np.polynomial.Polynomial.fit(*np.array(points).T, 2)(age),
        )
        for role, points in run_sql(folder, learning_sql.RATINGS_BY_AGE)[1]
        for age in range(18, 37)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(learning.rating_age_curve(spark, folder)), expected
    )


def test_style_clusters_have_low_within_cluster_variance(spark, small_tables):
    result_df = learning.player_style_clusters(spark, small_tables)
    assert_matches_sql(result_df, small_tables, learning_sql.STYLE_FEATURES)
    rows = np.array(collect_sorted_rows(result_df))
    features = rows[:, 1:5]
    cluster_ids = rows[:, 5].astype(int)
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(0) for cluster_id in range(5)]
    )
    nearest_cluster_ids = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert np.mean(nearest_cluster_ids == cluster_ids) >= 0.95
    assert mean_squared_error(
        features, centroids[cluster_ids]
    ) <= 0.5 * mean_squared_error(features, features.mean(0))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_style_clusters(spark, tables, distinct):
    on_target_counts = [*range(distinct), *[0] * 200]
    shots = [
        samples.event(
            10, 1801 if shot_index < on_target_count else 1802, player=player_id
        )
        for player_id, on_target_count in enumerate(on_target_counts, 1)
        for shot_index in range(20)
    ]
    result_df = styles.cluster_playing_styles(
        read_table(spark, tables(match_events=shots), "match_events")
    )
    pairs = set(collect_sorted_rows(result_df, "cluster_id", "shot_effectiveness"))
    assert sorted(cluster_id for cluster_id, _ in pairs) == list(range(distinct))


def test_latency_model_beats_declared_duration_baseline(spark, large_tables):
    result_df = learning.task_latency_model(spark, large_tables)
    declared, actual, predicted = np.array(
        collect_sorted_rows(result_df, "duration", "latency_s", "predicted_s")
    ).T
    assert_matches_sql(result_df, large_tables, learning_sql.HELD_OUT_TASKS)
    assert np.abs(actual - predicted).mean() <= 0.9 * np.abs(actual - declared).mean()


def test_latency_predictions_ignore_events_at_or_after_task_receipt(spark, tables):
    def make_task_lines(task_id, start, latency, worker_id=1, run_id=5):
        task_key = (task_id, worker_id, run_id)
        return [
            samples.task_received_line(start, *task_key),
            samples.finished(start + latency, *task_key),
        ]

    base_lines = make_task_lines("0_M0", 0, 1.5)
    for job_id in range(30):
        base_lines += make_task_lines(
            f"{job_id}_M0", job_id, 0.7 + job_id % 3 / 2, worker_id=job_id % 3, run_id=1
        )

    def predict_latency(lines):
        log_df = read_table(spark, tables(worker_log=base_lines + lines), "worker_log")
        result_df = task_latency.predict_task_latencies(log_df).filter(
            "task_id = '1_M0'"
        )
        return collect_sorted_rows(result_df, "predicted_s")[0][0]

    baseline = predict_latency(make_task_lines("1_M0", 10, 1))
    assert baseline == pytest.approx(1.5, rel=0.1)
    lookahead_lines = (
        make_task_lines("1_M0", 10, 0)
        + make_task_lines("2_M0", 1, 9)
        + make_task_lines("0_M0", 20, 0.5)
    )
    assert predict_latency(lookahead_lines) == pytest.approx(baseline)


def test_placement_classifier_is_accurate_with_held_out_labels_masked(
    spark, large_tables
):
    master_log_df, configs_df = read_tables(
        spark, large_tables, "master_log", "run_configs"
    )
    actual = dict(run_sql(large_tables, learning_sql.TRUE_PLACEMENTS)[1])
    masked_df = configs_df.selectExpr(
        "* EXCEPT (placement)",
        "if(run_id % 5 = 0 AND placement != '', 'RR', placement) placement",
    )
    rows = collect_sorted_rows(placement.predict_placements(master_log_df, masked_df))
    assert len(rows) >= 50
    assert (
        np.mean([actual[run_id] == predicted for run_id, _, predicted in rows]) >= 0.7
    )


def test_placement_is_predicted_for_every_eligible_held_out_run(spark, tables):
    folder = tables(
        master_log=[
            samples.dispatch(0, "0_M0", worker=9, run=run_id)
            for run_id in (1, 5, 10, 15)
        ],
        run_configs=[
            samples.config(2, run=1),
            samples.config(run=5, placement=" ll"),
            samples.config(None, run=10, placement="Random"),
            samples.config(2, run=15, placement="FIFO"),
            samples.config(2, run=20),
        ],
    )
    rows = collect_sorted_rows(learning.placement_classifier(spark, folder))
    assert [row[:2] for row in rows] == [(5, "LL"), (10, "RANDOM")]
    assert {row[2] for row in rows} <= set(placement.PLACEMENTS)


def test_find_anomalies_flags_exactly_the_injected_faults(spark, tables):
    master_log, worker_log = [], []
    for run_id in range(20):
        for job_id in range(60):
            task_id = f"{job_id}_M0"
            start = 10 * job_id
            worker_key = (job_id % 2 + 1, run_id)
            master_log += [samples.dispatch(start, task_id, *worker_key)]
            master_log += [
                samples.task_completed_line(
                    start + (99 if worker_key == (1, 11) else 1), task_id, *worker_key
                )
            ]
            worker_log += [samples.task_received_line(start, task_id, *worker_key)]
            if job_id != run_id and not (worker_key == (1, 3) and job_id > 20):
                worker_log += [
                    samples.finished(
                        start + (5 if worker_key == (2, 7) else 1), task_id, *worker_key
                    )
                ]
    master_log += [
        samples.master_line(0, "ERROR OCCURED [error_message: full]", run=9)
    ] * 15
    configs = [samples.config(2, 2, run=run_id) for run_id in range(20)]
    folder = tables(master_log=master_log, worker_log=worker_log, run_configs=configs)

    result_df = anomalies.find_anomalies(
        *read_tables(spark, folder, "master_log", "worker_log", "run_configs")
    )
    rows = collect_sorted_rows(result_df, "run_id", "worker_id", "signal", "is_anomaly")
    assert len(rows) == 20 * 3
    assert [row[:3] for row in rows if row[3]] == [
        (3, 1, "lost_tasks"),
        (7, 2, "slow_tasks"),
        (9, None, "errors"),
        (11, 1, "overbooked_tasks"),
    ]
