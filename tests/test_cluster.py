"""Test cluster latency and scheduling metrics against hand-computed results."""

from tallyline.plans import cluster
from tests.samples import (
    job_arrival_line,
    timestamp_at,
    task_completed_line,
    config,
    dispatch,
    finished,
    task_received_line,
    task_started_line,
    worker_line,
)
from tests.support import collect_sorted_rows


def test_task_latency_is_measured_from_latest_received_event(spark, tables):
    lines = [
        *(
            task_received_line(0, "1_M0"),
            task_started_line(1, "1_M0"),
            finished(3, "1_M0"),
        ),
        *(task_received_line(59.5, "2_M0"), finished(60.25, "2_M0")),
        *(
            task_received_line(0, "3_M0"),
            finished(1, "3_M0"),
            task_received_line(2, "3_M0"),
            finished(6, "3_M0"),
        ),
        *(
            task_received_line(0, "4_M0"),
            finished(1, "4_M0"),
            task_received_line(2, "4_M0"),
        ),
        finished(1, "5_M0"),
    ]
    result_df = cluster.task_latency(spark, tables(worker_log=lines))
    expected = [
        ("1_M0", 3),
        ("2_M0", 0.75),
        ("3_M0", 4),
        ("4_M0", None),
        ("5_M0", None),
    ]
    assert collect_sorted_rows(result_df, "task_id", "latency_s") == expected


def test_report_has_exact_medians_idle_workers_and_separate_runs(spark, tables):
    worker_log = [worker_line(0, "not a message", worker=2), finished(7, "0_R1", run=2)]
    for latency in (1, 2, 4, 9):
        worker_log += [
            task_received_line(0, f"0_R{latency}"),
            finished(latency, f"0_R{latency}"),
        ]
    master_log = [
        job_arrival_line(0, 0, [], ["0_R1"], run=2),
        job_arrival_line(0, 0, ["0_M0"], []),
    ]
    report_df = cluster.log_latency_report(
        spark, tables(master_log=master_log, worker_log=worker_log)
    )
    assert collect_sorted_rows(report_df) == [
        (1, 1, 4, 4, 3, 0, None, None),
        (1, 2, 0, 0, 0, 0, None, None),
        (2, 1, 0, 0, 0, 1, 7, 7),
    ]


def test_job_metrics_when_reduce_tasks_finish_out_of_order(spark, tables):
    finish_times = {"0_M0": 1, "0_R0": 8, "0_R1": 5}
    data_dir = tables(
        master_log=[job_arrival_line(0, 0, ["0_M0"], ["0_R0", "0_R1"])]
        + [task_completed_line(time, task) for task, time in finish_times.items()],
        worker_log=[finished(time, task) for task, time in finish_times.items()],
    )
    assert collect_sorted_rows(cluster.job_latency(spark, data_dir), "latency_s") == [
        (5,)
    ]
    assert collect_sorted_rows(
        cluster.job_completion(spark, data_dir), "elapsed_s"
    ) == [(8,)]
    assert collect_sorted_rows(cluster.job_critical_path(spark, data_dir)) == [
        (1, 0, "0_M0", "0_R0", 1, 7, 3)
    ]


def test_parses_large_task_list_without_truncation(spark, tables):
    map_task_ids = [f"0_M{index}" for index in range(100_000)]
    result_df = cluster.job_arrivals(
        spark,
        tables(master_log=[job_arrival_line(0, 0, map_task_ids, ["0_R9", "0_R2"])]),
    )
    assert collect_sorted_rows(result_df) == [
        (1, 0, timestamp_at(0), 100_000, 2, "0_R2")
    ]


def test_skips_lines_with_invalid_timestamps(spark, tables):
    # Synthetic log lines with deliberately corrupted timestamps.
    line = task_received_line(0, "0_M0")
    replacements = [
        ("02/29/2024", "02/29/2023"),
        ("2024", "0000"),
        ("23:59", "24:00"),
        (":00.", ":60."),
    ]
    invalid_lines = [
        {**line, "raw_line": line["raw_line"].replace(*replacement)}
        for replacement in replacements
    ]
    assert collect_sorted_rows(
        cluster.task_events(spark, tables(worker_log=[*invalid_lines, line])), "ts"
    ) == [(timestamp_at(0),)]


def test_reduce_dispatched_before_maps_complete_violates_barrier(spark, tables):
    lines = []
    for job_id, dispatch_time in enumerate([2, 3, 4]):
        lines += [
            job_arrival_line(0, job_id, [f"{job_id}_M0"], [f"{job_id}_R0"]),
            task_completed_line(3, f"{job_id}_M0"),
        ]
        lines += [dispatch(-1, f"{job_id}_R0"), dispatch(dispatch_time, f"{job_id}_R0")]
    audit_df = cluster.map_barrier_audit(spark, tables(master_log=lines))
    assert collect_sorted_rows(audit_df, "wait_s", "violated") == [
        (-1, True),
        (0, False),
        (1, False),
    ]


def test_events_with_equal_timestamps_are_applied_together(spark, tables):
    dispatches = [dispatch(time, "0_M0") for time in (0, 100, 200, 400)]
    data_dir = tables(
        master_log=[
            task_completed_line(200, "0_M0"),
            task_completed_line(300, "0_M0"),
            *dispatches,
        ],
        run_configs=[config(1, 4)],
    )
    periods_df = cluster.worker_overload_periods(spark, data_dir)
    assert collect_sorted_rows(periods_df) == [
        (1, 1, timestamp_at(100), timestamp_at(300), 2),
        (1, 1, timestamp_at(400), None, 2),
    ]
    assert collect_sorted_rows(cluster.worker_utilization(spark, data_dir)) == [
        (1, 1, 2, 600, 1.5),
        (1, 2, 0, 0, 0),
    ]
