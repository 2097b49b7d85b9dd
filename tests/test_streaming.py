"""Tests for streaming jobs across batches, restarts and retries. Malformed lines are synthetic."""

import json
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from tallyline.catalog import STREAMS
from tallyline.plans import live_sql
from tallyline.sources import store
from tallyline.sources.store import Table
from tallyline.streaming import bursts, landing, matches, ratings, windows, workers
from tallyline.streaming.runner import Stream
from tests import awkward, samples
from tests.samples import timestamp_at, feed_event, feed_line
from tests.support import (
    add_rows,
    assert_matches_sql,
    collect_sorted_rows,
    run_cases_concurrently,
    settings,
)

FINAL_RESULT_SQL = {
    "score_feed": live_sql.LIVE_FEED_SCORING,
    "land_feed": live_sql.FEED_LANDING,
    "deduplicate_events": live_sql.STREAM_EVENT_DEDUP,
    "match_window_metrics": live_sql.STREAM_WINDOW_METRICS,
    "player_contribution": live_sql.LIVE_PLAYER_CONTRIBUTION,
    "player_event_counts": live_sql.STREAM_PLAYER_EVENT_COUNTS,
    "sliding_player_form": live_sql.STREAM_SLIDING_PLAYER_FORM,
    "active_players": live_sql.STREAM_ACTIVE_PLAYERS,
    "player_ratings": live_sql.LIVE_PLAYER_RATINGS,
    "current_matches": live_sql.FEED_MATCH_UPSERT,
    "match_totals": live_sql.STREAM_CHECKPOINT_RESUME,
    "top_players": live_sql.STREAM_MATCH_TOP_PLAYERS,
    "event_competitions": live_sql.STREAM_EVENT_MATCH_JOIN,
    "feed_bursts": live_sql.STREAM_FEED_BURSTS,
    "worker_latency": live_sql.STREAM_WORKER_LATENCY,
    "lost_task_alerts": live_sql.STREAM_LOST_TASK_ALERTS,
}


class FailAfterWrite(Stream):
    """Stream that fails after writing a batch's output, before Spark commits the batch."""

    def run(self, df, process_batch):
        def process_batch_then_fail(batch_df, label):
            process_batch(batch_df, label)
            raise ConnectionError("pulled the plug")

        super().run(df, process_batch_then_fail)


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def create_stream(spark, base_dir):
    return Stream(
        spark, *(str(base_dir / name) for name in ("input", "output", "checkpoint"))
    )


@pytest.fixture
def stream(spark, tmp_path):
    return create_stream(spark, tmp_path)


def append_feed_lines(stream, *lines, first_id=1):
    numbered_lines = [
        {**line, "line_id": line_id} for line_id, line in enumerate(lines, first_id)
    ]
    add_rows(stream.source, "feed_lines", numbered_lines)


def run_with_interruptions(job, stream):
    """Run a job on three chunks of out-of-order input, stopping after the first and failing during the second."""
    tables = awkward.generate_tables(seed=2)
    streaming_tables = {
        table: tables.pop(table) for table in ("feed_lines", "master_log", "worker_log")
    }
    for table, rows in tables.items():
        add_rows(stream.source, table, rows)

    def append_chunk(row_slice):
        for table, rows in streaming_tables.items():
            add_rows(stream.source, table, rows[row_slice])

    append_chunk(slice(300))
    job(stream)
    append_chunk(slice(300, -12))
    with pytest.raises(StreamingQueryException, match="pulled the plug"):
        job(FailAfterWrite(**vars(stream)))
    append_chunk(slice(-12, None))
    return job(stream), stream.source


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("interrupted")
    return run_cases_concurrently(
        request,
        lambda name: run_with_interruptions(
            STREAMS[name], create_stream(spark, base_dir / name)
        ),
    )


@pytest.mark.parametrize("name", STREAMS)
def test_result_matches_sql_after_out_of_order_batches_restart_and_retry(
    interrupted, name
):
    assert_matches_sql(*interrupted[name].result(), FINAL_RESULT_SQL[name])


def test_resuming_output_with_different_checkpoint_raises(stream):
    append_feed_lines(stream, feed_line(feed_event()))
    matches.match_totals(stream)
    with pytest.raises(ValueError, match="another checkpoint"):
        matches.match_totals(replace(stream, checkpoint=f"{stream.checkpoint}-new"))


def test_ratings_are_recomputed_from_late_window_onward(stream):
    add_rows(stream.source, "prior_ratings", [{"player_id": 7, "rating": 1.0}])
    append_feed_lines(
        stream, *(feed_line(feed_event(2), second) for second in (0, 5, 100))
    )
    assert collect_sorted_rows(ratings.player_ratings(stream)) == [
        (7, 3, timestamp_at(100), 0.125)
    ]
    append_feed_lines(stream, feed_line(feed_event(8, 1801, 302), time=50), first_id=4)
    assert collect_sorted_rows(ratings.player_ratings(stream)) == [
        (7, 4, timestamp_at(100), 0.25)
    ]
    updated_df = Table(stream.spark, stream.path("rating_history")).written_as(
        "batch-1"
    )
    assert collect_sorted_rows(updated_df, "window_start", "rating") == [
        (timestamp_at(50), 0.5),
        (timestamp_at(100), 0.25),
    ]


def test_restart_does_not_reread_processed_files(stream):
    append_feed_lines(stream, feed_line(feed_event(8)), feed_line(feed_event(2)))
    matches.match_totals(stream)
    [processed_file] = Path(stream.source, "feed_lines.parquet").iterdir()
    processed_file.write_text("no longer readable")
    append_feed_lines(stream, feed_line(feed_event(8)), first_id=3)
    for _ in range(2):
        assert collect_sorted_rows(
            matches.match_totals(stream), "event_count", "passes", "fouls"
        ) == [(3, 2, 1)]


def test_landing_routes_combined_event_and_match_line_to_both_tables_and_stores_rejects(
    spark, stream
):
    event_and_match = feed_event(competitionId=4, wyId=200)
    append_feed_lines(
        stream, feed_line(event_and_match), feed_line('{"eventId": 8'), feed_line("{}")
    )
    landing.land_feed(stream)

    def collect_table_rows(name, *columns):
        return collect_sorted_rows(Table(spark, stream.path(name)).read(), *columns)

    assert collect_table_rows("events", "line_id", "match_id") == [(1, 100)]
    assert collect_table_rows("matches", "line_id", "wy_id") == [(1, 200)]
    assert collect_table_rows("rejects", "route", "raw_line") == [
        ("other", "{}"),
        ("rejected", '{"eventId": 8'),
    ]


def test_batch_writes_only_updated_windows(stream, capsys):
    append_feed_lines(
        stream, feed_line(feed_event(2), time=0), feed_line(feed_event(2), time=5)
    )
    append_feed_lines(
        stream,
        feed_line(feed_event(2), time=9),
        feed_line(feed_event(2), time=10),
        first_id=3,
    )
    result_df = windows.match_window_metrics(
        replace(stream, files_per_batch=1, echo=True)
    )
    assert capsys.readouterr().out.count("own_goals") == 2
    assert collect_sorted_rows(result_df, "window_start", "fouls") == [
        (timestamp_at(0), 1),
        (timestamp_at(5), 2),
        (timestamp_at(10), 1),
    ]
    table = stream.table("match_window_metrics", ["window_start", "match_id"])
    assert [table.written_as(label).count() for label in table.labels] == [2, 2]


def test_job_with_trigger_interval_processes_new_input_until_stopped(spark, stream):
    def wait_for_batch(label):
        deadline = time.monotonic() + 120
        while label not in Table(spark, f"{stream.output}/match_totals").labels:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    append_feed_lines(stream, feed_line(feed_event()))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            matches.match_totals, replace(stream, interval="200 milliseconds")
        )
        try:
            wait_for_batch("batch-0")
            append_feed_lines(stream, feed_line(feed_event()), first_id=2)
            wait_for_batch("batch-1")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(future.result(), "event_count") == [(2,)]


def test_watermark_drops_events_for_expired_windows(stream):
    watermarked = replace(stream, lateness="1 minute")
    append_feed_lines(
        watermarked, feed_line(feed_event(), time=0), feed_line(feed_event(), time=300)
    )
    windows.player_event_counts(watermarked)
    append_feed_lines(
        watermarked,
        feed_line(feed_event(), time=1),
        feed_line(feed_event(), time=290),
        first_id=3,
    )
    counts = collect_sorted_rows(
        windows.player_event_counts(watermarked), "window_start", "event_count"
    )
    assert counts == [
        (timestamp_at(0), 1),
        (timestamp_at(290), 1),
        (timestamp_at(300), 1),
    ]


def test_late_event_merges_adjacent_bursts(stream):
    append_feed_lines(
        stream, feed_line(feed_event(), time=0), feed_line(feed_event(), time=10)
    )
    assert collect_sorted_rows(bursts.feed_bursts(stream), "event_count") == [
        (1,),
        (1,),
    ]
    append_feed_lines(stream, feed_line(feed_event(matchId=101), time=5), first_id=3)
    assert collect_sorted_rows(bursts.feed_bursts(stream)) == [
        (1, timestamp_at(0), timestamp_at(10), 3, 2, 0)
    ]


def test_dispatch_is_pending_until_timeout_and_late_arriving_completion_retracts_alert(
    spark, stream
):
    def process_worker_logs(*lines):
        add_rows(stream.source, "worker_log", list(lines))
        workers.lost_task_alerts(stream)
        tables = (Table(spark, stream.path(name)) for name in ("pending", "alerts"))
        return [collect_sorted_rows(table.read(), "task_id") for table in tables]

    add_rows(
        stream.source,
        "master_log",
        [samples.dispatch(0, "0_M0"), samples.dispatch(20, "0_M1")],
    )
    assert process_worker_logs(samples.finished(30, "0_M0", worker=2)) == [
        [("0_M0",), ("0_M1",)],
        [],
    ]
    assert process_worker_logs(samples.task_received_line(31, "9_M0", run=500)) == [
        [("0_M1",)],
        [("0_M0",)],
    ]
    assert process_worker_logs(samples.finished(30, "0_M0")) == [[("0_M1",)], []]


def test_first_seen_times_are_persisted_after_each_batch(spark, stream):
    for line_id, (second, first_seen) in enumerate([(10, 10), (20, 10), (0, 0)]):
        append_feed_lines(stream, feed_line(feed_event(), second), first_id=line_id)
        windows.active_players(stream)
        assert collect_sorted_rows(Table(spark, stream.path("debuts")).read()) == [
            (7, timestamp_at(first_seen))
        ]


def run_long_stream(job, stream):
    """Process one long scheduler run and a feed with out-of-order match IDs in 30-minute event-time batches."""
    add_rows(stream.source, "players", [{"player_id": 7}])
    add_rows(stream.source, "prior_ratings", [])
    for batch_id in range(7):
        second = 1800 * batch_id
        task_id = f"{5000 * batch_id}_M0"
        match_id = batch_id * 3 % 7 * 1000
        append_feed_lines(
            stream, feed_line(feed_event(matchId=match_id), second), first_id=batch_id
        )
        add_rows(stream.source, "master_log", [samples.dispatch(second, task_id)])
        add_rows(
            stream.source, "worker_log", [samples.task_received_line(second, task_id)]
        )
    job(replace(stream, files_per_batch=1))


def test_files_read_per_batch_stay_bounded(spark, tmp_path, monkeypatch):
    reads_by_job = defaultdict(list)
    original_load = Table._load
    original_run = Stream.run

    def instrumented_load(table, dirs):
        if batch_reads := reads_by_job[Path(table.path).parent.parent.name]:
            batch_reads[-1] += len(dirs)
        return original_load(table, dirs)

    def instrumented_run(stream, df, process_batch):
        batch_reads = reads_by_job[Path(stream.output).parent.name]
        original_run(
            stream,
            df,
            lambda batch_df, label: batch_reads.append(0)
            or process_batch(batch_df, label),
        )
        batch_reads.append(0)

    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    monkeypatch.setattr(Table, "_load", instrumented_load)
    monkeypatch.setattr(Stream, "run", instrumented_run)
    job_names = (
        "lost_task_alerts",
        "worker_latency",
        "event_competitions",
        "top_players",
        "player_ratings",
    )
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda name: run_long_stream(
                    STREAMS[name], create_stream(spark, tmp_path / name)
                ),
                job_names,
            )
        )
    for name in job_names:
        *batch_reads, _final_result_reads = reads_by_job[name]
        assert len(batch_reads) == 7 and 0 < max(batch_reads[5:]) <= max(
            batch_reads[:5]
        ), (name, batch_reads)


def count_data_files(stream, table_name):
    return len(Table(stream.spark, stream.path(table_name)).read().inputFiles())


def test_worker_latency_avoids_small_files_for_many_short_runs(stream):
    runs = range(0, 4000, 100)
    received_lines = [
        samples.task_received_line(0, task, run=run)
        for run in runs
        for task in ("0_M0", "0_M1")
    ]
    add_rows(
        stream.source,
        "worker_log",
        received_lines + [samples.finished(2, "0_M0", run=run) for run in runs],
    )
    assert collect_sorted_rows(workers.worker_latency(stream)) == [
        (run, 1, 1, 1, 2, 2) for run in runs
    ]
    assert (
        count_data_files(stream, "task_times")
        == count_data_files(stream, "latency_subtotals")
        == 1
    )


def test_top_players_avoids_small_files_and_reranks_updated_matches(stream):
    match_ids = range(0, 40_000, 1000)
    add_rows(
        stream.source, "players", [{"player_id": player} for player in range(1, 5)]
    )
    passes = [
        feed_event(8, matchId=match, playerId=player)
        for match in match_ids
        for player in range(1, 5)
    ]
    append_feed_lines(stream, *map(feed_line, passes))
    matches.top_players(stream)
    assert count_data_files(stream, "match_performances") == 1

    append_feed_lines(
        stream, feed_line(feed_event(8, 1801, matchId=0, playerId=4)), first_id=1000
    )
    rankings = {match: (1, 2, 3) for match in match_ids} | {0: (4, 1, 2)}
    expected = [
        (match, *ranked_player)
        for match in match_ids
        for ranked_player in enumerate(rankings[match], 1)
    ]
    assert (
        collect_sorted_rows(
            matches.top_players(stream), "match_id", "place", "player_id"
        )
        == expected
    )


def test_lost_task_alerts_avoids_small_files_and_evaluates_each_dispatch(stream):
    runs = range(0, 4000, 100)
    sent_at = {
        "0_M0": [10],
        "0_M1": [10],
        "0_M2": [10, 11],
        "0_M3": [10, 12],
        "0_M4": [10, 11],
        "0_M5": [10],
    }
    finished_at = {
        "0_M0": [9],
        "0_M1": [40],
        "0_M2": [10],
        "0_M3": [10],
        "0_M4": [41],
        "0_M5": [20, 99],
    }
    for log, make_line, times in (
        ("master_log", samples.dispatch, sent_at),
        ("worker_log", samples.finished, finished_at),
    ):
        lines = [
            make_line(second, task, run=run)
            for run in runs
            for task in times
            for second in times[task]
        ]
        add_rows(stream.source, log, lines)
    lost_tasks = [("0_M3", timestamp_at(12)), ("0_M4", timestamp_at(10))]
    alerts_df = workers.lost_task_alerts(stream)
    assert collect_sorted_rows(alerts_df, "run_id", "task_id", "sent_at") == [
        (run, *row) for run in runs for row in lost_tasks
    ]
    assert (
        count_data_files(stream, "task_signals")
        == count_data_files(stream, "alerts")
        == 1
    )


def test_large_partition_of_streaming_aggregate_is_written_by_multiple_tasks(
    spark, stream
):
    append_feed_lines(stream, *[feed_line("{}")] * 5000)
    counts_df = stream.follow("feed_lines").groupBy("line_id").count()
    table = stream.state("counts", ["line_id"], counts_df.schema, "line_id div 10000")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        stream.maintain(table, counts_df)
    assert table.read().count() == 5000 and count_data_files(stream, "counts") > 1


def test_socket_lines_are_assigned_ids_before_processing(spark, stream, monkeypatch):
    # Mock the socket source with a file source of the same schema to avoid opening a connection.
    schema = spark.readStream.load(
        format="socket", host="feed.invalid", port=9, includeTimestamp=True
    ).schema
    lines = [
        {"wyId": 100, "competitionId": 4},
        feed_event(8, id=1),
        feed_event(2, id=1),
        *[feed_event()] * 2,
    ]
    input_df = spark.createDataFrame(
        [(json.dumps(line), timestamp_at(0)) for line in lines], schema
    )
    input_df.coalesce(1).write.parquet(stream.source)
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda self, **_: self.schema(schema).parquet(stream.source),
    )

    socket_stream = replace(stream, socket=("feed.invalid", 9))
    assert collect_sorted_rows(
        landing.deduplicate_events(socket_stream), "line_id", "event_code"
    ) == [(2, 8), (4, 8), (5, 8)]
    joined_df = matches.event_competitions(
        replace(socket_stream, checkpoint=f"{stream.checkpoint}-join")
    )
    assert collect_sorted_rows(joined_df, "line_id", "competition_id") == [
        (line_id, 4) for line_id in range(2, 6)
    ]
