"""End-to-end tests of the readers and CLI using synthetic raw files."""

import json
import os

import pytest

from tallyline.catalog import JOBS, QUERIES, STREAMS
from tallyline.cli import main
from tallyline.sources.store import Table
from tallyline.sources.tables import read_table
from tests import samples
from tests.support import add_rows, collect_sorted_rows, settings


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def put(tmp_path):
    def write_input_file(relative_path, *lines, written_at=1_700_000_000):
        path = tmp_path / "input" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        texts = (line if isinstance(line, str) else line["raw_line"] for line in lines)
        path.write_text("".join(f"{text}\n" for text in texts))
        os.utime(path, (written_at, written_at))

    return write_input_file


def test_list_command_prints_one_line_per_catalog_entry(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(STREAMS) + len(
        QUERIES
    )


def test_latency_report_from_log_directories(spark, put, source, output, capsys):
    for run_dir, latency in {
        "run_7": 2,
        "8": 3,
        "tuesday/log": 4,
        "friday/log": 5,
    }.items():
        put(
            f"{run_dir}/master.txt",
            "-- log opened --",
            samples.job_arrival_line(0, 0, [], ["0_R0"]),
        )
        put(
            f"{run_dir}/worker_2.txt",
            samples.task_received_line(1, "0_R0"),
            samples.finished(latency, "0_R0"),
        )
    put("8/worker_2.txt.bak", samples.finished(9, "0_R0"))
    main(["job", "report_latency", source, output])

    report_df = Table(spark, f"{output}/latency_report").read()
    rows = collect_sorted_rows(
        report_df, "job_mean_s", "task_mean_s", "worker_id", "run_id"
    )
    assert rows[:2] == [(2, 1, 2, 7), (3, 2, 2, 8)]
    assert [row[:3] for row in rows[2:]] == [(4, 3, 2), (5, 4, 2)]
    assert "task_median_s" in capsys.readouterr().out
    main(["show", f"{output}/latency_report"])
    assert "job_median_s: double" in capsys.readouterr().out


def test_reads_configs_and_requests_from_run_directories(spark, put, source, output):
    put(
        "run_3/config.json",
        json.dumps({"placement": "LL", "workers": [{"worker_id": 1}]}, indent=2),
    )
    request = {
        "job_id": "4",
        "map_tasks": [{"task_id": "4_M0", "duration": 2}],
        "reduce_tasks": [],
    }
    put("run_3/requests.jsonl", "{", json.dumps(request))
    main(["query", "job_request_intake", source, "--output", output])

    assert collect_sorted_rows(Table(spark, f"{output}/job_request_intake").read()) == [
        (2, 3, 4, "map", 0, "4_M0", 2)
    ]
    assert collect_sorted_rows(QUERIES["worker_config_scan"](spark, source)) == [
        (3, 1, 1, None, None)
    ]
    assert collect_sorted_rows(
        read_table(spark, source, "run_configs"), "placement"
    ) == [("LL",)]


def test_replays_archives_into_streaming_job(spark, put, source, output, tmp_path):
    shots = [
        samples.feed_event(10, tag, matchId=match_id)
        for match_id, tag in [(1, 1801), (2, 1802)]
    ]
    put("archive_5/events.json", json.dumps(shots, indent=2))
    put("archive_5/matches.json", json.dumps([{"wyId": 1, "competitionId": 3}]))
    put("archive_6/events.json", json.dumps(shots))
    replay_dir = str(tmp_path / "replay")
    main(["job", "replay_archives", source, replay_dir])
    main(
        [
            "stream",
            "match_window_metrics",
            replay_dir,
            output,
            str(tmp_path / "checkpoint"),
        ]
    )

    assert (
        collect_sorted_rows(read_table(spark, replay_dir, "feed_lines"), "feed_id")
        == [(5,)] * 3
    )
    metrics_df = Table(spark, f"{output}/match_window_metrics").read()
    assert collect_sorted_rows(
        metrics_df, "unix_seconds(window_start)", "shot_effectiveness"
    ) == [(0, 1), (5, 0)]


def test_import_season_converts_raw_files_to_queryable_tables(
    spark, put, source, output
):
    put("players.csv", "7,An,FW,,,,,1", "7,Ann,FW,,,,,1")
    put("teams.csv", "1,Harbour,,1901")
    for match_id, day, tag in [(1, 20, 1802), (2, 10, 1801)]:
        put(
            f"archive_{match_id}/events.json",
            json.dumps([samples.feed_event(10, tag, matchId=match_id)]),
        )
        put(
            f"archive_{match_id}/matches.json",
            f'[{{"wyId": {match_id}, "kickoff": "2024-05-{day} 15:00:00"}}]',
        )
    main(["job", "import_season", source, output])

    profiles_df = QUERIES["player_profile_upsert"](spark, output)
    assert collect_sorted_rows(profiles_df, "full_name", "match_count", "rating") == [
        ("Ann", 2, 0.1875)
    ]
    assert collect_sorted_rows(
        QUERIES["player_rating"](spark, output), "prior_rating"
    ) == [(0.5,)]


def test_score_feed_resumes_from_checkpoint(
    spark, put, source, output, tmp_path, capsys
):
    command = ["stream", "score_feed", source, output, str(tmp_path / "checkpoint")]
    put(
        "players.csv",
        "Id,name,role,birthDate,foot,height,weight,teamId",
        "7,Ann,FW,,,,,1",
    )
    put("teams.csv", "Id,name,city,founded", "1,Harbour,,1901")
    put("feed_a.jsonl", json.dumps(samples.feed_event(10, 1801)), "resumed")
    main(command)
    put("feed_b.jsonl", json.dumps(samples.feed_event(10)), written_at=1_700_000_004)
    put("feed_c.jsonl", json.dumps(samples.feed_event(10)), written_at=1_700_000_005)
    main(command)

    scores_df = Table(spark, f"{output}/window_scores").read()
    assert collect_sorted_rows(scores_df, "event_count", "contribution") == [
        (1, 0),
        (2, 0.125),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{output}/rejects").read(), "raw_line"
    ) == [("resumed",)]
    stdout = capsys.readouterr().out
    assert "Ann" in stdout and "Harbour" in stdout


def test_streams_logs_split_across_deliveries(spark, put, source):
    put(
        "first/run_4/master.txt",
        samples.dispatch(0, "0_M0"),
        samples.dispatch(0, "0_M1"),
    )
    put(
        "first/run_4/worker_1.txt",
        samples.task_received_line(1, "0_M0"),
        samples.task_received_line(1, "0_M1"),
    )
    put("second/run_4/worker_1.txt", samples.finished(2, "0_M0"))
    put("second/run_4/worker_2.txt")
    alerts_df = QUERIES["stream_lost_task_alerts"](spark, source)
    assert collect_sorted_rows(alerts_df) == [
        (4, 1, "0_M1", samples.timestamp_at(0), True)
    ]


def test_audits_each_capture_directory_as_one_feed(spark, put, source):
    announcement = json.dumps({"wyId": 100, "competitionId": 1})
    event = json.dumps(samples.feed_event())
    put("a/feed.jsonl", announcement, event)
    put("b/feed.jsonl", event, announcement, event)
    audit_df = QUERIES["feed_protocol_audit"](spark, source)
    assert collect_sorted_rows(audit_df, "line_count", "unannounced_events") == [
        (2, 0),
        (3, 1),
    ]


def test_lines_are_numbered_in_delivery_order_across_files_and_splits(
    spark, put, source
):
    lines = [f"line {number}" for number in range(1, 601)]
    put("b/players.csv", *lines[:100], written_at=1000)
    put("a/players.csv", *lines[100:], written_at=2000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = collect_sorted_rows(
            read_table(spark, source, "roster_lines"), "line_id", "raw_line"
        )
    assert numbered_lines == list(enumerate(lines, 1))


def test_load_lists_preserves_columns_across_csv_schemas(
    spark, put, source, output, capsys
):
    put(
        "a/players.csv",
        "name,Top Speed,Id",
        '"Ann ""Zib"", Lee",31,7',
        '"Open,1,2',
        "Bo,1",
        written_at=1,
    )
    put("b/players.csv", " ", "Id,top speed,height", "8,29.5,180", written_at=2)
    put("b/grounds.csv", "seats,", "-5,", written_at=3)
    main(["job", "load_lists", source, output])

    def read_output_rows(table_name, *columns):
        return collect_sorted_rows(
            Table(spark, f"{output}/{table_name}").read(), *columns
        )

    players = read_output_rows(
        "listed_players", "player_id", "full_name", "height_cm", "top_speed"
    )
    assert players == [(7, 'Ann "Zib", Lee', None, 31), (8, None, 180, 29.5)]
    assert read_output_rows("bad_list_lines", "raw_line") == [('"Open,1,2',), ("Bo,1",)]
    cells = read_output_rows(
        "list_cells", "line_id", "column_pos", "column_name", "column_type", "cell_text"
    )
    assert cells[-2:] == [
        (9, 0, "seats", "integer", "-5"),
        (9, 1, None, "string", None),
    ]
    assert "top_speed: double" in capsys.readouterr().out


def test_multi_file_feed_preserves_feed_id_and_order(
    spark, put, source, output, tmp_path
):
    put(
        "feed_3/feed_f.jsonl",
        json.dumps({"wyId": 100, "competitionId": 9}),
        written_at=1000,
    )
    for offset_s, suffix in enumerate("edcba", 1):
        duplicate_event = json.dumps(samples.feed_event(id=1, x=offset_s))
        put(
            f"feed_3/feed_{suffix}.jsonl",
            duplicate_event,
            json.dumps(samples.feed_event()),
            written_at=1000 + offset_s,
        )
    joined_df = QUERIES["stream_event_match_join"](spark, source)
    assert collect_sorted_rows(joined_df) == [
        (line_id, 100, 1, 9) for line_id in range(2, 12)
    ]

    main(
        [
            "stream",
            "deduplicate_events",
            source,
            output,
            str(tmp_path / "state"),
            "--files-per-batch",
            "3",
        ]
    )
    deduplicated_df = Table(spark, f"{output}/unique_events").read()
    assert (
        collect_sorted_rows(deduplicated_df, "record_id", "x", "feed_id")
        == [(1, 1, 3)] + [(None, None, 3)] * 5
    )


def test_streams_large_feed_file_in_order_across_splits(spark, put, source):
    put(
        "feed.jsonl",
        *(json.dumps(samples.feed_event(matchId=line_id)) for line_id in range(1, 301)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingested_rows = collect_sorted_rows(QUERIES["feed_landing"](spark, source))
    assert ingested_rows == [(line_id, "event", line_id) for line_id in range(1, 301)]


def test_merges_later_raw_delivery_and_new_archive_records(spark, put, source, output):
    def make_correction(event_code):
        return json.dumps(samples.feed_event(event_code, id=1))

    put("monday/feed.jsonl", "{}", "{}", make_correction(2), written_at=1000)
    put("tuesday/feed.jsonl", make_correction(3), written_at=1001)
    add_rows(f"{source}/monday", "match_events", [])
    add_rows(
        f"{source}/tuesday",
        "match_events",
        [samples.event(1, record_id=record_id) for record_id in (1, 2)],
    )
    for day in ("monday", "tuesday", "monday"):
        merged_df = JOBS["merge_feed_events"](spark, f"{source}/{day}", output)
    assert collect_sorted_rows(
        merged_df, "record_id", "event_code", "merge_action"
    ) == [(1, 3, "updated"), (2, 1, "kept")]


def test_directories_with_different_prefixes_get_distinct_ids(spark, put, source):
    for dir_name, latency in {"RR_1": 1, "LL_1": 9}.items():
        put(f"early/{dir_name}/worker_1.txt", samples.task_received_line(0, "0_R0"))
        put(f"late/{dir_name}/worker_1.txt", samples.finished(latency, "0_R0"))
        put(f"{dir_name}/events.json", "[{}]")
    assert collect_sorted_rows(QUERIES["task_latency"](spark, source), "latency_s") == [
        (1,),
        (9,),
    ]
    assert read_table(spark, source, "archive_files").count() == 2


def test_rejects_directories_with_colliding_ids(spark, put, source):
    for path in (
        "run_1/master.txt",
        "01/master.txt",
        "a/5/events.json",
        "b/5/events.json",
    ):
        put(path, "[]")
    for table_name in ("master_log", "archive_files"):
        with pytest.raises(ValueError, match="rename them"):
            read_table(spark, source, table_name)


def test_parameters_configure_players_windows_and_formulas(
    spark, tables, output, tmp_path
):
    duels = [
        samples.feed_line(samples.feed_event(1, 703, playerId=player_id), time=1)
        for player_id in (7, 8, 9)
    ]
    command = [
        "stream",
        "player_contribution",
        tables(feed_lines=duels),
        output,
        str(tmp_path / "state"),
    ]
    main(
        [
            *command,
            "--set=players=7,9",
            "--set=size_s=20",
            "--set=slide_s=10",
            "--set=formulas=corrected",
        ]
    )
    scores_df = Table(spark, f"{output}/player_contribution").read()
    expected = [
        (samples.timestamp_at(start), player_id, 0.25)
        for start in (-10, 0)
        for player_id in (7, 9)
    ]
    assert (
        collect_sorted_rows(scores_df, "window_start", "player_id", "contribution")
        == expected
    )
    for invalid_arg in ("--set=colour=red", "--set=size_s=long", "--set=formulas=own"):
        with pytest.raises(SystemExit):
            main([*command, invalid_arg])


def test_rate_pair_list_preserves_all_input_rows(spark, tables, put, source, output):
    put(
        "wanted.csv",
        "note,player_a,player_b",
        "x,7,8",
        "x,7,8",
        "self,7,7",
        "unknown,99,7",
    )
    season_dir = tables(
        match_events=[samples.event(10, 1801)],
        prior_ratings=[{"player_id": 8, "rating": 0.9}],
    )
    main(
        [
            "job",
            "rate_pair_list",
            season_dir,
            output,
            "--set",
            f"pairs={source}/wanted.csv",
        ]
    )
    assert collect_sorted_rows(Table(spark, f"{output}/pair_ratings").read()) == [
        ("self", 7, 7, 0.375, 0.375, 0.5),
        ("unknown", 99, 7, 0.5, 0.375, 0.5),
        *[("x", 7, 8, 0.375, 0.9, 0.5)] * 2,
    ]


def test_missing_input_raises_file_not_found(spark, put, source):
    put("notes.txt", "nothing here")
    with pytest.raises(FileNotFoundError, match="master.txt"):
        read_table(spark, source, "master_log")
