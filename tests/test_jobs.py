"""Tests for batch job outputs and rerun behaviour. Malformed inputs are synthetic."""

import json
from pathlib import Path

import pytest

from tallyline.jobs import (
    archives,
    cluster,
    events,
    profiles,
    rosters,
    season,
    stored_scores,
)
from tallyline.plans import cluster as cluster_plans
from tallyline.plans import ingest_sql, live
from tallyline.sources.store import KeyedTable, PartitionedTable, Table
from tallyline.sources.tables import read_table
from tests import samples
from tests.support import add_rows, assert_matches_sql, collect_sorted_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path)


@pytest.fixture
def stored(spark, output):
    return lambda name, *columns: collect_sorted_rows(
        Table(spark, f"{output}/{name}").read(), *columns
    )


def read_output_lines(spark, path):
    [folder] = Table(spark, path).folders()
    return [
        line
        for part in Path(folder).rglob("part-*")
        for line in part.read_text().splitlines()
    ]


def player_lines(*raw_lines):
    return [{"file_path": "north/players.csv", "raw_line": line} for line in raw_lines]


def test_load_player_profiles_writes_profiles_ids_and_bad_lines(
    spark, tables, output, stored, capsys
):
    source = tables(roster_lines=player_lines("1,Ann,,,,,,", "1,Ann,,,,,,", "2,Bo"))
    for _ in range(2):
        rosters.load_player_profiles(spark, source, output)
    assert stored("player_profiles", "full_name", "rating") == [("Ann", 0.5)] * 2
    assert stored("player_ids") == [(1,), (1,)]
    assert stored("bad_player_lines", "raw_line") == [("2,Bo",)]
    stdout = capsys.readouterr().out
    assert "Ann" in stdout and "birth_date: date" in stdout


def test_merge_roster_is_idempotent(spark, tables, output):
    source = tables(
        players=[{"full_name": name} for name in ("Ann", "Bo", "Cy")],
        roster_lines=player_lines(
            "1,Ann,,,,,,", "2,Bo,,,,,,", "2,bo,,,,,,", "4,Di,,,,,,"
        ),
    )
    expected = [("Ann", "kept"), ("Cy", "kept"), ("Di", "inserted"), ("bo", "updated")]
    for _ in range(2):
        register_df = rosters.merge_roster(spark, source, output)
        assert collect_sorted_rows(register_df, "full_name", "merge_action") == expected


def test_update_profiles_applies_each_match_exactly_once_after_failure(
    spark, tables, output, monkeypatch
):
    source = tables(players=[{"player_id": 7}], match_events=[samples.event(10, 1801)])

    def run_update():
        return collect_sorted_rows(
            profiles.update_profiles(spark, source, output), "match_count", "rating"
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        run_update()
    assert run_update() == [(1, 0.375)]
    add_rows(
        source, "match_events", [samples.event(2, match=101, time=60, event_seq=2)]
    )
    assert run_update() == [(2, 0.1875)]


def test_export_feeds_preserves_order_and_all_fields(spark, tables, output, stored):
    event_records = [
        {"matchId": match_id, "odd": [None, 1.0, "é\n"]}
        for match_id in (1, 1, 2, None, 1)
    ]
    matches = [
        {"wyId": 1, "venue": None},
        {"wyId": 1, "venue": "second"},
        {"wyId": None},
    ]
    archive = {
        "events_text": json.dumps(event_records, indent=2),
        "matches_text": json.dumps(matches),
    }
    archives.export_feeds(spark, tables(archive_files=[archive] * 3), output)
    archives.export_feeds(
        spark,
        tables(archive_files=[archive, {**archive, "matches_text": "[{"}]),
        output,
    )

    records = [
        json.loads(line) for line in read_output_lines(spark, f"{output}/feed_files")
    ]
    assert json.dumps(records) == json.dumps(
        [matches[0], *event_records[:4], matches[0], event_records[4]]
    )
    assert stored("unreadable_archive_files") == [(2, "match")]


def test_export_feeds_preserves_order_across_chunks(spark, tables, output):
    match_ids = [1] * 4096 + [2] * 4097 + [1, None, 3] * 50
    archive = {
        "events_text": json.dumps([{"matchId": match_id} for match_id in match_ids]),
        "matches_text": json.dumps([{"wyId": 2}, {"wyId": 1}]),
    }
    source = tables(archive_files=[archive])
    assert_matches_sql(
        archives.export_feeds(spark, source, output), source, ingest_sql.ARCHIVE_TO_FEED
    )


def test_replay_archives_refuses_to_overwrite_existing_feed(spark, awkward_tables):
    with pytest.raises(FileExistsError):
        archives.replay_archives(spark, awkward_tables, awkward_tables)


def test_replayed_lines_have_unique_ids(spark, awkward_tables, output, stored):
    line_ids = collect_sorted_rows(
        archives.replay_archives(spark, awkward_tables, output), "line_id"
    )
    assert len(set(line_ids)) == len(line_ids) > 0
    assert stored("unreadable_archive_files")


def test_export_events_writes_plain_json_lines(spark, tables, output):
    events.export_events(
        spark, tables(match_events=[samples.event(None, 302, None)]), output
    )
    assert read_output_lines(spark, f"{output}/feed_files") == [
        '{"eventId": null, "subEventId": 0, "playerId": 7, "matchId": 100,'
        ' "tags": [{"id": 302}, {"id": null}]}'
    ]


def test_merge_feed_events_is_idempotent(spark, tables, output, stored):
    source = tables(
        match_events=[
            samples.event(1, record_id=record_id) for record_id in (1, 2, None)
        ],
        feed_lines=[
            samples.feed_line(samples.feed_event(8, id=record_id))
            for record_id in (2, 3, None)
        ],
    )
    expected = [(1, 1, "kept"), (2, 8, "updated"), (3, 8, "inserted")]
    for _ in range(2):
        merged_df = events.merge_feed_events(spark, source, output)
        assert (
            collect_sorted_rows(merged_df, "record_id", "event_code", "merge_action")
            == expected
        )
    assert stored("events_without_id", "event_code") == [(1,), (8,)]


def test_events_without_id_are_quarantined_unchanged(spark, tables, output, stored):
    events_without_id = [
        samples.event(code, 302, record_id=None, event_seq=1) for code in (1, 1, 2)
    ]
    line = {**samples.feed_line(samples.feed_event(8, id=None)), "line_id": 1}
    events_with_id = [
        samples.event(3, record_id=record_id, event_seq=record_id + 2)
        for record_id in (0, 1)
    ]
    source = tables(
        match_events=events_without_id + events_with_id,
        feed_lines=[line, line, {"raw_line": None}],
    )
    expected = [(1, None, 1), (1, None, 1), (2, None, 1), (8, 1, None), (8, 1, None)]
    for _ in range(2):
        assert collect_sorted_rows(
            events.merge_feed_events(spark, source, output), "record_id"
        ) == [(0,), (1,)]
        assert (
            stored("events_without_id", "event_code", "line_id", "event_seq")
            == expected
        )
    columns = read_table(spark, source, "match_events").columns[1:]
    assert Table(spark, f"{output}/events_without_id").read().columns == [
        *columns,
        "line_id",
        "event_seq",
    ]
    assert stored("events_without_id", *columns)[:3] == collect_sorted_rows(
        read_table(spark, source, "match_events").filter("record_id IS NULL"), *columns
    )
    assert read_latest_write(spark, f"{output}/events") == []

    assert collect_sorted_rows(
        events.merge_feed_events(spark, tables(), output), "record_id"
    ) == [(0,), (1,)]
    assert stored("events_without_id") == []


def test_stored_event_is_updated_only_by_newer_feed_line_or_archive_row(
    spark, tables, output
):
    def run_merge(code, archived, lines):
        source = tables(
            match_events=[
                samples.event(code, record_id=record_id, event_seq=seq)
                for record_id, seq in archived
            ],
            feed_lines=[
                {
                    **samples.feed_line(samples.feed_event(code, id=record_id)),
                    "line_id": line_id,
                }
                for record_id, line_id in lines
            ],
        )
        merged_df = events.merge_feed_events(spark, source, output)
        return collect_sorted_rows(
            merged_df, "record_id", "event_code", "line_id", "event_seq", "merge_action"
        )

    run_merge(
        1,
        archived=[(1, 10), (2, 20), (3, 30), (8, 80)],
        lines=[(4, 40), (5, 50), (6, 60), (7, 70)],
    )
    archived = [(1, 10), (2, 19), (2, 21), (4, 41), (5, 51), (8, 79)]
    assert run_merge(
        2, archived, lines=[(3, 1), (5, 50), (6, 61), (6, 59), (7, 69), (9, 90)]
    ) == [
        (1, 1, None, 10, "kept"),
        (2, 2, None, 21, "kept"),
        (3, 2, 1, 30, "updated"),
        (4, 1, 40, 41, "updated"),
        (5, 1, 50, 51, "updated"),
        (6, 2, 61, None, "inserted"),
        (7, 1, 70, None, "inserted"),
        (8, 1, None, 80, "kept"),
        (9, 2, 90, None, "inserted"),
    ]
    assert [row[0] for row in read_latest_write(spark, f"{output}/events")] == [
        2,
        3,
        4,
        5,
        6,
        9,
    ]


def test_late_arriving_event_updates_only_its_month_partition(spark, tables, output):
    initial_events = [samples.event(10, 1801, time=86_400 * day) for day in (0, 10, 40)]
    source = tables(match_events=initial_events)
    stored_scores.refresh_monthly_scores(spark, source, output)
    add_rows(source, "match_events", [samples.event(10, time=86_400, event_seq=9)])
    for _ in range(2):
        scores_df = stored_scores.refresh_monthly_scores(spark, source, output)
        assert collect_sorted_rows(scores_df, "month(month_start)", "contribution") == [
            (2, 0.25),
            (3, 0.125),
            (4, 0.25),
        ]

    key_columns = ["player_id", "month_start"]
    table = PartitionedTable(
        spark,
        f"{output}/monthly_scores",
        key_columns,
        scores_df.schema,
        "unix_date(month_start)",
    )
    latest_label = table.labels[-1]
    assert collect_sorted_rows(
        table.written_as(latest_label), "month(month_start)"
    ) == [(3,)]
    counts_df = stored_scores.aggregate_monthly_counts(
        read_table(spark, source, "match_events")
    )
    stored_scores.upsert_scores(table, counts_df, key_columns, latest_label)
    assert collect_sorted_rows(table.read(), "sum(event_count)") == [(4,)]


def test_reingesting_run_overwrites_only_its_log_lines(spark, tables, output):
    backup_line = {
        **samples.task_received_line(0, "0_M0", run=2),
        "file_name": "worker_1.txt.bak",
    }
    initial_log = [samples.dispatch(0, "0_M0", run=run_id) for run_id in (1, 1, 2)] + [
        samples.master_line(0, "?")
    ]
    cluster.ingest_logs(
        spark, tables(master_log=initial_log, worker_log=[backup_line]), output
    )
    assert collect_sorted_rows(
        cluster.read_quarantined_lines(spark, output), "origin"
    ) == [("master",), ("worker",)]

    parsed_df = cluster.ingest_logs(
        spark, tables(master_log=[samples.task_completed_line(0, "3_R0")]), output
    )
    assert collect_sorted_rows(parsed_df, "run_id", "job_id", "task_id") == [
        (1, 3, "3_R0"),
        (2, 0, "0_M0"),
    ]
    assert collect_sorted_rows(
        cluster.read_quarantined_lines(spark, output), "raw_line"
    ) == [(backup_line["raw_line"],)]


def test_every_log_line_is_parsed_or_quarantined(spark, awkward_tables, output):
    parsed = collect_sorted_rows(
        cluster.ingest_logs(spark, awkward_tables, output), "origin", "line_id"
    )
    quarantined = collect_sorted_rows(
        cluster.read_quarantined_lines(spark, output), "origin", "line_id"
    )
    expected = [
        (origin, line_id)
        for origin in ("master", "worker")
        for (line_id,) in collect_sorted_rows(
            read_table(spark, awkward_tables, f"{origin}_log"), "line_id"
        )
    ]
    assert sorted(parsed + quarantined) == expected


def test_invalid_requests_and_configs_are_quarantined(
    spark, tables, output, stored, caplog
):
    payload = '{"job_id": "1", "map_tasks": [{"task_id": 5, "duration": 1}], "reduce_tasks": []}'
    source = tables(
        job_requests=[
            {"run_id": 1, "sent_at": samples.timestamp_at(0), "payload": payload}
        ],
        run_configs=[samples.config(4), {"run_id": 1, "config_text": '{"workers": ['}],
    )
    assert collect_sorted_rows(cluster.load_requests(spark, source, output)) == []
    assert stored("invalid_requests", "payload") == [(payload,)]
    assert collect_sorted_rows(cluster.load_worker_configs(spark, source, output)) == [
        (1, 1, 1, 4, 7001)
    ]
    assert stored("unreadable_configs", "config_id") == [(2,)]
    assert f"set aside in {output}/unreadable_configs" in caplog.text


def read_latest_write(spark, path):
    table = Table(spark, path)
    return collect_sorted_rows(table.written_as(table.labels[-1]))


def test_incremental_roster_merge_upserts_new_players_and_roster_lines(
    spark, tables, output
):
    first_source = tables(
        players=[{"full_name": "Ann"}],
        roster_lines=player_lines("2,Bo,,,,,,", "5,Eve,,,,,,"),
    )
    rosters.merge_roster(spark, first_source, output)
    new_players = [
        {"player_id": 2, "full_name": "Bo"},
        {"player_id": 3, "full_name": "Cy"},
    ]
    second_source = tables(
        players=new_players, roster_lines=player_lines("1,Anne,,,,,,")
    )
    for _ in range(2):
        rows = collect_sorted_rows(
            rosters.merge_roster(spark, second_source, output),
            "full_name",
            "merge_action",
        )
        assert rows == [
            ("Anne", "updated"),
            ("Bo", "kept"),
            ("Cy", "kept"),
            ("Eve", "inserted"),
        ]
    assert read_latest_write(spark, f"{output}/register") == []


def test_incremental_profile_update_includes_new_players_and_late_events(
    spark, tables, output
):
    source = tables(
        match_events=[samples.event(10), samples.event(2, match=101, time=60)]
    )
    assert collect_sorted_rows(
        profiles.update_profiles(spark, source, output), "full_name", "rating"
    ) == [(None, 0.125)]
    add_rows(
        source,
        "players",
        [{"player_id": 7, "full_name": "Ann"}, {"player_id": 8, "full_name": "Bo"}],
    )
    add_rows(source, "match_events", [samples.event(10, 1801, event_seq=3)])
    for _ in range(2):
        updated_df = profiles.update_profiles(spark, source, output)
        assert collect_sorted_rows(
            updated_df, "full_name", "match_count", "rating"
        ) == [("Ann", 2, 0.15625), ("Bo", 0, 0.5)]
    assert read_latest_write(spark, f"{output}/profiles") == []


def test_exported_feed_preserves_numeric_literals_and_can_be_ingested(
    spark, tables, output
):
    event_json = '{"eventId": 8, "matchId": 4, "x": 1.0, "big": [12345678901234567.5, 1e400], "s": "} \\" {"}'
    match_json = '{"competitionId": 2, "wyId": 4}'
    source = tables(
        archive_files=[
            {"events_text": f"[\n {event_json}\n]", "matches_text": f"[{match_json}]"}
        ]
    )
    archives.export_feeds(spark, source, output)
    assert read_output_lines(spark, f"{output}/feed_files") == [match_json, event_json]
    assert collect_sorted_rows(live.feed_landing(spark, output)) == [
        (1, "match", 4),
        (2, "event", 4),
    ]
    assert collect_sorted_rows(read_table(spark, output, "feed_lines"), "feed_id") == [
        (1,),
        (1,),
    ]


def test_import_season_recovers_from_failure_and_refuses_to_overwrite(
    spark, tables, output, stored, monkeypatch
):
    source = tables(
        archive_files=[{"events_text": "[{}]"}],
        roster_lines=player_lines("1,Ann,,,,,,", "2,Bo"),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(season, "parse_list", lambda *_: 1 / 0)
        season.import_season(spark, source, output)
    assert season.import_season(spark, source, output).count() == 1
    assert stored("bad_player_lines", "raw_line") == [("2,Bo",)]
    for existing_dir in (output, source):
        with pytest.raises(FileExistsError):
            season.import_season(spark, source, existing_dir)


def test_workload_profile_aggregates_requests_per_run(spark, tables):
    def make_request(job_id, time, *durations, run_id=1):
        tasks = [
            {"task_id": f"{job_id}_M0", "duration": duration} for duration in durations
        ]
        payload = json.dumps(
            {"job_id": str(job_id), "map_tasks": tasks, "reduce_tasks": []}
        )
        return {
            "run_id": run_id,
            "sent_at": samples.timestamp_at(time),
            "payload": payload,
        }

    requests = [
        make_request(0, 0, 99),
        make_request(0, 0, 4, 5),
        make_request(1, 0),
        make_request(0, 60, 9),
        make_request(0, 0, 1, run_id=2),
    ]
    source = tables(job_requests=requests, run_configs=[samples.config(1, 1)])
    profile_df = cluster_plans.workload_profile(spark, source)
    assert collect_sorted_rows(profile_df) == [
        (1, 3, 18, 30, 60, 2, 0.1),
        (2, 1, 1, None, None, None, None),
    ]
