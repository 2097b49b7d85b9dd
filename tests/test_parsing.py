"""Tests for JSON feed and CSV roster parsing. All inputs, including malformed lines, are synthetic."""

import json
from datetime import date

import pytest

from tallyline.catalog import QUERIES
from tallyline.functions.events import TAG_LIST
from tallyline.operators.football.feed import encode_events, parse_records
from tallyline.operators.football.rosters import PLAYER_ROSTER, parse_list
from tallyline.sources.tables import read_table
from tests.support import collect_sorted_rows

EXPECTED_ROUTES = {
    '{"eventId": 8}': "event",
    '{"eventId": null}': "event",
    '{"event\\u0049d": 8}': "event",
    ' { "eventId" : 8 , "eventId" : 8 } ': "event",
    '{"eventId": 8, "playerId": "x", "note": 1, "note": 2}': "event",
    '{"eventId": {"a": 1, "a": 2}}': "event",
    '{"competitionId": null}': "match",
    '{"eventId": 8, "competitionId": 1}': "both",
    '{"EventId": 8}': "other",
    '{"ack": {"eventId": 8}}': "other",
    '{"note": "eventId"}': "other",
    "{}": "other",
    "": "rejected",
    "null": "rejected",
    '[{"eventId": 8}]': "rejected",
    "{'eventId': 8}": "rejected",
    '{"eventId": 8,}': "rejected",
    '{"eventId": 8, "x": NaN}': "rejected",
    '{"eventId": 8}}': "rejected",
    '{"eventId": 8}], "x": [1': "rejected",
    '{"eventId": 8}], "whole": 1} junk': "rejected",
    '{"eventId": 8}, {}]}': "rejected",
    '{"eventId": 8}, {"eventId": 8}': "rejected",
    '{"eventId": 8} and more': "rejected",
    '{"eventId": 8, "tags": [{"id": 1}, {"id"': "rejected",
    '{"tags": [{"id": oops}], "eventId": 8}': "rejected",
}
EXPECTED_FIELDS = {
    '{"eventId": 8, "playerId": 5, "tags": [{"id": 2, "by": "x"}, {"id": 2}]}': (
        8,
        5,
        "2,2",
    ),
    '{"eventId": "8", "playerId": 5}': (None, 5, ""),
    '{"eventId": 1, "eventId": 8, "playerId": "x", "tags": [{"id": 3, "by": 1, "by": 2}]}': (
        8,
        None,
        "3",
    ),
    '{"eventId": 8.0, "playerId": 5e0}': (None, None, ""),
    '{"eventId": 3000000000, "playerId": 3000000000}': (None, 3000000000, ""),
    '{"tags": [1, {"id": "2"}, null, [{"id": 4}], {"id": 3}], "eventId": 8}': (
        8,
        None,
        "3",
    ),
    '{"tags": {"id": 3}, "playerId": [5], "eventId": 8}': (8, None, ""),
    '{"tags": "[{\\"id\\": 3}]", "eventId": true}': (None, None, ""),
}


@pytest.fixture(scope="module")
def parsed(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in EXPECTED_ROUTES | EXPECTED_FIELDS], "raw_line string"
    )
    rows = collect_sorted_rows(
        parse_records(lines_df),
        "raw_line",
        "route",
        "event_code",
        "player_id",
        TAG_LIST,
    )
    return {line: values for line, *values in rows}


@pytest.mark.parametrize("line", EXPECTED_ROUTES)
def test_routing_uses_only_top_level_keys_of_valid_json_objects(parsed, line):
    assert parsed[line][0] == EXPECTED_ROUTES[line]


@pytest.mark.parametrize("line", EXPECTED_FIELDS)
def test_type_mismatch_nulls_only_the_affected_field(parsed, line):
    assert tuple(parsed[line][1:]) == EXPECTED_FIELDS[line]


def test_long_line_is_parsed_without_truncation(spark):
    line = json.dumps({"note": "é" * 2_000_000, "playerId": "x", "eventId": 8})
    records_df = parse_records(spark.createDataFrame([(line,)], "raw_line string"))
    assert collect_sorted_rows(records_df, "event_code") == [(8,)]


def test_event_encoding_round_trips(spark, awkward_tables):
    events_df = read_table(spark, awkward_tables, "match_events")
    parsed_df = parse_records(
        encode_events(events_df).select("event_seq", "feed_line"), "feed_line"
    )
    fields = (
        "event_seq",
        "event_code",
        "sub_event_code",
        "player_id",
        "match_id",
        "string(tags)",
    )
    assert collect_sorted_rows(
        parsed_df.filter("route = 'event'"), *fields
    ) == collect_sorted_rows(events_df, *fields)


def test_non_feed_json_parsers_allow_duplicate_keys_and_reject_trailing_content(
    spark, tables
):
    request_json = '{"job_id": "1", "map_tasks": [], "reduce_tasks": []}'
    config_json = '{"workers": [{"worker_id": 1, "slots": "x", "n": 1, "n": 2}, {"worker_id": 2, "slots": 3}]}'
    events_json = '[{"eventId": 8, "playerId": "x", "n": 1, "n": 2}]'
    folder = tables(
        job_requests=[
            {"run_id": 1, "payload": payload}
            for payload in (request_json, request_json + '], "x": [1')
        ],
        run_configs=[{"run_id": 1, "config_text": config_json}],
        archive_files=[
            {"events_text": events_json, "matches_text": '[{"wyId": 1}]], "x": [1'}
        ],
    )
    assert collect_sorted_rows(
        QUERIES["job_task_counts"](spark, folder), "request_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        QUERIES["worker_config_scan"](spark, folder), "worker_id", "slots"
    ) == [(1, None), (2, 3)]
    assert collect_sorted_rows(
        QUERIES["archive_record_scan"](spark, folder), "event_code", "player_id"
    ) == [(8, None)]


def test_csv_fields_are_mapped_to_columns_by_header(spark, tables):
    raw_lines = [
        "",
        "weight,Height,nickname,Id",
        "70,180,Zib,7",
        "weight,Height,nickname,Id",
        "1,2,3,4,5,6,7,8",
    ]
    folder = tables(
        roster_lines=[
            {"file_path": "a/players.csv", "raw_line": line} for line in raw_lines
        ]
    )
    records_df, bad_lines_df = parse_list(
        read_table(spark, folder, "roster_lines"), PLAYER_ROSTER
    )
    assert collect_sorted_rows(records_df, *PLAYER_ROSTER.cells) == [
        (7, None, None, None, None, 180, 70, None)
    ]
    assert collect_sorted_rows(bad_lines_df, "line_id") == [(1,), (5,)]


def test_player_roster_is_split_into_records_and_bad_lines(spark, tables):
    valid_lines = [
        '1,"Lee, ""Zib""", fw ,1999-05-04,,+180,n/a,7',
        "-2,Žo,GK,1999-02-30,left, 180,70.0,",
    ]
    bad_lines = [
        "",
        "tba,Ann,GK,,,,,",
        "3,Ann,GK",
        "4,Ann,GK,,,,,,on loan",
        "5," * 30_000,
    ]
    raw_lines = [PLAYER_ROSTER.header, *valid_lines, PLAYER_ROSTER.header, *bad_lines]
    folder = tables(
        roster_lines=[
            {"file_path": "a/players.csv", "raw_line": line} for line in raw_lines
        ]
    )
    records_df, bad_lines_df = parse_list(
        read_table(spark, folder, "roster_lines"), PLAYER_ROSTER
    )
    assert collect_sorted_rows(records_df, *PLAYER_ROSTER.cells) == [
        (-2, "Žo", "GK", None, "left", None, None, None),
        (1, 'Lee, "Zib"', " fw ", date(1999, 5, 4), None, 180, None, 7),
    ]
    assert collect_sorted_rows(bad_lines_df, "raw_line") == [
        (line,) for line in sorted(bad_lines)
    ]
