"""Parse and encode the live feed format: JSON lines of interleaved match announcements and events."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import parse_utc
from tallyline.functions.variants import cast_strict
from tallyline.operators.parsing import parse_json_object

KICKOFF_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The provider's JSON keys for events and matches. The two routing keys are read as variants because
# routing depends on whether the key is present, even if its value is null.
_RECORD_SCHEMA = {
    "eventId": "variant",
    "subEventId": "int",
    "id": "bigint",
    "matchId": "bigint",
    "teamId": "bigint",
    "playerId": "bigint",
    "tags": [{"id": "int"}],
    "x": "int",
    "y": "int",
    "competitionId": "variant",
    "wyId": "bigint",
    "kickoff": "variant",
    "homeTeamId": "bigint",
    "awayTeamId": "bigint",
    "venue": "variant",
}

LINE_COLUMNS = ("line_id", "feed_id", "ts")
EVENT_FIELDS = {
    "record_id": "_record.id",
    "match_id": "_record.matchId",
    "team_id": "_record.teamId",
    "player_id": "_record.playerId",
    "event_code": cast_strict("_record.eventId", "int"),
    "sub_event_code": "_record.subEventId",
    "tags": "_record.tags",
    "x": "_record.x",
    "y": "_record.y",
}
MATCH_FIELDS = {
    "wy_id": "_record.wyId",
    "competition_id": cast_strict("_record.competitionId", "bigint"),
    "kickoff": parse_utc(cast_strict("_record.kickoff", "string"), KICKOFF_FORMAT),
    "home_team_id": "_record.homeTeamId",
    "away_team_id": "_record.awayTeamId",
    "venue": cast_strict("_record.venue", "string"),
}
_ROUTING_FLAGS = {
    "is_rejected": "_record IS NULL",
    "is_event": "_record.eventId IS NOT NULL",
    "is_match": "_record.competitionId IS NOT NULL",
}
_ROUTE_EXPR = """
    CASE WHEN is_rejected THEN 'rejected'
         WHEN is_event AND is_match THEN 'both'
         WHEN is_event THEN 'event'
         WHEN is_match THEN 'match'
         ELSE 'other' END"""


def parse_records(lines: DataFrame, json_col: str = "raw_line") -> DataFrame:
    """Add event fields, match fields and routing columns without dropping any lines.

    ``is_rejected`` flags lines that are not JSON objects. ``is_event`` and ``is_match`` flag objects
    with an ``eventId`` or ``competitionId`` key, respectively; an object can have both or neither.
    ``route`` combines the flags into a single label.
    """
    return (
        parse_json_object(lines, json_col, _RECORD_SCHEMA, "_record")
        .select(
            *lines.columns,
            *alias_columns(**_ROUTING_FLAGS, **EVENT_FIELDS, **MATCH_FIELDS),
        )
        .selectExpr("*", f"{_ROUTE_EXPR} AS route")
    )


def route_events(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select typed events from parsed feed lines."""
    return records.filter("is_event").selectExpr(
        *LINE_COLUMNS, *EVENT_FIELDS, *extra_exprs
    )


def route_matches(records: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select typed match records from parsed feed lines."""
    return records.filter("is_match").selectExpr(
        *LINE_COLUMNS, *MATCH_FIELDS, *extra_exprs
    )


def route_leftovers(records: DataFrame) -> DataFrame:
    """Select parsed feed lines that are neither events nor matches, keeping their raw text."""
    unrecognized_records = records.filter("NOT is_event AND NOT is_match")
    return unrecognized_records.selectExpr(*LINE_COLUMNS, "raw_line", "route")


def parse_feed_events(lines: DataFrame) -> DataFrame:
    """Parse typed events from raw feed lines."""
    return route_events(parse_records(lines))


def parse_feed_matches(lines: DataFrame) -> DataFrame:
    """Parse typed match records from raw feed lines."""
    # Match records are rare, so prefilter on their routing key, which may be literal or Unicode-escaped.
    candidates = lines.filter(
        r"contains(raw_line, 'competitionId') OR contains(raw_line, '\\u')"
    )
    return route_matches(parse_records(candidates))


def encode_events(events: DataFrame) -> DataFrame:
    """Add ``feed_line``: the fields required for scoring, serialized in the feed's JSON format.

    Null fields are included because a line without an ``eventId`` key would not be routed as an event.
    """
    json_expr = """to_json(
        named_struct('eventId', event_code, 'subEventId', sub_event_code, 'playerId', player_id,
                     'matchId', match_id, 'tags', tags),
        map('ignoreNullFields', 'false'))"""
    # All values are numeric, so every colon and comma is a JSON separator and safe to replace.
    return events.selectExpr(
        "*", f"replace(replace({json_expr}, ':', ': '), ',', ', ') AS feed_line"
    )
