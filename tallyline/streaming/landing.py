"""Raw feed ingestion: record routing, deduplication and feed-wide scoring."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import window_start
from tallyline.jobs.stored_scores import upsert_scores
from tallyline.operators.football.feed import (
    parse_feed_events,
    parse_records,
    route_events,
    route_leftovers,
    route_matches,
)
from tallyline.operators.football.rosters import (
    PLAYER_ROSTER,
    TEAM_ROSTER,
    parse_list,
    with_initial_scores,
)
from tallyline.operators.football.scores import count_events, with_scores
from tallyline.operators.keyed import first_per_key
from tallyline.sources.scratch import cached
from tallyline.sources.store import AppendTable, time_partition_expr, preview
from tallyline.streaming.runner import Stream

# Routing function for each output table. A record that is both an event and a match goes to both.
_ROUTES = {
    "events": lambda records_df: route_events(records_df, "route"),
    "matches": lambda records_df: route_matches(records_df, "route"),
    "rejects": route_leftovers,
}


def land_feed(stream: Stream) -> DataFrame:
    """Ingest the feed into typed tables and return the ``route`` of every line.

    Writes ``events``, ``matches`` and ``rejects``. The latter keeps the raw text of lines that are
    not JSON objects, and of objects that are neither events nor matches.
    """
    records_df = _read_parsed_records(stream)
    tables = _build_route_tables(stream, records_df, *_ROUTES)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            _append_routes(tables, batch_df, label)

    stream.run(records_df, write_batch)
    match_only_df = tables["matches"].read().filter("route = 'match'")
    return (
        tables["events"]
        .read()
        .select("line_id", "route", "match_id")
        .union(match_only_df.select("line_id", "route", "wy_id"))
        .union(tables["rejects"].read().selectExpr("line_id", "route", "NULL"))
    )


def score_feed(stream: Stream) -> DataFrame:
    """Preview the player and team rosters, then score all feeds together in five-second windows.

    Writes ``window_scores``, ``matches`` and ``rejects``. Each batch is parsed once for all three,
    and its counts are added to the stored window aggregates.
    """
    roster_df = stream.static("roster_lines")
    preview(
        "Players",
        with_initial_scores(parse_list(roster_df, PLAYER_ROSTER)[0]),
        with_schema=True,
    )
    preview("Teams", parse_list(roster_df, TEAM_ROSTER)[0])

    records_df = _read_parsed_records(stream)
    side_outputs = _build_route_tables(stream, records_df, "matches", "rejects")
    schema = with_scores(_count_events_per_window(records_df)).schema
    scores_table = stream.state(
        "window_scores", ["window_start"], schema, time_partition_expr("window_start")
    )

    def score_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            _append_routes(side_outputs, batch_df, label)
            upsert_scores(
                scores_table,
                _count_events_per_window(batch_df),
                ["window_start"],
                label,
            )
        stream.report(scores_table, label)

    stream.run(records_df, score_batch)
    return scores_table.read()


def deduplicate_events(stream: Stream) -> DataFrame:
    """Deduplicate redelivered events, keeping the record with the lowest ``line_id``.

    Duplicates can arrive out of order, so the state tracks the record with the lowest ``line_id``
    seen so far for each ID. Events without an ID are all kept. Writes ``unique_events``.
    """
    key = ["record_id", "own_line"]
    events_df = parse_feed_events(stream.follow("feed_lines"))
    keyed_df = events_df.selectExpr(
        "*", "if(record_id IS NULL, line_id, NULL) AS own_line"
    )
    return stream.keep(
        "unique_events", key, first_per_key(keyed_df, key, ["line_id"])
    ).drop("own_line")


def _read_parsed_records(stream: Stream) -> DataFrame:
    """Stream parsed feed records, setting ``raw_line`` to null for recognized events and matches."""
    return parse_records(stream.follow("feed_lines")).selectExpr(
        "* EXCEPT (raw_line)", "if(is_event OR is_match, NULL, raw_line) AS raw_line"
    )


def _build_route_tables(
    stream: Stream, records_df: DataFrame, *names: str
) -> dict[str, AppendTable]:
    return {
        name: AppendTable(
            stream.spark, stream.path(name), _ROUTES[name](records_df).schema
        )
        for name in names
    }


def _append_routes(
    tables: dict[str, AppendTable], batch_df: DataFrame, label: str
) -> None:
    for name, table in tables.items():
        table.append(_ROUTES[name](batch_df), label)


def _count_events_per_window(records_df: DataFrame) -> DataFrame:
    return count_events(
        route_events(records_df), alias_columns(window_start=window_start("ts"))
    )
