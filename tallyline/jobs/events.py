"""Jobs that export stored events and merge in corrections from the feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.columns import alias_columns
from tallyline.operators.football.feed import (
    EVENT_FIELDS,
    encode_events,
    parse_feed_events,
)
from tallyline.sources.files import write_feed_files
from tallyline.sources.store import KeyedTable, overwrite_table, quarantine
from tallyline.sources.tables import read_table, read_tables

_VALUE_COLUMNS = [name for name in (*EVENT_FIELDS, "ts") if name != "record_id"]
_EVENT_STRUCT = f"struct({', '.join(_VALUE_COLUMNS)})"
_MERGE_ACTION = (
    "if(line_id IS NULL, 'kept', if(event_seq IS NULL, 'inserted', 'updated'))"
)


def export_events(
    spark: SparkSession, source: str, output: str, events_per_feed: int = 2**20
) -> DataFrame:
    """Export the stored events as JSON lines that the feed reader accepts.

    Writes ``event_lines``, which pairs each line with its ``event_seq``, and ``feed_files``, with
    one feed per ``event_seq`` range, so that ``output`` can be the source of another job.
    """
    encoded = encode_events(read_table(spark, source, "match_events"))
    lines = overwrite_table(
        encoded.select("event_seq", "feed_line"), f"{output}/event_lines"
    )
    position_cols = alias_columns(
        feed_id=f"event_seq div {events_per_feed:d}", line_no="event_seq"
    )
    write_feed_files(lines.select("feed_line", *position_cols), output)
    return lines


def merge_feed_events(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge new and corrected events from the feed into the archive, one row per provider id.

    The latest feed line takes precedence over earlier lines and the archive. Each row stores the
    highest ``line_id`` and ``event_seq`` for its id, so incremental runs give the same result as
    a single run over all the input. Writes ``events`` and ``events_without_id``.
    """
    archive, lines = read_tables(spark, source, "match_events", "feed_lines")
    archived = archive.selectExpr(
        "record_id", *_VALUE_COLUMNS, "bigint(NULL) AS line_id", "event_seq"
    )
    live = parse_feed_events(lines).selectExpr(
        "record_id", *_VALUE_COLUMNS, "line_id", "bigint(NULL) AS event_seq"
    )
    schema = archived.selectExpr("*", f"{_MERGE_ACTION} AS merge_action").schema
    events = KeyedTable(spark, f"{output}/events", ["record_id"], schema)
    events.upsert(
        _get_upserts(_get_latest_events(archived.union(live)), events.read()),
        unless="lacks_id",
    )
    quarantine(events.left_out().drop("merge_action"), f"{output}/events_without_id")
    return events.read()


def _get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest values for each id, with its highest ``line_id`` and ``event_seq``.

    Each event without an id gets a unique synthetic key, which avoids both a second pass over the
    input and a hot key. ``lacks_id`` is the first key column to match the order the write needs.
    """
    key_cols = alias_columns(
        lacks_id="record_id IS NULL",
        event_key="coalesce(record_id, monotonically_increasing_id())",
    )
    return events.groupBy(*key_cols).agg(
        *alias_columns(
            winner=f"max_by({_EVENT_STRUCT}, struct(line_id, event_seq))",
            line_id="max(line_id)",
            event_seq="max(event_seq)",
        )
    )


def _get_upserts(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return merged rows for events that are new or have a higher ``line_id`` or ``event_seq``.

    Ties resolve to the stored row, so a line redelivered with the same ``line_id`` changes no values.
    """
    # Join on the full grouping key to avoid shuffling and sorting the aggregated result again.
    key_cols = alias_columns(lacks_id="record_id IS NULL", event_key="record_id")
    existing = stored.select(
        *key_cols,
        *alias_columns(
            known=_EVENT_STRUCT, known_line="line_id", known_seq="event_seq"
        ),
    )
    merged_cols = alias_columns(
        record_id="if(lacks_id, NULL, event_key)",
        winner="if(known_line = greatest(line_id, known_line), known, winner)",
        line_id="greatest(line_id, known_line)",
        event_seq="greatest(event_seq, known_seq)",
    )
    action_expr = f"{_MERGE_ACTION} AS merge_action"
    return (
        latest.join(existing, ["lacks_id", "event_key"], "left")
        .select("lacks_id", "known", "known_line", "known_seq", *merged_cols)
        .filter(
            "known IS NULL OR NOT (line_id <=> known_line AND event_seq <=> known_seq)"
        )
        .selectExpr(
            "lacks_id", "record_id", "winner.*", "line_id", "event_seq", action_expr
        )
    )
