"""Parse historical match archives, each holding two ordered JSON arrays: events and matches.

Only splitting an array into objects requires the whole file in a single task. Later steps process
large archives in chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import MICROS_PER_SECOND, WINDOW_SECONDS
from tallyline.operators.football.feed import EVENT_FIELDS, MATCH_FIELDS, parse_records
from tallyline.operators.football.registers import with_match_record
from tallyline.operators.keyed import first_per_key, join_lookup
from tallyline.operators.ordered import (
    Order,
    by_id,
    with_running_totals,
    with_rolling_measures,
)
from tallyline.operators.parsing import (
    compact_json,
    parse_json_object,
    split_json_array,
)
from tallyline.sources.scratch import materialize

_CHUNK_ID_EXPR = "source_pos div 4096"


def split_archives(archives: DataFrame) -> DataFrame:
    """Split each archive into ``events`` and ``matches`` arrays of JSON objects; null if unreadable."""
    with_events = split_json_array(archives, "events_text", "events")
    archive_arrays = split_json_array(with_events, "matches_text", "matches")
    return archive_arrays.select("archive_id", "events", "matches")


def find_unreadable_files(archive_arrays: DataFrame) -> DataFrame:
    """Find files that are missing, truncated, or not a JSON array of objects."""
    return _unpivot_files(archive_arrays).filter("lines IS NULL").drop("lines")


def parse_archive_records(archive_arrays: DataFrame) -> DataFrame:
    """Parse readable files into one row per record, with its position in the file as ``source_pos``.

    The source file determines the record kind, and fields of the other kind are null.
    """
    fields = {name: f"if(record_kind = 'event', {name}, NULL)" for name in EVENT_FIELDS}
    fields |= {
        name: f"if(record_kind = 'match', {name}, NULL)" for name in MATCH_FIELDS
    }
    return parse_records(_explode_records(archive_arrays), "feed_line").select(
        "archive_id", "record_kind", "source_pos", *alias_columns(**fields)
    )


def build_archive_feeds(archive_arrays: DataFrame) -> DataFrame:
    """Convert readable archives to feeds, inserting a match's record before each consecutive run of its events.

    A match that resumes after another is announced again. Duplicate match records are dropped,
    keeping the first. ``run_no`` is the zero-based run index.
    """
    readable_archives = archive_arrays.filter(
        "events IS NOT NULL AND matches IS NOT NULL"
    )
    match_key = ["archive_id", "match_id"]
    matches = _with_match_id(readable_archives, "match", "wyId").filter(
        "match_id IS NOT NULL"
    )
    match_records = first_per_key(matches, match_key, ["source_pos"]).selectExpr(
        *match_key, "line AS record"
    )
    events = with_rolling_measures(
        _with_match_id(readable_archives, "event", "matchId"),
        ["archive_id"],
        "source_pos",
        reach=1,
        opens_run="source_pos = 0 OR NOT match_id <=> lag(match_id) OVER ({window})",
    )
    with_announcements = join_lookup(events, match_records, match_key).selectExpr(
        *match_key,
        "source_pos",
        "opens_run",
        "if(opens_run AND record IS NOT NULL, array(record, line), array(line)) AS lines",
    )
    sum_exprs = {"line_count": "size(lines)", "run_count": "int(opens_run)"}
    return (
        with_running_totals(
            with_announcements,
            ["archive_id"],
            Order(("source_pos",), (_CHUNK_ID_EXPR,)),
            sums=sum_exprs,
        )
        .selectExpr("*", "posexplode(lines) AS (step, line)")
        .selectExpr(
            "archive_id",
            "line_count - size(lines) + step AS line_no",
            "line.record_kind",
            "line.source_pos",
            "match_id",
            "line.feed_line",
            "run_count - 1 AS run_no",
        )
    )


def build_replay_feed_lines(archive_arrays: DataFrame) -> DataFrame:
    """Replay archives as live feeds starting at the Unix epoch, with one run of events per window."""
    return (
        build_archive_feeds(archive_arrays)
        .join(_allocate_id_ranges(archive_arrays), "archive_id")
        .selectExpr(
            "first_id + line_no AS line_id",
            "archive_id AS feed_id",
            f"timestamp_micros(run_no * {WINDOW_SECONDS * MICROS_PER_SECOND}) AS ts",
            "feed_line AS raw_line",
        )
    )


def build_season_tables(archive_arrays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the event and match tables, each with a global sequence number across all archives.

    Archived events have no timestamp, so the match kickoff time is used instead.
    """
    id_ranges = materialize(_allocate_id_ranges(archive_arrays))

    def parse_with_sequence(
        kind: str, seq_col: str, fields: dict[str, str]
    ) -> DataFrame:
        parsed = parse_records(
            _explode_records(archive_arrays, kind), "feed_line"
        ).join(id_ranges, "archive_id")
        return parsed.selectExpr(f"first_id + source_pos AS {seq_col}", *fields)

    match_records = parse_with_sequence("match", "match_seq", MATCH_FIELDS)
    events = parse_with_sequence("event", "event_seq", EVENT_FIELDS)
    return (
        with_match_record(events, match_records).selectExpr(
            *events.columns, "kickoff AS ts"
        ),
        match_records,
    )


def _allocate_id_ranges(archive_arrays: DataFrame) -> DataFrame:
    """Assign each archive a ``first_id``, reserving enough IDs for either of its arrays or for its feed."""
    range_sizes = archive_arrays.selectExpr(
        "archive_id", "greatest(2L * array_size(events), array_size(matches)) AS room"
    )
    return with_running_totals(
        range_sizes, [], by_id("archive_id"), sums={"first_id": "room"}, before=True
    )


def _unpivot_files(archive_arrays: DataFrame) -> DataFrame:
    return archive_arrays.selectExpr(
        "archive_id",
        "stack(2, 'event', events, 'match', matches) AS (record_kind, lines)",
    )


def _explode_records(archive_arrays: DataFrame, kind: str | None = None) -> DataFrame:
    """Explode files to one row per record, optionally filtered by ``kind``, and repartition by chunk."""
    files = (
        _unpivot_files(archive_arrays).filter(f"record_kind = '{kind}'")
        if kind
        else _unpivot_files(archive_arrays)
    )
    return (
        files.selectExpr(
            "archive_id", "record_kind", "posexplode(lines) AS (place, feed_line)"
        )
        .selectExpr(
            "archive_id", "record_kind", "bigint(place) AS source_pos", "feed_line"
        )
        .repartition("archive_id", F.expr(_CHUNK_ID_EXPR))
        .withColumn("feed_line", F.expr(compact_json("feed_line")))
    )


def _with_match_id(archive_arrays: DataFrame, kind: str, id_field: str) -> DataFrame:
    return parse_json_object(
        _explode_records(archive_arrays, kind), "feed_line", {id_field: "bigint"}, "ids"
    ).selectExpr(
        "archive_id",
        "source_pos",
        f"ids.{id_field} AS match_id",
        "struct(record_kind, source_pos, feed_line) AS line",
    )
