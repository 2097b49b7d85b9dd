"""Match segments, an interleaved feed and completed passes, derived from archive event order."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.events import ACCURATE, PASS, UNIDENTIFIED_PLAYER, is_event
from tallyline.operators.football.registers import with_match_record
from tallyline.operators.ordered import by_id, with_running_totals, with_previous
from tallyline.sources.scratch import materialize

# A cell is a block of 64 consecutive archive positions. Packing each match's events in a cell
# into one bitmask before the shuffle shrinks the data about 40x.
_MEMBER_BITMASK = "bit_or(shiftleft(1L, place))"
_IS_MEMBER = "getbit(members, place) = 1"
_EVENT_SEQ = "shiftleft(cell, 6) + place"


def find_match_segments(events: DataFrame) -> DataFrame:
    """Find each contiguous run of one match's events. A null ``match_id`` counts as its own match."""
    # A struct wrapping a null is itself non-null, so it can be used as a key.
    fragments = _build_segment_fragments(events).selectExpr(
        "*", "struct(match_id) AS match"
    )
    return (
        with_running_totals(
            fragments,
            ["match"],
            by_id("first_seq"),
            sums={"segment_no": "int(opens_segment)"},
        )
        .groupBy("match_id", "segment_no")
        .agg(
            *alias_columns(
                first_seq="min(first_seq)",
                last_seq="max(last_seq)",
                event_count="sum(bit_count(members))",
            )
        )
        .select("first_seq", "last_seq", "match_id", "segment_no", "event_count")
    )


def interleave_feed(events: DataFrame, match_records: DataFrame) -> DataFrame:
    """Build a feed of all events, numbered from 0, with the match record before each segment.

    The running total covers only fragments; event line numbers are derived when they are exploded.
    """
    fragments = with_match_record(
        _build_segment_fragments(events), match_records
    ).selectExpr(
        "cell",
        "members",
        "match_id",
        "first_seq",
        "if(opens_segment, match_seq, NULL) AS match_seq",
    )
    line_counts = {"next_line": "bit_count(members) + int(match_seq IS NOT NULL)"}
    # place = -1 is a sentinel for the match record, which precedes the fragment's events.
    remaining_lines = "if(place < 0, bit_count(members) + 1, bit_count(shiftrightunsigned(members, place)))"
    return (
        with_running_totals(fragments, [], by_id("first_seq"), sums=line_counts)
        .selectExpr("*", "explode(sequence(-1, 63)) AS place")
        .filter(f"if(place < 0, match_seq IS NOT NULL, {_IS_MEMBER})")
        .selectExpr(
            f"next_line - {remaining_lines} AS line_no",
            "if(place < 0, 'match', 'event') AS record_kind",
            f"if(place < 0, match_seq, {_EVENT_SEQ}) AS source_seq",
            "match_id",
        )
    )


def _build_segment_fragments(events: DataFrame) -> DataFrame:
    """Build per-cell segment fragments, flagging the first of each segment with ``opens_segment``.

    A fragment is a run of one match's events within a cell, uninterrupted by any other match.
    """
    fragments = (
        events.selectExpr(
            "match_id",
            "shiftright(event_seq, 6) AS cell",
            "int(event_seq & 63) AS place",
        )
        .groupBy("cell", "match_id")
        .agg(*alias_columns(members=_MEMBER_BITMASK))
        .selectExpr("*", "bit_or(members) OVER (PARTITION BY cell) ^ members AS others")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter(_IS_MEMBER)
        .groupBy(
            "cell",
            "match_id",
            *alias_columns(others_passed="bit_count(others & ~shiftleft(-1L, place))"),
        )
        .agg(
            *alias_columns(
                members=_MEMBER_BITMASK,
                first_seq=f"min({_EVENT_SEQ})",
                last_seq=f"max({_EVENT_SEQ})",
            )
        )
        .drop("others_passed")
    )
    opens_segment_expr = (
        "previous IS NULL OR NOT previous.match_id <=> match_id AS opens_segment"
    )
    lagged = with_previous(fragments, [], "first_seq", ["match_id"])
    return materialize(lagged.selectExpr(*fragments.columns, opens_segment_expr))


def find_completed_passes(events: DataFrame) -> DataFrame:
    """Return ``match_id``, ``passer``, ``receiver`` and ``team_id`` per accurate pass to a teammate.

    The receiver is the player of the match's next event. Both players must be identified.
    """
    player_expr = f"nullif(player_id, {UNIDENTIFIED_PLAYER})"
    match_events = events.filter("match_id IS NOT NULL").selectExpr(
        "match_id",
        "event_seq",
        "team_id",
        f"{player_expr} AS player_id",
        f"if({is_event(PASS, ACCURATE)}, {player_expr}, NULL) AS passer",
    )
    return (
        with_previous(match_events, ["match_id"], "event_seq", ["team_id", "passer"])
        .filter("previous.team_id = team_id AND previous.passer != player_id")
        .selectExpr("match_id", "previous.passer", "player_id AS receiver", "team_id")
    )
