"""Data quality checks for stored events and live feeds."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.times import seconds_between, window_start
from tallyline.operators.football.feed import parse_records
from tallyline.operators.keyed import join_lookup, repartition_for_reuse
from tallyline.operators.ordered import by_id, with_running_totals


def profile_tags(events: DataFrame) -> DataFrame:
    """Count events by event code and tag, and compute each count's share of that code's events."""
    # Add a null tag to every event so the same pass also computes the totals per event code.
    tag_ids_expr = "array_union(coalesce(tags.id, array()), array(NULL))"
    tag_counts = (
        events.selectExpr("event_code", f"explode({tag_ids_expr}) AS tag_id")
        .groupBy("event_code", "tag_id")
        .agg(*alias_columns(tagged_events="count(*)"))
    )
    repartitioned = repartition_for_reuse(
        tag_counts.selectExpr("*", "hash(event_code, tag_id) AS spread"), ["spread"]
    )
    totals = repartitioned.filter("tag_id IS NULL").selectExpr(
        "event_code", "tagged_events AS events"
    )
    return join_lookup(
        repartitioned.filter("tag_id IS NOT NULL"), totals, ["event_code"]
    ).selectExpr(
        "event_code", "tag_id", "tagged_events", "tagged_events / events AS share"
    )


def find_unknown_ids(
    events: DataFrame, players: DataFrame, teams: DataFrame, match_records: DataFrame
) -> DataFrame:
    """Find player, team and match IDs that appear in events but are missing from the reference tables."""
    unpivot_expr = "stack(3, 'player', player_id, 'team', team_id, 'match', match_id)"
    referenced_ids = (
        events.selectExpr("event_seq", f"{unpivot_expr} AS (id_kind, unknown_id)")
        .filter("unknown_id IS NOT NULL")
        .groupBy("id_kind", "unknown_id")
        .agg(*alias_columns(event_count="count(*)", first_seq="min(event_seq)"))
    )
    known_ids = (
        players.selectExpr("'player' AS id_kind", "player_id AS unknown_id")
        .union(teams.selectExpr("'team'", "team_id"))
        .union(match_records.selectExpr("'match'", "wy_id").distinct())
    )
    return referenced_ids.join(known_ids, ["id_kind", "unknown_id"], "left_anti")


def audit_feed_protocol(lines: DataFrame) -> DataFrame:
    """Count each feed's events that have no prior match announcement or follow one for a different match."""
    records = parse_records(lines).select(
        "feed_id", "line_id", "route", "match_id", "wy_id"
    )
    latest_announcement = {
        "announced": "if(route = 'match', struct(line_id, wy_id), NULL)"
    }
    is_event = "route IN ('event', 'both')"
    return (
        with_running_totals(
            records, ["feed_id"], by_id("line_id"), maxima=latest_announcement
        )
        .groupBy("feed_id")
        .agg(
            *alias_columns(
                line_count="count(*)",
                rejected_count="count_if(route = 'rejected')",
                event_count=f"count_if({is_event})",
                announcement_count="count_if(route = 'match')",
                unannounced_events=f"count_if({is_event} AND announced IS NULL)",
                mismatched_events=(
                    f"count_if({is_event} AND announced IS NOT NULL"
                    " AND (announced.wy_id = match_id) IS NOT TRUE)"
                ),
            )
        )
    )


def compute_feed_lateness(lines: DataFrame) -> DataFrame:
    """Measure how far each feed's lines lag behind its high-water mark (the latest timestamp seen so far)."""
    timestamps = lines.select("feed_id", "line_id", "ts")
    return (
        with_running_totals(
            timestamps, ["feed_id"], by_id("line_id"), maxima={"mark": "ts"}
        )
        .groupBy("feed_id")
        .agg(
            *alias_columns(
                line_count="count(*)",
                late_count="count_if(mark > ts)",
                missed_window_count=f"count_if({window_start('mark')} > ts)",
                max_lateness_s=f"max({seconds_between('ts', 'mark')})",
            )
        )
    )
