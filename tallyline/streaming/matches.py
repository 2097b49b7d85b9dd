"""Streaming jobs for match records, running totals, leaderboards and competition enrichment."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import round_for_ranking
from tallyline.functions.times import add_seconds
from tallyline.operators.football.feed import (
    MATCH_FIELDS,
    parse_feed_matches,
    parse_records,
)
from tallyline.operators.football.registers import deduplicate_match_records
from tallyline.operators.football.scores import score
from tallyline.operators.keyed import last_per_key, join_lookup, top_n_per_group
from tallyline.operators.ordered import join_as_of
from tallyline.sources.store import GroupedTable, time_partition_expr
from tallyline.streaming.runner import Stream

# As-of join tolerance: the maximum time from a match announcement to an event attributed to it.
ANNOUNCEMENT_SECONDS = 600
FEED_MATCH_KEY = ["feed_id", "match_id"]

# Partition state by ranges of match IDs.
MATCH_PARTITION_EXPR = "match_id div 256"


def current_matches(stream: Stream) -> DataFrame:
    """Upsert the latest feed record for each match on top of the static match records.

    Writes ``current_matches``. ``line_id`` is null for rows the feed has never updated. On each
    start, matches missing from the table are backfilled from ``match_records``.
    """
    columns = [*MATCH_FIELDS, "line_id"]
    records_df = deduplicate_match_records(stream.static("match_records"))
    seed_df = records_df.selectExpr(
        "*", "match_id AS wy_id", "bigint(NULL) AS line_id"
    ).select(*columns)
    matches_table = stream.table("current_matches", ["wy_id"], seed_df.schema)
    matches_table.upsert(seed_df.join(matches_table.read(), "wy_id", "left_anti"))

    updates_df = parse_feed_matches(stream.follow("feed_lines")).filter(
        "wy_id IS NOT NULL"
    )
    stream.maintain(
        matches_table,
        last_per_key(updates_df, ["wy_id"], ["ts", "line_id"]).select(*columns),
    )
    return matches_table.read()


def match_totals(stream: Stream) -> DataFrame:
    """Maintain running totals per live match, checkpointed together with the source offsets.

    Writes ``match_totals``.
    """
    totals_df = score(
        stream.events(), ["match_id"], first_ts="min(ts)", last_ts="max(ts)"
    ).selectExpr(
        "match_id",
        "event_count",
        "passes",
        "shots",
        "fouls",
        "own_goals",
        "first_ts",
        "last_ts",
    )
    return stream.keep("match_totals", ["match_id"], totals_df)


def top_players(stream: Stream, places: int = 3) -> DataFrame:
    """Maintain a leaderboard of the top registered players in each match.

    Writes ``match_performances`` and ``board``. Each batch re-ranks only the affected matches.
    """
    key = ["match_id", "player_id"]
    scores_df = score(stream.events(), key).select(*key, "performance")
    scores_table = stream.state(
        "match_performances", key, scores_df.schema, MATCH_PARTITION_EXPR
    )
    leaderboard_table = GroupedTable(
        stream.spark,
        stream.path("board"),
        ["match_id"],
        "match_id bigint, place int, player_id bigint, full_name string, performance double",
    )
    players_df = stream.static("players")
    order = f"{round_for_ranking('performance')} DESC, player_id"

    def update_leaderboard(changes_df: DataFrame, label: str) -> None:
        candidates_df = join_lookup(
            scores_table.sharing(changes_df, ["match_id"]),
            players_df,
            ["player_id"],
            "inner",
        )
        top_df = top_n_per_group(candidates_df, ["match_id"], order, places)
        leaderboard_table.replace_groups(
            changes_df,
            top_df.select("match_id", "place", "player_id", "full_name", "performance"),
            label,
        )

    stream.maintain(scores_table, scores_df, then=update_leaderboard)
    return leaderboard_table.read()


def event_competitions(stream: Stream) -> DataFrame:
    """Enrich each event with the latest announcement for its feed and match in the prior ten minutes.

    Writes ``mentions`` and ``event_competitions``. An announcement may arrive after its events,
    so each match in a batch is reprocessed from its earliest timestamp in that batch onward.
    """
    # A line that is both an event and an announcement produces two rows in the mentions table.
    unpivot_expr = """stack(2, is_event, true, match_id,
                        is_match AND wy_id IS NOT NULL, false, wy_id) AS (applies, is_event, match_id)"""
    mentions_df = (
        parse_records(stream.follow("feed_lines"))
        .selectExpr("line_id", "feed_id", "ts", "competition_id", unpivot_expr)
        .filter("applies")
        .drop("applies")
    )
    mentions_table = stream.state(
        "mentions",
        ["line_id", "is_event"],
        mentions_df.schema,
        time_partition_expr("ts"),
    )
    enriched_table = stream.table(
        "event_competitions",
        ["line_id"],
        "line_id bigint, match_id bigint, match_line_id bigint, competition_id bigint",
    )

    def enrich_events(changes_df: DataFrame, label: str) -> None:
        lookback_df = changes_df.selectExpr(
            *FEED_MATCH_KEY, f"{add_seconds('ts', -ANNOUNCEMENT_SECONDS)} AS ts"
        )
        events_df = mentions_table.since(changes_df, FEED_MATCH_KEY, "ts").filter(
            "is_event"
        )
        announcements_df = mentions_table.since(
            lookback_df, FEED_MATCH_KEY, "ts"
        ).filter("NOT is_event")
        enriched_table.upsert(_with_announcement(events_df, announcements_df), label)

    stream.maintain(mentions_table, mentions_df, then=enrich_events)
    return enriched_table.read()


def _with_announcement(events_df: DataFrame, announcements_df: DataFrame) -> DataFrame:
    # Wrap the join key in a struct so it is never null, even for events without a match ID.
    join_key_expr = "struct(feed_id, match_id) AS match"
    keyed_events_df = events_df.selectExpr(join_key_expr, "ts", "line_id")
    lookup_df = announcements_df.selectExpr(
        join_key_expr, "ts", "struct(ts, line_id, competition_id) AS announced"
    )
    as_of_df = join_as_of(
        keyed_events_df.drop("line_id").distinct(), lookup_df, ["match"], "ts"
    )
    within_tolerance_df = as_of_df.filter(
        f"announced.ts >= {add_seconds('ts', -ANNOUNCEMENT_SECONDS)}"
    )
    return join_lookup(
        keyed_events_df, within_tolerance_df, ["match", "ts"]
    ).selectExpr(
        "line_id",
        "match.match_id",
        "announced.line_id AS match_line_id",
        "announced.competition_id",
    )
