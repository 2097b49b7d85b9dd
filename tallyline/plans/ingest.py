"""Queries that load, convert and merge football data."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.events import TAG_LIST
from tallyline.jobs import archives, events, rosters, season
from tallyline.operators.football import audits, feed, registers, sequence
from tallyline.sources.scratch import scratch_folder
from tallyline.sources.tables import read_table, read_tables

_EVENT_SUMMARY = (
    "record_id",
    "match_id",
    "team_id",
    "player_id",
    "event_code",
    "sub_event_code",
    f"{TAG_LIST} AS tag_list",
)


def player_profile_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the player CSV files as typed profiles with initial scores."""
    return rosters.load_player_profiles(spark, folder, scratch_folder(spark))


def team_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the team CSV files into a typed table."""
    return rosters.load_teams(spark, folder, scratch_folder(spark))


def csv_list_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cells of each CSV file with column names from its header and inferred column types."""
    return rosters.load_lists(spark, folder, scratch_folder(spark))


def roster_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming player records into the players table and return the result."""
    return rosters.merge_roster(spark, folder, scratch_folder(spark))


def archive_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read archived events and matches as typed rows with their source positions."""
    return archives.scan_archives(spark, folder, scratch_folder(spark)).selectExpr(
        "archive_id",
        "record_kind",
        "source_pos",
        "coalesce(match_id, wy_id) AS match_id",
        "competition_id",
        "player_id",
        "event_code",
        "sub_event_code",
        f"if(record_kind = 'event', {TAG_LIST}, NULL) AS tag_list",
    )


def archive_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export each archive as a JSON Lines feed, with the match record before each run of its events."""
    return archives.export_feeds(spark, folder, scratch_folder(spark))


def archive_season_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import all archived events, matches and rosters as a stored season and return the events."""
    imported_df = season.import_season(spark, folder, scratch_folder(spark))
    return imported_df.selectExpr("event_seq", *_EVENT_SUMMARY, "ts")


def feed_event_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Parse events from the stored feed lines in a single batch."""
    parsed_df = feed.parse_feed_events(read_table(spark, folder, "feed_lines"))
    return parsed_df.selectExpr(*feed.LINE_COLUMNS, *_EVENT_SUMMARY)


def feed_match_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Parse match announcements from the stored feed lines in a single batch."""
    return feed.parse_feed_matches(read_table(spark, folder, "feed_lines"))


def feed_event_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected feed events into the event archive and return the result."""
    merged_df = events.merge_feed_events(spark, folder, scratch_folder(spark))
    return merged_df.selectExpr(*_EVENT_SUMMARY, "merge_action")


def encode_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize the stored events as JSON lines compatible with the feed reader."""
    return events.export_events(spark, folder, scratch_folder(spark))


def event_match_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each event to the first listed record for its match."""
    joined_df = registers.with_match_record(
        *read_tables(spark, folder, "match_events", "match_records")
    )
    return joined_df.select(
        "event_seq", "match_id", "match_seq", "competition_id", "kickoff"
    )


def match_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous event segments per match to identify interrupted and late matches."""
    return sequence.find_match_segments(read_table(spark, folder, "match_events"))


def interleave_season_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Interleave the stored season's events and match records into one numbered feed."""
    return sequence.interleave_feed(
        *read_tables(spark, folder, "match_events", "match_records")
    )


def event_tag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tag frequencies per event code."""
    return audits.profile_tags(read_table(spark, folder, "match_events"))


def unknown_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find player, team and match IDs that appear in events but not in the reference tables."""
    tables = read_tables(
        spark, folder, "match_events", "players", "teams", "match_records"
    )
    return audits.find_unknown_ids(*tables)


def feed_protocol_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per feed, whether every event follows the announcement of its own match."""
    return audits.audit_feed_protocol(read_table(spark, folder, "feed_lines"))


def feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late lines arrive on each feed, to help choose a watermark delay."""
    return audits.compute_feed_lateness(read_table(spark, folder, "feed_lines"))
