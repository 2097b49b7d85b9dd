"""Build the season tables from raw input files."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.archives import opened_archives
from tallyline.operators.football.archives import build_season_tables
from tallyline.operators.football.rosters import PLAYER_ROSTER, TEAM_ROSTER, parse_list
from tallyline.operators.keyed import last_per_key
from tallyline.sources.folders import create_file, exists
from tallyline.sources.store import quarantine
from tallyline.sources.tables import (
    create_table,
    read_table,
    ensure_tables_absent,
    table_path,
)

SEASON_TABLES = ("match_events", "match_records", "players", "teams", "prior_ratings")


def import_season(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Import archives and roster CSVs as input tables for the season queries.

    Writes ``match_events`` (returned), ``match_records``, ``players``, ``teams`` and an empty
    ``prior_ratings``, so that ``output`` can be the source of a query. Fails if any of them
    already exists, unless resuming an interrupted import. Invalid input is quarantined in
    ``unreadable_archive_files``, ``bad_player_lines`` and ``bad_team_lines``.
    """
    marker_path = f"{output}/_season_import"
    if exists(spark, marker_path):
        ensure_tables_absent(spark, output, SEASON_TABLES[-1])
    else:
        ensure_tables_absent(spark, output, *SEASON_TABLES)
        create_file(spark, marker_path)

    def create_if_missing(name: str, df: DataFrame) -> None:
        if not exists(spark, table_path(output, name)):
            create_table(df, output, name)

    roster = read_table(spark, source, "roster_lines")
    with opened_archives(spark, source, output) as archives:
        events, records = build_season_tables(archives)
        create_if_missing("match_events", events)
        create_if_missing("match_records", records)
    for kind, layout in {"player": PLAYER_ROSTER, "team": TEAM_ROSTER}.items():
        roster_records, bad_lines = parse_list(roster, layout)
        quarantine(bad_lines, f"{output}/bad_{kind}_lines")
        create_if_missing(
            f"{kind}s", last_per_key(roster_records, [layout.id_column], ["line_id"])
        )
    create_if_missing("prior_ratings", spark.range(0))
    return read_table(spark, output, "match_events")
