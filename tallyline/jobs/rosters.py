"""Jobs that load and merge player and team roster CSVs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.columns import alias_columns
from tallyline.operators.football.rosters import (
    PLAYER_ROSTER,
    TEAM_ROSTER,
    RosterFormat,
    split_records,
    with_initial_scores,
    parse_roster_lines,
    with_all_columns,
)
from tallyline.operators.keyed import last_per_key
from tallyline.operators.lists import (
    split_valid_and_malformed,
    infer_column_types,
    with_header,
)
from tallyline.sources.scratch import cached
from tallyline.sources.store import KeyedTable, preview, overwrite_table, quarantine
from tallyline.sources.tables import read_table


def load_player_profiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the player rosters into typed profiles with initial scores.

    Writes ``player_profiles``, ``player_ids`` (not deduplicated) and ``bad_player_lines``.
    """
    with _parse_records(
        spark, source, PLAYER_ROSTER, f"{output}/bad_player_lines"
    ) as players:
        profiles = overwrite_table(
            with_initial_scores(players.drop("file_path")), f"{output}/player_profiles"
        )
    overwrite_table(profiles.select("player_id"), f"{output}/player_ids")
    preview("Player profiles", profiles, with_schema=True)
    return profiles


def load_teams(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the team rosters into a typed table.

    Writes ``teams`` and ``bad_team_lines``.
    """
    with _parse_records(
        spark, source, TEAM_ROSTER, f"{output}/bad_team_lines"
    ) as records:
        teams = overwrite_table(records, f"{output}/teams")
    preview("Teams", teams)
    return teams


def load_lists(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load CSV files of any layout using their headers, and infer the column types.

    Writes and returns ``list_cells``. Also writes ``bad_list_lines`` and the typed ``listed_players``
    and ``listed_teams`` tables, each with the union of the columns in its source files.
    """
    with cached(with_header(read_table(spark, source, "roster_lines"))) as lines:
        records, bad_lines = split_valid_and_malformed(lines)
        quarantine(bad_lines, f"{output}/bad_list_lines")
        for name, layout in {
            "listed_players": PLAYER_ROSTER,
            "listed_teams": TEAM_ROSTER,
        }.items():
            preview(
                name,
                overwrite_table(with_all_columns(records, layout), f"{output}/{name}"),
                with_schema=True,
            )
        return overwrite_table(infer_column_types(records), f"{output}/list_cells")


def merge_roster(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert the player rosters into a stored copy of the player registry.

    A player's latest roster line replaces all registered values, and ``merge_action`` records
    whether they changed. Players are never deleted. Rows store both versions, so later runs can
    add new players as well as new rosters. Writes ``register`` and ``bad_player_lines``.
    """
    with _parse_records(
        spark, source, PLAYER_ROSTER, f"{output}/bad_player_lines"
    ) as records:
        return _upsert_registry(
            read_table(spark, source, "players"), records, f"{output}/register"
        )


@contextmanager
def _parse_records(
    spark: SparkSession, source: str, layout: RosterFormat, rejects: str
) -> Iterator[DataFrame]:
    """Parse the rosters for ``layout`` once, quarantine bad lines in ``rejects`` and yield valid records."""
    with cached(
        parse_roster_lines(read_table(spark, source, "roster_lines"), layout)
    ) as parsed_lines:
        records, bad_lines = split_records(parsed_lines, layout)
        quarantine(bad_lines, rejects)
        yield records


def _upsert_registry(registered: DataFrame, records: DataFrame, path: str) -> DataFrame:
    player_struct = f"struct({', '.join(PLAYER_ROSTER.cells)})"
    players = registered.selectExpr("player_id", f"{player_struct} AS registered")
    latest_records = last_per_key(records, ["player_id"], ["line_id"])
    incoming = players.join(
        latest_records.selectExpr("player_id", f"{player_struct} AS delivered"),
        "player_id",
        "full",
    )

    registry = KeyedTable(
        incoming.sparkSession, path, ["player_id"], _add_merge_action(incoming).schema
    )
    stored = registry.read().selectExpr(
        "player_id", "struct(registered, delivered) AS stored"
    )
    merge_exprs = {
        name: f"coalesce({name}, stored.{name})" for name in ("registered", "delivered")
    }
    merged = incoming.join(stored, "player_id", "left").select(
        "stored", *alias_columns(**merge_exprs)
    )
    registry.upsert(
        _add_merge_action(merged.filter("NOT stored <=> struct(registered, delivered)"))
    )
    return registry.read().drop(*merge_exprs)


def _add_merge_action(players: DataFrame) -> DataFrame:
    action_expr = "if(registered IS NULL, 'inserted', if(delivered != registered, 'updated', 'kept'))"
    current = players.selectExpr("*", "coalesce(delivered, registered) AS current")
    return current.selectExpr(
        "current.*", f"{action_expr} AS merge_action", "registered", "delivered"
    )
