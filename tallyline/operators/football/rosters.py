"""Parsing of the player and team roster CSV files supplied by leagues."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns, quoted
from tallyline.functions.scores import INITIAL_SCORES
from tallyline.operators.lists import (
    COLUMN_TYPES,
    NARROWEST_TYPE,
    explode_cells,
    with_header,
)
from tallyline.operators.parsing import cast_cell

MAX_EXTRA_COLUMNS = 1000

# Header matching ignores case and surrounding spaces.
_HEADER_NAMES_EXPR = "transform(header.cells, name -> lower(trim(name)))"


@dataclass(frozen=True)
class RosterFormat:
    """A roster's file name, standard header and schema (output column names and types)."""

    file_name: str
    header: str
    cells: dict[str, str]

    @property
    def id_column(self) -> str:
        """The name of the first column, which must be non-null in a valid record."""
        return next(iter(self.cells))

    @property
    def names(self) -> list[str]:
        """The lowercase column names of the standard header."""
        return self.header.lower().split(",")

    @property
    def is_own_file(self) -> str:
        """A SQL predicate that matches lines from files with this format's file name."""
        return f"endswith(file_path, {quoted('/' + self.file_name)})"


PLAYER_ROSTER = RosterFormat(
    file_name="players.csv",
    header="Id,name,role,birthDate,foot,height,weight,teamId",
    cells={
        "player_id": "bigint",
        "full_name": "string",
        "field_role": "string",
        "birth_date": "date",
        "foot": "string",
        "height_cm": "int",
        "weight_kg": "int",
        "team_id": "bigint",
    },
)
TEAM_ROSTER = RosterFormat(
    file_name="teams.csv",
    header="Id,name,city,founded",
    cells={
        "team_id": "bigint",
        "team_name": "string",
        "city": "string",
        "founded": "int",
    },
)


def parse_list(
    lines: DataFrame, roster_format: RosterFormat
) -> tuple[DataFrame, DataFrame]:
    """Split roster lines into typed records and malformed lines; see :func:`parse_roster_lines`."""
    return split_records(parse_roster_lines(lines, roster_format), roster_format)


def parse_roster_lines(lines: DataFrame, roster_format: RosterFormat) -> DataFrame:
    """Parse the lines of one roster format into typed columns. Malformed lines get a null id.

    Cells are mapped to columns by their file's header, and missing columns are null. The standard
    header is assumed unless the first line names the id and at least one other standard column.
    A valid record has as many cells as its header and an integer id; duplicates are kept. Header
    lines, which may recur anywhere in a file, are dropped.
    """
    standard_names = f"array({', '.join(map(quoted, roster_format.names))})"
    is_header = f"array_contains({_HEADER_NAMES_EXPR}, 'id') AND size(array_intersect({_HEADER_NAMES_EXPR}, {standard_names})) > 1"
    return (
        with_header(lines.filter(roster_format.is_own_file))
        .selectExpr("*", f"({is_header}) IS TRUE AS has_header")
        .filter(
            f"raw_line != {quoted(roster_format.header)} AND NOT (has_header AND raw_line = header.raw_line)"
        )
        .selectExpr(
            *lines.columns,
            "cells",
            f"if(has_header, {_HEADER_NAMES_EXPR}, {standard_names}) AS names",
        )
        .selectExpr(
            *lines.columns,
            "names",
            "if(array_size(cells) = size(names), cells, NULL) AS cells",
        )
        .select(*lines.columns, *alias_columns(**_standard_column_exprs(roster_format)))
    )


def split_records(
    parsed_lines: DataFrame, roster_format: RosterFormat
) -> tuple[DataFrame, DataFrame]:
    """Return valid records without their raw text, and malformed lines in their original form."""
    records = parsed_lines.filter(f"{roster_format.id_column} IS NOT NULL").drop(
        "raw_line"
    )
    return records, parsed_lines.filter(f"{roster_format.id_column} IS NULL").drop(
        *roster_format.cells
    )


def with_all_columns(records: DataFrame, roster_format: RosterFormat) -> DataFrame:
    """Return one format's records with the standard columns followed by any extra header columns.

    Extra column names are lowercased, with non-alphanumeric characters replaced by ``_``. Each is
    cast to the narrowest type that fits its values across all files. ``records`` come from
    :mod:`tallyline.operators.lists`.
    """
    roster_records = records.filter(roster_format.is_own_file)
    extra_cols = (
        explode_cells(roster_records)
        .groupBy(*alias_columns(name="lower(trim(column_name))"))
        .agg(*alias_columns(column_type=NARROWEST_TYPE))
        .filter(~F.col("name").isin(*roster_format.names))
        .orderBy("name")
        .take(MAX_EXTRA_COLUMNS + 1)
    )
    if len(extra_cols) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The lists named {roster_format.file_name} have over {MAX_EXTRA_COLUMNS} other columns."
        )
    column_exprs = {
        "line_id": "line_id",
        "file_path": "file_path",
        **_standard_column_exprs(roster_format),
    }
    for name, column_type in extra_cols:
        column = re.sub(r"\W", "_", name)
        while not column or column in column_exprs:
            column += "_"
        column_exprs[column] = cast_cell(
            _cell_by_header(name), COLUMN_TYPES[column_type]
        )
    typed_cols = (F.expr(expr).alias(column) for column, expr in column_exprs.items())
    return roster_records.selectExpr("*", f"{_HEADER_NAMES_EXPR} AS names").select(
        *typed_cols
    )


def _standard_column_exprs(roster_format: RosterFormat) -> dict[str, str]:
    columns = zip(roster_format.cells.items(), roster_format.names)
    return {
        column: cast_cell(_cell_by_header(name), data_type)
        for (column, data_type), name in columns
    }


def _cell_by_header(name: str) -> str:
    return f"get(cells, int(array_position(names, {quoted(name)})) - 1)"


def with_initial_scores(players: DataFrame) -> DataFrame:
    """Add the initial score columns for every player."""
    return players.select("*", *alias_columns(**INITIAL_SCORES))
