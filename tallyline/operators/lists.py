"""Parse CSV files with arbitrary schemas using per-file headers. Input lines need ``line_id`` and ``file_path``."""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns, quoted
from tallyline.operators.keyed import first_per_key, join_lookup
from tallyline.operators.parsing import split_csv_line

# Inferable column types, from narrowest to widest, mapped to their Spark types.
COLUMN_TYPES = {"integer": "bigint", "double": "double", "string": "string"}

_INTEGER_PATTERN = quoted(r"\A[+-]?\d{1,18}\z")
_DECIMAL_PATTERN = quoted(r"\A[+-]?\d{1,18}\.\d+\z")
_TYPE_RANK = f"""CASE WHEN cell_text RLIKE {_INTEGER_PATTERN} THEN 1 WHEN cell_text RLIKE {_DECIMAL_PATTERN} THEN 2
                  WHEN cell_text IS NOT NULL THEN 3 END"""
NARROWEST_TYPE = (
    f"elt(coalesce(max({_TYPE_RANK}), 3), {', '.join(map(quoted, COLUMN_TYPES))})"
)


def with_header(lines: DataFrame) -> DataFrame:
    """Add each line's ``cells`` and its file's ``header``, the first non-blank, parseable line."""
    parsed = split_csv_line(lines, "raw_line", "cells")
    valid_lines = parsed.filter("cells IS NOT NULL AND trim(raw_line) != ''")
    candidates = valid_lines.selectExpr(
        "file_path", "struct(line_id, raw_line, cells) AS header"
    )
    return join_lookup(
        parsed,
        first_per_key(candidates, ["file_path"], ["header.line_id"]),
        ["file_path"],
    )


def split_valid_and_malformed(
    lines_with_header: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split lines by whether their cell count matches the header's, dropping blank and header lines."""
    data_lines = lines_with_header.filter(
        "trim(raw_line) != '' AND NOT raw_line <=> header.raw_line"
    )
    is_valid = "(array_size(cells) = array_size(header.cells)) IS TRUE"
    return data_lines.filter(is_valid), data_lines.filter(f"NOT ({is_valid})").drop(
        "cells", "header"
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode each record into one row per column."""
    pairs = "zip_with(header.cells, cells, (column_name, cell_text) -> struct(column_name, cell_text))"
    cells = records.selectExpr(
        "line_id", "file_path", f"posexplode({pairs}) AS (column_pos, cell)"
    )
    return cells.select("line_id", "file_path", "column_pos", "cell.*")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Return each cell with the narrowest ``column_type`` that fits every value in its file's column."""
    cells = explode_cells(records)
    column_keys = ["file_path", "column_pos"]
    types = cells.groupBy(*column_keys).agg(*alias_columns(column_type=NARROWEST_TYPE))
    return join_lookup(cells, types, column_keys).select(
        "line_id", *column_keys, "column_name", "column_type", "cell_text"
    )
