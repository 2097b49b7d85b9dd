"""Parse JSON and CSV text into typed columns. Invalid values become null without invalidating the row."""

import secrets

from pyspark.sql import DataFrame

from tallyline.functions.columns import quoted
from tallyline.functions.variants import Shape, cast_strict, to_spark_type

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flawed')"
)
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Spark ignores anything after the first JSON value, so text is parsed inside an envelope that must
# close properly. The envelope key is random so that crafted input cannot close it early.
_ENVELOPE_KEY = f"seal{secrets.token_hex(6)}"

# Maximum nesting depth of JSON objects in an archive.
MAX_OBJECT_DEPTH = 100
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches one CSV cell and its trailing comma. A cell is quoted only if it starts with a quote.
_CSV_CELL_PATTERN = quoted(r'\G("(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),')

# Required CSV cell format per type. Casts alone would accept padded or partial values.
_CELL_TYPE_PATTERNS = {
    "int": r"\A[+-]?\d+\z",
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?\d+(?:\.\d+)?\z",
    "date": r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}


def prevent_pushdown(expression: str) -> str:
    """Wrap ``expression`` so that predicate pushdown cannot duplicate it into the scan."""
    return f"explode(array({expression}))"


def parse_json_object(
    rows: DataFrame, text_col: str, schema: dict[str, Shape], output_col: str
) -> DataFrame:
    """Parse ``text_col`` into the struct ``output_col``, null if and only if the text is not a single JSON object.

    Missing or mistyped fields are null at any depth. Text that matches ``schema`` uses Spark's
    fast typed parser; only the rest falls back to parsing value by value. The typed parser
    coerces any value to a string, so declare strings as ``variant`` and convert them with
    :func:`cast_strict`. A ``variant`` field also distinguishes an explicit null from a missing key.

    Duplicate keys resolve to the last value. As a side effect, this enables the session
    setting that allows duplicate keys in variants.
    """
    rows.sparkSession.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    element_schema = schema | {_ENVELOPE_KEY: "int"}
    wrapped_json = _wrap_in_envelope(text_col, f'{{"{_ENVELOPE_KEY}": 1}}')
    fallback = f"if(_typed.flawed IS NULL, NULL, variant_get(try_parse_json({wrapped_json}), '$.{_ENVELOPE_KEY}'))"
    elements = f"if(_typed.flawed IS NULL, _typed.{_ENVELOPE_KEY}, {cast_strict('_retried', [element_schema])})"
    payload = f"if(size(_held) = 2 AND get(_held, 1).{_ENVELOPE_KEY} = 1, get(_held, 0), NULL)"
    return (
        rows.selectExpr(
            "*",
            f"{_parse_envelope(wrapped_json, to_spark_type(element_schema))} AS _typed",
        )
        .selectExpr("*", f"{fallback} AS _retried")
        .selectExpr("*", f"{elements} AS _held")
        .selectExpr(*rows.columns, f"{prevent_pushdown(payload)} AS {output_col}")
    )


def split_json_array(rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the raw text of each object in the JSON array ``text_col``, in order.

    It is null unless the text is a single array containing only objects. One parse validates this
    without building the objects. They are then extracted by brace matching, so no value is reserialized.
    """
    parsed = _parse_envelope(
        _wrap_in_envelope(text_col, f'[{{"{_ENVELOPE_KEY}": 1}}]'),
        f"array<struct<{_ENVELOPE_KEY}: int>>",
    )
    object_pattern = rf'\{{(?:[^{{}}"]++|{_JSON_STRING_PATTERN})*+\}}'
    for _ in range(MAX_OBJECT_DEPTH - 1):
        object_pattern = (
            rf'\{{(?:[^{{}}"]++|{_JSON_STRING_PATTERN}|{object_pattern})*+\}}'
        )
    next_object_pattern = quoted(rf"\G[\s\[,]*+({object_pattern})")
    is_object_array = (
        f"_parsed.flawed IS NULL AND size(_held) = 2 AND get(_held, 1).{_ENVELOPE_KEY} = array(1)"
        " AND size(_objects) = size(get(_held, 0))"
    )
    return (
        rows.selectExpr(
            "*",
            f"{parsed} AS _parsed",
            f"regexp_extract_all({text_col}, {next_object_pattern}) AS _objects",
        )
        .selectExpr("*", f"_parsed.{_ENVELOPE_KEY} AS _held")
        .selectExpr(
            *rows.columns,
            prevent_pushdown(f"if({is_object_array}, _objects, NULL)")
            + f" AS {output_col}",
        )
    )


def compact_json(json_text: str) -> str:
    """Return SQL that strips line breaks and indentation. Valid JSON has no raw line breaks inside strings."""
    line_break = quoted(r"[\r\n]\s*")
    return f"regexp_replace({json_text}, {line_break}, '')"


def _wrap_in_envelope(text_col: str, sentinel: str) -> str:
    return f"""concat('{{"{_ENVELOPE_KEY}": [', {text_col}, ', {sentinel}]}}')"""


def _parse_envelope(wrapped_json: str, value_type: str) -> str:
    return f"from_json({wrapped_json}, '{_ENVELOPE_KEY} array<{value_type}>, flawed string', {_STRICT_JSON_OPTIONS})"


def split_csv_line(rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the cells of a CSV line, or null if a quoted cell is unterminated.

    Empty cells become null. Values are unquoted but otherwise unchanged.
    """
    is_quoted = "startswith(cell, '\"') AND endswith(cell, '\"')"
    unquoted = f"if({is_quoted}, replace(substr(cell, 2, length(cell) - 2), '\"\"', '\"'), cell)"
    is_fully_parsed = (
        f"size(_cells) > 0 AND length(array_join(_cells, ',')) = length({text_col})"
    )
    cells = f"if({is_fully_parsed}, transform(_cells, cell -> nullif({unquoted}, '')), NULL)"
    tokenized = rows.selectExpr(
        "*", f"regexp_extract_all({text_col} || ',', {_CSV_CELL_PATTERN}) AS _cells"
    )
    return tokenized.selectExpr(
        *rows.columns, f"{prevent_pushdown(cells)} AS {output_col}"
    )


def cast_cell(cell: str, data_type: str) -> str:
    """Return SQL that casts a CSV cell to ``data_type``, yielding null if its format does not match."""
    if data_type == "string":
        return cell
    return f"if({cell} RLIKE {quoted(_CELL_TYPE_PATTERNS[data_type])}, try_cast({cell} AS {data_type}), NULL)"
