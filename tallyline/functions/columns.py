"""Helpers for building SQL expressions and using them with the DataFrame API."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for ``select`` or ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_finite(value: str) -> str:
    """Return a predicate that checks a double is not null, NaN or infinite."""
    return f"coalesce(abs({value}) < double('inf'), false)"


def normalize_label(text: str) -> str:
    """Normalize a manually entered label by trimming spaces and converting it to upper case."""
    return f"upper(trim({text}))"


def round_for_ranking(score: str) -> str:
    """Round a score so that floating-point error does not break ties."""
    return f"round({score}, 9)"
