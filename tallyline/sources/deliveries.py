"""Helpers for replaying a stored table to an incremental job in consecutive batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyline.sources.tables import table_path


def split_into_ranges(
    df: DataFrame, column: str, num_ranges: int
) -> Iterator[tuple[int, DataFrame]]:
    """Split ``df`` into at most ``num_ranges`` equal-width ranges of an integer column.

    Yield ``(inclusive upper bound, DataFrame)`` pairs in ascending order.
    """
    low, high = df.selectExpr(f"min({column})", f"max({column})").first()
    if low is None:
        return
    upper_bounds = sorted(
        {low + (high - low) * i // num_ranges for i in range(1, num_ranges + 1)}
    )
    for start, end in zip([low, *(end + 1 for end in upper_bounds)], upper_bounds):
        yield end, df.filter(f"{column} BETWEEN {start}L AND {end}L")


def append_to_input_table(df: DataFrame, folder: str, table_name: str) -> None:
    """Append ``df`` to an input table in ``folder`` for a streaming query to read."""
    df.write.parquet(table_path(folder, table_name), mode="append")
