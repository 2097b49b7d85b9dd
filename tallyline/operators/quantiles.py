"""Exact medians and approximate quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.operators.keyed import join_lookup

# The relative rank error of the estimates is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# True if the run of ``held`` values ending at rank ``upto`` includes one of the two middle ranks.
_CONTAINS_MEDIAN = (
    "upto >= (value_count + 1) div 2 AND upto - held <= value_count div 2"
)


def describe(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``value_count``, ``mean``, exact ``median`` and ``maximum`` of a non-null integer column.

    Spark's built-in median holds an entire group in one task's memory. This instead builds a
    histogram, finds the buckets containing the middle ranks, and counts values only within those.
    Bucket width grows with the square root of the value, so neither pass ranks more entries than
    about twice the square root of the largest value, regardless of row count.
    """
    keys = ", ".join(by)
    bucket = f"bigint(signum({value}) * sqrt(abs(double({value}))))"
    bucketed = rows.selectExpr(*by, f"{value} AS value", f"{bucket} AS bucket")
    median_buckets = (
        bucketed.groupBy(*by, "bucket")
        .agg(
            *alias_columns(
                held="count(*)", total="sum(double(value))", highest="max(value)"
            )
        )
        .selectExpr(
            *by,
            "bucket",
            "held",
            f"sum(held) OVER (PARTITION BY {keys} ORDER BY bucket) AS upto",
            f"sum(held) OVER (PARTITION BY {keys}) AS value_count",
            f"sum(total) OVER (PARTITION BY {keys}) AS total",
            f"max(highest) OVER (PARTITION BY {keys}) AS maximum",
        )
        .filter(_CONTAINS_MEDIAN)
        .selectExpr(
            *by, "bucket", "upto - held AS below", "value_count", "total", "maximum"
        )
    )
    cumulative_count = (
        f"below + sum(held) OVER (PARTITION BY {keys}, bucket ORDER BY value) AS upto"
    )
    return (
        join_lookup(bucketed, median_buckets, [*by, "bucket"], "inner")
        .groupBy(*median_buckets.columns, "value")
        .agg(*alias_columns(held="count(*)"))
        .repartition(*by)
        .selectExpr("*", cumulative_count)
        .filter(_CONTAINS_MEDIAN)
        .groupBy(*by)
        .agg(
            *alias_columns(
                value_count="max(value_count)",
                mean="max(total / value_count)",
                median="(double(min(value)) + max(value)) / 2",
                maximum="max(maximum)",
            )
        )
    )


def estimate_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return one row per group and ``quantile`` with the exact ``value_count`` and an ``estimate``.

    Sketches are built map-side, so only the sketches are shuffled.
    """
    probabilities = (
        "array(" + ", ".join(f"{float(quantile)!r}D" for quantile in quantiles) + ")"
    )
    percentile_expr = f"percentile_approx({value}, {probabilities}, {SKETCH_ACCURACY})"
    return (
        rows.groupBy(*by)
        .agg(*alias_columns(value_count="count(*)", estimates=percentile_expr))
        .selectExpr(
            *by,
            "value_count",
            f"inline(arrays_zip({probabilities}, estimates)) AS (quantile, estimate)",
        )
    )
