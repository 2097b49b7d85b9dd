"""Skew-tolerant deduplication, ranking and joins by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Each key's lowest row in ``order``, whole. The last ordering column must not be null."""
    return _pick_per_key(df, key_cols, order_by, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Each key's highest row in ``order``, whole. The last ordering column must not be null."""
    return _pick_per_key(df, key_cols, order_by, "max_by")


def _pick_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Unlike a window, an aggregate shuffles only one row per key from each task.
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = ", ".join(name for name in df.columns if name not in key_cols)
    deduplicated = df.groupBy(*key_cols).agg(
        *alias_columns(_picked=f"{agg_func}(struct({value_cols}), {sort_key})")
    )
    return deduplicated.selectExpr(*key_cols, "_picked.*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 as ``place``.

    Spark applies the limit in each task before the shuffle, so no group is shuffled in full.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS place"
    return df.selectExpr("*", row_number_expr).filter(f"place <= {n:d}")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table only if it is small, and otherwise splits skewed partitions
    of ``df``. That requires both sides to be shuffled for the join itself, but a table just grouped
    by the same key would skip the shuffle. Null-safe equality hashes differently, which forces
    the shuffle. It also means that null keys match each other.
    """
    key_aliases = {name: f"_table_{name}" for name in join_keys}
    join_condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def repartition_for_reuse(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key_cols`` so that all branches of a query plan reuse one shuffle.

    Spark reuses a shuffle only between branches that read exactly the same columns and rows.
    The filter here is always true and effectively free, but it is nondeterministic and references
    every column, so it blocks predicate pushdown and column pruning. Select and filter before
    calling this function. ``key_cols`` must not be skewed.
    """
    optimizer_barrier = (
        f"spark_partition_id() >= 0 OR hash({', '.join(df.columns)}) = 0"
    )
    return df.repartition(*key_cols).filter(optimizer_barrier)
