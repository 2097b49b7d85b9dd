"""Skew-resistant window calculations that avoid sorting all rows of a key in one task.

A standard window shuffles all rows of a key to one task. These operators split the sort order into
*blocks*, which are time or id ranges. Each block is windowed independently, and state from
preceding blocks is carried forward through one summary row per block. The results are exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.operators.keyed import repartition_for_reuse
from tallyline.sources.scratch import materialize

# Block sizes, as the number of low bits dropped from the sort key.
TIME_BLOCK_BITS = 24  # 17 seconds
ID_BLOCK_BITS = 16  # 65,536 ids
ID_SECTION_BITS = 36  # a million blocks

TRAILING_CHUNK_ROWS = 4096
HALVING_CHUNK_ROWS = 512

# SQL templates that combine the total of preceding blocks with the running total within a block.
_COMBINE = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "max": "greatest({}, {})"}


@dataclass(frozen=True)
class Order:
    """A sort order and its partitioning into blocks.

    ``blocks`` lists expressions from coarse to fine. Sorting by them must agree with sorting by
    ``columns``, and they must never be null. With two levels, the fine block summaries are
    themselves partitioned into blocks. ``None`` selects range partitioning; see :func:`by_ranges`.
    """

    columns: tuple[str, ...]
    blocks: tuple[str, ...] | None
    descending: bool = False

    def reversed(self) -> "Order":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)


def by_time(ts: str, *tie_breaks: str) -> Order:
    """Order by timestamp. The block count per key is bounded by the time span, not the data volume."""
    return Order((ts, *tie_breaks), (_time_block(ts),))


def by_id(number: str, *tie_breaks: str) -> Order:
    """Order by an integer column, with at most 65,536 distinct values per block."""
    blocks = (
        f"shiftright({number}, {ID_SECTION_BITS})",
        f"shiftright({number}, {ID_BLOCK_BITS})",
    )
    return Order((number, *tie_breaks), blocks)


def by_ranges(*columns: str) -> Order:
    """Order by arbitrary columns, using sampled range partitioning with about one block per task.

    This requires a write to scratch space. Use it when keys are so sparse that fixed blocks would
    need nearly one summary per row. It also splits up large groups of rows with the same timestamp.
    """
    return Order(columns, None)


def _time_block(ts: str) -> str:
    return f"shiftright(unix_micros({ts}), {TIME_BLOCK_BITS})"


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    before: bool = False,
) -> DataFrame:
    """Add running sums and maxima of expressions, partitioned by the non-null key ``by``.

    The totals include the current row unless ``before`` is set. An empty sum is 0 and an empty
    maximum is null. To forward-fill values, take the maximum of a struct that starts with the
    sort columns, which yields the latest non-null struct.
    """
    totals = {name: ("sum", value) for name, value in (sums or {}).items()}
    totals |= {name: ("max", value) for name, value in (maxima or {}).items()}
    if order.blocks is None:
        return _prefix_scan_ranges(rows, by, order, totals, before)
    blocks = {f"_block{level}": block for level, block in enumerate(order.blocks)}
    with_blocks = rows.select("*", *alias_columns(**blocks))
    return _prefix_scan_blocks(
        with_blocks, [*by, *blocks], order, totals, before
    ).selectExpr(*rows.columns, *totals)


def _prefix_scan_ranges(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    totals: dict[str, tuple[str, str]],
    before: bool,
) -> DataFrame:
    """Compute running totals per range partition, carrying them forward for the few keys that span ranges."""
    partitioned = rows.repartitionByRange(*map(F.expr, (*by, *order.columns)))
    # Hash partitioning for the window would send several ranges to the same task.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_range_id = partitioned.selectExpr(
        "*", "spark_partition_id() AS _range"
    ).repartitionById(num_partitions, "_range")
    keys = [*by, "_range"]
    # Materialize to pin the range boundaries, which would change if they were resampled.
    local_totals = materialize(
        _prefix_scan_blocks(
            with_range_id, keys, replace(order, blocks=()), totals, before
        )
    )
    prior_totals = _carried(
        local_totals, keys, Order(("_range",), (), order.descending), totals
    )
    non_null_prior_totals = prior_totals.filter(
        " OR ".join(f"_earlier_{name} IS NOT NULL" for name in totals)
    )
    return local_totals.join(non_null_prior_totals, keys, "left").selectExpr(
        *rows.columns, *_combine_totals_exprs(totals)
    )


def _carried(
    rows: DataFrame, keys: list[str], order: Order, totals: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return the totals of the blocks preceding each block in ``order``. The last of ``keys`` is the block id."""
    summaries = rows.groupBy(*keys).agg(
        *alias_columns(
            **{
                f"_own_{name}": f"{agg_func}({value})"
                for name, (agg_func, value) in totals.items()
            }
        )
    )
    prior_aggs = {
        f"_earlier_{name}": (agg_func, f"_own_{name}")
        for name, (agg_func, _) in totals.items()
    }
    return _prefix_scan_blocks(summaries, keys[:-1], order, prior_aggs, before=True)


def _combine_totals_exprs(totals: dict[str, tuple[str, str]]) -> list[str]:
    return [
        _COMBINE[agg_func].format(f"_earlier_{name}", name) + f" AS {name}"
        for name, (agg_func, _) in totals.items()
    ]


def _prefix_scan_blocks(
    rows: DataFrame,
    keys: list[str],
    order: Order,
    totals: dict[str, tuple[str, str]],
    before: bool,
) -> DataFrame:
    """Compute running totals per block and combine with prior blocks. ``keys`` ends with the blocks of ``order``."""
    if order.blocks:
        rows = repartition_for_reuse(rows, keys)
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_by = ", ".join(
        f"{column} {'DESC' if order.descending else 'ASC'}" for column in order.columns
    )
    frame_end = "1 PRECEDING" if before else "CURRENT ROW"
    window = f"({partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    local_totals = rows.selectExpr(
        "*",
        *(
            f"{agg_func}({value}) OVER {window} AS {name}"
            for name, (agg_func, value) in totals.items()
        ),
    )
    if not order.blocks:
        return local_totals
    prior_totals = _carried(
        rows, keys, Order((keys[-1],), order.blocks[:-1], order.descending), totals
    )
    # The window has already partitioned and sorted the rows for a sort-merge join.
    return local_totals.join(prior_totals.hint("merge"), keys).selectExpr(
        *rows.columns, *_combine_totals_exprs(totals)
    )


def with_previous(
    rows: DataFrame, by: Sequence[str], number: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's prior row, ordered by the unique integer ``number``.

    It is null for a key's first row. The first row of a block uses the last row of the preceding block.
    """
    section, block = by_id(number).blocks
    keys = [*by, "_section", "_block"]
    row_struct = f"struct({', '.join(columns)})"
    with_blocks = repartition_for_reuse(
        rows.select("*", *alias_columns(_section=section, _block=block)), keys
    )
    last_rows = with_blocks.groupBy(*keys).agg(
        *alias_columns(**{name: f"max_by({name}, {number})" for name in columns})
    )
    carry_exprs = {"_handed_over": f"struct(_block, {row_struct} AS row)"}
    prior_rows = with_running_totals(
        last_rows,
        by,
        Order(("_block",), ("_section",)),
        maxima=carry_exprs,
        before=True,
    )
    lag = f"lag({row_struct}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {number})"
    return (
        with_blocks.selectExpr("*", f"{lag} AS _within")
        .join(prior_rows.drop(*columns).hint("merge"), keys)
        .selectExpr(*rows.columns, "coalesce(_within, _handed_over.row) AS previous")
    )


def join_as_of(
    rows: DataFrame, events: DataFrame, by: Sequence[str], ts: str
) -> DataFrame:
    """As-of join each row to the maximum values among its key's ``events`` at or before ``ts``.

    ``events`` contains the ``by`` columns, ``ts`` and the value columns. Values must be timestamps
    or structs that start with one, so that the maximum is the latest. The inputs are unioned and
    scanned in time order rather than joined pairwise, so the work per key stays linear. ``events``
    may contain duplicates, but ``rows`` should have few rows per key and timestamp.
    """
    value_cols = [name for name in events.columns if name not in (*by, ts)]
    deduplicated_events = events.groupBy(*by, ts).agg(
        *alias_columns(**{name: f"max({name})" for name in value_cols})
    )
    merged = rows.selectExpr("*", "true AS _is_row").unionByName(
        deduplicated_events.selectExpr("*", "false AS _is_row"),
        allowMissingColumns=True,
    )
    latest = {f"_latest_{name}": name for name in value_cols}
    return (
        with_running_totals(merged, by, by_time(ts, "_is_row"), maxima=latest)
        .filter("_is_row")
        .selectExpr(
            *rows.columns, *(f"_latest_{name} AS {name}" for name in value_cols)
        )
    )


def with_rolling_measures(
    rows: DataFrame, by: Sequence[str], position: str, reach: int, **measures: str
) -> DataFrame:
    """Add rolling window measures that look back at most ``reach`` rows.

    ``position`` is a gapless row number per key, and ``{window}`` in a measure is a placeholder for
    the window spec. Each chunk's trailing rows are copied into the next to cover the lookback.
    """
    chunk_size = max(TRAILING_CHUNK_ROWS, reach)
    chunk_id = f"{position} div {chunk_size}"
    window = f"PARTITION BY {', '.join(by)}, _chunk ORDER BY {position}"
    return (
        rows.selectExpr(
            "*",
            f"explode(sequence({chunk_id}, ({position} + {reach}) div {chunk_size})) AS _chunk",
        )
        .selectExpr(
            "*",
            *(
                f"{sql.format(window=window)} AS {name}"
                for name, sql in measures.items()
            ),
        )
        .filter(f"_chunk = {chunk_id}")
        .drop("_chunk")
    )


def with_ema(
    rows: DataFrame, by: Sequence[str], position: str, value: str, initial_ema: str
) -> DataFrame:
    """Add the exponential moving average (EMA) before and after each row as ``level_before`` and ``level``.

    ``position`` is a 1-based row number per key and ``initial_ema`` is the EMA before the first row.
    The recurrence ``level = (level + value) / 2`` unrolls to a rescaled running sum of
    ``value * 2**step``. Steps restart in each chunk, which keeps the weights from overflowing a
    double and distributes a long history across tasks. Each full chunk's final level is carried
    into the next three; by the fourth, its weight of 2**-1536 underflows to exactly zero.
    """
    chunk_size = HALVING_CHUNK_ROWS
    keys = [*by, "_chunk"]
    weighted = rows.select(
        "*",
        *alias_columns(
            _chunk=f"({position} - 1) div {chunk_size}",
            _weight=f"pow(2, ({position} - 1) % {chunk_size})",
            _start=f"if({position} = 1, {initial_ema}, 0D)",
        ),
    )
    chunked = repartition_for_reuse(weighted, keys).selectExpr(
        "*", f"_start + {value} * _weight AS _term"
    )
    carryover = (
        chunked.groupBy(*keys)
        .agg(
            *alias_columns(
                _rows="count(*)", _closing=f"sum(_term) / pow(2, {chunk_size})"
            )
        )
        .filter(f"_rows = {chunk_size}")
        .selectExpr(
            *by,
            "_closing",
            "posexplode(sequence(_chunk + 1, _chunk + 3)) AS (_gap, _chunk)",
        )
        .groupBy(*keys)
        .agg(*alias_columns(_opening=f"sum(_closing * pow(2, -{chunk_size} * _gap))"))
    )
    prior_terms_sum = (
        f"sum(_term) OVER (PARTITION BY {', '.join(keys)} ORDER BY {position}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        chunked.selectExpr("*", f"coalesce({prior_terms_sum}, _start) AS _earlier")
        .join(carryover.hint("merge"), keys, "left")
        .selectExpr(
            *rows.columns,
            "(coalesce(_opening, 0D) + _earlier) / _weight AS level_before",
        )
        .selectExpr("*", f"(level_before + {value}) / 2 AS level")
    )


def aggregate_ema(
    rows: DataFrame, by: Sequence[str], order: Order, value: str, **others: str
) -> DataFrame:
    """Aggregate each key's EMA updates, ``level = (level + value) / 2``, into ``steps`` and ``gain``.

    :func:`final_ema_expr` derives the final EMA from any initial value. ``others`` are additional
    aggregates, which may use ``recency``: 1 for the key's last row, 2 for the one before, and so on.
    """
    ranked = with_running_totals(rows, by, order.reversed(), sums={"recency": "1"})
    return ranked.groupBy(*by).agg(
        *alias_columns(
            steps="count(*)", gain=f"sum({value} * pow(2, -recency))", **others
        )
    )


def final_ema_expr(initial_ema: str) -> str:
    """Return SQL for the final EMA, given ``initial_ema`` and the output of :func:`aggregate_ema`."""
    return f"({initial_ema} * pow(2, -steps) + gain)"
