"""Sessionize each live feed into bursts separated by inactivity gaps.

Spark's session windows would shuffle an entire feed into one task and cannot update a session
once it is emitted. Instead, the stream maintains aggregates over short time slices of each feed,
which are then merged into bursts.
"""

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import SUM_AGGREGATES
from tallyline.functions.times import add_seconds
from tallyline.operators.football.scores import count_events, with_scores
from tallyline.operators.ordered import by_time, with_running_totals
from tallyline.sources.scratch import cached
from tallyline.sources.store import time_partition_expr
from tallyline.streaming.runner import Stream
from tallyline.streaming.windows import event_window

SESSION_GAP_SECONDS = 5
BURST_SCHEMA = (
    "feed_id bigint, first_ts timestamp, last_ts timestamp, event_count bigint, match_count bigint,"
    " contribution double"
)


def feed_bursts(stream: Stream, pause_s: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Score the bursts in each feed; a gap of more than ``pause_s`` seconds starts a new burst.

    Writes ``slices`` and ``bursts``. A late event can merge two bursts, so each batch recomputes a
    feed's bursts from the batch's earliest event for that feed onward. Older bursts are unchanged.
    """
    group_cols = [event_window(pause_s, pause_s), "feed_id", "match_id"]
    counts_df = count_events(
        stream.events(), group_cols, first_ts="min(ts)", last_ts="max(ts)"
    )
    slices_table = stream.state(
        "slices",
        ["window", "feed_id", "match_id"],
        counts_df.schema,
        time_partition_expr("window.end"),
    )
    bursts_table = stream.state(
        "bursts", ["feed_id", "last_ts"], BURST_SCHEMA, time_partition_expr("last_ts")
    )

    def update_bursts(changes_df: DataFrame, label: str) -> None:
        lookback_df = changes_df.selectExpr(
            "feed_id", f"{add_seconds('first_ts', -pause_s)} AS last_ts"
        )
        with cached(
            bursts_table.since(lookback_df, ["feed_id"], "last_ts")
        ) as stale_df:
            starts_df = changes_df.select("feed_id", "first_ts").union(
                stale_df.select("feed_id", "first_ts")
            )
            with cached(
                slices_table.since(starts_df, ["feed_id"], "first_ts").drop("window")
            ) as slices_df:
                bursts_table.upsert(
                    sessionize_slices(slices_df, pause_s), label, instead_of=stale_df
                )

    stream.maintain(slices_table, counts_df, then=update_bursts)
    return bursts_table.read()


def sessionize_slices(slices_df: DataFrame, pause_s: int) -> DataFrame:
    """Merge time slices into scored bursts. Each slice must be too short to contain a session gap."""
    order = by_time("first_ts", "match_id")
    with_prev_ts_df = with_running_totals(
        slices_df, ["feed_id"], order, maxima={"heard_at": "last_ts"}, before=True
    )
    burst_start_expr = (
        f"if(first_ts <= {add_seconds('heard_at', pause_s)}, NULL, first_ts)"
    )
    counts_df = (
        with_running_totals(
            with_prev_ts_df, ["feed_id"], order, maxima={"began_at": burst_start_expr}
        )
        .groupBy("feed_id", "began_at")
        .agg(
            *alias_columns(
                last_ts="max(last_ts)",
                match_count="count(DISTINCT match_id)",
                **SUM_AGGREGATES,
            )
        )
    )
    return with_scores(counts_df).selectExpr(
        "feed_id",
        "began_at AS first_ts",
        "last_ts",
        "event_count",
        "match_count",
        "contribution",
    )
