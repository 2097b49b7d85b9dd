"""Incrementally update player ratings from the live feed."""

from pyspark.sql import DataFrame

from tallyline.functions.scores import STANDARD, Formulas
from tallyline.operators.football.registers import with_prior_rating
from tallyline.operators.keyed import first_per_key, last_per_key, join_lookup
from tallyline.operators.ordered import by_time, with_ema, with_running_totals
from tallyline.sources.scratch import cached
from tallyline.sources.store import time_partition_expr
from tallyline.streaming.runner import Stream
from tallyline.streaming.windows import (
    PLAYER_KEY,
    PLAYER_PARTITION_EXPR,
    PLAYER_WINDOW_KEY,
    event_window,
    compute_window_scores,
)

HISTORY_SCHEMA = (
    "player_id bigint, window_start timestamp, performance double, window_count bigint,"
    " rating_before double, rating double"
)
RATING_SCHEMA = (
    "player_id bigint, window_count bigint, last_window_start timestamp, rating double"
)


def player_ratings(stream: Stream, formulas: Formulas = STANDARD) -> DataFrame:
    """Update each player's rating for every window they appear in, starting from their prior rating.

    Writes ``rating_history`` and ``ratings``. Late data may update or insert a window in the
    middle of a player's history, so each batch rolls the affected players back to their earliest
    changed window and recomputes from there, without scanning older partitions.
    """
    scores_df = compute_window_scores(
        stream.events(), "player_id", event_window(), "performance", formulas=formulas
    )
    history_table = stream.state(
        "rating_history",
        PLAYER_WINDOW_KEY,
        HISTORY_SCHEMA,
        time_partition_expr("window_start"),
    )
    ratings_table = stream.state(
        "ratings", PLAYER_KEY, RATING_SCHEMA, PLAYER_PARTITION_EXPR
    )
    priors_df = stream.static("prior_ratings")

    def update_ratings(changes_df: DataFrame, label: str) -> None:
        with cached(
            history_table.since(changes_df, PLAYER_KEY, "window_start")
        ) as stale_df:
            unchanged_df = stale_df.select(*changes_df.columns).join(
                changes_df, PLAYER_WINDOW_KEY, "left_anti"
            )
            baseline_df = _roll_back_ratings(
                ratings_table.sharing(changes_df, PLAYER_KEY), stale_df
            )
            batch_priors_df = priors_df.join(changes_df, PLAYER_KEY, "left_semi")
            history_table.upsert(
                _compute_window_ratings(
                    unchanged_df.union(changes_df), baseline_df, batch_priors_df
                ),
                label,
            )
        latest_df = last_per_key(
            history_table.written_as(label), PLAYER_KEY, ["window_start"]
        )
        columns = (
            "player_id",
            "window_count",
            "window_start AS last_window_start",
            "rating",
        )
        ratings_table.upsert(latest_df.selectExpr(*columns), label)
        stream.report(ratings_table, label)

    stream.revise(scores_df, update_ratings)
    return ratings_table.read()


def _roll_back_ratings(ratings_df: DataFrame, stale_df: DataFrame) -> DataFrame:
    """Return each rated player's ``window_count`` and ``rating``, rolled back to before any stale windows."""
    candidates_df = ratings_df.select("player_id", "window_count", "rating").union(
        stale_df.selectExpr("player_id", "window_count - 1", "rating_before")
    )
    return first_per_key(candidates_df, PLAYER_KEY, ["window_count"])


def _compute_window_ratings(
    scores_df: DataFrame, baseline_df: DataFrame, priors_df: DataFrame
) -> DataFrame:
    """Compute per-window ratings, starting from ``baseline_df`` or falling back to the prior rating."""
    numbered_df = with_running_totals(
        scores_df, PLAYER_KEY, by_time("window_start"), sums={"step": "1"}
    )
    seeded_df = with_prior_rating(
        join_lookup(numbered_df, baseline_df, PLAYER_KEY), priors_df
    )
    initial_rating_expr = "coalesce(rating, prior_rating)"
    return with_ema(
        seeded_df, PLAYER_KEY, "step", "performance", initial_rating_expr
    ).selectExpr(
        "player_id",
        "window_start",
        "performance",
        "coalesce(window_count, 0) + step AS window_count",
        "level_before AS rating_before",
        "level AS rating",
    )
