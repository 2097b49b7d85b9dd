"""Event-time window aggregations of scores and counts over the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import METRICS, STANDARD, Formulas
from tallyline.functions.times import WINDOW_SECONDS
from tallyline.operators.football.scores import count_events, with_scores
from tallyline.operators.keyed import join_lookup
from tallyline.streaming.runner import Stream

FORM_SECONDS = 20
PLAYER_KEY = ["player_id"]
PLAYER_WINDOW_KEY = ["window_start", "player_id"]

# Partition stored state by player ID range.
PLAYER_PARTITION_EXPR = "player_id div 65536"


def event_window(size_s: int = WINDOW_SECONDS, slide_s: int = WINDOW_SECONDS) -> Column:
    """Return an epoch-aligned window of ``size_s`` seconds that slides every ``slide_s`` seconds."""
    return F.window("ts", f"{size_s} seconds", f"{slide_s} seconds")


def compute_window_scores(
    events: DataFrame,
    group_col: str,
    window: Column,
    *score_cols: str,
    formulas: Formulas = STANDARD,
) -> DataFrame:
    """Compute ``score_cols`` per window and non-null ``group_col`` for batch or streaming input."""
    counts = count_events(
        events.filter(f"{group_col} IS NOT NULL"), [window, group_col]
    )
    return with_scores(counts, formulas).selectExpr(
        "window.start AS window_start", group_col, *score_cols
    )


def match_window_metrics(
    stream: Stream,
    size_s: int = WINDOW_SECONDS,
    slide_s: int = WINDOW_SECONDS,
    formulas: Formulas = STANDARD,
) -> DataFrame:
    """Compute the six metrics for each live match, independently per window.

    Writes ``match_window_metrics``.
    """
    window = event_window(size_s, slide_s)
    metrics = compute_window_scores(
        stream.events(), "match_id", window, *METRICS, formulas=formulas
    )
    return stream.keep("match_window_metrics", ["window_start", "match_id"], metrics)


def player_contribution(
    stream: Stream,
    players: Sequence[int] = (),
    size_s: int = WINDOW_SECONDS,
    slide_s: int = WINDOW_SECONDS,
    formulas: Formulas = STANDARD,
) -> DataFrame:
    """Compute contribution scores for ``players`` (all by default), independently per window.

    Writes ``player_contribution``, including the ratios that make up the score.
    """
    events = stream.events()
    if players:
        events = events.filter(F.col("player_id").isin(*players))
    score_cols = ("event_count", *formulas.contributing, "contribution")
    scores = compute_window_scores(
        events,
        "player_id",
        event_window(size_s, slide_s),
        *score_cols,
        formulas=formulas,
    )
    return stream.keep("player_contribution", PLAYER_WINDOW_KEY, scores)


def player_event_counts(
    stream: Stream, size_s: int = WINDOW_SECONDS, slide_s: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events per player and window. Events with a null ``player_id`` form one group.

    Writes ``player_event_counts``.
    """
    counts = (
        stream.events()
        .groupBy(event_window(size_s, slide_s), "player_id")
        .agg(*alias_columns(event_count="count(*)"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "player_id",
            "event_count",
        )
    )
    return stream.keep("player_event_counts", PLAYER_WINDOW_KEY, counts)


def sliding_player_form(stream: Stream, size_s: int = FORM_SECONDS) -> DataFrame:
    """Score each player's form over a window (20 seconds by default) that slides every 5 seconds.

    Writes ``player_form``.
    """
    score_cols = ("event_count", "contribution", "performance")
    form = compute_window_scores(
        stream.events(), "player_id", event_window(size_s), *score_cols
    )
    return stream.keep("player_form", PLAYER_WINDOW_KEY, form)


def active_players(stream: Stream) -> DataFrame:
    """List the active players in each window and flag each player's first window.

    Writes ``sightings`` and ``debuts``. The latter holds each player's earliest window so far,
    which late-arriving events can still change.
    """
    window_counts = compute_window_scores(
        stream.events(), "player_id", event_window(), "event_count"
    )
    activity_table = stream.table("sightings", PLAYER_WINDOW_KEY, window_counts.schema)
    first_seen_table = stream.state(
        "debuts", PLAYER_KEY, "player_id bigint, debut timestamp", PLAYER_PARTITION_EXPR
    )

    def upsert_first_seen(batch_df: DataFrame, batch_label: str) -> None:
        batch_first_seen = batch_df.groupBy(*PLAYER_KEY).agg(
            *alias_columns(debut="min(window_start)")
        )
        existing = first_seen_table.sharing(batch_df, PLAYER_KEY).withColumnRenamed(
            "debut", "known"
        )
        updates = batch_first_seen.join(existing, PLAYER_KEY, "left").filter(
            "known IS NULL OR debut < known"
        )
        first_seen_table.upsert(updates.drop("known"), batch_label)

    stream.maintain(activity_table, window_counts, then=upsert_first_seen)
    return join_lookup(
        activity_table.read(), first_seen_table.read(), PLAYER_KEY
    ).selectExpr(*PLAYER_WINDOW_KEY, "window_start = debut AS is_first")
