"""Score groups of events by applying formulas to counts computed in a single aggregation.

These functions accept both batch and streaming DataFrames. Spark prunes unused counts and
partially aggregates before the shuffle, so skew from a hot player or match key is cheap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import COUNT_AGGREGATES, PERFORMANCE, STANDARD, Formulas


def count_events(
    events: DataFrame, by: Sequence[str | Column], **others: str
) -> DataFrame:
    """Aggregate the scoring counts and ``others`` per group, including groups with null keys."""
    return events.groupBy(*by).agg(*alias_columns(**COUNT_AGGREGATES, **others))


def with_scores(counts: DataFrame, formulas: Formulas = STANDARD) -> DataFrame:
    """Add the four ratios, ``contribution`` and ``performance`` to aggregated counts."""
    return (
        counts.select("*", *alias_columns(**formulas.ratios))
        .selectExpr("*", f"{formulas.contribution} AS contribution")
        .selectExpr("*", f"{PERFORMANCE} AS performance")
    )


def score(
    events: DataFrame, by: Sequence[str], formulas: Formulas = STANDARD, **others: str
) -> DataFrame:
    """Compute counts and scores per group, excluding events with a null in any grouping key.

    With no keys, all events are scored together.
    """
    valid_events = events.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in by) or "true"
    )
    return with_scores(count_events(valid_events, by, **others), formulas)


def score_player_matches(events: DataFrame, formulas: Formulas = STANDARD) -> DataFrame:
    """Score each player in each match, with the time of their first event as ``played_at``."""
    return score(events, ["player_id", "match_id"], formulas, played_at="min(ts)")
