"""Incrementally update stored scores as new events arrive."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.columns import alias_columns
from tallyline.functions.scores import SUM_AGGREGATES
from tallyline.functions.times import utc_date
from tallyline.operators.football.scores import count_events, with_scores
from tallyline.sources.deliveries import split_into_ranges
from tallyline.sources.scratch import cached
from tallyline.sources.store import PartitionedTable
from tallyline.sources.tables import read_table

_BATCH_LABEL_PREFIX = "through_"
_PLAYER_MONTH_KEY = ["player_id", "month_start"]


def upsert_scores(
    scores: PartitionedTable, counts: DataFrame, key_cols: list[str], label: str
) -> None:
    """Add ``counts`` to the stored rows that match on ``key_cols`` and recompute their scores.

    Other partitions are neither read nor rewritten. Does nothing if ``label`` is already committed.
    """
    if label in scores.labels:
        return
    with cached(counts):
        combined_counts = counts.union(
            scores.sharing(counts, key_cols).select(*counts.columns)
        )
        scores.upsert(
            with_scores(
                combined_counts.groupBy(*key_cols).agg(*alias_columns(**SUM_AGGREGATES))
            ),
            label,
        )


def aggregate_monthly_counts(events: DataFrame) -> DataFrame:
    """Aggregate event counts by player and UTC calendar month."""
    valid_events = events.filter("player_id IS NOT NULL AND ts IS NOT NULL")
    return count_events(
        valid_events,
        ["player_id", *alias_columns(month_start=f"trunc({utc_date('ts')}, 'MM')")],
    )


def refresh_monthly_scores(
    spark: SparkSession, source: str, output: str, deliveries: int = 3
) -> DataFrame:
    """Update ``monthly_scores`` with the events added to the archive since the last run.

    Events are processed in ``deliveries`` consecutive batches, each committed separately, so an
    interrupted run resumes from its last commit. A late-arriving event updates the month it occurred in.
    """
    events = read_table(spark, source, "match_events")
    schema = with_scores(aggregate_monthly_counts(events)).schema
    scores = PartitionedTable(
        spark,
        f"{output}/monthly_scores",
        _PLAYER_MONTH_KEY,
        schema,
        "unix_date(month_start)",
    )
    committed_labels = [
        label for label in scores.labels if label.startswith(_BATCH_LABEL_PREFIX)
    ]
    if committed_labels:
        events = events.filter(
            f"event_seq > {int(committed_labels[-1].removeprefix(_BATCH_LABEL_PREFIX))}L"
        )
    for last_seq, batch in split_into_ranges(events, "event_seq", deliveries):
        upsert_scores(
            scores,
            aggregate_monthly_counts(batch),
            _PLAYER_MONTH_KEY,
            f"{_BATCH_LABEL_PREFIX}{last_seq}",
        )
    return scores.read()
