"""Jobs that read historical match archives and convert them to feeds."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators.football.archives import (
    build_archive_feeds,
    build_replay_feed_lines,
    split_archives,
    parse_archive_records,
    find_unreadable_files,
)
from tallyline.sources.files import write_feed_files
from tallyline.sources.scratch import cached
from tallyline.sources.store import overwrite_table, quarantine
from tallyline.sources.tables import create_table, read_table, ensure_tables_absent


def scan_archives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse the archives into typed records, preserving their order.

    Writes ``archive_records`` and ``unreadable_archive_files``.
    """
    with opened_archives(spark, source, output) as archives:
        return overwrite_table(
            parse_archive_records(archives), f"{output}/archive_records"
        )


def export_feeds(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export each archive as a feed, with the match record before each consecutive run of its events.

    Writes ``feed_files``, one JSON Lines file per archive, so that ``output`` can be the source
    of a feed job, and ``feeds``, the same lines with source metadata. Archives with a file in
    ``unreadable_archive_files`` are skipped.
    """
    with opened_archives(spark, source, output) as archives:
        feeds = overwrite_table(
            build_archive_feeds(archives).drop("run_no"), f"{output}/feeds"
        )
    write_feed_files(feeds.withColumnRenamed("archive_id", "feed_id"), output)
    return feeds


def replay_archives(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Replay the archives as live feeds, with five seconds between matches.

    Writes the input table ``feed_lines``, so that ``output`` can be the source of a streaming job,
    and ``unreadable_archive_files``. Fails if ``feed_lines`` already exists, because streaming
    jobs may be reading it.
    """
    ensure_tables_absent(spark, output, "feed_lines")
    with opened_archives(spark, source, output) as archives:
        create_table(build_replay_feed_lines(archives), output, "feed_lines")
    return read_table(spark, output, "feed_lines")


@contextmanager
def opened_archives(
    spark: SparkSession, source: str, output: str
) -> Iterator[DataFrame]:
    """Yield the split archives, cached for reuse, after quarantining unreadable files."""
    with cached(split_archives(read_table(spark, source, "archive_files"))) as archives:
        quarantine(
            find_unreadable_files(archives), f"{output}/unreadable_archive_files"
        )
        yield archives
