"""Readers that load raw input files with the same schemas as the stored tables.

Files are discovered recursively under the input folder::

    <league>/*.csv                        roster_lines
    <archive>/events.json, matches.json   archive_files
    <feed>/feed*.jsonl                    feed_lines
    <run>/master.txt                      master_log
    <run>/worker_<n>.txt                  worker_log
    <run>/config.json                     run_configs
    <run>/requests.jsonl                  job_requests

A file's parent folder determines its archive, feed or run ID. For names like ``12``, ``run_12`` or
``feed_id=12``, the ID is that number. Any other name that ends in a digit, like ``RR_1``, is
hashed. Neither rule depends on the folder's location, so logs and feeds can be delivered in chunks,
as in ``<chunk>/<run>/master.txt``. All other folders use a hash of their path. Lines without their
own timestamp use the file's modification time.
"""

import logging
import posixpath
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyline.functions.columns import alias_columns, quoted
from tallyline.operators.ordered import Order, by_time, with_running_totals
from tallyline.sources.store import Table

ROSTER_FILES = "*.csv"
ARCHIVE_FILES = "{events,matches}.json"
FEED_FILES = "feed*.jsonl"
MASTER_FILES = "master.txt"
WORKER_FILES = "worker_*"
CONFIG_FILES = "config.json"
REQUEST_FILES = "requests.jsonl"

# The table that jobs export feeds to. If an input folder contains it, feeds are read from it.
EXPORTED_FEEDS = "feed_files"

_NUMBERED_FOLDER_PATTERN = (
    r"(?:(?:by_)?(?:archive|feed|run)(?:_id)?[=_-]?)?([0-9]{1,18})"
)
_FOLDER_NUMBER_PATTERN = quoted(rf"/{_NUMBERED_FOLDER_PATTERN}/[^/]*\z")
_FOLDER_IDENTITY_PATTERN = quoted(r"\A(?:.*/(?=[^/]*[0-9]/[^/]*\z))?(.*)/[^/]*\z")
_FILE_METADATA_COLUMNS = {
    "file_path": "_metadata.file_path",
    "file_name": "_metadata.file_name",
    "written_at": "_metadata.file_modification_time",
    "split_start": "_metadata.file_block_start",
    "folder_id": (
        f"coalesce(try_cast(regexp_extract(_metadata.file_path, {_FOLDER_NUMBER_PATTERN}) AS bigint),"
        f" shiftrightunsigned(xxhash64(regexp_extract(_metadata.file_path, {_FOLDER_IDENTITY_PATTERN})), 5))"
    ),
}

# Order files by delivery time, preserving line order within each file.
_DELIVERY_ORDER = Order(
    columns=("scan_no",),
    blocks=(
        *by_time("written_at").blocks,
        "struct(written_at, file_path, split_start)",
    ),
)
# Unique, and monotonically increasing within each file split.
_SCAN_NO = "monotonically_increasing_id()"


def _scan_files(
    spark: SparkSession, folder: str, pattern: str, whole_files: bool = False
) -> DataFrame:
    """Read matching files as one row per line or per file, with file metadata columns."""
    text_df = spark.read.text(
        folder, wholetext=whole_files, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    paths = text_df.inputFiles()
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds neither the table nor any file named {pattern}"
        )
    if pattern != ROSTER_FILES:
        _validate_unique_folder_ids(paths, allow_pieces=pattern != ARCHIVE_FILES)
    return text_df.select("value", *alias_columns(**_FILE_METADATA_COLUMNS))


def _validate_unique_folder_ids(paths: list[str], allow_pieces: bool) -> None:
    """Raise on folder ID collisions, or only warn if ``allow_pieces`` is set and the names match."""
    folders_by_id = defaultdict(set)
    for folder in set(map(posixpath.dirname, paths)):
        name = posixpath.basename(folder)
        if id_match := re.fullmatch(_NUMBERED_FOLDER_PATTERN, name):
            folders_by_id[int(id_match[1])].add(folder)
        elif re.search(r"[0-9]\Z", name):
            folders_by_id[name].add(folder)
    collisions = [
        sorted(folders) for folders in folders_by_id.values() if len(folders) > 1
    ]
    for folders in collisions:
        if not allow_pieces or len(set(map(posixpath.basename, folders))) > 1:
            raise ValueError(
                f"These folders would be read as one; rename them: {', '.join(folders)}"
            )
    if collisions:
        message = "Folders of one name are read as pieces of one run or feed, such as %s and %s"
        logging.getLogger(__name__).warning(message, *collisions[0][:2])


def _with_line_ids(df: DataFrame) -> DataFrame:
    lines = df.selectExpr("*", f"{_SCAN_NO} AS scan_no")
    return with_running_totals(lines, [], _DELIVERY_ORDER, sums={"line_id": "1"})


def read_roster_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all roster CSV files."""
    lines = _with_line_ids(_scan_files(spark, folder, ROSTER_FILES))
    return lines.selectExpr("line_id", "file_path", "value AS raw_line")


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archive's two JSON array files into one row, since arrays are not splittable."""
    return (
        _scan_files(spark, folder, ARCHIVE_FILES, whole_files=True)
        .groupBy(*alias_columns(archive_id="folder_id"))
        .agg(
            *alias_columns(
                events_text="max(if(file_name = 'events.json', value, NULL))",
                matches_text="max(if(file_name = 'matches.json', value, NULL))",
            )
        )
    )


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read captured feed lines. IDs increase with file modification time, even across input folders."""
    return to_feed_lines(
        _scan_files(spark, *_feed_location(spark, folder)),
        "shiftleft(unix_millis(written_at), 21)",
    )


def to_feed_lines(lines: DataFrame, id_offset: str) -> DataFrame:
    """Convert a batch of raw lines to feed lines, numbered in delivery order after ``id_offset``."""
    return _with_line_ids(lines).selectExpr(
        f"{id_offset} + line_id AS line_id",
        "folder_id AS feed_id",
        "written_at AS ts",
        "value AS raw_line",
    )


def write_feed_files(lines: DataFrame, folder: str) -> None:
    """Overwrite the text feeds in ``folder`` from ``lines`` (``feed_id``, ``line_no``, ``feed_line``).

    Write one file per feed, since ordering across files would depend on task completion times.
    """
    sorted_lines = lines.repartition("feed_id").sortWithinPartitions(
        "feed_id", "line_no"
    )
    path = f"{folder}/{EXPORTED_FEEDS}"
    table = Table(
        lines.sparkSession, path, file_format="text", partition_by=["feed_id"]
    )
    table.replace(sorted_lines.select("feed_id", "feed_line"))


def _feed_location(spark: SparkSession, folder: str) -> tuple[str, str]:
    export_folders = Table(spark, f"{folder}/{EXPORTED_FEEDS}").folders()
    return (export_folders[0], "part-*.txt") if export_folders else (folder, FEED_FILES)


def read_master_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every run's master log. Lines have their own timestamps, so they are not renumbered."""
    return _to_log_lines(_scan_files(spark, folder, MASTER_FILES), _SCAN_NO)


def read_worker_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every run's worker logs."""
    return _to_log_lines(
        _scan_files(spark, folder, WORKER_FILES), _SCAN_NO, "file_name"
    )


def read_config_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every run's config file. The optional ``placement`` key specifies its placement policy."""
    return _with_line_ids(
        _scan_files(spark, folder, CONFIG_FILES, whole_files=True)
    ).selectExpr(
        "line_id AS config_id",
        "folder_id AS run_id",
        "get_json_object(value, '$.placement') AS placement",
        "value AS config_text",
    )


def read_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every run's job requests, one JSON object per line."""
    return _with_line_ids(_scan_files(spark, folder, REQUEST_FILES)).selectExpr(
        "line_id AS request_id",
        "folder_id AS run_id",
        "written_at AS sent_at",
        "value AS payload",
    )


def _stream_files(reader: DataStreamReader, folder: str, pattern: str) -> DataFrame:
    """Stream lines from new files, which must appear atomically. Large files are read in splits."""
    text_df = reader.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    return text_df.select("value", *alias_columns(**_FILE_METADATA_COLUMNS))


def stream_feed_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream raw lines from captured feeds. Each micro-batch can be passed to :func:`to_feed_lines`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _stream_files(reader, *_feed_location(spark, folder))


def stream_feed_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream raw lines from a TCP server as feed 0, timestamped on arrival.

    Socket sources are not replayable, so in-flight lines are lost on restart.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    return spark.readStream.load(format="socket", **options).selectExpr(
        "value",
        "'' AS file_path",
        "timestamp AS written_at",
        "0L AS split_start",
        "0L AS folder_id",
    )


def follow_master_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream master logs. Line IDs are null because streaming jobs order lines by event time."""
    return _to_log_lines(_stream_files(reader, folder, MASTER_FILES), "bigint(NULL)")


def follow_worker_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream worker logs. Line IDs are null, as in :func:`follow_master_files`."""
    return _to_log_lines(
        _stream_files(reader, folder, WORKER_FILES), "bigint(NULL)", "file_name"
    )


def _to_log_lines(
    lines: DataFrame, line_id_expr: str, *extra_columns: str
) -> DataFrame:
    return lines.selectExpr(
        f"{line_id_expr} AS line_id",
        "folder_id AS run_id",
        *extra_columns,
        "value AS raw_line",
    )


READERS = {
    "roster_lines": read_roster_files,
    "archive_files": read_archive_files,
    "feed_lines": read_feed_files,
    "master_log": read_master_files,
    "worker_log": read_worker_files,
    "run_configs": read_config_files,
    "job_requests": read_request_files,
}
STREAM_READERS = {"master_log": follow_master_files, "worker_log": follow_worker_files}
