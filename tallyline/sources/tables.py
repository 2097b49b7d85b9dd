"""Schemas and batch and streaming readers for the twelve input tables.

Each table is a Parquet file or directory named ``<name>.parquet``. If it is missing, raw text
tables fall back to the source files in the same directory (see :mod:`tallyline.sources.files`).
Timestamps are stored in UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyline.sources import files
from tallyline.sources.folders import create_parquet, exists

SCHEMAS = {
    "match_events": (
        "event_seq bigint, record_id bigint, match_id bigint, team_id bigint, player_id bigint,"
        " event_code int, sub_event_code int, tags array<struct<id: int>>, x int, y int,"
        " ts timestamp"
    ),
    "match_records": (
        "match_seq bigint, wy_id bigint, competition_id bigint, kickoff timestamp,"
        " home_team_id bigint, away_team_id bigint, venue string, outcome string"
    ),
    "feed_lines": "line_id bigint, feed_id bigint, ts timestamp, raw_line string",
    "archive_files": "archive_id bigint, events_text string, matches_text string",
    "players": (
        "player_id bigint, full_name string, field_role string, birth_date date, foot string,"
        " height_cm int, weight_kg int, team_id bigint"
    ),
    "teams": "team_id bigint, team_name string, city string",
    "prior_ratings": "player_id bigint, rating double, rated_at timestamp",
    "roster_lines": "line_id bigint, file_path string, raw_line string",
    "master_log": "line_id bigint, run_id bigint, raw_line string",
    "worker_log": "line_id bigint, run_id bigint, file_name string, raw_line string",
    "run_configs": "config_id bigint, run_id bigint, placement string, config_text string",
    "job_requests": "request_id bigint, run_id bigint, sent_at timestamp, payload string",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` as a batch DataFrame."""
    path = table_path(base_dir, name)
    if name in files.READERS and not exists(spark, path):
        return files.READERS[name](spark, base_dir)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``base_dir``, in the order of ``names``."""
    return [read_table(spark, base_dir, name) for name in names]


def ensure_tables_absent(spark: SparkSession, base_dir: str, *names: str) -> None:
    """Raise if any of the tables exists in ``base_dir``, so a job that creates them can fail fast."""
    for name in names:
        if exists(spark, table_path(base_dir, name)):
            raise FileExistsError(f"{table_path(base_dir, name)} exists already.")


def create_table(df: DataFrame, base_dir: str, name: str) -> None:
    """Write ``df`` as table ``name``, which must not exist yet. Missing columns are filled with nulls."""
    create_parquet(df.to(StructType.fromDDL(SCHEMAS[name])), table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read table ``name`` as a stream that picks up newly added files."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    if name in files.STREAM_READERS and not exists(spark, path):
        return files.STREAM_READERS[name](reader, base_dir)
    # The streaming file source rejects a single-file path but accepts a glob that matches one file.
    glob_pattern = table_path(base_dir, "{" + name + "}")
    return reader.schema(SCHEMAS[name]).parquet(glob_pattern)
