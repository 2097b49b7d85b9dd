"""Parse master and worker log lines into typed events.

A line is well formed if it starts with a valid timestamp followed by an exact match for one of
the message patterns below. Any text after the message is ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyline.functions.columns import alias_columns, quoted
from tallyline.functions.times import parse_utc
from tallyline.operators.keyed import last_per_key
from tallyline.operators.parsing import prevent_pushdown
from tallyline.sources.scratch import materialize

# Log timestamps use month-first dates.
TIME_FORMAT = "MM/dd/yyyy, HH:mm:ss.SSSSSS"

# Message kinds, spelled exactly as they appear in the cluster logs.
REQUEST = "RECEIVED JOB REQUEST"
DISPATCH = "TASK SENT TO"
COMPLETION = "TASK COMPLETED AT"
JOB_FINISHED = "FINISHED EXECUTING JOB"
ERROR = "ERROR OCCURED"
INCOMING = "CONNECTION INCOMING"
OUTGOING = "CONNECTION OUTGOING"
WORKER_STARTED = "WORKER HAS STARTED"
RECEIVED = "TASK RECEIVED"
STARTED = "TASK STARTED"
FINISHED = "TASK FINISHED"
UPDATE = "UPDATE SENT TO MASTER"

_TIME_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}, \d\d:\d\d:\d\d\.\d{6}"
_NUMBER_PATTERN = r"\d{1,18}"
_TASK_ID_PATTERN = rf"{_NUMBER_PATTERN}_[MR]{_NUMBER_PATTERN}"
# The possessive quantifier prevents a regex stack overflow on jobs with many tasks.
_TASK_LIST_PATTERN = rf"\[(?:'{_TASK_ID_PATTERN}'(?:, '{_TASK_ID_PATTERN}')*+)?\]"

# Regex for each message kind. The leading space in the completion pattern is intentional.
_MESSAGE_PATTERNS = {
    REQUEST: rf"{REQUEST} = \[job_id:{_NUMBER_PATTERN}, map_tasks_ids:{_TASK_LIST_PATTERN}, reduce_tasks_ids:{_TASK_LIST_PATTERN}\]",
    DISPATCH: (
        rf"{DISPATCH} = \[worker_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}, job_id:{_NUMBER_PATTERN},"
        rf" duration:{_NUMBER_PATTERN}\]"
    ),
    COMPLETION: rf" {COMPLETION} = \[worker_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}\]",
    JOB_FINISHED: rf"{JOB_FINISHED} = \[job_id:{_NUMBER_PATTERN}\]",
    ERROR: rf"{ERROR} \[error_message: .*\]",
    INCOMING: rf"{INCOMING} = \[host:[^,]*, port:{_NUMBER_PATTERN}\]",
    OUTGOING: rf"{OUTGOING} = \[host:[^,]*, port:{_NUMBER_PATTERN}\]",
    WORKER_STARTED: rf"{WORKER_STARTED} = \[worker_id:{_NUMBER_PATTERN}, port:{_NUMBER_PATTERN}, slots:{_NUMBER_PATTERN}\]",
    RECEIVED: rf"{RECEIVED} = \[job_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}, duration:{_NUMBER_PATTERN}\]",
    STARTED: rf"{STARTED} = \[job_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}\]",
    FINISHED: rf"{FINISHED} = \[job_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}\]",
    UPDATE: rf"{UPDATE} = \[job_id:{_NUMBER_PATTERN}, task_id:{_TASK_ID_PATTERN}\]",
}


def _extract_text(pattern: str, source: str = "raw_line") -> str:
    return f"regexp_extract({source}, {quoted(pattern)})"


def _extract_number(field: str) -> str:
    return "try_cast(" + _extract_text(rf"{field}:(\d+)[,\]]") + " AS bigint)"


def _extract_task_ids(field: str) -> str:
    task_list_expr = _extract_text(rf"{field}:\[([^\]]*)")
    return f"regexp_extract_all({task_list_expr}, {quoted(_TASK_ID_PATTERN)}, 0)"


# SQL expression to extract each field. Only valid for messages known to contain that field.
_FIELD_EXPRESSIONS = {
    "worker_id": _extract_number("worker_id"),
    "job_id": _extract_number("job_id"),
    "task_id": _extract_text(r"task_id:(\w+)"),
    "duration": _extract_number("duration"),
    "host": _extract_text("host:([^,]*)"),
    "port": _extract_number(", port"),
    "slots": _extract_number("slots"),
    "error_message": _extract_text(r"(?s)error_message: (.*)\]"),
    "map_tasks_ids": _extract_task_ids("map_tasks_ids"),
    "reduce_tasks_ids": _extract_task_ids("reduce_tasks_ids"),
}

# Worker ID parsed from the log file name; null for backups and other files.
WORKER_ID_FROM_FILE_NAME = (
    "try_cast("
    + _extract_text(rf"\Aworker_({_NUMBER_PATTERN})\.txt\z", "file_name")
    + " AS bigint)"
)
JOB_ID_FROM_TASK_ID = "try_cast(substring_index(task_id, '_', 1) AS bigint)"
TASK_PHASE = "if(contains(task_id, '_M'), 'map', 'reduce')"


@dataclass(frozen=True)
class _LogFormat:
    """A log's separator between timestamp and message, and its supported message kinds."""

    separator: str
    kinds: tuple[str, ...]


_MASTER_FORMAT = _LogFormat(
    r"\t", (INCOMING, OUTGOING, DISPATCH, COMPLETION, REQUEST, JOB_FINISHED, ERROR)
)
_WORKER_FORMAT = _LogFormat(
    r":\t", (INCOMING, OUTGOING, RECEIVED, STARTED, FINISHED, UPDATE, WORKER_STARTED)
)


def parse_master_events(master_log: DataFrame, *kinds: str) -> DataFrame:
    """Parse well-formed master lines of ``kinds`` (default: all) into ``ts``, ``kind`` and message fields."""
    return _parse_valid_lines(master_log, _MASTER_FORMAT, kinds or _MASTER_FORMAT.kinds)


def parse_master_events_by_kind(master_log: DataFrame, *kinds: str) -> list[DataFrame]:
    """Parse the master log once, materialize it to shared scratch space, and return one DataFrame per kind."""
    events = materialize(parse_master_events(master_log, *kinds))
    return [events.filter(f"kind = '{kind}'") for kind in kinds]


def parse_worker_events(worker_log: DataFrame, *kinds: str) -> DataFrame:
    """Parse well-formed worker lines of ``kinds``. ``worker_id`` always comes from the file name."""
    return _parse_valid_lines(
        _with_worker_id(worker_log), _WORKER_FORMAT, kinds or _WORKER_FORMAT.kinds
    ).filter("worker_id IS NOT NULL")


def classify_master_lines(master_log: DataFrame) -> DataFrame:
    """Parse all master lines and add a ``well_formed`` flag. Fields are undefined for malformed lines."""
    return _classify_lines(master_log, _MASTER_FORMAT).selectExpr(
        "* EXCEPT (job_id)",
        f"if(kind = '{COMPLETION}', {JOB_ID_FROM_TASK_ID}, job_id) AS job_id",
    )


def classify_worker_lines(worker_log: DataFrame) -> DataFrame:
    """Parse all worker lines and add a ``well_formed`` flag, which also requires a valid worker log file name."""
    return _classify_lines(_with_worker_id(worker_log), _WORKER_FORMAT).selectExpr(
        "* EXCEPT (well_formed)", "well_formed AND worker_id IS NOT NULL AS well_formed"
    )


def get_workers_with_logs(worker_log: DataFrame) -> DataFrame:
    """Return the workers in each run that have a non-empty log file."""
    files = worker_log.select("run_id", "file_name").distinct()
    return (
        _with_worker_id(files)
        .filter("worker_id IS NOT NULL")
        .drop("file_name")
        .distinct()
    )


def get_job_arrivals(master_log: DataFrame) -> DataFrame:
    """Return each job's arrival time and its map and reduce task lists, taken from its latest request."""
    return get_latest_requests(parse_master_events(master_log, REQUEST))


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate parsed request events to the latest arrival per job."""
    arrivals = requests.selectExpr(
        "run_id",
        "job_id",
        "line_id",
        "ts AS arrived_at",
        "map_tasks_ids AS map_tasks",
        "reduce_tasks_ids AS reduce_tasks",
        "try_element_at(reduce_tasks_ids, -1) AS last_reduce_task",
    )
    return last_per_key(arrivals, ["run_id", "job_id"], ["arrived_at", "line_id"]).drop(
        "line_id"
    )


def _with_worker_id(worker_log: DataFrame) -> DataFrame:
    return worker_log.selectExpr(
        "*", f"{prevent_pushdown(WORKER_ID_FROM_FILE_NAME)} AS worker_id"
    )


def _matches_message(log_format: _LogFormat, kinds: Sequence[str]) -> str:
    # The substring prefilter skips the regex for most lines of other kinds.
    prefilter = " OR ".join(f"contains(raw_line, '{kind}')" for kind in kinds)
    message_pattern = "|".join(_MESSAGE_PATTERNS[kind] for kind in kinds)
    line_pattern = rf"(?s)^{_TIME_PATTERN}{log_format.separator}(?:{message_pattern})"
    return f"({prefilter}) AND raw_line RLIKE {quoted(line_pattern)}"


def _parse_valid_lines(
    lines: DataFrame, log_format: _LogFormat, kinds: Sequence[str]
) -> DataFrame:
    matching_lines = lines.filter(_matches_message(log_format, kinds))
    return (
        _with_fields(matching_lines, kinds, "true")
        .filter("ts IS NOT NULL")
        .drop("raw_line")
    )


def _classify_lines(lines: DataFrame, log_format: _LogFormat) -> DataFrame:
    parsed = _with_fields(
        lines, log_format.kinds, _matches_message(log_format, log_format.kinds)
    )
    return parsed.selectExpr("*", "ts IS NOT NULL AS well_formed")


def _with_fields(
    lines: DataFrame, kinds: Sequence[str], match_condition: str
) -> DataFrame:
    """Add ``ts``, ``kind`` and any message fields of ``kinds`` that are not already columns."""
    ts_expr = parse_utc(f"left(raw_line, {len(TIME_FORMAT)})", TIME_FORMAT)
    kind_expr = (
        quoted(kinds[0]) if len(kinds) == 1 else _extract_text(r"\t ?([A-Z ]+) [=\[]")
    )
    fields = {}
    for name, field_expr in _FIELD_EXPRESSIONS.items():
        kinds_with_field = ", ".join(
            quoted(kind) for kind in kinds if f"{name}:" in _MESSAGE_PATTERNS[kind]
        )
        if kinds_with_field and name not in lines.columns:
            fields[name] = f"if(kind IN ({kinds_with_field}), {field_expr}, NULL)"
    header_expr = f"if({match_condition}, struct({ts_expr}, {kind_expr}), NULL)"
    return lines.selectExpr("*", f"inline(array({header_expr})) AS (ts, kind)").select(
        "*", *alias_columns(**fields)
    )
