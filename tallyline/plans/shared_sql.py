"""DuckDB SQL fragments shared by the reference queries.

They favor simplicity, using windows over entire keys, pairwise joins and exact aggregates. They
share no code with the Spark implementation, so they provide an independent correctness check.
"""


def json_integer(document: str, key: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts an integer field, or null for any other JSON type."""
    return f"""CASE WHEN json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string({document}, '$.{key}') AS {sql_type}) END"""


def json_text(document: str, key: str) -> str:
    """Return SQL that extracts a string field, or null for any other JSON type."""
    return f"""CASE WHEN json_type({document}, '$.{key}') = 'VARCHAR'
        THEN json_extract_string({document}, '$.{key}') END"""


def json_of(text: str, expected_type: str) -> str:
    """Return SQL that parses ``text`` as JSON, or null if it is not a valid ``expected_type``."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = '{expected_type}' THEN try_cast({text} AS JSON) END"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def window_start_sql(ts: str) -> str:
    """Return SQL for the start of the five-second tumbling window containing ``ts``."""
    return f"time_bucket(INTERVAL 5 SECOND, {ts}, TIMESTAMP '1970-01-01')"


def event_count_sql(event_code: int | None, *tags: int) -> str:
    """Return SQL that counts events with ``event_code`` (any code if None) and all ``tags``."""
    predicates = ["true" if event_code is None else f"event_code = {event_code}"]
    predicates += [f"list_contains(tag_ids, {tag})" for tag in tags]
    return f"count(*) FILTER ({' AND '.join(predicates)})"


PENALTY_COUNT = "count(*) FILTER (event_code = 3 AND sub_event_code = 35)"
PASS_RATIO = f"({event_count_sql(8, 1801)} + 2 * {event_count_sql(8, 1801, 302)}) / nullif({event_count_sql(8)} + 2 * {event_count_sql(8, 702)}, 0)"
DUEL_RATIO = f"({event_count_sql(1, 703)} + {event_count_sql(1, 702)}) / nullif({event_count_sql(1)}, 0)"
FREE_KICK_RATIO = (
    f"({event_count_sql(3, 1801)} + {PENALTY_COUNT}) / nullif({event_count_sql(3)}, 0)"
)
SHOT_RATIO = f"{event_count_sql(10, 1801)} / nullif({event_count_sql(10)}, 0)"
RATIOS = f"""
    {PASS_RATIO} AS pass_accuracy, {DUEL_RATIO} AS duel_effectiveness,
    {FREE_KICK_RATIO} AS free_kick_effectiveness, {SHOT_RATIO} AS shot_effectiveness"""
METRICS = f"{RATIOS}, {event_count_sql(2)} AS fouls, {event_count_sql(None, 102)} AS own_goals"
CONTRIBUTION = f"(coalesce({PASS_RATIO}, 0) + coalesce({FREE_KICK_RATIO}, 0) + coalesce({SHOT_RATIO}, 0)) / 4"
PERFORMANCE = f"{CONTRIBUTION} * (1 - 5e-3 * {event_count_sql(2)} - 5e-2 * {event_count_sql(None, 102)})"
TAG_LIST = "coalesce(array_to_string(tag_ids, ','), '')"

EVENT_FIELDS = f"""
    {json_integer('j', 'id')} AS record_id,
    {json_integer('j', 'matchId')} AS match_id,
    {json_integer('j', 'teamId')} AS team_id,
    {json_integer('j', 'playerId')} AS player_id,
    {json_integer('j', 'eventId', 'INT')} AS event_code,
    {json_integer('j', 'subEventId', 'INT')} AS sub_event_code,
    [{json_integer('tag', 'id', 'INT')} FOR tag IN json_extract(j, '$.tags[*]')] AS tag_ids"""
MATCH_FIELDS = rf"""
    {json_integer('j', 'wyId')} AS wy_id,
    {json_integer('j', 'competitionId')} AS competition_id,
    try_strptime(
        regexp_extract({json_text('j', 'kickoff')}, '^\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d$'),
        '%Y-%m-%d %H:%M:%S') AS kickoff,
    {json_integer('j', 'homeTeamId')} AS home_team_id,
    {json_integer('j', 'awayTeamId')} AS away_team_id,
    {json_text('j', 'venue')} AS venue"""

STORED_EVENTS_CTE = (
    "stored AS (SELECT *, [tag.id FOR tag IN tags] AS tag_ids FROM match_events)"
)

FEED_CTE = f"""
feed AS (
    SELECT line_id, feed_id, ts, j IS NULL AS rejected,
           coalesce(list_contains(json_keys(j), 'eventId'), false) AS is_event,
           coalesce(list_contains(json_keys(j), 'competitionId'), false) AS is_match,
           {EVENT_FIELDS}, {MATCH_FIELDS}
    FROM (SELECT *, {json_of('raw_line', 'OBJECT')} AS j FROM feed_lines)),
live AS (SELECT * FROM feed WHERE is_event)"""

ARCHIVES_CTE = f"""
texts AS (
    SELECT archive_id, 'event' AS record_kind, events_text AS content FROM archive_files
    UNION ALL SELECT archive_id, 'match', matches_text FROM archive_files),
readable AS (
    SELECT * FROM (
        SELECT archive_id, record_kind, json_extract({json_of('content', 'ARRAY')}, '$[*]') AS items
        FROM texts)
    WHERE len([item FOR item IN items IF json_type(item) = 'OBJECT']) = len(items)),
archived AS (
    SELECT archive_id, record_kind, source_pos, j, {EVENT_FIELDS}, {MATCH_FIELDS}
    FROM (SELECT *, unnest(items) AS j, unnest(range(len(items))) AS source_pos FROM readable)),
listed AS (
    SELECT *, source_pos = 0 OR match_id IS DISTINCT FROM lag(match_id) OVER (
        PARTITION BY archive_id ORDER BY source_pos) AS opens
    FROM archived
    WHERE record_kind = 'event'
      AND archive_id IN (SELECT archive_id FROM readable WHERE record_kind = 'match')),
runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY archive_id ORDER BY source_pos) - 1 AS run_no
    FROM listed),
firsts AS (
    SELECT * FROM archived WHERE record_kind = 'match'
    QUALIFY source_pos = min(source_pos) OVER (PARTITION BY archive_id, wy_id)),
emitted AS (
    SELECT archive_id, run_no, source_pos AS event_pos, record_kind, source_pos, match_id, j FROM runs
    UNION ALL
    SELECT e.archive_id, run_no, e.source_pos, 'match', m.source_pos, m.wy_id, m.j
    FROM runs e JOIN firsts m ON m.archive_id = e.archive_id AND m.wy_id = e.match_id AND opens)"""

MATCH_RECORDS_CTE = """
records AS (
    SELECT * FROM match_records WHERE wy_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wy_id ORDER BY match_seq) = 1)"""

PRIOR_RATINGS_CTE = """
priors AS (
    SELECT player_id, rating AS prior FROM prior_ratings WHERE isfinite(rating)
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""

PLAYER_MATCHES_CTE = f"""{STORED_EVENTS_CTE},
played AS (
    SELECT player_id, match_id, min(ts) AS played_at,
           {CONTRIBUTION} AS contribution, {PERFORMANCE} AS performance,
           row_number() OVER (PARTITION BY player_id ORDER BY min(ts) NULLS LAST, match_id) match_no
    FROM stored WHERE player_id IS NOT NULL AND match_id IS NOT NULL GROUP BY 1, 2)"""


def ema_sql(initial: str, values: str) -> str:
    """Return SQL for the exponential moving average (alpha = 0.5), seeded with ``initial``."""
    return f"list_reduce(list_prepend(({initial})::DOUBLE, {values}), lambda a, b: (a + b) / 2)"


def _log(table: str, separator: str, message_patterns: list[str]) -> str:
    message_regex = "|".join(message_patterns)
    for placeholder, pattern in {
        "<L>": r"\[(?:''<T>''(?:, ''<T>'')*)?\]",
        "<T>": "<N>_[MR]<N>",
        "<N>": "[0-9]{1,18}",
    }.items():
        message_regex = message_regex.replace(placeholder, pattern)
    timestamp_regex = r"\d\d/\d\d/\d{4}, \d\d:\d\d:\d\d\.\d{6}"
    return f"""
    SELECT *, trim(regexp_extract(message, '^[A-Z ]+')) AS kind,
           if(kind LIKE 'ERROR%', '', regexp_replace(message, 'host:[^,]*', '')) AS fields,
           nullif(regexp_extract(fields, 'task_id:([0-9_MR]+)', 1), '') AS task_id,
           try_cast(regexp_extract(fields, 'job_id:([0-9]+)', 1) AS BIGINT) AS job_id,
           try_cast(regexp_extract(fields, 'duration:([0-9]+)', 1) AS BIGINT) AS duration,
           try_cast(regexp_extract(fields, 'port:([0-9]+)', 1) AS BIGINT) AS port,
           try_cast(regexp_extract(fields, 'slots:([0-9]+)', 1) AS BIGINT) AS slots
    FROM (SELECT *, try_strptime(raw_line[:27], '%m/%d/%Y, %H:%M:%S.%f') AS ts,
                 regexp_extract(raw_line, '(?s)^{timestamp_regex}{separator}({message_regex})', 1) AS message
          FROM {table})
    WHERE message != '' AND year(ts) > 0"""


_CONNECTION_PATTERN = r"CONNECTION (?:INCOMING|OUTGOING) = \[host:[^,]*, port:<N>\]"
_MASTER_MESSAGES = [
    r"RECEIVED JOB REQUEST = \[job_id:<N>, map_tasks_ids:<L>, reduce_tasks_ids:<L>\]",
    r"TASK SENT TO = \[worker_id:<N>, task_id:<T>, job_id:<N>, duration:<N>\]",
    r" TASK COMPLETED AT = \[worker_id:<N>, task_id:<T>\]",
    r"FINISHED EXECUTING JOB = \[job_id:<N>\]",
    r"ERROR OCCURED \[error_message: .*\]",
    _CONNECTION_PATTERN,
]
_WORKER_MESSAGES = [
    r"WORKER HAS STARTED = \[worker_id:<N>, port:<N>, slots:<N>\]",
    r"TASK RECEIVED = \[job_id:<N>, task_id:<T>, duration:<N>\]",
    r"(?:TASK STARTED|TASK FINISHED|UPDATE SENT TO MASTER) = \[job_id:<N>, task_id:<T>\]",
    _CONNECTION_PATTERN,
]
_MASTER_LINES = _log("master_log", r"\t", _MASTER_MESSAGES)
_WORKER_LINES = _log("owned", r":\t", _WORKER_MESSAGES)

MASTER_LOG_CTE = f"""
master AS (
    SELECT *, try_cast(regexp_extract(fields, 'worker_id:([0-9]+)', 1) AS BIGINT) AS worker_id
    FROM ({_MASTER_LINES})),
dispatches AS (SELECT * FROM master WHERE kind = 'TASK SENT TO'),
completions AS (SELECT * FROM master WHERE kind = 'TASK COMPLETED AT'),
arrivals AS (
    SELECT run_id, job_id, ts AS arrived_at,
           regexp_extract_all(split_part(message, 'reduce', 1), '[0-9]+_[MR][0-9]+') AS maps,
           regexp_extract_all(split_part(message, 'reduce', 2), '[0-9]+_[MR][0-9]+') AS reduces
    FROM master WHERE kind = 'RECEIVED JOB REQUEST'
    QUALIFY row_number() OVER (PARTITION BY run_id, job_id ORDER BY ts DESC, line_id DESC) = 1)"""

WORKER_LOG_CTE = rf"""
owned AS (
    SELECT *, try_cast(regexp_extract(file_name, '^worker_(\d{{1,18}})\.txt$', 1) AS BIGINT) worker_id
    FROM worker_log WHERE worker_id IS NOT NULL),
worker AS ({_WORKER_LINES}),
tasks AS (
    SELECT *, if(last_finish < received_at, NULL, last_finish) AS finished_at,
           {seconds_between('received_at', 'finished_at')} AS latency_s
    FROM (SELECT run_id, worker_id, task_id,
                 max(ts) FILTER (kind = 'TASK RECEIVED') AS received_at,
                 max(ts) FILTER (kind = 'TASK FINISHED') AS last_finish,
                 last(duration ORDER BY ts, line_id) FILTER (kind = 'TASK RECEIVED') AS duration
          FROM worker WHERE kind IN ('TASK RECEIVED', 'TASK FINISHED') GROUP BY ALL))"""
