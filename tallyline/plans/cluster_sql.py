"""DuckDB reference queries for :mod:`tallyline.plans.cluster`."""

from tallyline.plans.shared_sql import (
    MASTER_LOG_CTE,
    WORKER_LOG_CTE,
    json_integer,
    json_of,
    json_text,
    seconds_between,
    window_start_sql,
)

_CONFIGURED = f"""
configured AS (
    SELECT run_id, {json_integer('entry', 'worker_id')} AS worker_id, config_id,
           {json_integer('entry', 'slots')} AS slots, {json_integer('entry', 'port')} AS port
    FROM (SELECT *, unnest(entries) AS entry, unnest(range(len(entries))) AS place
          FROM (SELECT *, json_extract({json_of('config_text', 'OBJECT')}, '$.workers[*]') entries
                FROM run_configs))
    WHERE worker_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, worker_id ORDER BY config_id DESC, place DESC) = 1)"""

_TASK = f"""{{
    'task_id': {json_text('t', 'task_id')}, 'duration': {json_integer('t', 'duration', 'INT')}}}"""

_REQUESTS = f"""
parsed AS (
    SELECT request_id, run_id, sent_at,
           try_cast(regexp_extract({json_text('j', 'job_id')}, '^[0-9]{{1,18}}$') AS BIGINT) job_id,
           [{_TASK} FOR t IN json_extract(j, '$.map_tasks[*]')] AS map_tasks,
           [{_TASK} FOR t IN json_extract(j, '$.reduce_tasks[*]')] AS reduce_tasks
    FROM (SELECT *, {json_of('payload', 'OBJECT')} AS j FROM job_requests)
    WHERE json_type(j, '$.map_tasks') = 'ARRAY' AND json_type(j, '$.reduce_tasks') = 'ARRAY'),
requests AS (
    SELECT *, [t.task_id FOR t IN map_tasks] AS map_ids, [t.task_id FOR t IN reduce_tasks] reduce_ids
    FROM parsed
    WHERE job_id IS NOT NULL
      AND len([t FOR t IN map_tasks || reduce_tasks IF t.task_id IS NULL OR t.duration IS NULL]) = 0)"""

_JOBS = f"""{MASTER_LOG_CTE}, {WORKER_LOG_CTE},
jobs AS (
    SELECT a.run_id, a.job_id, w.task_id AS last_reduce_task, arrived_at, max(ts) AS finished_at,
           {seconds_between('arrived_at', 'max(ts)')} AS latency_s
    FROM arrivals a JOIN worker w ON w.run_id = a.run_id AND w.task_id = reduces[-1]
    WHERE kind = 'TASK FINISHED' GROUP BY 1, 2, 3, 4)"""

_LISTED = f"""{MASTER_LOG_CTE},
entries AS (
    SELECT run_id, job_id, arrived_at, 'map' AS phase, unnest(maps) AS task_id,
           unnest(range(len(maps))) AS place FROM arrivals
    UNION ALL
    SELECT run_id, job_id, arrived_at, 'reduce', unnest(reduces), unnest(range(len(reduces)))
    FROM arrivals),
listed AS (
    SELECT *,
           (SELECT max(ts) FROM completions c
            WHERE c.run_id = e.run_id AND c.task_id = e.task_id AND ts >= arrived_at) AS ended_at,
           (SELECT min(ts) FROM dispatches d
            WHERE d.run_id = e.run_id AND d.task_id = e.task_id AND ts >= arrived_at) AS sent_at
    FROM entries e),
progress AS (
    SELECT run_id, job_id, arrived_at, count(DISTINCT task_id) AS task_count,
           count(DISTINCT task_id) FILTER (ended_at IS NULL) AS outstanding,
           if(outstanding = 0, max(ended_at), NULL) AS finished_at,
           if(bool_and(ended_at IS NOT NULL) FILTER (phase = 'map'),
              max(ended_at) FILTER (phase = 'map'), NULL) AS maps_done_at,
           min(sent_at) FILTER (phase = 'reduce') AS first_reduce_at
    FROM arrivals LEFT JOIN listed USING (run_id, job_id, arrived_at) GROUP BY 1, 2, 3)"""

_LOADS = f"""{_CONFIGURED},
loads AS (
    SELECT line_id, run_id, worker_id, ts,
           (sum(change) OVER (PARTITION BY run_id, worker_id ORDER BY ts, line_id))::BIGINT AS busy,
           (sum(change) OVER (PARTITION BY run_id, worker_id ORDER BY ts))::BIGINT AS held
    FROM (SELECT *, 1 AS change FROM dispatches UNION ALL SELECT *, -1 FROM completions)),
moments AS (SELECT DISTINCT run_id, worker_id, ts, held FROM loads)"""

CLUSTER_LOG_INGEST = f"""
WITH {MASTER_LOG_CTE}, {WORKER_LOG_CTE}
SELECT origin, line_id, run_id, ts, kind, worker_id,
       coalesce(job_id, split_part(task_id, '_', 1)::BIGINT) AS job_id, task_id, duration,
       if(kind LIKE 'CONNECTION%', regexp_extract(message, 'host:([^,]*)', 1), NULL) AS host,
       port, slots, if(kind = 'ERROR OCCURED', message[31:-2], NULL) AS error_message
FROM (SELECT 'master' AS origin, * FROM master UNION ALL BY NAME SELECT 'worker' origin, * FROM worker)"""

JOB_REQUEST_INTAKE = f"""
WITH {_REQUESTS}
SELECT request_id, run_id, job_id, phase, unnest(range(len(tasks)))::INT AS task_pos,
       unnest(tasks, recursive := true)
FROM (SELECT *, 'map' AS phase, map_tasks AS tasks FROM requests
      UNION ALL SELECT *, 'reduce', reduce_tasks FROM requests)"""

WORKER_CONFIG_SCAN = f"WITH {_CONFIGURED} SELECT * FROM configured"

LOG_LATENCY_REPORT = f"""
WITH {_JOBS},
of_workers AS (
    SELECT run_id, worker_id, count(latency_s) AS task_count,
           coalesce(avg(latency_s), 0) AS task_mean_s, coalesce(median(latency_s), 0) task_median_s
    FROM (SELECT DISTINCT run_id, worker_id FROM owned) LEFT JOIN tasks USING (run_id, worker_id)
    GROUP BY ALL)
SELECT of_workers.*, count(latency_s) AS job_count, avg(latency_s) AS job_mean_s,
       median(latency_s) AS job_median_s
FROM of_workers LEFT JOIN jobs USING (run_id) GROUP BY ALL"""

TASK_EVENTS = f"""
WITH {WORKER_LOG_CTE}
SELECT line_id, run_id, worker_id, ts, kind[6:] AS task_state, job_id, task_id, duration
FROM worker WHERE kind IN ('TASK RECEIVED', 'TASK FINISHED')"""

JOB_ARRIVALS = f"""
WITH {MASTER_LOG_CTE}
SELECT run_id, job_id, arrived_at, len(maps)::INT AS map_count, len(reduces)::INT AS reduce_count,
       reduces[-1] AS last_reduce_task
FROM arrivals"""

JOB_TASK_COUNTS = f"""
WITH {_REQUESTS}
SELECT request_id, run_id, job_id, coalesce(array_to_string(map_ids, ','), '') AS map_task_ids,
       coalesce(array_to_string(reduce_ids, ','), '') AS reduce_task_ids,
       len(map_ids)::INT AS map_count, len(reduce_ids)::INT AS reduce_count,
       map_count + reduce_count AS task_count
FROM requests"""

TASK_LATENCY = f"""
WITH {WORKER_LOG_CTE} SELECT run_id, worker_id, task_id, received_at, finished_at, latency_s FROM tasks"""

JOB_LATENCY = f"WITH {_JOBS} SELECT * FROM jobs"

PLACEMENT_LATENCY_COMPARISON = f"""
WITH {_JOBS},
rules AS (SELECT run_id, last(placement ORDER BY config_id) AS given FROM run_configs GROUP BY 1)
SELECT coalesce(upper(trim(given, ' ')), 'UNKNOWN') AS placement, subject,
       count(DISTINCT run_id) AS run_count, count(*) AS latency_count, avg(latency_s) AS mean_s,
       median(latency_s) AS median_s, max(latency_s) AS max_s
FROM (SELECT run_id, 'task' AS subject, latency_s FROM tasks
      UNION ALL SELECT run_id, 'job', latency_s FROM jobs)
LEFT JOIN rules USING (run_id) WHERE latency_s IS NOT NULL GROUP BY ALL"""

STRAGGLER_TASKS = f"""
WITH {WORKER_LOG_CTE}
SELECT run_id, worker_id, task_id, duration, latency_s,
       median(round(latency_s * 1e6)) OVER (PARTITION BY run_id, duration) / 1e6 AS peer_median_s
FROM tasks QUALIFY latency_s > 2 * peer_median_s"""

LATENCY_BY_CONCURRENCY = f"""
WITH {WORKER_LOG_CTE}
SELECT running_tasks, count(*) AS task_count, avg(latency_s) AS mean_latency_s
FROM (SELECT t.latency_s, count(o.task_id) AS running_tasks
      FROM tasks t LEFT JOIN tasks o ON o.run_id = t.run_id AND o.worker_id = t.worker_id
       AND o.received_at < t.received_at AND o.finished_at > t.received_at
      WHERE t.latency_s IS NOT NULL GROUP BY t.run_id, t.worker_id, t.task_id, t.latency_s)
GROUP BY 1"""

JOB_COMPLETION = f"""
WITH {_LISTED}
SELECT run_id, job_id, task_count, outstanding, finished_at,
       {seconds_between('arrived_at', 'finished_at')} AS elapsed_s
FROM progress"""

MAP_BARRIER_AUDIT = f"""
WITH {_LISTED}
SELECT run_id, job_id, maps_done_at, first_reduce_at,
       {seconds_between('maps_done_at', 'first_reduce_at')} AS wait_s,
       first_reduce_at IS NOT NULL AND (maps_done_at IS NULL OR wait_s < 0) AS violated
FROM progress"""

TASK_QUEUE_WAIT = f"""
WITH {_LISTED}
SELECT DISTINCT run_id, job_id, phase, task_id, if(phase = 'map', arrived_at, maps_done_at) ready_at,
       sent_at, {seconds_between('ready_at', 'sent_at')} AS wait_s
FROM listed JOIN progress USING (run_id, job_id, arrived_at)"""

JOB_CRITICAL_PATH = f"""
WITH {_LISTED},
phases AS (
    SELECT run_id, job_id, arrived_at, phase, last(task_id ORDER BY ended_at, place) AS critical,
           max(ended_at) AS latest_end, last(ended_at ORDER BY place) AS listed_end
    FROM listed GROUP BY ALL HAVING count(ended_at) = count(*))
SELECT run_id, job_id, m.critical AS critical_map, r.critical AS critical_reduce,
       {seconds_between('m.arrived_at', 'm.latest_end')} AS map_s,
       {seconds_between('m.latest_end', 'r.latest_end')} AS reduce_s,
       {seconds_between('r.listed_end', 'r.latest_end')} AS hidden_s
FROM phases m JOIN phases r USING (run_id, job_id) WHERE m.phase = 'map' AND r.phase = 'reduce'"""

TASK_LIFECYCLE = f"""
WITH {MASTER_LOG_CTE}, {WORKER_LOG_CTE},
sent AS (
    SELECT run_id, task_id, last(worker_id ORDER BY ts, line_id) AS worker_id,
           count(DISTINCT ts) AS attempts, max(ts) AS sent_at
    FROM dispatches GROUP BY 1, 2),
traced AS (
    SELECT sent.*, max(ts) FILTER (kind = 'TASK RECEIVED') AS received_at,
           max(ts) FILTER (kind = 'TASK STARTED') AS started_at,
           max(ts) FILTER (kind = 'TASK FINISHED') AS finished_at,
           max(ts) FILTER (kind = 'TASK COMPLETED AT') AS completed_at
    FROM sent LEFT JOIN (FROM worker UNION ALL BY NAME FROM completions) l
      ON l.run_id = sent.run_id AND l.task_id = sent.task_id AND l.worker_id = sent.worker_id
     AND ts >= sent_at - INTERVAL 1 SECOND
    GROUP BY ALL)
SELECT *, CASE WHEN completed_at IS NOT NULL THEN 'completed'
               WHEN finished_at IS NOT NULL THEN 'finished'
               WHEN started_at IS NOT NULL THEN 'started'
               WHEN received_at IS NOT NULL THEN 'received' ELSE 'sent' END AS stage
FROM traced"""

RUN_THROUGHPUT = f"""
WITH {MASTER_LOG_CTE},
moves AS (
    SELECT run_id, arrived_at AS ts, true AS enters FROM arrivals
    UNION ALL
    SELECT run_id, min(ts), false FROM arrivals JOIN master USING (run_id, job_id)
    WHERE kind = 'FINISHED EXECUTING JOB' AND ts >= arrived_at GROUP BY run_id, job_id)
SELECT run_id, {window_start_sql('ts')} AS window_start, count(*) FILTER (enters) AS arrived_jobs,
       count(*) FILTER (NOT enters) AS finished_jobs,
       (sum(arrived_jobs - finished_jobs) OVER (
           PARTITION BY run_id ORDER BY window_start))::BIGINT AS open_jobs
FROM moves GROUP BY 1, 2"""

RUN_SUMMARY = f"""
WITH {MASTER_LOG_CTE},
spans AS (
    SELECT *, (SELECT min(ts) FROM master
               WHERE run_id = a.run_id AND job_id = a.job_id AND kind = 'FINISHED EXECUTING JOB'
                 AND ts >= arrived_at) AS left_at
    FROM arrivals a)
SELECT run_id, count(*) AS job_count, count(left_at) AS finished_jobs,
       sum(len(maps))::BIGINT AS map_count, sum(len(reduces))::BIGINT AS reduce_count,
       {seconds_between('min(arrived_at)', 'max(left_at)')} AS makespan_s,
       avg({seconds_between('arrived_at', 'left_at')}) AS job_mean_s,
       median({seconds_between('arrived_at', 'left_at')}) AS job_median_s
FROM spans GROUP BY 1"""

SLOT_OCCUPANCY = f"""
WITH {MASTER_LOG_CTE}, {_LOADS}
SELECT line_id, run_id, worker_id, ts, busy AS busy_slots, slots - busy AS free_slots
FROM loads LEFT JOIN configured USING (run_id, worker_id)"""

WORKER_UTILIZATION = f"""
WITH {MASTER_LOG_CTE}, {_LOADS},
steps AS (
    SELECT *, coalesce(lead(ts) OVER (PARTITION BY run_id, worker_id ORDER BY ts),
                       max(ts) OVER (PARTITION BY run_id)) AS until
    FROM moments),
spans AS (SELECT run_id, {seconds_between('min(ts)', 'max(ts)')} AS span_s FROM moments GROUP BY 1)
SELECT run_id, worker_id, greatest(max(held), 0) AS peak_load,
       coalesce(sum(greatest(held, 0) * {seconds_between('ts', 'until')}), 0) AS busy_slot_s,
       if(slots > 0 AND span_s > 0, busy_slot_s / (slots * span_s), NULL) AS utilization
FROM configured LEFT JOIN steps USING (run_id, worker_id) LEFT JOIN spans USING (run_id)
GROUP BY run_id, worker_id, slots, span_s"""

WORKER_OVERLOAD_PERIODS = f"""
WITH {MASTER_LOG_CTE}, {_LOADS}
SELECT run_id, worker_id, min(ts) AS started_at, ended_at, max(held) AS peak_load
FROM (SELECT *, min(ts) FILTER (held <= slots) OVER (
                    PARTITION BY run_id, worker_id ORDER BY ts DESC) AS ended_at
      FROM moments JOIN configured USING (run_id, worker_id) WHERE slots >= 0)
WHERE held > slots GROUP BY ALL"""

PLACEMENT_BALANCE = f"""
WITH {MASTER_LOG_CTE}, {_CONFIGURED},
counted AS (SELECT run_id, worker_id, count(DISTINCT (task_id, ts)) AS n FROM dispatches GROUP BY ALL)
SELECT run_id, worker_id, coalesce(n, 0) AS dispatch_count, slots,
       dispatch_count / sum(n) OVER (PARTITION BY run_id) AS dispatch_share,
       slots / nullif(sum(slots) OVER (PARTITION BY run_id), 0) AS slot_share
FROM counted FULL JOIN configured USING (run_id, worker_id)"""

RUN_AUDIT_REPORT = f"""
WITH {_LISTED}, {_LOADS},
unanswered AS (
    SELECT * FROM (SELECT run_id, task_id, max(ts) AS sent_at FROM dispatches GROUP BY ALL) d
    ANTI JOIN completions c ON c.run_id = d.run_id AND c.task_id = d.task_id AND ts >= sent_at),
overbooked AS (
    SELECT DISTINCT run_id, worker_id FROM loads JOIN configured USING (run_id, worker_id)
    WHERE busy > slots)
SELECT run_id, n - (SELECT count(*) FROM master WHERE run_id = r.run_id) AS malformed_lines,
       (SELECT count(*) FROM master WHERE run_id = r.run_id AND kind = 'ERROR OCCURED') error_lines,
       (SELECT count(*) FROM arrivals WHERE run_id = r.run_id) AS job_count,
       (SELECT count(*) FROM progress WHERE run_id = r.run_id AND outstanding > 0) unfinished_jobs,
       (SELECT count(*) FROM unanswered WHERE run_id = r.run_id) AS unanswered_tasks,
       (SELECT count(*) FROM overbooked WHERE run_id = r.run_id) AS overbooked_workers
FROM (SELECT run_id, count(*) AS n FROM master_log GROUP BY 1) r"""

REQUEST_RECONCILIATION = f"""
WITH {MASTER_LOG_CTE}, {_REQUESTS},
latest AS (
    SELECT * FROM requests
    QUALIFY row_number() OVER (PARTITION BY run_id, job_id ORDER BY sent_at DESC, request_id DESC) = 1)
SELECT run_id, job_id, request_id,
       CASE WHEN arrived_at IS NULL THEN 'not_logged' WHEN request_id IS NULL THEN 'not_requested'
            WHEN map_ids = maps AND reduce_ids = reduces THEN 'agrees' ELSE 'differs' END AS verdict,
       {seconds_between('sent_at', 'arrived_at')} AS delay_s
FROM latest FULL JOIN arrivals USING (run_id, job_id)"""

CONFIG_DRIFT_AUDIT = f"""
WITH {WORKER_LOG_CTE}, {_CONFIGURED},
starts AS (
    SELECT * FROM worker WHERE kind = 'WORKER HAS STARTED'
    QUALIFY row_number() OVER (PARTITION BY run_id, worker_id ORDER BY ts DESC, line_id DESC) = 1)
SELECT run_id, worker_id, c.slots AS configured_slots, c.port AS configured_port,
       s.slots AS started_slots, s.port AS started_port,
       CASE WHEN ts IS NULL THEN 'never_started' WHEN config_id IS NULL THEN 'unlisted'
            WHEN c.slots = s.slots AND c.port = s.port THEN 'agrees' ELSE 'differs' END AS verdict
FROM configured c FULL JOIN starts s USING (run_id, worker_id)"""

# Exact latencies used to validate the two approximate quantile queries.

TASK_LATENCIES_BY_PHASE = f"""
WITH {WORKER_LOG_CTE}
SELECT if(task_id LIKE '%M%', 'map', 'reduce'), list(latency_s ORDER BY latency_s)
FROM tasks WHERE latency_s IS NOT NULL GROUP BY 1"""

JOB_LATENCIES_BY_RUN = f"""
WITH {_JOBS} SELECT run_id, list(latency_s ORDER BY latency_s) FROM jobs GROUP BY 1"""

WORKLOAD_PROFILE = f"""
WITH {_REQUESTS}, {_CONFIGURED},
counted AS (
    SELECT *, coalesce(list_sum([t.duration FOR t IN map_tasks || reduce_tasks]), 0) AS work FROM requests
    QUALIFY request_id = max(request_id) OVER (PARTITION BY run_id, job_id, sent_at)),
gaps AS (
    SELECT *, {seconds_between('lag(sent_at) OVER (PARTITION BY run_id ORDER BY sent_at)', 'sent_at')} AS gap
    FROM counted),
capacity AS (SELECT run_id, sum(slots)::BIGINT AS slots FROM configured GROUP BY 1)
SELECT run_id, count(*) AS request_count, sum(work)::BIGINT AS work_s, avg(gap) AS mean_gap_s,
       max(gap) AS max_gap_s, slots,
       if(mean_gap_s > 0 AND slots > 0, work_s / (request_count * mean_gap_s * slots), NULL) AS offered_load
FROM gaps LEFT JOIN capacity USING (run_id) GROUP BY run_id, slots"""
