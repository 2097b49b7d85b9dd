"""DuckDB SQL batch reference queries for the final results of :mod:`tallyline.plans.live`."""

from tallyline.plans.shared_sql import (
    ARCHIVES_CTE,
    CONTRIBUTION,
    EVENT_FIELDS,
    FEED_CTE,
    FREE_KICK_RATIO,
    MASTER_LOG_CTE,
    METRICS,
    PASS_RATIO,
    PERFORMANCE,
    PRIOR_RATINGS_CTE,
    MATCH_RECORDS_CTE,
    SHOT_RATIO,
    WORKER_LOG_CTE,
    ema_sql,
    event_count_sql,
    window_start_sql,
)

_WINDOW = f"{window_start_sql('ts')} AS window_start"

LIVE_FEED_SCORING = f"""
WITH {FEED_CTE}
SELECT {_WINDOW}, count(*) AS event_count, {PASS_RATIO} AS pass_accuracy,
       {FREE_KICK_RATIO} AS free_kick_effectiveness, {SHOT_RATIO} AS shot_effectiveness,
       {CONTRIBUTION} AS contribution
FROM live GROUP BY 1"""

FEED_LANDING = f"""
WITH {FEED_CTE}
SELECT line_id,
       CASE WHEN rejected THEN 'rejected' WHEN is_event AND is_match THEN 'both'
            WHEN is_event THEN 'event' WHEN is_match THEN 'match' ELSE 'other' END AS route,
       CASE WHEN is_event THEN match_id WHEN is_match THEN wy_id END AS match_id
FROM feed"""

STREAM_EVENT_DEDUP = f"""
WITH {FEED_CTE}
SELECT line_id, ts, record_id, match_id, player_id, event_code FROM live
QUALIFY record_id IS NULL OR line_id = min(line_id) OVER (PARTITION BY record_id)"""

LIVE_PLAYER_RATINGS = f"""
WITH {FEED_CTE}, {PRIOR_RATINGS_CTE},
windows AS (
    SELECT player_id, {_WINDOW}, {PERFORMANCE} AS performance
    FROM live WHERE player_id IS NOT NULL GROUP BY 1, 2)
SELECT player_id, count(*) AS window_count, max(window_start) AS last_window_start,
       {ema_sql('coalesce(prior, 0.5)', 'list(performance ORDER BY window_start)')} AS rating
FROM windows LEFT JOIN priors USING (player_id) GROUP BY player_id, prior"""

LIVE_PLAYER_CONTRIBUTION = f"""
WITH {FEED_CTE}
SELECT {_WINDOW}, player_id, count(*) AS event_count, {PASS_RATIO} AS pass_accuracy,
       {FREE_KICK_RATIO} AS free_kick_effectiveness, {SHOT_RATIO} AS shot_effectiveness,
       {CONTRIBUTION} AS contribution
FROM live WHERE player_id IS NOT NULL GROUP BY 1, 2"""

STREAM_WINDOW_METRICS = f"""
WITH {FEED_CTE} SELECT {_WINDOW}, match_id, {METRICS} FROM live WHERE match_id IS NOT NULL GROUP BY 1, 2"""

ARCHIVE_REPLAY_METRICS = f"""
WITH {ARCHIVES_CTE}
SELECT TIMESTAMP '1970-01-01' + to_seconds(5 * run_no) AS window_start, match_id, {METRICS}
FROM (SELECT run_no, {EVENT_FIELDS} FROM emitted WHERE list_contains(json_keys(j), 'eventId'))
WHERE match_id IS NOT NULL GROUP BY 1, 2"""

STREAM_PLAYER_EVENT_COUNTS = f"""
WITH {FEED_CTE}
SELECT {_WINDOW}, window_start + INTERVAL 5 SECOND AS window_end, player_id, count(*) AS event_count
FROM live GROUP BY 1, 3"""

STREAM_ACTIVE_PLAYERS = f"""
WITH {FEED_CTE}
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY window_start) = 1 AS is_first
FROM (SELECT DISTINCT {_WINDOW}, player_id FROM live WHERE player_id IS NOT NULL)"""

STREAM_SLIDING_PLAYER_FORM = f"""
WITH {FEED_CTE}
SELECT {window_start_sql('ts')} - to_seconds(back) AS window_start, player_id, count(*) AS event_count,
       {CONTRIBUTION} AS contribution, {PERFORMANCE} AS performance
FROM (SELECT *, unnest([0, 5, 10, 15]) AS back FROM live WHERE player_id IS NOT NULL) GROUP BY 1, 2"""

FEED_MATCH_UPSERT = f"""
WITH {FEED_CTE}, {MATCH_RECORDS_CTE}
SELECT wy_id, competition_id, kickoff, home_team_id, away_team_id, venue, line_id
FROM (SELECT * FROM feed WHERE is_match AND wy_id IS NOT NULL UNION ALL BY NAME FROM records)
QUALIFY row_number() OVER (PARTITION BY wy_id ORDER BY ts DESC NULLS LAST, line_id DESC) = 1"""

STREAM_CHECKPOINT_RESUME = f"""
WITH {FEED_CTE}
SELECT match_id, count(*) AS event_count, {event_count_sql(8)} AS passes, {event_count_sql(10)} AS shots, {event_count_sql(2)} AS fouls,
       {event_count_sql(None, 102)} AS own_goals, min(ts) AS first_ts, max(ts) AS last_ts
FROM live WHERE match_id IS NOT NULL GROUP BY 1"""

STREAM_MATCH_TOP_PLAYERS = f"""
WITH {FEED_CTE},
scores AS (
    SELECT match_id, player_id, {PERFORMANCE} AS performance
    FROM live WHERE match_id IS NOT NULL GROUP BY 1, 2)
SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY round(performance, 9) DESC, player_id)::INT
           AS place,
       player_id, full_name, performance
FROM scores JOIN players USING (player_id) QUALIFY place <= 3"""

STREAM_EVENT_MATCH_JOIN = f"""
WITH {FEED_CTE}
SELECT e.line_id, e.match_id, m.line_id AS match_line_id, m.competition_id
FROM live e LEFT JOIN (FROM feed WHERE is_match) m
  ON m.feed_id = e.feed_id AND m.wy_id = e.match_id AND m.ts BETWEEN e.ts - INTERVAL 10 MINUTE AND e.ts
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY m.ts DESC, m.line_id DESC) = 1"""

STREAM_FEED_BURSTS = f"""
WITH {FEED_CTE},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY feed_id ORDER BY ts) + INTERVAL 5 SECOND AS paused
    FROM live),
numbered AS (
    SELECT *, sum((paused IS TRUE)::INT) OVER (PARTITION BY feed_id ORDER BY ts) AS burst FROM gaps)
SELECT feed_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(DISTINCT match_id) AS match_count, {CONTRIBUTION} AS contribution
FROM numbered GROUP BY feed_id, burst"""

STREAM_WORKER_LATENCY = f"""
WITH {WORKER_LOG_CTE}
SELECT run_id, worker_id, count(latency_s) AS finished_tasks,
       count(received_at) FILTER (latency_s IS NULL) AS open_tasks,
       coalesce(avg(latency_s), 0) AS mean_latency_s, coalesce(max(latency_s), 0) AS max_latency_s
FROM tasks GROUP BY ALL"""

STREAM_LOST_TASK_ALERTS = f"""
WITH {MASTER_LOG_CTE}, {WORKER_LOG_CTE}
SELECT d.run_id, d.worker_id, d.task_id, d.ts AS sent_at,
       count(*) FILTER (w.kind = 'TASK RECEIVED') > 0 AS was_received
FROM dispatches d LEFT JOIN worker w
  ON w.run_id = d.run_id AND w.worker_id = d.worker_id AND w.task_id = d.task_id
 AND w.ts BETWEEN d.ts - INTERVAL 1 SECOND AND d.ts + INTERVAL 30 SECOND
GROUP BY 1, 2, 3, 4 HAVING count(*) FILTER (w.kind = 'TASK FINISHED') = 0"""
