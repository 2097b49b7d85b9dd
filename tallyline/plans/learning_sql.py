"""DuckDB SQL baselines and reference data for evaluating the models in :mod:`tallyline.plans.learning`."""

from tallyline.plans.shared_sql import (
    PLAYER_MATCHES_CTE,
    RATIOS,
    MATCH_RECORDS_CTE,
    STORED_EVENTS_CTE,
    WORKER_LOG_CTE,
)

_SHOTS_CTE = f"""{STORED_EVENTS_CTE},
shots AS (
    SELECT *, coalesce(list_contains(tag_ids, 101), false) AS is_goal FROM stored WHERE event_code = 10)"""

TRAINING_GOAL_RATE = (
    f"WITH {_SHOTS_CTE} SELECT avg(is_goal::INT) FROM shots WHERE match_id % 5 != 0"
)

HELD_OUT_SHOTS = (
    f"WITH {_SHOTS_CTE} SELECT event_seq, is_goal FROM shots WHERE match_id % 5 = 0"
)

_DECIDED_MATCHES_CTE = f"{MATCH_RECORDS_CTE}, decided AS (SELECT * FROM records WHERE outcome IN ('home', 'draw', 'away'))"

TRAINING_OUTCOME_SHARES = f"""
WITH {_DECIDED_MATCHES_CTE}
SELECT avg((outcome = 'home')::INT), avg((outcome = 'draw')::INT), avg((outcome = 'away')::INT)
FROM decided WHERE wy_id % 5 != 0"""

HELD_OUT_MATCHES = f"WITH {_DECIDED_MATCHES_CTE} SELECT wy_id, outcome FROM decided WHERE wy_id % 5 = 0"

TRAINING_MEAN_PERFORMANCE = f"""
WITH {PLAYER_MATCHES_CTE} SELECT avg(performance) FROM played WHERE player_id != 0 AND played_at < '2024-03-01'"""

HELD_OUT_PERFORMANCES = f"""
WITH {PLAYER_MATCHES_CTE}
SELECT player_id, match_id, performance FROM played WHERE player_id != 0 AND played_at >= '2024-03-01'"""

HELD_OUT_TASKS = f"""
WITH {WORKER_LOG_CTE}
SELECT run_id, worker_id, task_id, duration, latency_s FROM tasks
WHERE latency_s IS NOT NULL AND run_id % 5 = 0"""

TRUE_PLACEMENTS = """
SELECT run_id, upper(trim(last(placement ORDER BY config_id))) FROM run_configs GROUP BY 1"""

RATINGS_BY_AGE = """
SELECT player_role, list((age, rating))
FROM (SELECT upper(trim(field_role)) AS player_role, rating, (rated_at::DATE - birth_date) / 365.25 AS age
      FROM (SELECT DISTINCT * FROM prior_ratings) JOIN players USING (player_id))
WHERE isfinite(rating) AND player_role IS NOT NULL AND age BETWEEN 15 AND 45
GROUP BY 1 HAVING count(DISTINCT age) >= 3"""

STYLE_FEATURES = f"""
WITH {STORED_EVENTS_CTE}
SELECT coalesce(columns(*), 0)
FROM (SELECT player_id, {RATIOS} FROM stored WHERE player_id != 0 GROUP BY 1 HAVING count(*) >= 20)"""
