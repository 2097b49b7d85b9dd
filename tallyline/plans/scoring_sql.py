"""DuckDB reference queries for the expected results of :mod:`tallyline.plans.scoring`."""

from tallyline.plans.shared_sql import (
    CONTRIBUTION,
    DUEL_RATIO,
    FREE_KICK_RATIO,
    METRICS,
    PASS_RATIO,
    PENALTY_COUNT,
    PERFORMANCE,
    PLAYER_MATCHES_CTE,
    PRIOR_RATINGS_CTE,
    RATIOS,
    MATCH_RECORDS_CTE,
    SHOT_RATIO,
    STORED_EVENTS_CTE,
    TAG_LIST,
    event_count_sql,
)

PENALTY_KICKS = f"""
WITH {STORED_EVENTS_CTE}
SELECT event_seq, match_id, player_id, coalesce(list_contains(tag_ids, 1801), false) AS is_accurate,
       coalesce(list_contains(tag_ids, 101), false) AS is_goal
FROM stored WHERE event_code = 3 AND sub_event_code = 35"""

ACCURATE_KEY_PASSES = f"""
WITH {STORED_EVENTS_CTE}
SELECT event_seq, match_id, player_id, ts FROM stored
WHERE event_code = 8 AND list_has_all(tag_ids, [1801, 302])"""

ON_TARGET_NON_GOALS = f"""
WITH {STORED_EVENTS_CTE}
SELECT event_seq, match_id, player_id, ts FROM stored
WHERE event_code = 10 AND list_contains(tag_ids, 1801) AND NOT list_contains(tag_ids, 101)"""

SINGLE_PLAYER_EVENTS = f"""
WITH {STORED_EVENTS_CTE}, {PRIOR_RATINGS_CTE}
SELECT event_seq, match_id, event_code, ts, {TAG_LIST} AS tag_list, coalesce(prior, 0.5) prior_rating
FROM stored LEFT JOIN priors USING (player_id) WHERE player_id = 0"""

PASS_ACCURACY = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, {event_count_sql(8)} AS passes, {event_count_sql(8, 1801)} AS accurate, {event_count_sql(8, 1801, 302)} AS accurate_key,
       {event_count_sql(8, 702)} AS neutral, {PASS_RATIO} AS pass_accuracy
FROM stored WHERE player_id IS NOT NULL GROUP BY 1 HAVING passes > 0"""

DUEL_EFFECTIVENESS = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, {event_count_sql(1)} AS duels, {event_count_sql(1, 703)} AS won, {event_count_sql(1, 702)} AS neutral,
       {DUEL_RATIO} AS duel_effectiveness
FROM stored WHERE player_id IS NOT NULL GROUP BY 1 HAVING duels > 0"""

FREE_KICK_EFFECTIVENESS = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, {event_count_sql(3)} AS free_kicks, {event_count_sql(3, 1801)} AS accurate, {PENALTY_COUNT} AS penalties,
       {FREE_KICK_RATIO} AS free_kick_effectiveness
FROM stored WHERE player_id IS NOT NULL GROUP BY 1 HAVING free_kicks > 0"""

SHOT_EFFECTIVENESS = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, {event_count_sql(10)} AS shots, {event_count_sql(10, 1801, 101)} AS on_target_goals,
       {event_count_sql(10, 1801)} - {event_count_sql(10, 1801, 101)} AS on_target_non_goals, {SHOT_RATIO} AS shot_effectiveness
FROM stored WHERE player_id IS NOT NULL GROUP BY 1 HAVING shots > 0"""

FOULS_AND_OWN_GOALS = f"""
WITH {STORED_EVENTS_CTE}
SELECT match_id, {event_count_sql(2)} AS fouls, {event_count_sql(None, 102)} AS own_goals
FROM stored WHERE match_id IS NOT NULL GROUP BY 1"""

PLAYER_MATCH_SCORES = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, match_id, {METRICS}, {CONTRIBUTION} AS contribution, {PERFORMANCE} AS performance
FROM stored WHERE player_id IS NOT NULL AND match_id IS NOT NULL GROUP BY 1, 2"""

PLAYER_MATCH_SCORES_CORRECTED = f"""
WITH {STORED_EVENTS_CTE},
metrics AS (
    SELECT player_id, match_id,
           ({event_count_sql(8, 1801)} + 2 * {event_count_sql(8, 1801, 302)}) / nullif({event_count_sql(8)} + 2 * {event_count_sql(8, 302)}, 0) pass_accuracy,
           ({event_count_sql(1, 703)} + 5e-1 * {event_count_sql(1, 702)}) / nullif({event_count_sql(1)}, 0) AS duel_effectiveness,
           {FREE_KICK_RATIO} AS free_kick_effectiveness, {SHOT_RATIO} AS shot_effectiveness,
           {event_count_sql(2)} AS fouls, {event_count_sql(None, 102)} AS own_goals
    FROM stored WHERE player_id IS NOT NULL AND match_id IS NOT NULL GROUP BY 1, 2)
SELECT *, (coalesce(pass_accuracy, 0) + coalesce(duel_effectiveness, 0)
           + coalesce(free_kick_effectiveness, 0) + coalesce(shot_effectiveness, 0)) / 4 contribution,
       contribution * (1 - 5e-3 * fouls - 5e-2 * own_goals) AS performance
FROM metrics"""

INCREMENTAL_SCORE_REFRESH = f"""
WITH {STORED_EVENTS_CTE}
SELECT player_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS event_count,
       {CONTRIBUTION} AS contribution, {PERFORMANCE} AS performance
FROM stored WHERE player_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

TEAM_MATCH_SCORES = f"""
WITH {STORED_EVENTS_CTE}, {MATCH_RECORDS_CTE},
metrics AS (
    SELECT match_id, team_id, {METRICS}
    FROM stored WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2)
SELECT match_id, team_id, team_name, competition_id,
       CASE WHEN team_id = home_team_id THEN 'home' WHEN team_id = away_team_id THEN 'away' END side,
       metrics.* EXCLUDE (match_id, team_id)
FROM metrics LEFT JOIN teams USING (team_id) LEFT JOIN records ON wy_id = match_id"""

COMPETITION_ROLLUP = f"""
WITH {STORED_EVENTS_CTE}, {MATCH_RECORDS_CTE}, placed AS (SELECT * FROM stored LEFT JOIN records ON wy_id = match_id)
SELECT 'team' AS rollup_level, competition_id, team_id, count(*) AS event_count, {RATIOS}
FROM placed GROUP BY 2, 3
UNION ALL SELECT 'competition', competition_id, NULL, count(*), {RATIOS} FROM placed GROUP BY 2
UNION ALL SELECT 'all', NULL, NULL, count(*), {RATIOS} FROM placed"""

COMPETITION_LEADERBOARD = f"""
WITH {PLAYER_MATCHES_CTE}, {MATCH_RECORDS_CTE},
means AS (
    SELECT competition_id, player_id, count(*) AS match_count, avg(performance) AS mean_performance
    FROM played JOIN records ON wy_id = match_id
    WHERE player_id != 0 AND competition_id IS NOT NULL GROUP BY ALL HAVING match_count >= 3)
SELECT competition_id,
       row_number() OVER (
           PARTITION BY competition_id ORDER BY round(mean_performance, 9) DESC, player_id
       )::INT AS place,
       player_id, full_name, match_count, mean_performance
FROM means LEFT JOIN players USING (player_id) QUALIFY place <= 10"""

ROLE_PERCENTILES = f"""
WITH {STORED_EVENTS_CTE}, seasons AS (SELECT player_id, {CONTRIBUTION} AS contribution FROM stored GROUP BY 1)
SELECT player_id, upper(trim(field_role, ' ')) AS player_role, contribution,
       percent_rank() OVER (PARTITION BY player_role ORDER BY round(contribution, 9)) AS percentile
FROM seasons JOIN players USING (player_id) WHERE field_role IS NOT NULL"""

# Exact baselines used to validate the two approximate queries.

PERFORMANCES_BY_ROLE = f"""
WITH {PLAYER_MATCHES_CTE}
SELECT coalesce(upper(trim(field_role, ' ')), 'UNKNOWN'), list(performance ORDER BY performance)
FROM played LEFT JOIN players USING (player_id) GROUP BY 1"""

EXACT_ACTIVE_PLAYERS = """
WITH seen AS (
    SELECT ts::DATE AS seen_on, player_id, count(*) AS n FROM match_events
    WHERE ts IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL)
SELECT event_date, sum(n) FILTER (seen_on = event_date) AS event_count,
       count(*) FILTER (seen_on = event_date) AS day_players,
       count(DISTINCT player_id) AS trailing_players
FROM (SELECT DISTINCT seen_on AS event_date FROM seen)
JOIN seen ON seen_on BETWEEN event_date - 27 AND event_date GROUP BY 1"""
