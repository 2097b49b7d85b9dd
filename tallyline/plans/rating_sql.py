"""DuckDB SQL reference queries for :mod:`tallyline.plans.rating`."""

from tallyline.plans.shared_sql import (
    CONTRIBUTION,
    PERFORMANCE,
    PLAYER_MATCHES_CTE,
    PRIOR_RATINGS_CTE,
    STORED_EVENTS_CTE,
    ema_sql,
)

_SEASONS = f"""{STORED_EVENTS_CTE}, {PRIOR_RATINGS_CTE},
seasons AS (
    SELECT player_id, {CONTRIBUTION} AS contribution, {PERFORMANCE} AS performance
    FROM stored WHERE player_id IS NOT NULL GROUP BY 1)"""


def _rating_history_cte(initial_rating: str) -> str:
    return f"""{PLAYER_MATCHES_CTE}, {PRIOR_RATINGS_CTE},
history AS (
    SELECT *, {ema_sql(initial_rating, 'so_far[:-2]')} AS rating_before, {ema_sql(initial_rating, 'so_far')} AS rating
    FROM (SELECT *, list(performance) OVER (PARTITION BY player_id ORDER BY match_no) AS so_far
          FROM played LEFT JOIN priors USING (player_id)))"""


_LINEUPS = """
lineups AS (
    SELECT DISTINCT match_id, team_id, player_id FROM match_events
    WHERE match_id IS NOT NULL AND team_id IS NOT NULL AND player_id != 0)"""

_PASSES = """
passes AS (
    SELECT match_id, player_id AS passer, lead(player_id) OVER w AS receiver FROM stored
    WHERE match_id IS NOT NULL WINDOW w AS (PARTITION BY match_id ORDER BY event_seq)
    QUALIFY event_code = 8 AND list_contains(tag_ids, 1801) AND team_id = lead(team_id) OVER w
        AND passer != receiver AND passer != 0 AND receiver != 0)"""

PLAYER_RATING = f"""
WITH {_SEASONS}
SELECT player_id, contribution, performance, coalesce(prior, 0.5) AS prior_rating,
       (performance + prior_rating) / 2 AS rating
FROM seasons LEFT JOIN priors USING (player_id)"""

PLAYER_RATING_HISTORY = f"""
WITH {_rating_history_cte('0.5')}
SELECT player_id, match_id, match_no, performance, rating_before, rating FROM history"""

PLAYER_RECENT_FORM = f"""
WITH {PLAYER_MATCHES_CTE}
SELECT player_id, match_id, performance, lag(performance) OVER w AS previous_performance,
       (count(*) OVER w)::INT AS form_matches, avg(performance) OVER w AS form
FROM played WINDOW w AS (PARTITION BY player_id ORDER BY match_no ROWS 4 PRECEDING)"""

PLAYER_PROFILE_UPSERT = f"""
WITH {_rating_history_cte('0.5')},
latest AS (SELECT * FROM history QUALIFY match_no = max(match_no) OVER (PARTITION BY player_id))
SELECT player_id, full_name, coalesce(match_no, 0) AS match_count,
       coalesce(contribution, 0) AS contribution, coalesce(performance, 0) AS performance,
       coalesce(rating, 0.5) AS rating, 5e-1 AS chemistry
FROM players FULL JOIN latest USING (player_id)"""

LINEUP_STRENGTH = f"""
WITH {_rating_history_cte('coalesce(prior, 0.5)')}, {_LINEUPS}
SELECT match_id, team_id, count(*) AS player_count, avg(rating_before) AS strength
FROM lineups JOIN history USING (player_id, match_id) GROUP BY ALL"""

PLAYER_PAIR_RATINGS = f"""
WITH {_SEASONS},
rated AS (
    SELECT player_id, team_id,
           coalesce((performance + coalesce(prior, 0.5)) / 2, prior, 0.5) AS rating
    FROM players LEFT JOIN seasons USING (player_id) LEFT JOIN priors USING (player_id))
SELECT a.player_id AS player_a, b.player_id AS player_b, a.team_id, a.rating AS rating_a,
       b.rating AS rating_b, 5e-1 AS chemistry
FROM rated a JOIN rated b ON a.team_id = b.team_id AND a.player_id < b.player_id"""

PLAYER_CHEMISTRY = f"""
WITH {_rating_history_cte('coalesce(prior, 0.5)')}, {_PASSES},
partners AS (
    SELECT match_id, least(passer, receiver) AS player_a, greatest(passer, receiver) AS player_b,
           count(*) AS exchanged
    FROM passes GROUP BY ALL),
meetings AS (
    SELECT partners.*, a.rating AS rating_a, b.rating AS rating_b,
           a.rating - a.rating_before AS da, b.rating - b.rating_before AS db,
           if(da = 0 AND db = 0, 0.5, 0.5 + da * db / (da * da + db * db)) AS agreement,
           row_number() OVER (
               ORDER BY least(a.played_at, b.played_at) NULLS LAST, partners.match_id) AS turn
    FROM partners
    JOIN history a ON a.match_id = partners.match_id AND a.player_id = player_a
    JOIN history b ON b.match_id = partners.match_id AND b.player_id = player_b)
SELECT player_a, player_b, count(*) AS match_count, sum(exchanged)::BIGINT AS pass_count,
       arg_max(rating_a, turn) AS rating_a, arg_max(rating_b, turn) AS rating_b,
       {ema_sql('0.5', 'list(agreement ORDER BY turn)')} AS chemistry
FROM meetings GROUP BY 1, 2"""

# Input graphs for the three iterative queries. The tests compute the expected results directly from these.

PASS_LINKS = f"WITH {STORED_EVENTS_CTE}, {_PASSES} SELECT passer, receiver, count(*) FROM passes GROUP BY ALL"

LINEUP_MEMBERS = (
    f"WITH {_LINEUPS} SELECT list(player_id) FROM lineups GROUP BY match_id, team_id"
)

MATCH_MARGINS = f"""
WITH {STORED_EVENTS_CTE},
sides AS (
    SELECT match_id, team_id, {CONTRIBUTION} AS contribution
    FROM stored WHERE match_id IS NOT NULL AND team_id IS NOT NULL GROUP BY 1, 2
    QUALIFY count(*) OVER (PARTITION BY match_id) = 2)
SELECT a.team_id, b.team_id, a.contribution - b.contribution
FROM sides a JOIN sides b ON a.match_id = b.match_id AND a.team_id != b.team_id"""
