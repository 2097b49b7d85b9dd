"""DuckDB SQL reference queries for :mod:`tallyline.plans.ingest`."""

from tallyline.plans.shared_sql import (
    ARCHIVES_CTE,
    FEED_CTE,
    MATCH_RECORDS_CTE,
    STORED_EVENTS_CTE,
    TAG_LIST,
    seconds_between,
    window_start_sql,
)


def _integer_cell_sql(cell_index: int, kind: str) -> str:
    return f"try_cast(regexp_extract(cells[{cell_index}], '^[+-]?[0-9]+$') AS {kind})"


_CELLS = """
split AS (
    SELECT line_id, file_path,
           [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM roster_lines)"""

_DELIVERED = rf"""{_CELLS},
delivered AS (
    SELECT line_id, {_integer_cell_sql(1, 'BIGINT')} AS player_id, cells[2] AS full_name,
           cells[3] AS field_role,
           try_cast(regexp_extract(cells[4], '^\d{{4}}-\d\d-\d\d$') AS DATE) AS birth_date,
           cells[5] AS foot, {_integer_cell_sql(6, 'INT')} AS height_cm, {_integer_cell_sql(7, 'INT')} AS weight_kg,
           {_integer_cell_sql(8, 'BIGINT')} AS team_id
    FROM split WHERE file_path LIKE '%/players.csv' AND len(cells) = 8 AND player_id IS NOT NULL)"""

PLAYER_PROFILE_LOAD = f"""
WITH {_DELIVERED}
SELECT *, 0e0 AS contribution, 0e0 AS performance, 5e-1 AS rating, 5e-1 AS chemistry FROM delivered"""

TEAM_LIST_LOAD = f"""
WITH {_CELLS}
SELECT line_id, file_path, {_integer_cell_sql(1, 'BIGINT')} AS team_id, cells[2] AS team_name,
       cells[3] AS city, {_integer_cell_sql(4, 'INT')} AS founded
FROM split WHERE file_path LIKE '%/teams.csv' AND len(cells) = 4 AND team_id IS NOT NULL"""

CSV_LIST_LOAD = rf"""
WITH {_CELLS},
usable AS (
    SELECT *, first(raw_line) OVER listed AS header_line, first(cells) OVER listed AS names
    FROM split JOIN roster_lines USING (line_id, file_path)
    WHERE replace(raw_line, ' ', '') != ''
      AND regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*')
    WINDOW listed AS (PARTITION BY file_path ORDER BY line_id)),
flat AS (
    SELECT line_id, file_path, unnest(range(len(cells)))::INT AS column_pos, unnest(names) AS column_name,
           unnest(cells) AS cell_text
    FROM usable WHERE raw_line != header_line AND len(cells) = len(names))
SELECT line_id, file_path, column_pos, column_name,
       CASE WHEN bool_and(regexp_full_match(cell_text, '[+-]?\d{{1,18}}')) OVER own THEN 'integer'
            WHEN bool_and(regexp_full_match(cell_text, '[+-]?\d{{1,18}}(\.\d+)?')) OVER own THEN 'double'
            ELSE 'string' END AS column_type,
       cell_text
FROM flat WINDOW own AS (PARTITION BY file_path, column_pos)"""

ROSTER_MERGE = f"""
WITH {_DELIVERED},
latest AS (
    SELECT * EXCLUDE (line_id) FROM delivered
    QUALIFY line_id = max(line_id) OVER (PARTITION BY player_id)),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM players)
SELECT *, if(player_id IN (SELECT player_id FROM players), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'kept' FROM players ANTI JOIN changed USING (player_id)"""

ARCHIVE_RECORD_SCAN = f"""
WITH {ARCHIVES_CTE}
SELECT archive_id, record_kind, source_pos, match_id, NULL::BIGINT AS competition_id, player_id,
       event_code, sub_event_code, {TAG_LIST} AS tag_list
FROM archived WHERE record_kind = 'event'
UNION ALL
SELECT archive_id, record_kind, source_pos, wy_id, competition_id, NULL, NULL, NULL, NULL
FROM archived WHERE record_kind = 'match'"""


def _json_object_pattern(depth: int) -> str:
    nested_pattern = f"|{_json_object_pattern(depth - 1)}" if depth > 1 else ""
    return rf'\{{(?:[^{{}}"]|"(?:[^"\\]|\\.)*"{nested_pattern})*\}}'


ARCHIVE_TO_FEED = rf"""
WITH {ARCHIVES_CTE},
spelled AS (
    SELECT archive_id, record_kind, unnest(objects) AS own_text, unnest(range(len(objects))) AS source_pos
    FROM (SELECT *, regexp_extract_all(content, '{_json_object_pattern(8)}') AS objects FROM texts))
SELECT archive_id,
       row_number() OVER (PARTITION BY archive_id ORDER BY event_pos, record_kind DESC) - 1 line_no,
       record_kind, source_pos, match_id, regexp_replace(own_text, '[\r\n]\s*', '', 'g') AS feed_line
FROM emitted JOIN spelled USING (archive_id, record_kind, source_pos)"""

_EVENT_SUMMARY = f"""
    record_id, match_id, team_id, player_id, event_code, sub_event_code, {TAG_LIST} AS tag_list"""

ARCHIVE_SEASON_IMPORT = f"""
WITH {ARCHIVES_CTE},
ranges AS (
    SELECT archive_id, max(len(items) * if(record_kind = 'event', 2, 1)) AS room,
           (sum(room) OVER (ORDER BY archive_id) - room)::BIGINT AS first_id
    FROM readable GROUP BY 1),
kickoffs AS (
    SELECT wy_id AS match_id, first(kickoff ORDER BY archive_id, source_pos) AS ts
    FROM archived WHERE record_kind = 'match' GROUP BY 1)
SELECT first_id + source_pos AS event_seq, {_EVENT_SUMMARY}, ts
FROM archived JOIN ranges USING (archive_id) LEFT JOIN kickoffs USING (match_id)
WHERE record_kind = 'event'"""

FEED_EVENT_BACKFILL = (
    f"WITH {FEED_CTE} SELECT line_id, feed_id, ts, {_EVENT_SUMMARY} FROM live"
)

FEED_MATCH_BACKFILL = f"""
WITH {FEED_CTE}
SELECT line_id, feed_id, ts, wy_id, competition_id, kickoff, home_team_id, away_team_id, venue
FROM feed WHERE is_match"""

FEED_EVENT_MERGE = f"""
WITH {FEED_CTE}, {STORED_EVENTS_CTE},
versions AS (
    SELECT {_EVENT_SUMMARY}, false AS is_live, event_seq AS place FROM stored
    UNION ALL SELECT {_EVENT_SUMMARY}, true, line_id FROM live)
SELECT * EXCLUDE (is_live, place),
       CASE WHEN NOT is_live THEN 'kept'
            WHEN bool_and(is_live) OVER (PARTITION BY record_id) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM versions WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY is_live DESC, place DESC) = 1"""

ENCODE_FEED_JSON = """
SELECT event_seq, concat(
    '{"eventId": ', coalesce(event_code::VARCHAR, 'null'),
    ', "subEventId": ', coalesce(sub_event_code::VARCHAR, 'null'),
    ', "playerId": ', coalesce(player_id::VARCHAR, 'null'),
    ', "matchId": ', coalesce(match_id::VARCHAR, 'null'),
    ', "tags": ', if(tags IS NULL, 'null', concat('[', array_to_string(
        [if(tag IS NULL, 'null', '{"id": ' || coalesce(tag.id::VARCHAR, 'null') || '}')
         FOR tag IN tags], ', '), ']')),
    '}') AS feed_line
FROM match_events"""

EVENT_MATCH_LOOKUP = f"""
WITH {MATCH_RECORDS_CTE}
SELECT event_seq, match_id, match_seq, competition_id, kickoff
FROM match_events LEFT JOIN records ON wy_id = match_id"""

_MARKED = """
marked AS (
    SELECT event_seq, match_id,
           lag(event_seq) OVER w IS NULL OR match_id IS DISTINCT FROM lag(match_id) OVER w AS opens
    FROM match_events WINDOW w AS (ORDER BY event_seq))"""

MATCH_SEGMENTS = f"""
WITH {_MARKED}
SELECT min(event_seq) AS first_seq, max(event_seq) AS last_seq, match_id, segment_no,
       count(*) AS event_count
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY match_id ORDER BY event_seq))::BIGINT AS segment_no
      FROM marked)
GROUP BY ALL"""

INTERLEAVE_SEASON_FEED = f"""
WITH {_MARKED}, {MATCH_RECORDS_CTE}
SELECT row_number() OVER (ORDER BY event_seq, record_kind DESC) - 1 AS line_no,
       record_kind, source_seq, match_id
FROM (SELECT event_seq, 'event' AS record_kind, event_seq AS source_seq, match_id FROM marked
      UNION ALL
      SELECT event_seq, 'match', match_seq, wy_id
      FROM marked JOIN records ON wy_id = match_id AND opens)"""

EVENT_TAG_PROFILE = f"""
WITH {STORED_EVENTS_CTE}
SELECT event_code, tag_id, count(*) AS tagged_events, count(*) / max(of_code) AS share
FROM (SELECT event_code, of_code, unnest(list_distinct(tag_ids)) AS tag_id
      FROM (SELECT *, count(*) OVER (PARTITION BY event_code) AS of_code FROM stored))
GROUP BY ALL"""

UNKNOWN_ID_AUDIT = """
SELECT id_kind, unknown_id, count(*) AS event_count, min(event_seq) AS first_seq
FROM (SELECT 'player' AS id_kind, player_id AS unknown_id, event_seq
      FROM match_events ANTI JOIN players USING (player_id)
      UNION ALL
      SELECT 'team', team_id, event_seq FROM match_events ANTI JOIN teams USING (team_id)
      UNION ALL
      SELECT 'match', match_id, event_seq FROM match_events ANTI JOIN match_records ON wy_id = match_id)
WHERE unknown_id IS NOT NULL GROUP BY ALL"""

FEED_PROTOCOL_AUDIT = f"""
WITH {FEED_CTE}, announcements AS (SELECT * FROM feed WHERE is_match AND NOT is_event)
SELECT f.feed_id, count(*) AS line_count, count(*) FILTER (f.rejected) AS rejected_count,
       count(*) FILTER (f.is_event) AS event_count,
       count(*) FILTER (f.is_match AND NOT f.is_event) AS announcement_count,
       count(*) FILTER (f.is_event AND a.line_id IS NULL) AS unannounced_events,
       count(a.line_id) FILTER (f.is_event AND coalesce(a.wy_id != f.match_id, true))
           AS mismatched_events
FROM feed f ASOF LEFT JOIN announcements a ON a.feed_id = f.feed_id AND a.line_id < f.line_id
GROUP BY ALL"""

FEED_LATENESS = f"""
SELECT feed_id, count(*) AS line_count, count(*) FILTER (mark > ts) AS late_count,
       count(*) FILTER ({window_start_sql('mark')} > {window_start_sql('ts')}) AS missed_window_count,
       max({seconds_between('ts', 'mark')}) AS max_lateness_s
FROM (SELECT *, max(ts) OVER (PARTITION BY feed_id ORDER BY line_id) AS mark FROM feed_lines)
GROUP BY ALL"""
