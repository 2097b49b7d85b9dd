"""Generators for small random tables with many key collisions and edge cases.

Keys and timestamps are sampled from a few values, so ties, duplicates and boundary values are
common. IDs are sparse and timestamps span minutes, so every order-dependent computation crosses
block boundaries. All text, including the corrupted lines, is synthetic test data.
"""

import json
import random
from datetime import date
from itertools import accumulate

from tests import samples

TAGS = (101, 102, 302, 702, 703, 1801, 1801, 1801, 1802, None)
EVENT_CODES = (1, 2, 3, 8, 8, 8, 10, 7, None)
PLAYERS = (0, 0, 0, *range(1, 16), -4, None)
MATCHES = (*range(100, 116), -5, 2**40, None)
TIMES = (
    0,
    0,
    1,
    4.999999,
    5,
    10,
    15.000001,
    29,
    30,
    31,
    59.5,
    60.25,
    130,
    600,
    605,
    700,
    1300,
)
RUNS = (1, 1, 1, 2, 5, 10)
NON_OBJECT_LINES = (
    "",
    "  ",
    "null",
    "[]",
    "7",
    '"eventId"',
    "resumed",
    '[{"eventId": 8}]',
)
NON_RECORD_LINES = (
    "{}",
    '{"EventId": 8}',
    '{"ack": {"eventId": 8}}',
    '{"note": "competitionId"}',
)
MISTYPED_VALUES = ("8", "", 8.0, 8.5, True, None, [8], {"id": 8}, 2**63)


def generate_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "match_events": _assign_random_ids(rng, "event_seq", _random_match_events(rng)),
        "match_records": _assign_random_ids(
            rng, "match_seq", [_random_match_record(rng) for _ in range(30)]
        ),
        "feed_lines": _assign_random_ids(
            rng, "line_id", [_random_feed_line(rng) for _ in range(500)]
        ),
        "archive_files": _assign_random_ids(
            rng, "archive_id", [_random_archive(rng) for _ in range(30)]
        ),
        "players": [
            _random_player(rng, player_id) for player_id in (*range(1, 14), 90, 91)
        ],
        "teams": [
            {"team_id": 1, "team_name": "Harbour"},
            {"team_id": 2},
            {"team_id": 9},
        ],
        "prior_ratings": [_random_prior_rating(rng) for _ in range(60)],
        "roster_lines": _assign_random_ids(
            rng, "line_id", [_random_roster_line(rng) for _ in range(120)]
        ),
        "master_log": _assign_random_ids(
            rng, "line_id", [_random_master_line(rng) for _ in range(700)]
        ),
        "worker_log": _assign_random_ids(
            rng, "line_id", [_random_worker_line(rng) for _ in range(900)]
        ),
        "run_configs": _assign_random_ids(
            rng, "config_id", [_random_run_config(rng) for _ in range(12)]
        ),
        "job_requests": _assign_random_ids(
            rng, "request_id", [_random_job_request(rng) for _ in range(60)]
        ),
    }


def _assign_random_ids(rng, id_col, rows):
    gaps = (rng.choice([1] * 12 + [2, 70_000, 2**37]) for _ in rows)
    rows_with_ids = [
        {**row, id_col: offset - 5} for row, offset in zip(rows, accumulate(gaps))
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _random_match_events(rng):
    events = []
    for match_id in rng.choices(MATCHES, k=70):
        team_ids = (
            [(match_id or 0) % 3 + 1] * 4 + [(match_id or 0) % 2 + 4] * 2 + [None]
        )
        for _ in range(rng.randint(1, 25)):
            event = samples.event(
                rng.choice(EVENT_CODES),
                *rng.choices(TAGS, k=rng.randint(0, 4)),
                player=rng.choice(PLAYERS),
                match=match_id,
                team=6 if rng.random() < 0.003 else rng.choice(team_ids),
                sub_code=rng.choice([35, 30, None]),
                time=rng.choice(
                    [None, None, None, 0, 0, 61, 130, 86_400 * 27, 86_400 * 40]
                ),
                record_id=rng.choice([None, *range(60)]),
                x=rng.choice([None, 70, 95, 100]),
                y=rng.choice([None, 10, 50]),
            )
            event["tags"] = rng.choice(
                [event["tags"]] * 8 + [None, [None, *event["tags"]]]
            )
            events.append(event)
    return events


def _random_match_record(rng):
    return {
        "wy_id": rng.choice(MATCHES),
        "competition_id": rng.choice([1, 1, 1, 2, None]),
        "kickoff": samples.timestamp_at(rng.choice([0, None])),
        "home_team_id": rng.choice([1, 2, None]),
        "away_team_id": rng.choice([1, 4, 5, None]),
        "venue": rng.choice(["Mill Lane", None]),
        "outcome": rng.choice(["home", "home", "draw", "away", "Home", None]),
    }


def _corrupt_record(rng, record):
    """Copy the record, occasionally dropping a field or giving it a value of the wrong type."""
    return {
        key: rng.choice(MISTYPED_VALUES) if rng.random() < 0.05 else value
        for key, value in record.items()
        if rng.random() > 0.03
    }


def _corrupt_text(rng, text):
    """Return the text, occasionally truncated or with trailing content appended."""
    return rng.choice(
        [text] * 25 + [text[: rng.randrange(len(text))], text + " x", text + text]
    )


def _random_event_record(rng):
    tags = [
        _corrupt_record(rng, {"id": tag, "by": "x"})
        for tag in rng.choices(TAGS, k=rng.randint(0, 3))
    ]
    record = {
        "eventId": rng.choice(EVENT_CODES),
        "subEventId": rng.choice([35, 30, 2**40]),
        "playerId": rng.choice(PLAYERS),
        "teamId": 1,
        "matchId": rng.choice([100, 100, 100, 101, 300, None]),
        "id": rng.choice([None, *range(40, 200)]),
        "tags": rng.choice([tags] * 9 + [[1801, None, *tags]]),
    }
    return _corrupt_record(rng, record)


def _random_announcement(rng):
    record = {
        "wyId": rng.choice([100, 101, 300, None]),
        "competitionId": rng.choice([1, 2, 3, None]),
        "kickoff": rng.choice(
            ["2024-03-10 02:30:00", "2024-02-30 12:00:00", "2024-03-10"]
        ),
        "homeTeamId": 1,
        "awayTeamId": 2,
        "venue": 'Žo "Annex"\tField',
    }
    return _corrupt_record(rng, record)


def _random_feed_line(rng):
    records = [_random_event_record(rng)] * 12 + [_random_announcement(rng)]
    text = json.dumps(
        rng.choice(
            [*records, {**_random_event_record(rng), **_random_announcement(rng)}]
        )
    )
    text = rng.choice(
        [_corrupt_text(rng, text)] * 12
        + [rng.choice(NON_OBJECT_LINES + NON_RECORD_LINES)]
    )
    return samples.feed_line(
        text, rng.choice(TIMES), rng.choice([1, 1, 1, *range(2, 9)])
    )


def _random_archive(rng):
    def to_noisy_json_array(records):
        text = _corrupt_text(rng, json.dumps(records, indent=rng.choice([None, 2])))
        return rng.choice([text] * 20 + [None, "{}", "[{}, 1]", "[{}, null]", '["{}"]'])

    return {
        "events_text": to_noisy_json_array(
            [_random_event_record(rng) for _ in range(rng.randint(0, 12))]
        ),
        "matches_text": to_noisy_json_array(
            [_random_announcement(rng) for _ in range(rng.randint(0, 5))]
        ),
    }


def _random_player(rng, player_id):
    return {
        "player_id": player_id,
        "full_name": rng.choice(["Ann Lee", "Žo Ké", None]),
        "field_role": rng.choice(["FW", " fw ", "FW", "DF", "df", "", None]),
        "birth_date": rng.choice(
            [date(1985 + player_id % 20, 5, 1)] * 5 + [date(1950, 1, 1), None]
        ),
        "team_id": rng.choice([1, 1, 2, 4, None]),
    }


def _random_prior_rating(rng):
    return {
        "player_id": rng.choice(PLAYERS),
        "rating": rng.choice([0.2, 0.4, 0.7, 1.3, float("nan"), float("-inf"), None]),
        "rated_at": samples.timestamp_at(rng.choice([None, 0, -86_400 * 400])),
    }


def _random_roster_line(rng):
    numeric_field = rng.choice(
        ["180", "180", "+7", " 7", "7.0", "n/a", "", "99999999999"]
    )
    name = rng.choice(
        ["Ann Lee", " Žo  Ké ", '"Lee, Ann"', '"Ann ""Zib"" Lee"', "", '""', "a\\b"]
    )
    birth_date = rng.choice(["1999-05-04", "1999-02-30", "1999-5-4", "1999", ""])
    raw_id = rng.choice([*map(str, range(10, 20)), "-3", '"4"', "tba", "", "Id"])
    fields = rng.choice(
        [
            [name, "FW", birth_date, "left", numeric_field, "70", "1"],
            [name, "Port", numeric_field],
        ]
    )
    line = ",".join([raw_id, *fields]) + rng.choice([""] * 9 + [",", ",on loan"])
    path = rng.choice(["a/players.csv", "a/teams.csv"] * 3 + ["a/old_players.csv"])
    return {"file_path": path, "raw_line": rng.choice([line] * 15 + [""])}


def _random_task_id(rng):
    return f"{rng.randrange(5)}_{rng.choice('MR')}{rng.randrange(2)}"


def _random_task_ids(rng, job_id, phase):
    valid_ids = [f"{job_id}_{phase}0", f"{job_id}_{phase}1"] * 6
    return rng.choices(
        [*valid_ids, _random_task_id(rng)], k=rng.choice([0, 1, 1, 2, 3])
    )


def _random_log_time(rng):
    return rng.choice(TIMES[:13])


def _maybe_corrupt_line(rng, line):
    text = line["raw_line"]
    malformed_texts = [
        text.lower(),
        " " + text,
        "02/30" + text[5:],
        text.replace("id:", "id:" + "0" * 18),
    ]
    return {
        **line,
        "raw_line": rng.choice([_corrupt_text(rng, text)] * 50 + malformed_texts),
    }


def _random_master_line(rng):
    time = _random_log_time(rng)
    run_id = rng.choice(RUNS)
    job_id = rng.randrange(6)
    worker_id = rng.randint(1, 3)
    task_id_lists = _random_task_ids(rng, job_id, "M"), _random_task_ids(
        rng, job_id, "R"
    )
    other_messages = [
        "ERROR OCCURED [error_message:  [job_id:3] lost] ]",
        "CONNECTION INCOMING = [host:port:1], port:80]",
        "TASK FINISHED = [job_id:0, task_id:0_M0]",
    ]
    lines = [
        samples.job_arrival_line(rng.choice(TIMES[:7]), job_id, *task_id_lists, run_id),
        *[samples.dispatch(time, _random_task_id(rng), worker_id, run_id)] * 4,
        *[samples.task_completed_line(time, _random_task_id(rng), worker_id, run_id)]
        * 4,
        samples.master_line(
            time, f"FINISHED EXECUTING JOB = [job_id:{job_id}]", run_id
        ),
        samples.master_line(time, rng.choice(other_messages), rng.choice([run_id, 77])),
    ]
    return _maybe_corrupt_line(rng, rng.choice(lines))


def _random_worker_line(rng):
    time = _random_log_time(rng)
    task_id = _random_task_id(rng)
    worker_and_run = (rng.randint(1, 3), rng.choice(RUNS))
    other_messages = [
        f"WORKER HAS STARTED = [worker_id:9, port:7001, slots:{rng.randint(1, 2)}]",
        f"UPDATE SENT TO MASTER = [job_id:8, task_id:{task_id}] COMPLETED",
    ]
    lines = [
        *[
            samples.task_received_line(
                time, task_id, *worker_and_run, duration=rng.randint(0, 2)
            )
        ]
        * 4,
        *[samples.finished(time, task_id, *worker_and_run)] * 4,
        samples.task_started_line(time, task_id, *worker_and_run),
        samples.worker_line(
            time, rng.choice(other_messages), rng.randint(1, 5), worker_and_run[1]
        ),
    ]
    line = _maybe_corrupt_line(rng, rng.choice(lines))
    file_names = [line["file_name"]] * 30 + [
        "worker_01.txt",
        "worker_1.txt.bak",
        "notes.txt",
    ]
    return {**line, "file_name": rng.choice(file_names)}


def _random_run_config(rng):
    workers = [
        _corrupt_record(
            rng, {"worker_id": worker_id, "slots": rng.randint(-1, 3), "port": 7001}
        )
        for worker_id in rng.choices([1, 1, 2, 3, 6], k=rng.randint(0, 5))
    ]
    return {
        "run_id": rng.choice([1, 1, 2, 5, 88]),
        "placement": rng.choice(["RR", " ll ", "Random", None]),
        "config_text": _corrupt_text(
            rng, json.dumps({"workers": [*workers, 4]}, indent=1)
        ),
    }


def _random_job_request(rng):
    job_id = rng.randrange(8)

    def generate_tasks(phase):
        task_ids = _random_task_ids(rng, job_id, phase)
        return [
            _corrupt_record(rng, {"task_id": task_id, "duration": 2})
            for task_id in task_ids
        ]

    raw_job_id = rng.choice([str(job_id)] * 9 + [job_id, f"+{job_id}", f"{job_id}\n"])
    request = _corrupt_record(
        rng,
        {
            "job_id": raw_job_id,
            "map_tasks": generate_tasks("M"),
            "reduce_tasks": generate_tasks("R"),
        },
    )
    return {
        "run_id": rng.choice(RUNS),
        "sent_at": samples.timestamp_at(rng.choice([0, 1])),
        "payload": _corrupt_text(rng, json.dumps(request)),
    }
