"""Builders for test input rows. Times are offsets in seconds from ``START_TIME``."""

import json
from datetime import datetime, timedelta

# Shortly before midnight, on a date where day and month are unambiguous.
START_TIME = datetime(2024, 2, 29, 23, 59, 0)


def timestamp_at(seconds):
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def event(code, *tags, player=7, match=100, team=1, sub_code=0, time=0, **others):
    return {
        "event_code": code,
        "sub_event_code": sub_code,
        "tags": [{"id": tag} for tag in tags],
        "player_id": player,
        "match_id": match,
        "team_id": team,
        "ts": timestamp_at(time),
        **others,
    }


def feed_event(code=8, *tags, **fields):
    tag_list = [{"id": tag} for tag in tags]
    return {"eventId": code, "playerId": 7, "matchId": 100, "tags": tag_list, **fields}


def feed_line(content, time=0, feed=1, **others):
    text = content if isinstance(content, str) else json.dumps(content)
    return {"feed_id": feed, "ts": timestamp_at(time), "raw_line": text, **others}


def master_line(time, message, run=1):
    return {
        "run_id": run,
        "raw_line": f"{timestamp_at(time):%m/%d/%Y, %H:%M:%S.%f}\t{message}",
    }


def worker_line(time, message, worker=1, run=1):
    text = f"{timestamp_at(time):%m/%d/%Y, %H:%M:%S.%f}:\t{message}"
    return {"run_id": run, "file_name": f"worker_{worker}.txt", "raw_line": text}


def job_arrival_line(time, job_id, map_task_ids, reduce_task_ids, run=1):
    task_fields = f"map_tasks_ids:{map_task_ids}, reduce_tasks_ids:{reduce_task_ids}"
    return master_line(
        time, f"RECEIVED JOB REQUEST = [job_id:{job_id}, {task_fields}]", run
    )


def dispatch(time, task, worker=1, run=1):
    fields = (
        f"worker_id:{worker}, task_id:{task}, job_id:{_parse_job_id(task)}, duration:1"
    )
    return master_line(time, f"TASK SENT TO = [{fields}]", run)


def task_completed_line(time, task, worker=1, run=1):
    return master_line(
        time, f" TASK COMPLETED AT = [worker_id:{worker}, task_id:{task}]", run
    )


def task_received_line(time, task, worker=1, run=1, duration=1):
    fields = f"job_id:{_parse_job_id(task)}, task_id:{task}, duration:{duration}"
    return worker_line(time, f"TASK RECEIVED = [{fields}]", worker, run)


def task_started_line(time, task, worker=1, run=1):
    return worker_line(
        time,
        f"TASK STARTED = [job_id:{_parse_job_id(task)}, task_id:{task}]",
        worker,
        run,
    )


def finished(time, task, worker=1, run=1):
    return worker_line(
        time,
        f"TASK FINISHED = [job_id:{_parse_job_id(task)}, task_id:{task}]",
        worker,
        run,
    )


def config(*slots, run=1, placement="RR"):
    workers = [
        {"worker_id": worker, "slots": slot_count, "port": 7000 + worker}
        for worker, slot_count in enumerate(slots, 1)
    ]
    text = json.dumps({"workers": workers}, indent=2)
    return {"run_id": run, "placement": placement, "config_text": text}


def _parse_job_id(task):
    return task.split("_")[0]
