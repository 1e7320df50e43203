"""A brute-force reference implementation of the task store that processes requests sequentially."""

import json
import sys
import unicodedata
from collections import Counter

WHITESPACE_CHARS = "\t\n\v\f\r\ufeff" + "".join(
    char
    for char in map(chr, range(sys.maxunicode))
    if unicodedata.category(char).startswith("Z")
)


def _parse_body(body):
    """Return the fields of a JSON request body, or None if the body is invalid."""
    try:
        value = json.loads(body or "[]")
    except ValueError:
        return None
    return {dict: value, list: {}}.get(type(value))


def replay_requests(requests):
    """Replay deduplicated requests in time order and return their outcomes and the final task state."""
    tasks, last_task_ids, outcomes = {}, Counter(), []
    for request_id, _, list_id, method, task_id, body in sorted(
        set(requests), key=lambda row: (row[1], row[0])
    ):
        fields = _parse_body(body)
        raw_title = (fields or {}).get("title")
        title = raw_title.strip(WHITESPACE_CHARS) if isinstance(raw_title, str) else ""
        if method == "POST":
            last_task_ids[list_id] += bool(title)
            task_id = last_task_ids[list_id] if title else None
        key = list_id, task_id
        match method, key in tasks:
            case _ if fields is None:
                status = 400
            case "POST", _ if title:
                status, tasks[key] = 201, (title, False)
            case "POST", _:
                status = 400
            case "PUT", True if "title" in fields and not title:
                status = 400
            case "PUT", True:
                done = fields.get("done", tasks[key][1])
                status = 200 if isinstance(done, bool) else 400
                tasks[key] = title or tasks[key][0], (
                    done if status == 200 else tasks[key][1]
                )
            case "GET", True:
                status = 200
            case "DELETE", True:
                status = 204
                del tasks[key]
            case _:
                status = 404
        outcomes.append(
            (request_id, list_id, status, task_id, *tasks.get(key, (None, None)))
        )
    return outcomes, [(*key, *task) for key, task in tasks.items()]
