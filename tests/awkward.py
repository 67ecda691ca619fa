"""A small edge-case dataset with many ties, nulls, duplicates, hot keys and malformed values.

All data here is synthetic, including the corrupted lines and responses.
"""

import json
import random
from datetime import datetime, timedelta, timezone

from tests.builders import archive_rows, event

LOGINS = [
    None,
    "",
    "Ann",
    "ann",
    "zoë",
    "🧶",
    "ｚ",
    "ci[bot]",
    *(f"u{i}" for i in range(40)),
]
NAMES = [None, "", "solo", "/x", "ann/a/b", *(f"u{i % 30}/r{i}" for i in range(130))]
LANGUAGES = [None, "", "Go", "go", "Go ", "N/A", "Ü", *(f"L{i}" for i in range(24))]
EVENT_TYPES = [
    None,
    "",
    "PushEvent",
    "PushEvent",
    "PullRequestEvent",
    "ForkEvent",
    "WatchEvent",
]
TOPICS = [
    None,
    "",
    " ",
    "API",
    "api",
    " api",
    "Åland",
    "åland",
    *(f"t{i}" for i in range(25)),
]
COUNTS = [None, -3, 0, 0, 1, 1, 2, 10, 11, 100, 1001, 50_000, 50_001, 3_000_000_000]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2020",
    "2020-1-5",
    " 2020-01-05",
    "2020-01-05",
    "2020-01-05 junk",
    "2021-02-29T00:00:00Z",
    "2020-02-29T25:00:00Z",
    "2020-02-29T10:00:00",
    "2020-04-28T10:00:00Z",
    "2020-04-29T10:00:00Z",
    "2014-12-31T23:59:59-08:00",
    "2015-01-01T00:30:00+05:30",
    "2026-12-31T23:59:59-08:00",
    "2027-01-01T00:00:00+02:00",
    "1970-01-01T00:00:00Z",
]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "[{}]",
    "{}",
    '{"id":"1"} x',
    "{'id':'1'}",
    '{"id":"2","repo":{',
]

FIRST_HOUR = datetime(2025, 12, 30, 20, tzinfo=timezone.utc)
HOURS = [*range(7), 9, 10, *range(22, 33)]


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    events = [_random_event(rng, str(i), _random_timestamp(rng)) for i in range(1500)]
    return {
        "repo_events": _with_duplicates(rng, events),
        "archive_lines": archive_rows(
            dict(_random_archive(rng, hour) for hour in HOURS)
        ),
        "account_users": [_random_user(rng, login) for login in LOGINS[1:35]],
        "account_repos": _with_duplicates(
            rng, [_random_listed_repo(rng, name) for name in _listed_repo_names()]
        ),
        "account_events": _with_duplicates(
            rng, [_random_listed_event(rng, i) for i in range(500)]
        ),
        "lookup_replies": [_random_lookup_reply(rng, i) for i in range(300)],
        "language_weights": [
            (2012, "C", 2.0),
            (2017, "C", 1.0),
            (2017, "Go", 0.5),
            (2021, "", 3.0),
        ],
        "year_weights": [(2016, 1.0, 366), (2019, 2.0, 1), (2026, 1.0, 119)],
        "type_weights": [("PushEvent", 3.0), ("", 1.0)],
        "topic_vocabulary": [
            ("generic", "", ["a", "b"]),
            ("language", "C", ["c1", "c2", "a"]),
            ("language", "Go", []),
            ("year", "2019", ["y"]),
        ],
    }


def _skewed_choice(rng, values):
    """Pick a random value, forcing ``values[3]`` a third of the time to create a hot key."""
    return values[3] if rng.random() < 1 / 3 else rng.choice(values)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _random_topics(rng):
    return rng.choice([None, [], *(rng.choices(TOPICS, k=k) for k in (1, 3, 8))])


def _random_timestamp(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    year = rng.choice(
        [2015, 2016, 2017, 2020, 2021, 2022, 2023, 2024, 2024, 2025, 2025, 2026]
    )
    return f"{year}-{rng.randint(1, 12):02d}-{rng.choice([1, 28]):02d}T00:00:00Z"


def _random_event(rng, event_id, created_at):
    record = event(
        event_id,
        rng.choice(EVENT_TYPES),
        *(_skewed_choice(rng, values) for values in (LOGINS, NAMES, LANGUAGES)),
        *rng.choices(COUNTS, k=2),
        _random_topics(rng),
        created_at,
        *rng.choices(COUNTS, k=2),
    )
    if rng.random() < 0.05:
        record[rng.choice(["actor", "repo", "payload"])] = None
    return record


def _random_archive(rng, hour_offset):
    start = FIRST_HOUR + timedelta(hours=hour_offset)
    lines = rng.sample(MALFORMED_LINES, 2)
    for _ in range(40):
        event_time = start + timedelta(
            minutes=10 * rng.randint(-14, 7), seconds=rng.choice([0, 0, 1])
        )
        tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
        created_at = (
            event_time.astimezone(tz).isoformat()
            if rng.random() < 0.9
            else _random_timestamp(rng)
        )
        record = _random_event(
            rng,
            rng.choice([None, *map(str, rng.sample(range(1300, 1900), 9))]),
            created_at,
        )
        if record["repo"] and rng.random() < 0.1:
            record["repo"]["stars"] = rng.choice(["n/a", 1.5, [1]])
        lines.append(record)
    return f"{start:%Y-%m-%d}-{start.hour}", lines


def _random_user(rng, login):
    text_fields = rng.choices([None, "", 'line\n"break"', "é🧶"], k=5)
    return (
        login,
        *text_fields,
        *rng.choices(COUNTS, k=3),
        rng.choice(EDGE_CASE_TIMESTAMPS),
    )


def _listed_repo_names():
    return [*NAMES[1:], *(f"extra/{i}" for i in range(250))]


def _random_listed_repo(rng, name):
    return {
        "username": _skewed_choice(rng, LOGINS[1:]),
        "full_name": name,
        "language": rng.choice(LANGUAGES),
        "stargazers_count": rng.choice(COUNTS),
        "forks_count": rng.choice(COUNTS),
        "description": rng.choice([None, "", " short ", "é🧶" * 60]),
        "topics": _random_topics(rng),
    }


def _random_listed_event(rng, event_id):
    return (
        _skewed_choice(rng, LOGINS[1:]),
        str(event_id),
        rng.choice(EVENT_TYPES + LANGUAGES),
        _random_timestamp(rng),
    )


def _random_lookup_reply(rng, lookup_id):
    def make_response(payload):
        status = 200 if rng.random() < 0.8 else rng.choice([None, 403, 404, 502])
        body = json.dumps(payload)
        invalid_bodies = [None, "", body[:-1], f"{body} x", "[1]", "[null]", "[]", "{}"]
        return status, body if rng.random() < 0.85 else rng.choice(invalid_bodies)

    user = rng.choice([{}, {"login": None}, {"login": "Ann"}])
    repos = [
        _random_listed_repo(rng, rng.choice(NAMES))
        for _ in range(rng.choice([0, 3, 14]))
    ]
    events = [
        rng.choice([{}, {"type": rng.choice(EVENT_TYPES)}])
        for _ in range(rng.choice([0, 4]))
    ]
    return (
        lookup_id,
        " aNN ",
        datetime(2026, 1, 1),
        *make_response(user),
        *make_response(repos),
        *make_response(events),
    )
