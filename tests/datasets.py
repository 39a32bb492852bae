"""Generate complete test datasets. All names, messages and malformed lines are synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from forgepulse import schema
from tests.builders import make_arrow_table, with_delivered_at

SCHEMAS = {
    "repo_events": schema.EVENT_SCHEMA,
    "incoming_events": schema.DELIVERY_SCHEMA,
    "archive_lines": schema.ARCHIVE_LINE_SCHEMA,
    "estimate_requests": schema.ESTIMATE_REQUEST_SCHEMA,
}

TYPES = [schema.PUSH] * 8 + [schema.PULL_REQUEST] * 4 + [schema.FORK, schema.ISSUE] * 2
TYPES += [
    schema.REVIEW,
    schema.REVIEW_COMMENT,
    "pushevent",
    "PushEvent ",
    "",
    "a/b=c%",
    "~",
    "7",
]
ACTIONS = ["opened", "opened", "closed", "closed", "reopened", "Opened", "created", ""]
LANGUAGES = ["Go", "go", "Go ", "Rust", "C", ""]
LOGINS = [f"user{number}" for number in range(25)] + ["ci[bot]", "ci[BOT]", "[bot]", ""]

# The last two names sort differently by code point than by UTF-16 code unit.
REPO_NAMES = [f"owner{number % 18}/repo{number}" for number in range(40)] + [
    "hot/repo"
] * 20
REPO_NAMES += ["Hot/repo", "no-slash", "", "/lead", "a/b/c", "z/\uff5e", "z/\U0001f600"]

MESSAGES = [
    "fix bug",
    "add a  new test",
    "",
    " \t\n",
    "one\ntwo three",
    "\xa0 padded \u3000",
    "\ufeff not padded \u200b",
    "bump 1.2.3 größe 修正",
    " ".join(["word"] * 15),
    " ".join(["long"] * 400),
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024-02-30T10:00:00Z",
    "2024-03-04",
    "2024-03-04 10:00:00",
    "2024-03-04t10:00:00Z",
    "2024-03-04T25:00:00Z",
    "2024-03-04T10:00:00Z\n",
]
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "oops",
    "[]",
    '[{"id": 1}]',
    "null",
    '{"id": 1} x',
    '{"id": 1}{"id": 2}',
]
FILE_NAMES = [
    "2024-03-02-9.json.gz",
    "2024-03-02-10.json",
    "2024-03-02-10.json.gz",
    "2024-03-15-0.json.gz",
    "2024-03-15-24.json",
    "notes [1].txt",
]


def write(directory: Path, **rows_by_table: list[dict]) -> str:
    """Write a dataset as Parquet files. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), table_schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_edge_case_dataset(directory: Path, seed: int = 1) -> str:
    """Write a dataset with many nulls, ties and near-identical values.

    The event log is skewed: duplicates of a single event make up a third of its rows.
    """
    rng = random.Random(seed)
    events = [_random_event(rng, event_id) for event_id in range(900)]
    events[0] |= {
        "type": schema.PUSH,
        "payload": {"size": 9, "commits": [{"message": "a b c"}]},
    }
    event_log = events + rng.choices(events, k=100) + [events[0]] * 500
    rng.shuffle(event_log)

    deliveries = [
        with_delivered_at(_random_event(rng, event_id), hour)
        for hour in (0, 6, 12)
        for event_id in rng.sample([*range(6), *range(900, 912)], k=8)
    ]
    raw_lines = [
        json.dumps(event, ensure_ascii=rng.random() < 0.5)
        for event in rng.choices(events, k=400)
    ]
    raw_lines += (
        [line[: rng.randrange(1, len(line))] for line in raw_lines[:20]]
        + MALFORMED_LINES
        + ["{}"]
    )
    rng.shuffle(raw_lines)
    archive_lines = [
        {"line_id": line_id, "file_name": rng.choice(FILE_NAMES), "line": line}
        for line_id, line in enumerate(raw_lines)
    ]
    return write(
        directory,
        repo_events=event_log,
        incoming_events=deliveries + deliveries[::3],
        archive_lines=archive_lines,
    )


def _random_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(INVALID_TIMESTAMPS)
    day = rng.choice([8, 9, 10, 12, 13, 15, 16, 17])
    hour = rng.choice([0, 1, 2, 11, 22, 23])
    seconds = rng.choice([":00", ":00", ":00", ":01", ":00.5", ""])
    zone = rng.choice(["Z", "Z", "Z", "Z", "", "+05:30", "-0700", "Z "])
    return f"2024-03-{day:02}T{hour:02}:{rng.choice(['00', '30'])}{seconds}{zone}"


def _random_event(rng: random.Random, event_id: int) -> dict:
    def inject_nulls(**fields: object) -> dict:
        return {
            name: None if rng.random() < 0.05 else value
            for name, value in fields.items()
        }

    commits = [
        inject_nulls(sha="0", message=rng.choice(MESSAGES))
        for _ in range(rng.randrange(4))
    ]
    base_repo = inject_nulls(
        language=rng.choice(LANGUAGES),
        forks_count=rng.randrange(9),
        open_issues_count=rng.randrange(-2, 5),
    )
    pull_request = inject_nulls(
        number=rng.randrange(3),
        merged=rng.random() < 0.5,
        additions=rng.randrange(-1, 500),
        base=inject_nulls(repo=base_repo),
    )
    payload = inject_nulls(
        action=rng.choice(ACTIONS),
        ref=rng.choice(["main", "Main", ""]),
        size=rng.choice([1, 1, 1, 1, 0, 2, 3, -1, 40]),
        commits=commits + [None] * (rng.random() < 0.05),
        pull_request=pull_request,
        forkee=inject_nulls(
            full_name=rng.choice(REPO_NAMES + [f"fork/{event_id}"] * 60)
        ),
    )
    return {"id": event_id} | inject_nulls(
        type=rng.choice(TYPES),
        created_at=_random_timestamp(rng),
        actor=inject_nulls(login=rng.choice(LOGINS)),
        repo=inject_nulls(name=rng.choice(REPO_NAMES)) | {"id": event_id % 400 or None},
        payload=payload,
    )
