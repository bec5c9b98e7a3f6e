"""Synthetic export covering edge cases. All data, including malformed lines, is made up for tests.

Columns have low cardinality and timestamps fall on five-minute intervals, so ties, duplicates,
nulls and gaps of exactly ten or thirty minutes are common.
"""

import json
import random
from datetime import date, timedelta

from tests.support import at, payload

USER_IDS = ["hot"] * 6 + [
    "ann",
    "Ann",
    " ann",
    "bo",
    "cy",
    "dee",
    "éa",
    "😀",
    "7",
    "",
    None,
]
COUNTRY_CODES = [
    "IN",
    "IN",
    "in",
    "IN ",
    "NA",
    "AA",
    "BB",
    "CC",
    "DD",
    "??",
    "UNKNOWN",
    "",
    None,
]
EVENT_TYPES = ["view", "click", "purchase", "login"] * 3 + ["View", "", None]
DEVICES = [
    None,
    (None, None),
    ("os", None),
    (None, 1),
    ("os", 2),
    ("os", 10),
    ("OS", -1),
]

MALFORMED_USER_LINES = [
    "",
    " \t\r",
    "{",
    "null",
    "12",
    '"text"',
    '{"user_id": "cut',
    '{"user_id": "x", "device": {"version": "x"}, "coun',
    '{"user_id": "x", "created_at": "2026-02-30T10:00:00"}\r',
    '{"user_id": "x", "created_at": "2026-01-10T24:00:00"}',
    '{"user_id": "x", "created_at": "2026-01-10T10:00:00.1234567"}',
    '{"user_id": "x", "created_at": "2026-01-10 10:00:00 UTC"}',
    '{"user_id": "x", "created_at": ""}',
    '{"user_id": "x", "device": {"os": "os", "version": "12"}}',
    '{"user_id": "x", "device": {"version": 14.0}}',
    '{"user_id": "x", "device": {"version": 2147483648}}',
]
EDGE_CASE_USER_LINES = [
    "{}",
    '  {"user_id": 7, "country_code": 44, "created_at": "2026-01-14T23:30:00.5-05:30"}\r',
    '{"User_id": "case", "device": {}}',
    '{"user_id": "\\u00e9a", "created_at": "1969-12-31 23:59:59Z", "never": null}',
    '{"user_id": "bo", "a": {"b": {"c": 1}, "n": 1}, "mixed": {"deep": true}, "tags": [{"t": 1}]}',
    '{"user_id": "bo", "a": {"b": {"c": 2.5}, "n": null}, "mixed": 3, "tags": [], "flag": false}',
]
MALFORMED_MESSAGE_VALUES = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"\xfe\xff{",
    b'{"event_id": "cut", "user_id": "ann',
    b'{"event_id": 5, "user_id": 7, "event_type": "view", "event_timestamp": "soon", "n": 1.5}',
    b'{"event_id": "zone", "event_timestamp": "2026-01-15T01:00:00+02:00", "x": {"user_id": "no"}}',
    b'{"event_id": "old", "user_id": "bo", "event_timestamp": "1969-12-31 23:59:59.5", "x": []}',
    b'{"event_id": "zero", "user_id": "bo", "event_timestamp": "0001-01-01T00:00:00Z"}',
    b'{"event_id": "nowhere", "event_timestamp": "2026-01-15T01:00:00+23:59"}',
]

HEADER = "country_code,country_name"
COUNTRY_FILES = {
    (2, "list.csv"): [
        f"{HEADER}\r",
        "AA,Renamed\r",
        " \t\r",
        'BB,"Bee, Land of"\r',
        "CC,Named at last",
        "NA,",
        "EE,New",
        "EE,New",
        ",Keyless",
        "FF",
        "GG,too,many",
        "," * 30_000,
        '"HH,unclosed',
        'II,"open to the end',
        " JJ , padded ",
        HEADER,
    ],
    (2, "list.CSV"): [HEADER, "AA,Ignored"],
    (3, "clash.csv"): [HEADER, "KK,Lost with its drop", "AA,Twice", "AA,Twice"],
    (4, "_odd name: é*.csv"): [
        "code,name,note",
        "AA,Renamed",
        "AA,Again",
        "EE,Newer",
        "DD,Dee",
    ],
    (6, "notes.txt"): ["no list today"],
    (7, "empty.csv"): [HEADER],
}
COUNTRIES = [
    ("AA", "Aye"),
    ("BB", "Bee"),
    ("BB", "Bee"),
    ("CC", None),
    ("DD", "Dee"),
    ("DD", "Zed"),
    ("DD", None),
    ("", ""),
    (None, "Keyless"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        days = choice([0, 0, 0, 0, -1, -2, -7, -13, -14, -27, -28, 1])
        return (
            None if rng.random() < 0.05 else at(5 * rng.randrange(130, 160), days - 1)
        )

    def random_user():
        return (
            choice(USER_IDS),
            random_timestamp(),
            choice(COUNTRY_CODES),
            choice(DEVICES),
        )

    def random_user_line():
        user_id, created_at, country_code, device = random_user()
        record = {
            "user_id": choice([user_id, user_id, f"new{rng.randrange(8)}"]),
            "created_at": created_at and created_at.isoformat(),
            "country_code": country_code,
            "device": device and dict(zip(("os", "version"), device)),
        }
        return json.dumps(record)

    def random_event_id():
        return None if rng.random() < 0.05 else f"e{rng.randrange(1500)}"

    def random_event_row():
        event_ts = random_timestamp()
        partition_ts = random_timestamp() if rng.random() < 0.05 else event_ts
        user_ids = [*USER_IDS, "new1", "stranger"]
        return (
            random_event_id(),
            choice(user_ids),
            choice(EVENT_TYPES),
            event_ts,
            partition_ts and partition_ts.date(),
        )

    user_files = {
        (day, name): [random_user_line() for _ in range(25)]
        for day in (2, 3, 4)
        for name in ("a.json", "_b [1].json", "c.json.tmp")
    }
    user_files[3, "odd.json"] = MALFORMED_USER_LINES + EDGE_CASE_USER_LINES
    user_files[5, "only.txt"] = [random_user_line()]

    messages = []
    offsets = {100: -70, 101: 2**40, 102: 60}
    arrival_ts = at(600)
    for i in range(600):
        partition = choice([100, 100, 101, 102])
        offsets[partition] += choice([1] * 12 + [2, 7, 64, 200])
        arrival_ts += timedelta(minutes=choice([0, 0, 0, 5]), days=6 * (i == 450))
        event_ts = arrival_ts + timedelta(
            minutes=choice([0, 0, 0, -5, 5, -10, 10, -15, 15, -2880])
        )
        value = payload(
            random_event_id(), choice(USER_IDS), choice(EVENT_TYPES), event_ts
        )
        if i % 50 == 30:
            value = MALFORMED_MESSAGE_VALUES[i // 50]
        for copy_index in range(15 if i % 100 == 0 else 1):
            offsets[partition] += copy_index > 0
            messages.append((partition, offsets[partition], arrival_ts, value))

    events = [random_event_row() for _ in range(900)]
    return {
        "user_json_lines": _build_line_rows(user_files, rng),
        "country_csv_lines": _build_line_rows(COUNTRY_FILES, rng),
        "event_messages": messages,
        "events_data": events + events[:40] + [(None,) * 5] * 2,
        "user_table": [random_user() for _ in range(24)]
        + [("twin", at(), "BB", None)] * 2,
        "countries_table": COUNTRIES,
    }


def _build_line_rows(
    files: dict[tuple[int, str], list[str]], rng: random.Random
) -> list[tuple]:
    rows = [
        (date(2026, 1, day), name, line_no, line)
        for (day, name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows
