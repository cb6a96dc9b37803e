"""Generate synthetic source tables consisting mostly of edge cases.

All names, addresses, claims and corrupt lines are fictional. Timestamps are sampled from a coarse
grid with up to one microsecond of jitter to produce ties and hit every job's time boundaries. The
data is skewed: one user-device pair, one message, one batch and one email address each account
for over a third of their table.
"""

import json
import random
from datetime import datetime, timedelta, timezone

MONTH_END = datetime(2024, 3, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

HOT_PAIR = ("u-0000001", "p-1")
PAIRS = [
    HOT_PAIR,
    ("u-0000001", "p-2"),
    ("u-0000001", "P-2"),
    ("u-0000001", "п-\U0001f9be"),
    ("U-0000001", "p-1"),
    (" u-2", "p-3"),
    ("u-2", "p-3"),
    ("u-3", ""),
    ("", "p-1"),
    ("7", "p-7"),
    ("u-'\"4\\", "p,4"),
    ("u-gone", "p-5"),
]
IDLE_PAIRS = [(f"u-idle-{i}", f"p-idle-{i // 2}") for i in range(6)]
CUSTOMER_PAIRS = PAIRS[:4] + PAIRS[6:9] + PAIRS[10:11] + IDLE_PAIRS

NAMES = [
    "",
    "O'Neil, Sam",
    ' say "hi" ',
    '"',
    "two\nlines",
    "dos\r\nlines",
    "back\\slash\\",
    "Са́ша \U0001f9be",
    "#None",
    "long " * 900,
]
EMAILS = [None, "", " ", "a@example.com", "É@example.com", "é@example.com"]
EMAILS += [" Desk@Example.com ", "desk@example.com"] * 2
COUNTRIES = [None, "", "DE", "de ", " De", "NA", "ру", "РУ", "\tde"]
EVENT_TYPES = [
    "movement",
    "error",
    "error",
    "error",
    "other",
    "Movement",
    " error",
    "",
    "x" * 3000,
]
LEVELS = [None, None, 0.0, 49.5, 50.0, 50.0, 50.1, 50.2, 50.3, 50.7, 51.0, 51.0]
BATTERY_LEVELS = [None, None, -1, 0, 14, 15, 16, 60, 60, 100, 101, 255]

ANCHOR_TIMESTAMPS = [
    *[MONTH_END - HOUR] * 4,
    MONTH_END - 49 * HOUR,
    MONTH_END + 23 * HOUR,
    datetime(1969, 12, 31, 22, 30),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 11, 23),
    datetime(2024, 2, 25, 23, 30),
    datetime(2024, 3, 3, 23),
    datetime(2024, 3, 10, 1, 30),
]
LATEST_TIMESTAMP = datetime(2024, 3, 11, 1)


def generate_tables(seed=0):
    """Return generated rows for each source table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "telemetry_events": _generate_events(rng),
        "telemetry_inbox": _generate_inbox(rng),
        "telemetry_archive": _generate_archive(),
        "crm_users": [
            (*pair, *_random_customer_details(rng)) for pair in CUSTOMER_PAIRS
        ],
        "crm_snapshots": _generate_snapshots(rng),
        "crm_changes": _generate_changes(rng),
        "report_requests": _generate_requests(rng),
        "refresh_runs": _generate_runs(rng),
    }


def _random_timestamp(rng):
    grid_ts = rng.choice(ANCHOR_TIMESTAMPS) + 5 * MINUTE * rng.randrange(25)
    return grid_ts + TICK * rng.choice([-1, 0, 0, 0, 1])


def _level(rng):
    extreme_values = [float("nan"), float("inf"), float("-inf"), 1e7, -900.0]
    return rng.choice(extreme_values if rng.random() < 0.01 else LEVELS)


def _random_reading(rng):
    pair = HOT_PAIR if rng.random() < 0.35 else rng.choice(PAIRS)
    measurements = (_level(rng), _level(rng), rng.choice(BATTERY_LEVELS))
    return (_random_timestamp(rng), *pair, rng.choice(EVENT_TYPES), *measurements)


def _random_customer_details(rng):
    updated_at = rng.choice(
        [datetime(2024, 1, 1), MONTH_END, MONTH_END + TICK, LATEST_TIMESTAMP]
    )
    return (rng.choice(NAMES), rng.choice(EMAILS), rng.choice(COUNTRIES), updated_at)


def _generate_events(rng):
    readings = [_random_reading(rng) for _ in range(900)]
    readings += rng.sample(readings, 40)
    readings += [(MONTH_END, *HOT_PAIR, "error", None, 50.0, 60)] * 500
    readings += [
        (ts, f"u-edge-{i}", "p-edge", "other", None, None, None)
        for i, ts in enumerate(
            [
                LATEST_TIMESTAMP,
                LATEST_TIMESTAMP - 2 * HOUR,
                LATEST_TIMESTAMP - 2 * HOUR - TICK,
            ]
            + [
                LATEST_TIMESTAMP - 2 * DAY + offset
                for offset in (-TICK, 0 * TICK, TICK)
            ]
        )
    ]
    rng.shuffle(readings)
    return [(2**33 + 3 * i, *reading) for i, reading in enumerate(readings)]


def _generate_inbox(rng):
    messages = []
    for message_id in range(-5, 200):
        reading = _random_reading(rng)
        delay = rng.choice(
            [-3 * HOUR, 0 * HOUR, TICK, HOUR, 2 * HOUR, 3 * HOUR, 2 * DAY]
        )
        reading_with_nulls = [
            None if rng.random() < 0.05 else value for value in reading
        ]
        messages.append((message_id, reading[0] + delay, *reading_with_nulls))
    messages += rng.sample(messages, 30) + messages[:1] * 130
    rng.shuffle(messages)
    return messages


def _generate_archive():
    valid_fields = [
        "0",
        "2024-02-05 10:00:00",
        "u-1",
        "p-1",
        "movement",
        "1.5",
        "2",
        "80",
    ]
    variants_by_column = [
        [
            "",
            '"900"',
            "+901",
            "-902",
            " 903",
            "9e2",
            "9.0",
            "9" * 19,
            str(2**33),
            "904",
            "904",
        ],
        [
            "",
            "2024-02-30 10:00:00",
            "2024-02-05",
            "2024-02-05T10:00:00",
            "2024-02-05 24:00:00",
        ]
        + [
            "2024-03-10 02:30:00.5",
            "2024-02-05 10:00:00.1234567",
            "2024-02-05 10:00:60",
        ],
        ["", '""', " ", '"a,b"', '"say ""hi"""', '""""', '"open', '"shut"x', "Саша"],
        ["", "p,extra"],
        ["", '"two\nlines"', "back\\", '"' + 'long "" ' * 3000 + '"'],
        ["", '"52,6"', "NaN", "Infinity", "1e3", "1d", ".5", "5.", ".", "-0.25", "n/a"],
        ["", "--"],
        ["", "-1", "2147483647", "2147483648", "1.0", "80\n", "80,"],
    ]
    lines = [",".join(["event_id", *"bcdefgh"]), "", ",,,,,,,", "1,2024-02-05 10:0"]
    for column_index, variants in enumerate(variants_by_column):
        for variant in variants:
            fields = [str(len(lines)), *valid_fields[1:]]
            fields[column_index] = variant
            lines.append(",".join(fields))
    lines += ["905,bad,u,p,t,,,", "905,2024-02-05 10:00:00,u,p,t,,,"] * 20
    return [(10 * i, f"export-{i % 2}.csv", line) for i, line in enumerate(lines)]


def _generate_snapshots(rng):
    load_offsets = {-3: -30 * DAY, 2: -DAY, 3: 0 * DAY, 9: HOUR, 2**35: 5 * DAY}
    rows = []
    for pair in PAIRS[:4] + PAIRS[6:] + [("u-left-idle", "p-9")]:
        versions = [_random_customer_details(rng), _random_customer_details(rng)]
        versions += [versions[0], (*versions[0][:3], MONTH_END - HOUR)]
        rows += [
            (load_id, MONTH_END + offset, *pair, *rng.choice(versions))
            for load_id, offset in load_offsets.items()
            if rng.random() < 0.8
        ]
    return rows


def _generate_changes(rng):
    changes = [
        (40, f"u-new-{i}", "p-new", *_random_customer_details(rng)) for i in range(60)
    ]
    for batch_id in range(0, 90, 3):
        for _ in range(rng.randint(1, 4)):
            record = (*rng.choice(PAIRS), *_random_customer_details(rng))
            changes.append(
                (batch_id, *(None if rng.random() < 0.04 else v for v in record))
            )
    changes += [(1, *IDLE_PAIRS[0], "Twice", None, None, None)] * 2
    changes += [(2, *IDLE_PAIRS[1], "Undated", None, None, None)]
    rng.shuffle(changes)
    return [
        (i, batch_id, LATEST_TIMESTAMP + batch_id * TICK, *fields)
        for i, (batch_id, *fields) in enumerate(changes)
    ]


def _generate_requests(rng):
    users = [user for user, _ in PAIRS] + [
        7,
        0,
        0.0,
        "0",
        False,
        True,
        None,
        [],
        {},
        "nobody",
    ]
    claims = [
        json.dumps({"roles": ["wearer"], "preferred_username": user}) for user in users
    ]
    claims += [
        None,
        "",
        "[]",
        '{"preferred_username": "u-2", "roles": [',
        '{"preferred_username": "u-2"} trailing',
        "{'preferred_username': 'u-2'}",
        '{"profile": {"preferred_username": "u-2"}}',
        '{"Preferred_Username": "u-2"}',
        '{"preferred_username": "\\u0075-2"}',
    ]
    formats = [None, None, "json", "json", "csv", "csv", "CSV", "json ", ""]

    def sample_time_bound():
        return rng.choice([None, _random_timestamp(rng), MONTH_END])

    return [
        (
            i,
            LATEST_TIMESTAMP + rng.randrange(9) * HOUR,
            claim,
            sample_time_bound(),
            sample_time_bound(),
            rng.choice(formats),
        )
        for i, claim in enumerate(claims * 3 + claims[:1] * 50)
    ]


def _generate_runs(rng):
    def format_timestamp(ts):
        offset = rng.choice([None, 0 * HOUR, 330 * MINUTE, -210 * MINUTE])
        if offset is None:
            return ts.isoformat(rng.choice("T ")) + rng.choice(["", "Z"])
        return (
            (ts + offset).replace(tzinfo=timezone(offset)).isoformat(rng.choice("T "))
        )

    invalid_timestamps = [
        None,
        "",
        "soon",
        "2024-02-30 00:00:00",
        "2024-03-01",
        "2024-03-01 00:00:00+25:00",
    ]
    runs = []
    for run_id in range(90):
        start = _random_timestamp(rng).replace(
            minute=rng.choice([0, 0, 0, 30]), second=0, microsecond=0
        )
        end = start + rng.choice([1, 1, 1, 1, 2, 0, -1]) * HOUR
        bounds = [
            (
                rng.choice(invalid_timestamps)
                if rng.random() < 0.1
                else format_timestamp(ts)
            )
            for ts in (start, end)
        ]
        state = rng.choice(["success", "success", "success", "failed", "Success", None])
        runs.append(
            (run_id, end + rng.choice([0 * HOUR, HOUR, 6 * DAY]), *bounds, state)
        )
    return runs
