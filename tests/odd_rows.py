"""Small test tables covering edge cases: nulls, ties, duplicates, boundary values and a hot key.

All data is synthetic, including the malformed documents.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from custweave.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from custweave.operators.hot_keys import HOT_KEY_ROWS_SETTING
from custweave.sources.tables import (
    NOTIFICATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    VISITS_SCHEMA,
)
from tests import rows

# Force small inputs through the code paths used for large tables, in a time zone that observes DST.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}

SCHEMAS = {
    "site_visits": VISITS_SCHEMA,
    "user_transactions": TRANSACTIONS_SCHEMA,
    "transaction_files": rows.FILES_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "stored_profiles": rows.PROFILES_SCHEMA,
    "object_notifications": NOTIFICATIONS_SCHEMA,
    "retry_replies": "reply_id bigint, url string, body string",
    "line_corrections": rows.CORRECTIONS_SCHEMA,
    "erasure_requests": "request_id bigint, username string, requested_at timestamp_ntz",
}

NAMES = ["guest"] * 9 + [
    "ann",
    "Ann",
    " ann",
    "ann1",
    "an",
    "bob",
    "bab",
    "zoé",
    "zoé",
    "fox🦊",
    "a٣",
    " ",
    "",
    None,
]
PROFILE_NAMES = [
    "guest1",
    "2guest",
    "ann1",
    "ann1",
    "a2nn",
    "bob9",
    "zoé3",
    "fox7",
    "a٣1",
    "idle4",
    "123",
    "",
    None,
]
SITES = ["a.example"] * 3 + [
    "b.example",
    "c.example",
    "A.EXAMPLE",
    "ａ.example",
    "🦊.example",
    "",
    None,
]
AMOUNTS = ["0.60", "0.60", "-2.90", "0.00", "999.40", "45.10", "-700.00", None]
# Counting from rows.START, day 10 is the start of DST in North America and day 93 is June 1.
TIME_ANCHORS = [
    0,
    9 * SECONDS_PER_DAY + 2 * SECONDS_PER_HOUR,
    62 * SECONDS_PER_DAY,
    92 * SECONDS_PER_DAY,
    122 * SECONDS_PER_DAY,
]
TIME_OFFSETS = [
    -1,
    -0.5,
    0,
    0,
    0.5,
    1799,
    1800,
    1800.5,
    1801,
    3600,
    5401,
    7 * SECONDS_PER_DAY,
    7 * SECONDS_PER_DAY + 1,
    29 * SECONDS_PER_DAY,
    30 * SECONDS_PER_DAY,
]
ARRIVAL_DELAYS = [
    0,
    0,
    SECONDS_PER_HOUR,
    SECONDS_PER_HOUR,
    SECONDS_PER_DAY,
    SECONDS_PER_DAY + 0.5,
    SECONDS_PER_DAY + 1,
    40 * SECONDS_PER_DAY,
    -0.5,
    -5,
]

CSV_LINES = [
    "1,ann,0.60,2024-03-05T17:20:00",
    '2,"ann, ""jr""",5,2024-03-05T17:20:00',
    "3, ann ,-2.90,",
    '4,"",,2024-03-10T02:30:00',
    "5,bulk,3000000000.00,2024-03-05T17:20:00",
    "6,ann",
    "7,ann,1.00,2024-03-05T17:20:00,web",
    ",ann,1.00,2024-03-05T17:20:00",
    "8.5,ann,1.00,2024-03-05T17:20:00",
    '9,ann,"1,000",2024-03-05T17:20:00',
    "10,ann,ten,2024-03-05T17:20:00",
    "11,ann,1.00,yesterday",
    "12,ann,1.00,2024-02-30T00:00:00",
    "13,ann,99999999999999999.00,",
    "14,back\\slash,1.00,2024",
    " 15 ,padded,1.00,",
    '16,cut,1.00,"2024-03-05T17:20:00',
    "txn_id,username,amount,txn_at",
    "",
]
JSON_LINES = [
    '{"txn_id":1,"username":"ann","amount":0.60,"txn_at":"2024-03-05T17:20:00"}',
    '{"amount":"0.60","txn_id":2,"username":"zo\\u00e9","channel":{"name":"web"}}',
    '{"txn_id":3,"username":"","amount":null,"txn_at":null}',
    '{"txn_id":4}',
    '{"txn_id":5,"username":"ann","amount":1e2}',
    '{"txn_id":6,"username":"an',
    '{"txn_id":7,"username":"ann","amount":1} trailing',
    "{'txn_id':8}",
    '[{"txn_id":9}]',
    '{"txn_id":10.5,"amount":1}',
    '{"txn_id":null,"amount":1}',
    '{"txn_id":11,"amount":"$12.50"}',
    '{"txn_id":12,"amount":true}',
    '{"txn_id":13,"amount":1,"txn_at":"yesterday"}',
    '{"txn_id":14,"amount":1,"txn_at":1709659200}',
    "null",
    "",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    '{"error":"slow down"}',
    '{"results":[]}',
    '{"results":null,"seed":"x"}',
    '{"results":{"user":{"username":"ann1"}}}',
    '{"results":"[{}]"}',
    '{"results":[{"user":{"username":"ann1"',
    '{"results":[{"user":{"username":"ann1"}}]} trailing',
    '{"results":[{}]}{"results":[{}]}',
    '[{"results":[{}]}]',
    "{'results':[{}]}",
    r'{"results":["{\"user\":{\"username\":\"ghost1\"}}"]}',
    '\n{"results": [3, null, {}, [], {"user": null}, {"user": {"username": "bob9", "name": "flat"}}]}\n',
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    '{"source":"timer"}',
    '{"Records":[]}',
    r'{"Records":["{\"s3\":{\"object\":{\"key\":\"dir/x\"}}}"]}',
    '{"Records":{"s3":{"object":{"key":"dir/a"}}}}',
    '{"records":[{"s3":{"object":{"key":"dir/a"}}}]}',
    '{"Records":[{"s3":{"object":{"key":"dir/a"}}}',
    '{"Records":[{"s3":{"object":{"key":"dir/a"}}}]}}',
    '{"Records":[7,{"s3":{"object":{"key":"dir/b","size":"big"}}}]}',
]


def _generate_event_times(rng: random.Random) -> tuple[float | None, float]:
    """Return a random event time (occasionally null) and its arrival time."""
    event_time = rng.choice(TIME_ANCHORS) + rng.choice(TIME_OFFSETS)
    return None if rng.random() < 0.05 else event_time, event_time + rng.choice(
        ARRIVAL_DELAYS
    )


def _generate_person(rng: random.Random) -> dict:
    return {
        "email": rng.choice(
            [
                "a@b.example",
                " A@B.example ",
                "x@y@Z.example",
                "@b",
                "plain",
                "a@b\n",
                "",
                None,
            ]
        ),
        "phone": rng.choice(["+1 555-01", "155501", "000-000", "", None]),
        "cell": rng.choice(["555-02", "555-03", None]),
        "md5": rng.choice(
            ["a" * 32, "F" * 32, "a" * 31, "g" * 32, "a" * 32 + "\n", None]
        ),
        "registered": rng.choice([5, -5, None]),
    }


def _generate_address(rng: random.Random) -> dict:
    return {
        "street": rng.choice(["1 High St", "2 Low St", None]),
        "state": rng.choice(["north", "north", None]),
    }


def _generate_profiles(rng: random.Random) -> list[dict]:
    return [
        rows.profile(
            profile_id,
            rng.choice(PROFILE_NAMES),
            rng.choice([0, 1, SECONDS_PER_HOUR, SECONDS_PER_DAY]),
            nationality=rng.choice(["US", "FR", None]),
            dob=rng.choice([0, -10, None]),
            **_generate_person(rng),
            **_generate_address(rng),
        )
        for profile_id in range(60)
    ]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def generate_user() -> dict:
        location = rng.choice(
            [
                None,
                _generate_address(rng),
                {**_generate_address(rng), "zip": rng.choice([75001, "QZ1"])},
            ]
        )
        dob = rng.choice([-5, 1.5, "12", "1990-01-01", None])
        return {
            "username": rng.choice([*PROFILE_NAMES, "new5"]),
            "dob": dob,
            "location": location,
            **_generate_person(rng),
        }

    bodies = [
        rows.document(*(generate_user() for _ in range(rng.randint(1, 6))))
        for _ in range(14)
    ] + EDGE_CASE_BODIES
    fetch_times = [
        0,
        1,
        SECONDS_PER_HOUR,
        2 * SECONDS_PER_HOUR,
        SECONDS_PER_DAY,
        92 * SECONDS_PER_DAY,
        200 * SECONDS_PER_DAY,
    ]
    return [
        rows.response(response_id, body, rng.choice(fetch_times))
        for response_id, body in enumerate(bodies + bodies[:2])
    ]


def _generate_files(rng: random.Random) -> list[tuple]:
    header = "txn_id,username,amount,txn_at"
    bodies = [
        ("csv", ""),
        ("json", ""),
        ("json", "\r\n"),
        ("csv", header),
        ("xml", "<txn/>\n<txn/>"),
    ]
    for line_ending in ("\n", "\r\n"):
        bodies += [
            ("csv", line_ending.join([header, *CSV_LINES, CSV_LINES[0]])),
            ("json", line_ending.join(JSON_LINES)),
        ]
    return [
        (f"src/{index}", file_format, rows.at(rng.choice([0, SECONDS_PER_DAY])), body)
        for index, (file_format, body) in enumerate(bodies * 4)
    ]


def _generate_notifications(rng: random.Random) -> list[tuple]:
    keys = [
        "dir/a",
        "dir/",
        "Dir/a",
        "/dir/a",
        "dir%2Fa",
        "src/0",
        "src/1",
        "src/gone",
        "logs/x",
        "",
        None,
    ]
    payloads = [
        rows.payload(*rng.choices(keys, k=rng.randint(1, 4))) for _ in range(50)
    ] + EDGE_CASE_PAYLOADS
    return [
        rows.notification(rng.randrange(30), payload, rng.choice(TIME_ANCHORS))
        for payload in payloads
    ]


def generate_tables() -> dict[str, list]:
    rng = random.Random(11)
    visits = [
        rows.visit(
            rng.choice(NAMES),
            rng.choice(SITES),
            *_generate_event_times(rng),
            rng.randrange(99),
        )
        for _ in range(600)
    ]
    visits += [
        rows.visit("siteless", None),
        rows.visit("rare", time=0),
        rows.visit("rare", "b.example", time=1800),
    ]
    transactions = [
        rows.transaction(
            rng.choice(NAMES),
            rng.choice(AMOUNTS),
            *_generate_event_times(rng),
            rng.randrange(60),
        )
        for _ in range(300)
    ]
    extreme_amounts = [
        ("bob", "2147483647.99"),
        ("top", "2147483647.99"),
        ("low", "-2147483649.00"),
        ("fox", "9" * 16 + ".99"),
    ]
    transactions += [
        rows.transaction(name, amount, 100 * SECONDS_PER_DAY)
        for name, amount in extreme_amounts
    ]
    transactions += [
        rows.transaction("idle", None),
        rows.transaction("rare", time=1800),
    ]
    return {
        "site_visits": visits + visits[:20],
        "user_transactions": transactions + transactions[:20],
        "transaction_files": _generate_files(rng),
        "api_responses": _generate_responses(rng),
        "stored_profiles": _generate_profiles(rng),
        "object_notifications": _generate_notifications(rng),
        "retry_replies": [
            (-n, "https://profiles.example/", body)
            for n, body in enumerate(EDGE_CASE_BODIES[6:9])
        ],
    }


def write_tables(directory: Path, tables: dict[str, list]) -> str:
    for name, table_rows in tables.items():
        pq.write_table(
            rows.make_arrow_table(table_rows, SCHEMAS[name]),
            directory / f"{name}.parquet",
        )
    return str(directory)
