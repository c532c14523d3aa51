"""Generators for small edge-case datasets full of nulls, duplicates, ties, boundary values and malformed files.

All IDs, amounts and files are synthetic test data, and the files are deliberately corrupted.
"""

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from random import Random

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#hash",
    "가마",
    "null",
    "NaN",
]
LONG_IDS = ["x" * 50, "x" * 51, "🔥" * 50, "🔥" * 51]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    0.0,
    20.0,
    99.99,
    100.0,
    150.0,
    850.0,
]
STATUSES = (
    ["on"] * 8
    + ["off"] * 3
    + [" ON", "Off ", "\ton", "error", None, *EDGE_CASE_STRINGS[:5]]
)
RUN_DATES = [date(2026, 3, day) for day in (2, 3, 4, 5, 7, 8, 9, 10, 14, 15, 16)]
AMOUNTS = [
    None,
    -(2**31),
    -1500,
    -1,
    0,
    999,
    2999,
    3000,
    10_000,
    10_001,
    25_000,
    45_000,
    69_000,
    2**31 - 1,
]
SCORES = [
    None,
    -70_000,
    -5,
    299,
    599,
    600,
    799,
    800,
    990,
    991,
    2**31 - 1,
    450,
    700,
    850,
]
GRADES = ["A", "B", "C"] * 4 + [None, "", "a", "A ", "manual review needed"]
VALID_AMOUNT_STRINGS = [
    "5000",
    "7200.0",
    " +7200 ",
    "0042000",
    "-1500",
    "2147483647",
    "-2147483648",
    "0" * 40 + "9.00",
]
INVALID_AMOUNT_STRINGS = [
    None,
    "",
    "abc",
    "5000.5",
    "4e3",
    "7,200",
    "７２００",
    "12\n",
    "\t12",
    "5.",
    ".0",
]
INVALID_AMOUNT_STRINGS += ["2147483648", "9" * 60]

# Intervals between readings, chosen to fall on and just beyond the report thresholds.
_TIME_STEPS_SECONDS = [
    0,
    1,
    60,
    600,
    900,
    900,
    1799,
    1800,
    1801,
    3600,
    3601,
    7200,
    7201,
    10_800,
    10_801,
]
_FILE_TEMPERATURES = [None, 36.6, 59, 99.99, 100, 1e-7]
_USERS = [f"C{i}" for i in range(60)] + [
    "",
    " ",
    "C1 ",
    " C1",
    "c1",
    "O'Hara",
    "고객",
    "🔥" * 50,
]


def generate_edge_case_datasets(seed=7):
    random = Random(seed)
    raw_readings = _generate_raw_readings(random)
    requests = _generate_requests(random)
    return {
        "sensor_raw": raw_readings,
        "sensor_files": _writes(random, _generate_json_body, "json"),
        "staged_files": _writes(random, _generate_csv_body, "csv"),
        "sensor_readings": _generate_stored_readings(random, raw_readings),
        "credit_customers": [
            _generate_customer(random, user_id) for user_id in _USERS[:45] + _USERS[60:]
        ],
        "customer_feed": [
            (
                line,
                _generate_user_id(random),
                *random.choices(AMOUNTS[:4] + [3000], k=2),
            )
            for line in range(120)
        ],
        "score_requests": requests,
        "score_responses": _generate_responses(random, requests),
        "loan_outcomes": [_generate_loan(random, loan_id) for loan_id in range(300)],
        "dated_readings": _build_partial_load(raw_readings),
    }


def generate_skewed_datasets():
    """Generate edge-case datasets in which one hot key or duplicate group accounts for a third of the rows."""
    data = generate_edge_case_datasets(seed=11)
    data["sensor_raw"][::3] = [
        ("S1", *row[1:4], RUN_DATES[3]) for row in data["sensor_raw"][::3]
    ]
    data["sensor_readings"][::3] = [
        (row[0], "S1", None, 50.0, 122.0, row[5])
        for row in data["sensor_readings"][::3]
    ]
    data["score_requests"][::3] = [
        (row[0], 1_000, *row[2:]) for row in data["score_requests"][::3]
    ]
    data["score_requests"][1::3] = [
        (*row[:3], "N0", *row[4:]) for row in data["score_requests"][1::3]
    ]
    data["score_responses"] = [
        (row[0], row[1] if row[0] % 3 else 0, *row[2:])
        for row in data["score_responses"]
    ]
    data["loan_outcomes"][::3] = [
        (row[0], None, *row[2:]) for row in data["loan_outcomes"][::3]
    ]
    return data


def _generate_raw_readings(random):
    rows = []
    for sensor in ["S1"] * 5 + [
        "S2",
        "S3",
        "s1",
        "S1 ",
        None,
        *EDGE_CASE_STRINGS,
        *LONG_IDS,
    ]:
        timestamp = datetime(2026, 3, 2) + timedelta(hours=random.randrange(24))
        baseline = random.uniform(30, 85)
        temperature = 50.0
        for _ in range(random.choice([2, 40, 150, 250])):
            timestamp += timedelta(
                seconds=random.choice(
                    [86_400, 86_401] if random.random() < 0.02 else _TIME_STEPS_SECONDS
                )
            )
            baseline += random.choice([-9, 9]) if random.random() < 0.02 else 0
            normal_temperature = round(baseline + random.gauss(0, 1), 2)
            choices = [
                temperature,
                normal_temperature,
                round(random.uniform(100, 140), 1),
                random.choice(EDGE_CASE_TEMPERATURES),
            ]
            (temperature,) = random.choices(choices, [10, 8, 2, 1])
            scheduled_date = next(
                (day for day in RUN_DATES if day >= timestamp.date()), RUN_DATES[-1]
            )
            run_date = (
                random.choice(RUN_DATES) if random.random() < 0.1 else scheduled_date
            )
            (reported_timestamp,) = random.choices(
                [
                    timestamp,
                    None,
                    timestamp.replace(year=1969),
                    datetime(2026, 3, 8, 2, 30),
                ],
                [40, 1, 1, 1],
            )
            rows += [
                (
                    sensor,
                    reported_timestamp,
                    temperature,
                    random.choice(STATUSES),
                    run_date,
                )
            ] * random.choice([1] * 8 + [2, 3])
    random.shuffle(rows)
    return rows


def _generate_stored_readings(random, raw_readings):
    valid_rows = [
        row
        for row in raw_readings[:80]
        if len(row[0] or "") <= 50 and (row[2] is None or math.isfinite(row[2]))
    ]
    row_ids = random.sample(range(1, 900), 160)
    sampled_rows = random.choices(valid_rows, k=160)
    return [
        (
            row_id,
            sensor,
            timestamp,
            celsius,
            celsius and celsius * 9 / 5 + 32,
            datetime(2026, 3, random.randint(1, 3), 4),
        )
        for row_id, (sensor, timestamp, celsius, *_) in zip(row_ids, sampled_rows)
    ]


def _build_partial_load(raw_readings):
    """Build rows for the first three runs only.

    The first run is complete, the second is missing a row, and the third has one incorrect temperature.
    """
    normal_rows = [
        row
        for row in raw_readings
        if row[2] is not None and -math.inf < row[2] < 100 and len(row[0] or "") <= 50
    ]
    first_run, second_run, third_run = (
        [row for row in normal_rows if row[4] == run_date] for run_date in RUN_DATES[:3]
    )
    loaded_rows = [
        *first_run,
        *second_run[1:],
        (*third_run[0][:2], 1.25, *third_run[0][3:]),
        *third_run[1:],
    ]
    return [
        (
            row_id,
            sensor,
            timestamp,
            celsius,
            celsius * 9 / 5 + 32,
            datetime(2026, 3, 5),
            run_date,
        )
        for row_id, (sensor, timestamp, celsius, _, run_date) in enumerate(loaded_rows)
    ]


def _writes(random, generate_body, extension):
    rows = []
    for write_id in random.sample(range(500), 90):
        run_date = random.choice(RUN_DATES[:4])
        path = (
            f"site_{random.randrange(8)}/{run_date:%Y%m%d}.{extension}"
            if random.random() < 0.9
            else f"undated.{extension}"
        )
        body = generate_body(random)
        (body,) = random.choices(
            [body, body[: random.randrange(len(body))], None, ""], [20, 3, 1, 1]
        )
        rows.append((write_id, path, run_date, datetime(2026, 3, 20), body))
    return rows


def _generate_file_records(random, invalid_temperatures):
    records = []
    for _ in range(random.choice([0, 1, 4, 8])):
        sensor = (
            random.choice(LONG_IDS)
            if random.random() < 0.06
            else random.choice(["S1", "S2", None, *EDGE_CASE_STRINGS])
        )
        timestamps = [
            "2026-03-08 02:30:00",
            "2024-02-29 23:59:59",
            None,
            "2026-02-30 08:00:00",
            "2026-3-4 5:06:07",
        ]
        records.append(
            {
                "sensor_id": sensor,
                "timestamp": random.choices(timestamps, [40, 40, 10, 1, 1])[0],
                "temperature": random.choice(
                    invalid_temperatures
                    if random.random() < 0.02
                    else _FILE_TEMPERATURES
                ),
                "status": random.choice(STATUSES),
            }
        )
    return records


def _generate_json_body(random):
    records = [
        {
            name: value
            for name, value in {**record, "probe": {"tags": ["]", "{"]}}.items()
            if random.random() < 0.9
        }
        for record in _generate_file_records(random, ["36.6", True, [1]])
    ]
    payloads = [
        records,
        {"sensor_id": "S1"},
        [*records, None],
        [*records, {"status": 1}],
    ]
    (payload,) = random.choices(payloads, [30, 1, 1, 1])
    return json.dumps(
        payload, indent=random.choice([None, 2]), ensure_ascii=random.random() < 0.5
    )


def _generate_csv_body(random):
    columns = random.sample(
        ["sensor_id", "timestamp", "temperature", "status", "temperature_f", "extra"], 6
    )
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        columns[random.random() < 0.1 :],
        extrasaction="ignore",
        lineterminator=random.choice(["\n", "\r\n"]),
    )
    writer.writeheader()
    records = _generate_file_records(random, ["ERR", "NaN", "1e999", "5d"])
    writer.writerows({**record, "temperature_f": 97.88} for record in records)
    return buffer.getvalue()


def _generate_user_id(random):
    return random.choices([random.choice(_USERS), "C1", None, "x" * 51], [14, 6, 1, 1])[
        0
    ]


def _generate_timestamp(random):
    day = random.choice(
        [
            datetime(2025, 12, 28),
            datetime(2025, 12, 30),
            datetime(2026, 1, 31),
            datetime(2026, 3, 8),
        ]
    )
    return day + timedelta(seconds=random.choice([0, 0.25, 7_080, 9_000, 86_399.5]))


def _generate_customer(random, user_id):
    amounts = random.choices(AMOUNTS, k=2)
    return (
        user_id,
        *amounts,
        random.choice([None] * 6 + SCORES),
        random.choice(GRADES),
        _generate_timestamp(random),
    )


def _generate_loan(random, loan_id):
    borrower_id = _generate_user_id(random)
    opened_at = _generate_timestamp(random)
    amounts = random.choices(AMOUNTS, k=2)
    return (
        loan_id,
        borrower_id,
        opened_at,
        *amounts,
        random.choice([0, 0, 0, 1, 1, 2, None]),
    )


def _generate_requests(random):
    rows = []
    for batch_id in random.sample(range(-5, 400), 150):
        sent_at = _generate_timestamp(random)
        for _ in range(random.choice([1, 2, 2, 3])):
            user_id = (
                _generate_user_id(random)
                if random.random() < 0.15
                else f"N{random.randrange(120)}"
            )
            amounts = [
                random.choice(
                    INVALID_AMOUNT_STRINGS
                    if random.random() < 0.08
                    else VALID_AMOUNT_STRINGS
                )
                for _ in range(2)
            ]
            rows.append((len(rows) * 30_011, batch_id, sent_at, user_id, *amounts))
    retries = [
        (-i - 2, batch_id + 500, _generate_timestamp(random), *record)
        for i, (_, batch_id, _, *record) in enumerate(rows[:25])
    ]
    return rows + retries[::-1]


def _generate_responses(random, requests):
    rows = []
    for response_id in random.sample(range(2_000), 500):
        request_id, _, sent_at, user_id, *_ = random.choice(requests)
        scored_at = sent_at + timedelta(
            seconds=random.choice([-0.5, 0, 0.75, 3, 3, 300, 300.000001, 5_000])
        )
        referenced_request_id = random.choices([request_id, None, -1], [18, 1, 1])[0]
        payload = (
            random.choice([user_id, _generate_user_id(random)]),
            random.choice(SCORES),
            random.choice(GRADES),
        )
        row = (response_id, referenced_request_id, scored_at, *payload)
        rows += [row] * random.choice([1, 1, 1, 2])
    random.shuffle(rows)
    return rows
