"""Row-by-row reference implementations of jobs that SQL cannot express, written for clarity rather than speed."""

import csv
import hashlib
import io
import json
import math
import re
from collections import defaultdict
from datetime import datetime
from statistics import fmean, pstdev


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_finite(value):
    return value is not None and math.isfinite(value)


def measured(raw_readings):
    """Return (sensor, run date, temperature) for each raw reading with a non-null sensor and a finite temperature."""
    return [
        (sensor, run_date, celsius)
        for sensor, _, celsius, _, run_date in raw_readings
        if sensor is not None and is_finite(celsius)
    ]


def parse_file_timestamp(text):
    if text is None:
        return None
    timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if timestamp.isoformat(sep=" ") != text:
        raise ValueError(text)
    return timestamp


def _reject_json_constant(word):
    raise ValueError(word)


def parse_json(body):
    """Parse a landed JSON file and return its validation status and readings (None if it is rejected)."""
    if body is None or not body.strip(" \t\r\n"):
        return "empty", None
    try:
        elements = json.loads(
            body, parse_int=float, parse_constant=_reject_json_constant
        )
    except ValueError:
        return "malformed", None
    if not isinstance(elements, list) or not all(
        isinstance(element, dict) for element in elements
    ):
        return "malformed", None
    schema = {"sensor_id": str, "timestamp": str, "temperature": float, "status": str}
    records = [[element.get(name) for name in schema] for element in elements]
    if not all(
        isinstance(element.get(name), dtype | None)
        for element in elements
        for name, dtype in schema.items()
    ):
        return "bad_value", None
    try:
        return "good", [
            (sensor, parse_file_timestamp(timestamp), celsius, status)
            for sensor, timestamp, celsius, status in records
        ]
    except ValueError:
        return "bad_value", None


def _parse_finite_number(text):
    if text is not None and (
        re.search(r"[^-+.eE0-9]", text) or not math.isfinite(float(text))
    ):
        raise ValueError(text)
    return text and float(text)


def parse_csv(body):
    """Parse a staged CSV file and return its readings, or None if it is rejected."""
    try:
        header, *records = csv.reader(io.StringIO(body or "", newline=""), strict=True)
        column_indices = [
            header.index(name)
            for name in ("sensor_id", "timestamp", "temperature", "temperature_f")
        ]
        readings = []
        for record in records:
            if len(record) != len(header) or len(record[column_indices[0]]) > 50:
                return None
            sensor, timestamp, celsius, fahrenheit = (
                record[i] or None for i in column_indices
            )
            readings.append(
                (
                    sensor,
                    parse_file_timestamp(timestamp),
                    _parse_finite_number(celsius),
                    _parse_finite_number(fahrenheit),
                )
            )
        return readings
    except (ValueError, csv.Error):
        return None


def amount(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+(\.0+)? *", text):
        return None
    number = int(text.partition(".")[0])
    return number if -(2**31) <= number < 2**31 else None


def score_and_grade(user_id, income):
    base_score = (
        300 + int(hashlib.md5(f"42:score:{user_id}".encode()).hexdigest()[:8], 16) % 301
    )
    score = min(990, base_score + 10 * math.floor(income / 1000))
    return score, "CBA"[(score >= 600) + (score >= 800)]


def insert_batches(requests, customers, now):
    """Insert each batch atomically, in batch ID order, and return the resulting customer rows."""
    table = {row[0]: row for row in customers}
    batches = group_by_key(
        (batch_id, (user_id, amount(income), amount(loan)))
        for _, batch_id, _, user_id, income, loan in requests
    )
    for _, batch in sorted(batches.items()):
        user_ids = {user_id for user_id, _, _ in batch}
        if all(None not in row and len(row[0]) <= 50 for row in batch) and len(
            user_ids - table.keys()
        ) == len(batch):
            table |= {
                user_id: (user_id, None, None, *score_and_grade(user_id, income), now)
                for user_id, income, _ in batch
            }
    return list(table.values())


def clip(values):
    """Apply iterative 3-sigma clipping to one sensor's readings.

    Return the total count, retained count, number of passes that removed outliers, mean, and lower and upper limits.
    """
    retained, passes = values, 0
    while passes < 10:
        mean, max_deviation = fmean(retained), 3 * pstdev(retained) + 1e-6
        inliers = [value for value in retained if abs(value - mean) <= max_deviation]
        if len(inliers) == len(retained):
            break
        retained, passes = inliers, passes + 1
    return (
        len(values),
        len(retained),
        passes,
        fmean(retained),
        fmean(retained) - 3 * pstdev(retained),
        fmean(retained) + 3 * pstdev(retained),
    )


def stretches(series):
    """Split a list of (date, value) pairs into stable segments by binary segmentation, trying every split point."""
    values = [value for _, value in series]
    costs = {
        split: sum(
            (value - fmean(segment)) ** 2
            for segment in (values[:split], values[split:])
            for value in segment
        )
        for split in range(3, len(values) - 2)
    }
    best_split = min(
        (split for split, cost in costs.items() if cost <= min(costs.values()) + 1e-6),
        default=None,
    )
    if (
        best_split
        and abs(fmean(values[:best_split]) - fmean(values[best_split:])) > 5.000001
    ):
        return stretches(series[:best_split]) + stretches(series[best_split:])
    return [(series[0][0], series[-1][0], len(series), fmean(values))]
