import csv
import json
import math
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from kilnbook.schemas import LANDED_READING_SCHEMA, STAGED_READING_SCHEMA
from kilnbook.sources.formats import (
    read_csv_stage,
    read_json_batch,
    write_csv_stage,
    write_json_batch,
)
from tests.support.frames import to_multiset

READING_SCHEMA = (
    "sensor_id string, timestamp timestamp_ntz, temperature double, status string"
)
TIME = datetime(2026, 3, 8, 2, 30)

# Synthetic data: every 1-3 character combination of characters that commonly break serialization.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in product('a ,"\\\n\r\t#\0﻿🔥', repeat=length)
]


def test_json_round_trip_is_lossless(spark, frame, work):
    rows = [
        (text, TIME, i / 7, text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ] + [(None,) * 4] * 2
    write_json_batch(frame(rows, READING_SCHEMA), f"{work}/out")
    assert to_multiset(
        read_json_batch(spark, f"{work}/out", LANDED_READING_SCHEMA)
    ) == to_multiset(rows)


def test_json_files_are_standard_arrays_with_null_for_non_finite_values(frame, work):
    rows = [("S1", TIME, value, "on") for value in (math.nan, math.inf, -math.inf)]
    write_json_batch(frame(rows, READING_SCHEMA).coalesce(1), f"{work}/out")
    (file,) = Path(work, "out").glob("part-*")
    expected_record = {
        "sensor_id": "S1",
        "timestamp": "2026-03-08 02:30:00",
        "temperature": None,
        "status": "on",
    }
    assert json.loads(file.read_text()) == [expected_record] * 3


def test_json_writer_splits_identical_rows_into_files_of_bounded_size(spark, work):
    write_json_batch(
        spark.range(0, 50_000, 1, 1).selectExpr("'copy' AS sensor_id"),
        f"{work}/out",
        file_bytes=500_000,
    )
    files = list(Path(work, "out").glob("part-*"))
    assert max(file.stat().st_size for file in files) <= 500_000
    assert sum(len(json.loads(file.read_text())) for file in files) == 50_000


def test_json_reader_handles_empty_and_multiline_arrays(spark, tmp_path):
    (tmp_path / "empty.json").write_text("[]")
    (tmp_path / "indented.json").write_text(
        json.dumps([{"temperature": 20, "other": [1]}], indent=2)
    )
    assert read_json_batch(spark, str(tmp_path), LANDED_READING_SCHEMA).collect() == [
        (None, None, 20.0, None)
    ]


def test_json_reader_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "bad.json").write_text('[{"temperature": 20}, {"temperature": "warm"}]')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json_batch(spark, str(tmp_path), LANDED_READING_SCHEMA).collect()


def test_csv_round_trip_is_lossless_except_empty_strings_become_null(
    spark, frame, work
):
    rows = [
        (text, TIME, i / 7, text)
        for i, text in enumerate([*EDGE_CASE_STRINGS, "", None, "long" * 300_000])
    ]
    write_csv_stage(frame(rows, READING_SCHEMA), f"{work}/out")
    expected = [
        (text or None, timestamp, value, text or None)
        for text, timestamp, value, _ in rows
    ]
    assert to_multiset(
        read_csv_stage(spark, f"{work}/out", LANDED_READING_SCHEMA)
    ) == to_multiset(expected)


def test_csv_files_are_readable_by_standard_parser(frame, work):
    write_csv_stage(
        frame([(' a,"b"\n', TIME, 36.6, None)], READING_SCHEMA).coalesce(1),
        f"{work}/out",
    )
    (file,) = Path(work, "out").glob("part-*")
    with file.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            LANDED_READING_SCHEMA.names,
            [' a,"b"\n', "2026-03-08 02:30:00", "36.6", ""],
        ]


def test_csv_reader_accepts_header_only_file_and_rejects_mismatched_header(
    spark, tmp_path
):
    (tmp_path / "staged.csv").write_text(",".join(STAGED_READING_SCHEMA.names) + "\n")
    assert read_csv_stage(spark, str(tmp_path), STAGED_READING_SCHEMA).collect() == []
    (tmp_path / "staged.csv").write_text(
        ",".join(reversed(STAGED_READING_SCHEMA.names)) + "\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv_stage(spark, str(tmp_path), STAGED_READING_SCHEMA).collect()


def test_csv_writer_limits_records_per_file(spark, work):
    write_csv_stage(spark.range(0, 1_200_000, 1, 1), f"{work}/out")
    record_counts = [
        len(file.read_text().splitlines()) - 1
        for file in Path(work, "out").glob("part-*")
    ]
    assert sorted(record_counts) == [200_000, 500_000, 500_000]
