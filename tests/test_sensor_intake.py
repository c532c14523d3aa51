"""Tests for sensor file ingestion. All file contents are synthetic, and some are deliberately malformed."""

import math
import os
from datetime import date, datetime

import numpy as np
import pytest
from kilnbook.plans.sensors import rewrites
from kilnbook.queries.rehearsal import NOW
from kilnbook.queries.sensor_jobs import sensor_load_existing_table, sensor_load_stage
from kilnbook.sources.folder_table import FileTable
from kilnbook.sources.tables import get_readings_table
from tests.support import by_hand
from tests.support.frames import to_multiset, read_dataset_rows

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
CSV_HEADER = "sensor_id,timestamp,temperature,temperature_f\n"


@pytest.fixture
def writes(frame):
    def build_writes_df(dataset, *rows):
        return frame(
            [
                (file_id, path, day, datetime(2026, 3, 4), body)
                for file_id, path, day, body in rows
            ],
            dataset,
        )

    return build_writes_df


@pytest.mark.parametrize("query", [sensor_load_stage, sensor_load_existing_table])
def test_load_stage_matches_sequential_file_load(spark, any_data, query):
    readings_by_path = {}
    for _, path, _, _, body in sorted(read_dataset_rows(any_data, "staged_files")):
        if (readings := by_hand.parse_csv(body)) is not None:
            readings_by_path[path] = readings
    expected = [
        (
            sensor,
            timestamp,
            *(value and float(np.float32(value)) for value in temperatures),
        )
        for readings in readings_by_path.values()
        for sensor, timestamp, *temperatures in readings
    ]
    rows = query(spark, any_data).collect()
    existing_rows = read_dataset_rows(any_data, "sensor_readings")
    max_existing_id = max((row[0] for row in existing_rows), default=0)
    assert to_multiset(
        row[1:5] for row in rows if row.id > max_existing_id
    ) == to_multiset(expected)
    assert to_multiset(
        row[:6] for row in rows if row.id <= max_existing_id
    ) == to_multiset(existing_rows)
    assert len({row.id for row in rows}) == len(rows)
    if query is sensor_load_stage:
        assert all(row.created_at == NOW for row in rows if row.id > max_existing_id)
    else:
        assert all(
            row.created_at and row.stored_time == (row.timestamp and str(row.timestamp))
            for row in rows
        )


def test_sync_detects_overwritten_file_with_same_size_and_mtime(
    spark, tmp_path, work, with_stops
):
    landing_dir = tmp_path / "landing"
    table = rewrites.file_readings_table(spark, f"{work}/readings")
    landing_dir.mkdir()
    (landing_dir / "other_20260302.json").write_text(
        f'[{{"temperature": 1}}, {{"temperature": 2, "sensor_id": "{"x" * 51}"}}]'
    )

    def sync():
        return rewrites.sync_changed_files(str(landing_dir), f"{work}/staging", table)

    def overwrite_and_sync(body, sync_fn=sync):
        (landing_dir / "site_20260302.json").write_text(body)
        os.utime(landing_dir / "site_20260302.json", (1_000, 1_000))
        return [row.outcome for row in sync_fn().collect()], sorted(
            row.temperature_c for row in table.read().collect()
        )

    assert overwrite_and_sync('[{"temperature": 20}]', lambda: with_stops(sync))[1] == [
        1,
        20,
    ]
    assert overwrite_and_sync('[{"temperature": 30}]') == (["loaded"], [1, 30])
    assert overwrite_and_sync("") == (["rejected"], [1, 30])
    assert overwrite_and_sync('[{"temperature": 30}]') == (["unchanged"], [1, 30])
    version = table.latest().version
    assert sync().isEmpty() and table.latest().version == version
    assert [
        row.reason
        for row in FileTable(spark, f"{work}/staging/rejected").read().collect()
    ] == ["empty"]
    assert FileTable(spark, f"{work}/staging/quarantine").read().count() == 1
