"""Tests for spike detection on synthetic sensor readings."""

import math
from datetime import datetime, timedelta

from kilnbook.plans.sensors.series import detect_spikes
from kilnbook.session import get_shuffle_partitions
from tests.support.frames import to_multiset, get_shuffle_row_counts

MIDNIGHT = datetime(2026, 3, 3)


def reading(sensor, offset_seconds, celsius):
    timestamp = (
        None if offset_seconds is None else MIDNIGHT + timedelta(seconds=offset_seconds)
    )
    return sensor, timestamp, celsius, "on", MIDNIGHT.date()


def test_only_last_two_hours_of_each_day_are_replicated_in_shuffle(frame):
    hourly_rows = [reading("a", hour * 3_600, 20.0) for hour in range(5 * 24)]
    assert get_shuffle_row_counts(detect_spikes(frame(hourly_rows, "sensor_raw"))) == [
        5 * 24,
        5 * 26,
    ]


def test_slice_partitions_are_not_coalesced_before_row_replication(spark, frame):
    spikes_df = detect_spikes(
        frame([reading("a", hour * 3_600, 20.0) for hour in range(48)], "sensor_raw")
    )
    assert spikes_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_readings_in_same_second_are_aggregated_before_shuffle(frame):
    same_second_df = frame(
        [reading("a", 0, i / 100) for i in range(5_000)], "sensor_raw"
    )
    assert (
        max(get_shuffle_row_counts(detect_spikes(same_second_df)))
        <= same_second_df.rdd.getNumPartitions()
    )


def test_baseline_window_spans_midnight_and_skips_duplicate_and_invalid_rows(frame):
    valid_points = [
        (-7_201, 90.0),
        (-7_200, 10.0),
        (-60, 20.0),
        (-60, 5.0),
        (-1, 30.0),
        (0, 46.0),
        (1, 62.0),
        (2, 77.0),
    ]
    invalid_points = [
        (None, 99.0),
        (-2, None),
        (-3, math.nan),
        (-4, math.inf),
        (-5, -math.inf),
    ]
    rows = [
        reading(sensor, *point)
        for sensor in ("a", "", None)
        for point in valid_points + invalid_points
    ]
    spikes = [
        (MIDNIGHT, 46.0, 3, 30.0, 20.0),
        (MIDNIGHT + timedelta(seconds=1), 62.0, 3, 46.0, 32.0),
    ]
    expected = [(sensor, *spike) for sensor in ("a", "") for spike in spikes]
    assert to_multiset(detect_spikes(frame(rows * 2, "sensor_raw"))) == to_multiset(
        expected
    )
    assert detect_spikes(frame([], "sensor_raw")).isEmpty()
